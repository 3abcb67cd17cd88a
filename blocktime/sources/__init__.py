"""Readers for the input tables, landed archives, flight files and lookup downloads."""
