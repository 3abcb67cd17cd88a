"""Batch jobs that combine sources and operators to keep the warehouse tables up to date."""
