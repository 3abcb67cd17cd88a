"""An airline on-time performance warehouse, built from plain PySpark jobs."""

__version__ = "0.1.0"
