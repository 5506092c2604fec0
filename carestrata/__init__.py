"""Layered patient and visit analytics on Spark: raw tables, staging views and published marts."""

__version__ = "0.1.0"
