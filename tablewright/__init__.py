"""Clean tables, derive model features and train recommenders with PySpark."""

__version__ = "0.1.0"
