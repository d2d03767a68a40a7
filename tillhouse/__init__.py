"""Tillhouse: a PySpark data warehouse and analytics for grocery receipt lines."""

__version__ = "0.1.0"
