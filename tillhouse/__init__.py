"""Tillhouse: an e-commerce data warehouse built with PySpark."""

__version__ = "0.1.0"
