"""Warehouse tables in the Spark catalog and shared scratch storage for intermediate results."""
