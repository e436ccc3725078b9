"""Schemas, readers and landing jobs for the raw source tables."""
