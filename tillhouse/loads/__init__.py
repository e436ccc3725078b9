"""Incremental loads that update a stored table without a full rebuild."""
