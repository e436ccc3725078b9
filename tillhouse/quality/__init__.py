"""Data quality checks that detect and diagnose missing rows, null values and duplicates."""
