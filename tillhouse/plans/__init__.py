"""Warehouse job definitions: output tables, inputs and execution order."""
