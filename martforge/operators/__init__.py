"""Reusable DataFrame operators: global ordering, keys, SCD2, quality checks."""
