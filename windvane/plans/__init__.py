"""Batch jobs over the stored tables, one module per table."""
