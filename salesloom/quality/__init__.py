"""Profiling, cleaning, data quality checks and reconciliation."""
