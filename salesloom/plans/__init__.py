"""Budgets and rolling forecasts: loading, versioning, comparison and statistical baselines."""
