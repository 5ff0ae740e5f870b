"""Warehouse jobs: calendar, dimension and fact loads, analytics, quality checks, synthetic data."""
