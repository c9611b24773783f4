"""Readers and writers for tables, CSV files, models and metrics."""
