"""Aggregations that reduce large tables to small, chart-ready datasets."""
