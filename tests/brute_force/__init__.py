"""Naive row-by-row reference implementations of each query in plain Python, without Spark."""
