"""Structured Streaming jobs. All keep late data by default and restart without data loss or duplicates."""
