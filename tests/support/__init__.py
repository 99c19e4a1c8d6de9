"""Test helpers for loading tables and comparing results."""
