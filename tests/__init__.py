"""Test suite for tallyforge."""
