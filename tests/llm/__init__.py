"""Tests for the corpus operators. All texts, turns and URLs here are synthetic."""
