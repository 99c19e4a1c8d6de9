"""Summary statistics for skill evaluation and infrastructure benchmark result files."""
