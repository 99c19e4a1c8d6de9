"""Query plan helpers that do not change results: computation reuse, lineage truncation and concurrent actions."""
