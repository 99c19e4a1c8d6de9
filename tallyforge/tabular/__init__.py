"""Analysis of uploaded and stored tables: ingestion, profiling, SQL and common reports."""
