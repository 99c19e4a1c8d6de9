"""Readers and writers: fixed-schema tables, file trees, CSV, JSON Lines, workbooks, saved tables and exports."""
