"""Readers and writers: stored tables, delivered delimited files, MARCXML dumps."""
