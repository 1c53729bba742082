"""Data sources and sinks: tables, table versions, text files and scratch storage."""
