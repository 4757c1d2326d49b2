"""Data sources: tables, in-memory lists, integer ranges, text files and previous exports."""
