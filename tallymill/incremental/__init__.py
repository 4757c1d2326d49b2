"""Persisted results that are updated incrementally with each load."""
