"""Readers and writers for tables, raw CSV feeds, saved JSON, exports and databases."""
