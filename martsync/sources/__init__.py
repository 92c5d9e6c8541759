"""Readers and writers for change feeds, record files and databases."""
