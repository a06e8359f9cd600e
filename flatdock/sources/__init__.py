"""Readers for text files, landing tables, schema files and feed settings."""
