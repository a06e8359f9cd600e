"""Infer delimiters, schemas and load settings for files with no feed configuration."""
