"""Prepare text corpora for language model training. See README.md in this package for details."""
