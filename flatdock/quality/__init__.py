"""Data quality checks, profiling and repairs for landed files, before and after loading."""
