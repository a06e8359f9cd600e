"""Writers for Avro folders, delimited text files and updatable versioned tables."""
