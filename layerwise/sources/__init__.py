"""Reading and writing tables: Parquet folders, versioned replacements, run partitions, CSV lines."""
