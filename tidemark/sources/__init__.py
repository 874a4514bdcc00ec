"""Reading and writing: raw CSV zone, Parquet layers, versioned tables and staging tables."""
