"""Safe Parquet writes: versioned tables, schema validation and intermediate results."""
