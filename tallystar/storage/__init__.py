"""Storage layer: Parquet tables published atomically per run, and shared scratch space."""
