"""Storage layer: Parquet tables, the warehouse layout and shared scratch space."""
