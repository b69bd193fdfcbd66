"""Storage layer: Parquet tables, the store that groups them, and scratch space."""
