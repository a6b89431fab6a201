"""Output storage: Parquet tables, incrementally updated tables and scratch space."""
