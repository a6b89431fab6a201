"""Readers for the operational tables: batch and streaming Parquet, and CSV extracts."""
