"""Data quality checks on the raw sources, and analysis of the rows the warehouse drops."""
