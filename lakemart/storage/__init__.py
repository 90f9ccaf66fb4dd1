"""Parquet tables with atomic commits, and the data contracts used to validate them."""
