"""Data quality checks: generic assertions, warehouse-specific rules, and the suite that gates each build."""
