"""Warehouse refresh jobs: builds with quality gates, incremental merges and the monthly run."""
