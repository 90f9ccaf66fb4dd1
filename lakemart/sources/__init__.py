"""Ingestion of source files into the raw layer: header validation, checksums and idempotent loads."""
