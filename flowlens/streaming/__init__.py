"""Incremental jobs: continuous feed ingestion and monthly-table refresh."""
