"""Batch ETL jobs: ingest, extract, clean, report, load and merge."""
