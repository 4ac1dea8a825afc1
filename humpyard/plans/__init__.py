"""Batch jobs that modify a warehouse: ingest, load, backfill, repair and restore."""
