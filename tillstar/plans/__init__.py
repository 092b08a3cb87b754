"""Batch jobs that build the warehouse: ingest, clean, aggregate and load the star schema."""
