"""Ingest JSON exports and append source table extracts to the raw layer."""
