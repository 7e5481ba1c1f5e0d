"""Ingestion and export jobs: create, seed, load, insert into and export tables."""
