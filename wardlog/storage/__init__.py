"""Parquet-backed stores with idempotent writes."""
