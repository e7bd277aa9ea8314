"""Readers: stored Parquet tables, raw order CSV and payment JSON Lines."""
