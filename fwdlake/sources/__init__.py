"""Readers for a campaign's raw files and for archives that store them as Parquet tables."""
