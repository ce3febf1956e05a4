"""Queries on capture files."""
