"""Queries on routing-table dumps."""
