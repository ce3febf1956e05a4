"""Queries on legacy-format captures."""
