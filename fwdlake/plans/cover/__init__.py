"""Queries on directive set covers."""
