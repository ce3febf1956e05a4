"""Queries on directives."""
