"""Queries on forwarding decisions."""
