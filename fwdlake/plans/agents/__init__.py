"""Queries on the agents."""
