"""Queries that train and evaluate models."""
