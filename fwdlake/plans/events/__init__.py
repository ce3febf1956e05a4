"""Queries on the event log."""
