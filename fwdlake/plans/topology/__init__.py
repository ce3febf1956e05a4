"""Queries on the observed network topology."""
