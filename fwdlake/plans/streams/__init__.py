"""Queries that replay the archive through incremental jobs."""
