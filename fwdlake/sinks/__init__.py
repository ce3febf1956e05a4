"""Sinks that validate results and publish them atomically."""
