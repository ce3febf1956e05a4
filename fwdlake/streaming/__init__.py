"""Structured Streaming jobs that incrementally update tables as capture files and event logs arrive.

The jobs never drop late data, so they use no watermarks. Unbounded state is kept in tables rather than in the
state store, and every write is keyed by batch ID, so reprocessing a micro-batch is idempotent.
"""
