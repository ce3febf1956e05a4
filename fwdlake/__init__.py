"""Spark jobs and analyses for Internet forwarding measurements."""

__version__ = "0.1.0"
