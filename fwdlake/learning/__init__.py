"""Models for choosing probe targets and probing frequency."""
