"""Input data models: transformations from raw rows to typed rows. This package does not write tables."""
