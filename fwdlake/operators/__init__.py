"""General-purpose DataFrame operators that Spark lacks or that need special handling for skewed keys."""
