"""Column functions built only from native Spark expressions, so that all processing stays in the JVM."""
