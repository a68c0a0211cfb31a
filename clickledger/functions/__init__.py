"""Column expressions and helpers that use only Spark's built-in JVM functions."""
