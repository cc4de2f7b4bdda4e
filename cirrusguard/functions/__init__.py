"""Column-level helpers shared by the analyses (all built-in Spark expressions)."""
