"""Column expressions that use only built-in Spark SQL and support both batch and streaming."""
