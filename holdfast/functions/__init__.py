"""Column expressions. All use Spark SQL built-ins, so they work in both batch and streaming."""
