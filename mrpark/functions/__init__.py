"""Column expressions used by the operators; all are native Spark expressions."""
