"""Column expressions composed from Spark functions, usable in both batch and streaming queries."""
