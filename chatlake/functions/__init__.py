"""Column expressions: every function takes and returns pyspark Columns."""
