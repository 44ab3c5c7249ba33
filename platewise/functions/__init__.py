"""Column expressions. Everything here is built from native Spark SQL functions."""
