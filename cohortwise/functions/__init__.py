"""Spark SQL expression builders. Each takes and returns SQL strings, which are evaluated in the JVM."""
