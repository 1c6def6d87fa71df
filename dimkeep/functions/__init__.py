"""Spark SQL expression builders.

Builders take and return SQL strings, so expressions can be composed, persisted with a table's rules,
and sent to the JVM in one call regardless of the column count. Only built-in functions are used.
"""
