"""Jobs for the country, customer and channel dimensions.

A job takes a SparkSession and a source location and returns a DataFrame. Jobs that write also take
``target_dir``, and jobs that validate birth years take ``as_of``. Most modules have a companion
``_sql`` module with equivalent DuckDB queries, which the tests use as a reference.
"""
