"""Table-agnostic operators that take DataFrames, column names and table specs."""
