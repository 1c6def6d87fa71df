"""Table definitions: columns, constraints and schema changes."""
