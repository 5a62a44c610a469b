"""Column expressions shared by the operators: cell parsing, calendar parts, rounding."""
