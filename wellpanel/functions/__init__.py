"""Column expressions: columns in, a column out."""
