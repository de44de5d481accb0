"""Column expressions and exact distributed ranking shared by the operators."""
