"""Column expressions and general DataFrame helpers, shared by the readers and operators."""
