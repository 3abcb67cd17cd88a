"""Column expressions and small DataFrame helpers shared across operators."""
