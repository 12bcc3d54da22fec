"""Column expressions and small helpers that run in Python workers."""
