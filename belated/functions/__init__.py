"""Column expressions and small NumPy helpers."""
