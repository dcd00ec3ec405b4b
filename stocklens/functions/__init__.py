"""Column expressions for parsing exported text and computing purchasing metrics."""
