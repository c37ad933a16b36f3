"""Column expressions for labels, wall-clock times and numbers."""
