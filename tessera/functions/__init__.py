"""Column expressions and named SQL functions used across the jobs."""
