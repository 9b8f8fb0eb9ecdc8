"""Column expressions: the per-row arithmetic of the reports, all as built-in Spark functions."""
