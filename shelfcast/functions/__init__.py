"""Column expressions that do not read data or trigger Spark jobs."""
