"""Column expressions. Each business rule is defined once here and shared by all jobs."""
