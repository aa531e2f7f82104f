"""Column expressions and date arithmetic shared by all jobs."""
