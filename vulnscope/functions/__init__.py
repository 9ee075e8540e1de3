"""Column expressions shared by the jobs, implemented with built-in Spark functions only."""
