"""Column functions (native Spark expressions) shared by the jobs."""
