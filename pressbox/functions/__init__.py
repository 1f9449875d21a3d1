"""Column expressions and argument validation. Nothing here triggers a Spark job."""
