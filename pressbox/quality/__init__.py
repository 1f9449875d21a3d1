"""Data quality checks, profiling and cleansing. Checks return violations, or no rows on success."""
