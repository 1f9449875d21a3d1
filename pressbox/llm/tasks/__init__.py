"""Array operations that run inside Spark tasks on size-bounded blocks of rows."""
