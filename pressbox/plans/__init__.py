"""Predefined jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds one ``<table>.parquet`` per table. A job passes those tables and preset
parameters to the generic functions in the other packages, so it doubles as a usage example. Jobs
that write also take an output directory, by default a new one under ``spark.checkpoint.dir``.
"""
