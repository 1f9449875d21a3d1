"""Independent DuckDB SQL reference implementations of the jobs, over a ``documents`` view.

Tests compare each job's output with the SQL file of the same name, on the columns it selects.
"""

from __future__ import annotations

from importlib.resources import files


def get_job_sql(job_name: str) -> str:
    """Return the reference SQL query for the given job."""
    return files(__name__).joinpath(f"{job_name}.sql").read_text(encoding="utf-8")
