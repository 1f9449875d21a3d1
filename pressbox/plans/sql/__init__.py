"""Independent DuckDB reference queries for the jobs, run on views named after the tables.

The tests compare each job with the SQL file of the same name. Release queries share the common
table expressions in ``_release_views.sql`` through the ``{release_views}`` placeholder.
"""

from __future__ import annotations

from importlib.resources import files


def get_equivalent_sql() -> dict[str, str]:
    """Return the rendered SQL query for each job that has one, keyed by job name."""
    templates = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    }
    release_views = templates.pop("_release_views").strip()
    return {
        name: templates[name].replace("{release_views}", release_views)
        for name in sorted(templates)
    }
