"""Search the season-level tables of all sources, regardless of their schemas."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressbox.errors import require_known
from pressbox.functions.arguments import Seasons, one_or_many, normalize_season_keys
from pressbox.functions.text import NULL_TEXT, SEPARATOR
from pressbox.releases.catalog import (
    get_current_manifests,
    explode_table_entries,
    explode_manifest_tables,
    has_split_table,
)
from pressbox.releases.notices import report_findings, build_entry_findings
from pressbox.releases.serving import serve
from pressbox.sources.mirror import Mirror
from pressbox.sources.payloads import choice, read_cells
from pressbox.sources.specs import REGISTER_FILTERS
from pressbox.workspace import materialize


def find_register_rows(
    mirror: Mirror, seasons: Seasons | None = None, **filters: Any
) -> DataFrame:
    """Return the season and primary key of each matching row in sources with no split tables.

    Supported ``filters`` are ``player_id``, ``team_id`` and ``lg_id``. Each applies only to tables
    that declare that column, and ``seasons`` only to tables with a season column. Only key and
    filter columns are decoded. Tables without a verified copy are skipped with a warning.
    """
    require_known("filter", filters, REGISTER_FILTERS)
    season_keys = normalize_season_keys(seasons)
    active_filters = {
        name: one_or_many(values)
        for name, values in filters.items()
        if values is not None
    }

    tables = materialize(
        explode_manifest_tables(get_current_manifests(mirror).where(~has_split_table()))
    )
    served = serve(mirror, explode_table_entries(tables))
    report_findings([build_entry_findings(served.entries)])

    primary_key = F.coalesce("primary_key", F.array())
    season_column = F.col("season_column")
    row_filters = [
        F.when(F.map_contains_key("columns", name), choice(F.lit([name]), values))
        for name, values in active_filters.items()
    ]
    if season_keys is not None:
        row_filters.append(
            F.when(
                season_column.isNotNull(), choice(F.array(season_column), season_keys)
            )
        )
    metadata_cols = ["source", "table_name", "season_column", "primary_key"]
    key_cols = F.array_distinct(
        F.array_compact(F.array_append(primary_key, season_column))
    )
    matched_df = read_cells(
        served.copies(*metadata_cols, "columns"), metadata_cols, key_cols, row_filters
    )

    season = _get_cell(season_column)
    key_text = F.array_join(F.transform(primary_key, _get_cell), SEPARATOR, NULL_TEXT)
    return matched_df.select(
        "source",
        "table_name",
        season.try_cast("smallint").alias("season"),
        key_text.alias("key_text"),
    )


def _get_cell(name: Column) -> Column:
    return F.try_element_at("cells", name)
