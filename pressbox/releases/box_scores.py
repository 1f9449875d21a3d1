"""Build a team's box scores directly from the verified files of each source's release."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pressbox.errors import require_known
from pressbox.functions.arguments import Seasons, normalize_season_keys
from pressbox.functions.numbers import named_sums
from pressbox.operators.joins import broadcast_if_small
from pressbox.operators.reshaping import union_all
from pressbox.releases.client import ReleaseClient
from pressbox.releases.serving import FALLBACK
from pressbox.sources.accessors import get_pushdown_filters, resolve_filters
from pressbox.sources.readers import TableRequest
from pressbox.sources.schemas import GAME_INFO, project_schema
from pressbox.sources.specs import GAME_TABLES

_GAME_COLUMNS = ["gid", "date", "visteam", "hometeam", "vruns", "hruns"]
_METRICS_BY_TABLE = {
    "batting": {"hits": "b_h", "home_runs": "b_hr"},
    "pitching": {"outs_pitched": "p_ipouts", "strikeouts": "p_k"},
}


def build_team_box_scores(
    client: ReleaseClient,
    seasons: Seasons,
    team: str,
    source: str | None = None,
    version: str | None = None,
    **game_filters: Any,
) -> DataFrame:
    """Return each of the team's games with its score and the team's batting and pitching totals.

    ``game_filters`` accepts ``game_id`` and ``game_type``, with the accessors' defaults. All three
    tables come from one release per source, and all filters are pushed down to the file reads. A
    source that cannot serve all three is reported and returns no rows. ``fell_back`` indicates
    whether any of the source's files came from a fallback release.
    """
    require_known("filter", game_filters, ["game_id", "game_type"])
    season_keys = normalize_season_keys(seasons)
    filter_args = {"team": team, **game_filters}

    def build_request(table: str, schema: StructType) -> TableRequest:
        spec = GAME_TABLES[table]
        filters = get_pushdown_filters(
            spec.filters, resolve_filters(spec.filters, filter_args)
        )
        if spec.split:
            return TableRequest(
                table, spec, season_keys, filters=filters, schema=schema, split=True
            )
        filters.append(([spec.season_column], season_keys))
        return TableRequest(table, spec, filters=filters, schema=schema, split=False)

    requests = [build_request("game_info", project_schema(GAME_INFO, _GAME_COLUMNS))]
    for table, metrics in _METRICS_BY_TABLE.items():
        metric_fields = [StructField(name, LongType()) for name in metrics.values()]
        requests.append(
            build_request(table, StructType([GAME_INFO["gid"], *metric_fields]))
        )
    loaded_tables = client.load_together(requests, source, version)

    metrics = {**_METRICS_BY_TABLE["batting"], **_METRICS_BY_TABLE["pitching"]}
    stat_lines = union_all(
        loaded_tables[table].rows(["source"]) for table in _METRICS_BY_TABLE
    )
    entries_by_source = loaded_tables["game_info"].served.entries.groupBy("source")
    fallback_flags = entries_by_source.agg(
        F.bool_or(F.col("outcome") == FALLBACK).alias("fell_back")
    )
    return (
        loaded_tables["game_info"]
        .rows(["source"])
        .join(
            stat_lines.groupBy("source", "gid").agg(*named_sums(**metrics)),
            ["source", "gid"],
            "left",
        )
        .fillna(0, list(metrics))
        .join(broadcast_if_small(fallback_flags), "source")
    )
