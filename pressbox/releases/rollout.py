"""Publish an update and read it back through a standard client to see what consumers will get."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressbox.operators.reshaping import union_labelled
from pressbox.releases.catalog import WHOLE_FILE_KEY
from pressbox.releases.publishing import PublishedSource
from pressbox.releases.serving import FETCHED
from pressbox.sources.accessors import apply_filters, resolve_filters
from pressbox.sources.readers import TableRequest
from pressbox.sources.specs import GAME_TABLES

_ENTRY_KEY = ["table_name", "season_key"]


class Delivery(NamedTuple):
    """Per-game tables to publish under a release ``date`` and upstream ``version``."""

    date: str
    version: str
    tables: Mapping[str, DataFrame]


def roll_out(
    source: PublishedSource,
    cache_dir: str,
    baseline: Delivery,
    update: Delivery,
    team: str,
) -> DataFrame:
    """Publish and prefetch each delivery, then compare the two offline using date pins.

    Returns one row per entry in the update: whether it had to be ``fetched``, the release that
    wrote its files (``file_tag``), the counts ``rows_before`` (null for a new entry) and
    ``rows_after``, and the number of rows the table's accessor returns for ``team``
    (``team_rows``).
    """
    client = source.client(cache_dir, refresh=True)

    def publish_and_prefetch(delivery: Delivery) -> DataFrame:
        source.publish(
            f"{source.name}-{delivery.date}", delivery.version, delivery.tables
        )
        return client.prefetch(source.name, version=delivery.date)

    def load_offline(delivery: Delivery) -> dict[str, DataFrame]:
        requests = [TableRequest(name, all_seasons=True) for name in delivery.tables]
        results = replace(client, offline=True).load_together(
            requests, source.name, delivery.date
        )
        return {name: result.rows(labels=()) for name, result in results.items()}

    old_entries = publish_and_prefetch(baseline)
    new_entries = publish_and_prefetch(update)
    old_tables = load_offline(baseline)
    new_tables = load_offline(update)
    team_tables = {
        name: _filter_by_team(name, df, team) for name, df in new_tables.items()
    }
    relative_path = F.substr("url", F.lit(len(f"{source.url}/{source.name}/") + 1))
    old_counts = old_entries.select(*_ENTRY_KEY).join(
        _count_rows_by_entry(old_tables, "rows_before"), _ENTRY_KEY, "left"
    )
    return (
        new_entries.select(
            *_ENTRY_KEY,
            (F.col("outcome") == FETCHED).alias("fetched"),
            F.substring_index(relative_path, "/", 1).alias("file_tag"),
        )
        .join(old_counts.fillna(0), _ENTRY_KEY, "left")
        .join(_count_rows_by_entry(new_tables, "rows_after"), _ENTRY_KEY, "left")
        .join(_count_rows_by_entry(team_tables, "team_rows"), _ENTRY_KEY, "left")
        .fillna(0, ["rows_after", "team_rows"])
    )


def _filter_by_team(table: str, df: DataFrame, team: str) -> DataFrame:
    supported_filters = GAME_TABLES[table].filters
    return apply_filters(
        df, supported_filters, resolve_filters(supported_filters, {"team": team})
    )


def _count_rows_by_entry(tables: Mapping[str, DataFrame], count_col: str) -> DataFrame:
    def select_season_keys(table: str) -> DataFrame:
        key = (
            F.col("season").cast("string")
            if GAME_TABLES[table].split
            else F.lit(WHOLE_FILE_KEY)
        )
        return tables[table].select(key.alias("season_key"))

    keys_df = union_labelled(
        "table_name", {table: select_season_keys(table) for table in tables}
    )
    return keys_df.groupBy(*_ENTRY_KEY).agg(F.count("*").alias(count_col))
