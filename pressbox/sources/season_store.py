"""Tables partitioned by season, so that reads and overwrites touch only the relevant partitions.

Spark's dynamic partition overwrite deletes a partition before moving its replacement in, so a
failure in between loses data. Instead, each write goes to a new folder, and a commit then maps
each season to the write that contains it.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping
from functools import partial
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pressbox.errors import DataUnavailableError, RequestError, require_known
from pressbox.functions.arguments import (
    Seasons,
    require_seasons,
    normalize_season_keys,
    parse_season_years,
)
from pressbox.functions.text import combined_digest, quoted, row_digest
from pressbox.operators.reshaping import empty_dataframe, union_all, union_labelled
from pressbox.sources.folders import Commit, CommitLog, Folder
from pressbox.sources.readers import (
    ReadResult,
    TableRequest,
    filter_by_seasons,
    require_seasons_present,
)
from pressbox.sources.schemas import require_schema
from pressbox.sources.specs import DECLARED_TABLES, PARTITIONED_TABLES
from pressbox.workspace import run_concurrently

# Placeholder season key for unpartitioned tables.
UNPARTITIONED_KEY = ""


class SeasonTable:
    """A stored table. Without a ``season_column`` it is unpartitioned and overwritten in full."""

    def __init__(
        self, spark: SparkSession, path: str, season_column: str | None = "season"
    ):
        self.spark = spark
        self.path = str(path)
        self.season_column = season_column
        self.data = Folder(spark, f"{path}/data")
        self.log = CommitLog(spark, f"{path}/commits")

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.log.latest().number > 0

    def season_folders(self) -> dict[str, str]:
        """Return the partition folder of each stored season."""
        write_ids = self.log.latest().state.get("writes", {})
        return {key: self._folder(write_id, key) for key, write_id in write_ids.items()}

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted partitions, safe to delete while the table is idle."""
        active_folders = set(self.season_folders().values())
        all_folders = [
            self._folder(write_id, key)
            for write_id in self.data.names()
            for key in self._keys(write_id)
        ]
        return [folder for folder in all_folders if folder not in active_folders]

    def read(self, seasons: Collection[str] | None = None) -> DataFrame:
        """Read the given seasons (all by default) without listing files in other partitions."""
        state = self.log.latest().state
        if not state:
            raise DataUnavailableError(f"Nothing is stored at {self.path}.")
        schema = StructType.fromJson(state["schema"])
        folders_by_write: dict[str, list[str]] = {}
        for key, write_id in state["writes"].items():
            if seasons is None or key in seasons:
                folders_by_write.setdefault(write_id, []).append(
                    self._folder(write_id, key)
                )
        dfs = [
            self.spark.read.schema(schema)
            .option("basePath", self.data.child(write_id))
            .parquet(*folders)
            for write_id, folders in folders_by_write.items()
        ]
        df = union_all(dfs) if dfs else empty_dataframe(self.spark, schema)
        return df.selectExpr(*map(quoted, schema.names))

    def write(self, df: DataFrame, seasons: list[str] | None = None) -> None:
        """Overwrite the given seasons, or by default the whole table, with their rows in ``df``."""
        base = self.log.latest()
        self.log.advance(base, self._stage(base, df, seasons))

    def sync(self, source_df: DataFrame) -> DataFrame:
        """Update the table to match ``source_df``, rewriting only the seasons that changed.

        Returns one row per season in the source or target: ``action`` (added, dropped, kept,
        replaced), ``rows_before`` and ``rows_after``. Partition checksums are saved with the
        commit, so the next sync only has to scan its source.
        """
        base = self.log.latest()
        write_ids = base.state.get("writes", {})
        if write_ids:
            require_schema(
                source_df, StructType.fromJson(base.state["schema"]), self.path
            )
        before = dict(base.state.get("contents", {}))
        keys_without_stats = [key for key in write_ids if key not in before]
        dfs = [
            source_df,
            *([self.read(keys_without_stats)] if keys_without_stats else []),
        ]
        after, *backfilled_stats = run_concurrently(
            self.spark, [partial(self._contents, df) for df in dfs]
        )
        before.update(*backfilled_stats)

        actions = {
            key: _classify_change(before.get(key), after.get(key))
            for key in {**before, **after}
        }
        changed = [key for key, action in actions.items() if action != "kept"]
        if changed or not base.state:
            self.log.advance(
                base, {**self._stage(base, source_df, changed), "contents": after}
            )
        elif keys_without_stats:
            self.log.advance(base, {**base.state, "contents": after})
        empty_stats = {"rows": 0}
        report = [
            (
                int(key),
                action,
                before.get(key, empty_stats)["rows"],
                after.get(key, empty_stats)["rows"],
            )
            for key, action in sorted(actions.items())
        ]
        return self.spark.createDataFrame(
            report,
            "season smallint, action string, rows_before bigint, rows_after bigint",
        )

    def _contents(self, df: DataFrame) -> dict[str, dict[str, Any]]:
        """Compute each season's row count and order-independent checksum."""
        season_rows = (
            df.select(self.season_column, row_digest(df.columns).alias("_digest"))
            .groupBy(self.season_column)
            .agg(F.count("*"), combined_digest("_digest", bits=128))
            .collect()
        )
        stats = {
            str(season): {"rows": n, "digest": digest}
            for season, n, digest in season_rows
        }
        self._require_years(stats)
        return stats

    def _stage(
        self, base: Commit, df: DataFrame, seasons: list[str] | None
    ) -> dict[str, Any]:
        """Write the data to a new folder and return the table state to commit."""

        def get_unchanged_entries(state_key: str) -> dict[str, Any]:
            previous = {} if seasons is None else base.state.get(state_key, {})
            return {key: value for key, value in previous.items() if key not in seasons}

        if get_unchanged_entries("writes"):
            require_schema(df, StructType.fromJson(base.state["schema"]), self.path)
        write_id = uuid.uuid4().hex
        filtered_df = filter_by_seasons(df, self.path, self.season_column, seasons)
        if self.season_column is None:
            filtered_df.write.parquet(self.data.child(write_id))
        else:
            # Rebalance to coalesce small partitions and split skewed seasons across tasks.
            rebalanced_df = filtered_df.hint("rebalance", self.season_column)
            rebalanced_df.write.partitionBy(self.season_column).parquet(
                self.data.child(write_id)
            )
            self._require_years(self._keys(write_id))
        return {
            "schema": df.schema.jsonValue(),
            "writes": {
                **get_unchanged_entries("writes"),
                **dict.fromkeys(self._keys(write_id), write_id),
            },
            "contents": get_unchanged_entries("contents"),
        }

    def _require_years(self, keys: Collection[str]) -> None:
        if len(parse_season_years(keys)) < len(keys):
            raise RequestError(
                f"Every row for {self.path} needs a year in {self.season_column}."
            )

    def _keys(self, write_id: str) -> list[str]:
        if self.season_column is None:
            return [UNPARTITIONED_KEY]
        names = Folder(self.spark, self.data.child(write_id)).names()
        return [name.removeprefix(f"{self.season_column}=") for name in names]

    def _folder(self, write_id: str, key: str) -> str:
        return self.data.child(
            write_id
            if key == UNPARTITIONED_KEY
            else f"{write_id}/{self.season_column}={key}"
        )


def _classify_change(
    before: dict[str, Any] | None, after: dict[str, Any] | None
) -> str:
    if before is None:
        return "added"
    if after is None:
        return "dropped"
    return "kept" if before == after else "replaced"


class SeasonStore:
    """A table store that accessors can read. Only the large tables are partitioned by season."""

    options: ClassVar[tuple[str, ...]] = ()

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def table(self, name: str) -> SeasonTable:
        """Return a handle to a declared table, whether or not it has been written."""
        require_known("table", [name], DECLARED_TABLES)
        spec = DECLARED_TABLES[name]
        partition_column = spec.season_column if spec.split else None
        return SeasonTable(self.spark, self.folder.child(name), partition_column)

    def tables(self) -> list[str]:
        """Return the sorted names of the stored tables."""
        return [name for name in sorted(DECLARED_TABLES) if self.table(name).exists()]

    def store(
        self, tables: Mapping[str, DataFrame], seasons: Seasons | None = None
    ) -> None:
        """Overwrite the given seasons (all by default) of each table, leaving others unchanged.

        Unpartitioned tables are overwritten in full. Nothing is written unless every table
        matches its declared schema.
        """
        keys = normalize_season_keys(seasons)
        write_tasks = []
        for name, df in tables.items():
            table = self.table(name)
            require_schema(df, DECLARED_TABLES[name].schema, name)
            write_tasks.append(
                partial(table.write, df, keys if table.season_column else None)
            )
        run_concurrently(self.spark, write_tasks)

    def sync(self, name: str, source_df: DataFrame) -> DataFrame:
        """Validate the source schema and sync a partitioned table via :meth:`SeasonTable.sync`."""
        require_known("split table", [name], PARTITIONED_TABLES)
        return self.table(name).sync(
            require_schema(source_df, DECLARED_TABLES[name].schema, name)
        )

    def read(self, request: TableRequest) -> ReadResult:
        """Read the requested seasons of a table, checking that they exist if it is partitioned."""
        table = self.table(request.table)
        spec = DECLARED_TABLES[request.table]
        if not spec.split:
            return ReadResult(
                filter_by_seasons(
                    table.read(), spec.name, spec.season_column, request.seasons
                )
            )
        require_seasons(spec.name, request.seasons, request.all_seasons)
        require_seasons_present(request, table.season_folders())
        return ReadResult(table.read(request.seasons))

    def summary(self) -> DataFrame:
        """Count rows and distinct games per stored table and season by scanning the files."""

        def count_by_season(name: str) -> DataFrame:
            df = self.table(name).read()
            n_games = (
                F.count_distinct("gid")
                if "gid" in df.columns
                else F.lit(None).cast("bigint")
            )
            season_column = DECLARED_TABLES[name].season_column
            season = (
                F.col(season_column) if season_column else F.lit(None).cast("smallint")
            )
            return df.groupBy(season.alias("season")).agg(
                F.count("*").alias("n_rows"), n_games.alias("n_games")
            )

        return union_labelled(
            "table_name", {name: count_by_season(name) for name in self.tables()}
        )
