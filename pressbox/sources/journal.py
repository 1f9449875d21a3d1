"""Parquet tables with atomic commits, used for caches and streaming sinks."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pressbox.errors import DataUnavailableError
from pressbox.operators.reshaping import empty_dataframe
from pressbox.sources.folders import CommitLog, Folder
from pressbox.workspace import run_concurrently

# Column that records which commit added each row.
COMMIT = "_commit"
# Compaction fan-in: this many folders at one level are merged into one at the next level.
FOLD_WIDTH = 8


class Journal:
    """A set of named tables that share a commit log, each stored as a list of Parquet folders.

    Recent folders are merged by tiered compaction, so after n commits a table has O(log n)
    folders and each row has been rewritten O(log n) times. Compaction also deduplicates tables
    listed in ``keys``, keeping the latest row per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Mapping[str, Sequence[str]] | None = None,
    ):
        self.spark = spark
        self.keys = keys or {}
        self.data = Folder(spark, f"{path}/data")
        self.log = CommitLog(spark, f"{path}/commits")

    def folders(self, table: str) -> list[str]:
        """Return a table's data folders, or an empty list if it was never written."""
        return list(
            self.log.latest().state.get("tables", {}).get(table, {}).get("folders", {})
        )

    def has_applied(self, batch_id: int) -> bool:
        """Return whether a micro-batch is committed. Spark may replay the last one on restart."""
        return batch_id <= self.log.latest().state.get("batch_id", -1)

    def read(self, table: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table, including ``_commit``. Given a ``schema``, a missing table reads as empty."""
        metadata = self.log.latest().state.get("tables", {}).get(table)
        if metadata is not None:
            return self._scan(
                StructType.fromJson(metadata["schema"]), metadata["folders"]
            )
        if schema is None:
            raise DataUnavailableError(f"{self.data.path} holds no table {table} yet.")
        return empty_dataframe(self.spark, schema).withColumn(
            COMMIT, F.lit(0).cast("bigint")
        )

    def commit(
        self,
        append: Mapping[str, DataFrame] | None = None,
        replace: Mapping[str, DataFrame] | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Append to some tables and overwrite others in a single atomic commit."""
        append, replace = append or {}, replace or {}
        base_commit = self.log.latest()
        tables = dict(base_commit.state.get("tables", {}))
        writes = []
        for name, rows in {**append, **replace}.items():
            folder = f"{name}-{uuid.uuid4().hex}"
            output_df = rows.withColumn(
                COMMIT, F.lit(base_commit.number + 1).cast("bigint")
            )
            levels = (
                tables[name]["folders"] if name in append and name in tables else {}
            )
            level, to_compact = _plan_compaction(levels)
            retained = {
                existing: levels[existing]
                for existing in levels
                if existing not in to_compact
            }
            tables[name] = {
                "schema": output_df.schema.jsonValue(),
                "folders": retained | {folder: level},
            }
            if to_compact:
                output_df = output_df.unionByName(
                    self._scan(output_df.schema, to_compact)
                )
                output_df = (
                    get_latest_per_key(output_df, self.keys[name])
                    if name in self.keys
                    else output_df
                )
            writes.append(partial(output_df.write.parquet, self.data.child(folder)))
        run_concurrently(self.spark, writes)
        progress = {} if batch_id is None else {"batch_id": batch_id}
        self.log.advance(
            base_commit, {**base_commit.state, **progress, "tables": tables}
        )

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned folders, which can be deleted while no job uses the store."""
        tables = self.log.latest().state.get("tables", {})
        referenced = {
            folder for table in tables.values() for folder in table["folders"]
        }
        return [
            self.data.child(name)
            for name in self.data.names()
            if name not in referenced
        ]

    def _scan(self, schema: StructType, folders: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*map(self.data.child, folders))


def _plan_compaction(levels: Mapping[str, int]) -> tuple[int, list[str]]:
    """Return the level of a new folder and the existing folders to compact into it."""
    level, to_compact = 0, []
    while (
        len(level_folders := [name for name in levels if levels[name] == level])
        == FOLD_WIDTH - 1
    ):
        level, to_compact = level + 1, [*to_compact, *level_folders]
    return level, to_compact


def get_latest_per_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate a journal table by key, keeping the most recently committed row."""
    value_columns = [name for name in rows.columns if name not in key]
    latest = F.max_by(F.struct(*value_columns), COMMIT).alias("latest")
    return rows.groupBy(*key).agg(latest).select(*key, "latest.*")


class UpsertTable:
    """A merge-on-read table with one row per key.

    Upserts write only the changed rows, and reads return the latest row for each key.
    """

    _TABLE = "rows"

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: Sequence[str]
    ):
        self.journal = Journal(spark, path, {self._TABLE: key})
        self.schema = schema
        self.key = list(key)

    def read(self) -> DataFrame:
        """Read the current rows. Filters on key columns are pushed down to the scan."""
        rows = self.journal.read(self._TABLE, self.schema)
        if len(self.journal.folders(self._TABLE)) > 1:
            rows = get_latest_per_key(rows, self.key)
        return rows.select(*self.schema.names)

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch with at most one row per key. Idempotent for a given ``batch_id``."""
        if self.journal.has_applied(batch_id):
            # A streaming query commits its state only if the batch is fully consumed.
            updates_df.write.format("noop").mode("append").save()
            return
        sorted_df = updates_df.sortWithinPartitions(*self.key)
        self.journal.commit(append={self._TABLE: sorted_df}, batch_id=batch_id)
