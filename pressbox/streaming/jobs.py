"""Helpers for reading file streams and writing them to persistent tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pressbox.sources.folders import Folder

# Without watermarks, state grows unbounded. RocksDB keeps it off-heap, and changelog checkpointing
# uploads only each batch's changes. Row count tracking is off because it costs a lookup per write.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Cap the micro-batch size so that stopping partway through a backlog loses little progress.
MAX_BYTES_PER_BATCH = 64 * 2**30


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the existing and new Parquet files in a directory, or a single Parquet file."""
    parent, _, name = str(path).rstrip("/").rpartition("/")
    if Folder(spark, parent or ".").holds_file(name):
        # The file source accepts a directory or a glob, but not a plain file path.
        path = f"{parent or '.'}/{{{name}}}"
    rate_limit = (
        {"maxBytesPerTrigger": MAX_BYTES_PER_BATCH}
        if files_per_batch is None
        else {"maxFilesPerTrigger": files_per_batch}
    )
    return spark.readStream.schema(schema).options(**rate_limit).parquet(str(path))


def deduplicate_stream(stream: DataFrame, key_col: str) -> DataFrame:
    """Deduplicate a stream without a watermark. Rows that share ``key_col`` must be identical.

    Streaming ``dropDuplicates`` shuffles all duplicates of a row to one task, so each Arrow batch
    is deduplicated first to limit skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).select(batch.schema.names).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        [key_col]
    )


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that applies each micro-batch to a store under ``path``.

    Spark's checkpoint tracks the files in each batch, and the store tracks its last committed
    batch. A job recreated with the same path therefore resumes with exactly-once semantics.
    ``prepare`` runs at every startup, even if there is no new data.
    """

    updates: DataFrame
    path: str
    apply: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]
    prepare: Callable[[], None] | None = None

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the stored result."""
        query = self._start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    def follow(self, interval: str = "1 minute") -> StreamingQuery:
        """Start a background query that checks for new files at the given trigger interval."""
        return self._start(processingTime=interval)

    def _start(self, **trigger: Any) -> StreamingQuery:
        if self.prepare is not None:
            self.prepare()
        writer = (
            self.updates.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .foreachBatch(self.apply)
            .trigger(**trigger)
        )
        with _use_state_store_defaults(self.updates.sparkSession):
            return writer.start()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, which a query copies at startup."""
    unset_keys = [
        key for key in STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, STATE_STORE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
