"""DataFrame helpers shared by the LLM operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressbox.llm.tasks.words import BLOCK_BYTES, iter_text_blocks
from pressbox.operators.joins import apply_bloom_filter

# The id plus a hash of the text identifies a document, even when ids are duplicated or null.
DOCUMENT_KEY = ("doc_id", "variant")

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about two text blocks, unless the session already sets a size.

    Each task holds several off-heap copies of a batch, and the default size is 64 MB.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, 2 * BLOCK_BYTES - 2**16)


def sanitized_text() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def document_key() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` column expressions for a document table."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(sanitized_text()).alias("variant"),
    ]


def composite_join_key(*columns: Column | str) -> Column:
    """Combine the ``DOCUMENT_KEY`` columns into a null-safe struct join key.

    The type is fixed because an implicit cast in a join would trigger an extra shuffle.
    """
    return F.struct(*columns).cast("struct<doc_id long, variant long>")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``DOCUMENT_KEY`` columns and sanitized ``text``."""
    return docs.select(*document_key(), sanitized_text().alias("text"))


def join_documents(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join two DataFrames on ``DOCUMENT_KEY`` using null-safe equality."""
    right = right.withColumnsRenamed({name: f"other_{name}" for name in DOCUMENT_KEY})
    conditions = [
        F.col(name).eqNullSafe(F.col(f"other_{name}")) for name in DOCUMENT_KEY
    ]
    return left.join(right, conditions, how).drop(
        *(f"other_{name}" for name in DOCUMENT_KEY)
    )


def lookup_texts(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each document's ``text`` onto ``df``, which should be cheap to re-read.

    A Bloom filter and map-side deduplication drop most unneeded texts before the shuffle.
    """
    join_key = composite_join_key(*DOCUMENT_KEY).alias("key")
    texts = apply_bloom_filter(select_keyed_texts(docs), df, DOCUMENT_KEY).select(
        join_key, "text"
    )
    keyed = df.select("*", join_key).hint("merge")
    return keyed.join(texts.dropDuplicates(["key"]), "key").drop("key")


def nest_columns(docs: DataFrame, *columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, then add ``columns``."""
    return docs.select(F.struct("*").alias("row"), *columns)


def unnest_columns(df: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Undo :func:`nest_columns` and append ``extra_cols``, replacing columns of the same name."""
    nested = df.select("row", F.struct(*extra_cols).alias("added"))
    replaced_cols = {name.lower() for name in nested.schema["added"].dataType.names}
    passthrough_cols = [
        name
        for name in nested.schema["row"].dataType.names
        if name.lower() not in replaced_cols
    ]
    return nested.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols), "added.*"
    )


def apply_block_udf(
    func: Callable[..., pa.Array], schema: str, text: Column, *extra_cols: Column
) -> Column:
    """Apply ``func`` to ``text`` and ``extra_cols`` as an Arrow UDF, in blocks of bounded size.

    One instance of ``func`` is reused for a whole task, so it may cache results across blocks.
    """

    @F.arrow_udf(schema)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (
                func(*batch[block].flatten())
                for block in iter_text_blocks(batch.field(0))
            )

    # Mark as nondeterministic so that a filter on the result does not evaluate the UDF twice.
    return process_batches.asNondeterministic()(F.struct(text, *extra_cols))


def with_udf_fields(
    docs: DataFrame, func: Callable[[pa.Array], pa.Array], schema: str
) -> DataFrame:
    """Add the struct fields that ``func`` returns for each text. Only ``text`` goes to Python."""
    configure_arrow_batch_size(docs.sparkSession)
    udf_result = apply_block_udf(func, schema, sanitized_text())
    return unnest_columns(
        nest_columns(docs, udf_result.alias("measured")), "measured.*"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]
