"""Substring deduplication across a corpus, using difference-cover anchors to find candidates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressbox.errors import RequestError
from pressbox.functions.text import quoted
from pressbox.llm.frames import (
    DOCUMENT_KEY,
    apply_block_udf,
    document_key,
    sanitized_text,
)
from pressbox.llm.tasks.anchors import AnchorDeduplicator
from pressbox.workspace import stored

# Bit width of the *slot*, the document key hash that joins anchors back to their document.
# Documents with colliding slots share candidate positions, which does not affect the result.
_SLOT_BITS = 40
_ANCHOR_SCHEMA = "slot long, settled boolean, hash long, position int"
_WINDOW_SCHEMA = (
    "doc_id long, variant long, settled boolean, check long, hash long, position int"
)
_RESULT_COLUMN_TYPES = {
    "n_words": "long",
    "n_removed": "long",
    "removed": "array<struct<start long, end long>>",
    "text": "string",
}


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word in a run of ``window`` consecutive words that has an earlier occurrence.

    Occurrences are ordered by document id, then by start position. Duplicates are detected on the
    original input. Words are split on ASCII whitespace and must match exactly. Adds ``n_words``,
    ``n_removed`` and ``removed`` (ranges of word positions), and replaces ``text`` with the
    remaining words joined by single spaces. Other columns are passed through.

    Short anchors are hashed only at difference-cover positions (4 in 13 for a 20-word window).
    Two identical windows always contain an anchor at the same offset, so only duplicate anchors
    are expanded to their surrounding windows, which are compared by 96-bit hash. There is no
    pairwise comparison, and a hot passage sends its task only one row per block, limiting skew.

    Null or empty text becomes an empty string, and texts shorter than the window keep all their
    words. Duplicate rows do not count as earlier occurrences of each other. Different texts with
    the same id are ordered by hash, and null ids sort last.
    """
    if window < 1:
        raise RequestError("A window must hold at least one word.")
    deduplicator = AnchorDeduplicator(window)
    extra_cols = [
        quoted(name)
        for name in docs.columns
        if name.lower() not in ("doc_id", *_RESULT_COLUMN_TYPES)
    ]
    extra_struct = [F.struct(*extra_cols).alias("others")] if extra_cols else []
    keyed_df = docs.select(
        *document_key(), sanitized_text().alias("text"), *extra_struct
    ).select("*", _document_slot())
    texts_df = keyed_df.drop("others")
    exact_duplicates_df = _find_exact_duplicates(texts_df)
    # Sort deterministically so that a retried task builds the same blocks and emits the same rows.
    sort_keys = (F.asc_nulls_last("doc_id"), "variant")

    duplicate_anchors_df = (
        _join_by_slot(texts_df, exact_duplicates_df, "left_anti")
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(deduplicator.anchors, _ANCHOR_SCHEMA)
        .withColumn("sightings", F.count("*").over(Window.partitionBy("hash")))
        .where("settled OR sightings > 1")
        .groupBy("slot")
        .agg(F.collect_set("position").alias("positions"))
    )
    window_spec = Window.partitionBy("hash", "check").orderBy(*sort_keys, "position")
    removals_df = (
        texts_df.join(duplicate_anchors_df.hint("merge"), "slot")
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(deduplicator.windows, _WINDOW_SCHEMA)
        .withColumn("place", F.rank().over(window_spec))
        .where("settled OR place > 1")
        .select(*DOCUMENT_KEY, "position")
        .unionByName(exact_duplicates_df, allowMissingColumns=True)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.collect_set("position").alias("starts"),
            F.bool_or(F.col("position").isNull()).alias("is_copy"),
        )
    )

    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in _RESULT_COLUMN_TYPES.items()
    )
    is_duplicate = F.coalesce("is_copy", F.lit(False))
    result = apply_block_udf(
        deduplicator.cut, schema, F.col("text"), F.col("starts"), is_duplicate
    )
    return (
        _join_by_slot(keyed_df, removals_df, "left")
        .withColumn("result", result)
        .select("doc_id", *(["others.*"] if extra_cols else []), "result.*")
    )


def _find_exact_duplicates(texts_df: DataFrame) -> DataFrame:
    """Return keys of documents whose text also occurs under a smaller id. These need no anchors."""
    digests_df = stored(
        texts_df.select(*DOCUMENT_KEY, F.unhex(F.sha2("text", 256)).alias("digest"))
    )
    first_ids_df = digests_df.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    return (
        digests_df.join(stored(first_ids_df.where("n > 1")), "digest")
        .where("doc_id IS DISTINCT FROM first")
        .select(*DOCUMENT_KEY)
        .distinct()
    )


def _document_slot() -> Column:
    return F.shiftrightunsigned(F.xxhash64(*DOCUMENT_KEY), 64 - _SLOT_BITS).alias(
        "slot"
    )


def _join_by_slot(texts_df: DataFrame, right_df: DataFrame, how: str) -> DataFrame:
    """Join by document with the slot as the only equi-join key, so texts are shuffled just once."""
    doc_key = F.struct(*DOCUMENT_KEY)
    keyed_df = right_df.select(
        "*", _document_slot().alias("own_slot"), F.array(doc_key).alias("owner")
    )
    join_condition = (F.col("slot") == F.col("own_slot")) & F.array_contains(
        "owner", doc_key
    )
    return texts_df.join(
        keyed_df.drop(*DOCUMENT_KEY).hint("merge"), join_condition, how
    )
