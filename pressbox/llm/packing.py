"""Bin packing of tokenized documents into sequences, splitting only oversized documents."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressbox.errors import RequestError
from pressbox.llm.frames import (
    nest_columns,
    configure_arrow_batch_size,
    unnest_columns,
    sanitized_text,
)
from pressbox.llm.tasks.bins import pack_group
from pressbox.llm.tasks.pieces import TokenChunker
from pressbox.workspace import stored

_GROUP_SHIFT = 32


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into chunks of up to ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based chunk index), ``start`` (token offset in the document),
    ``length`` and ``ids`` as little-endian uint32. All but a document's last chunk are full.
    A null or empty text yields only ``end_id``, and duplicate rows are chunked separately.

    ``tokenizer_path`` points to a ``tokenizers`` JSON file, which is serialized with the tasks.
    If the tokenizer ignores case, drops whitespace and splits letters from punctuation, as those
    with end-of-word tokens do, ``by_word`` produces the same ids much faster by encoding each
    distinct word once.
    """
    if capacity < 1:
        raise RequestError("A sequence must hold at least one token.")
    configure_arrow_batch_size(docs.sparkSession)
    chunker = TokenChunker(
        Path(tokenizer_path).read_text("utf-8"), end_id, capacity, by_word
    )
    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text().alias("text"))
    return texts.mapInArrow(
        chunker, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_chunks(
    chunks: DataFrame, capacity: int, group_size: int = 16_384
) -> DataFrame:
    """Pack chunks by ``length``, adding a ``sequence_id`` and a contiguous ``offset`` to each.

    Only the lengths are hash-partitioned into groups of about ``group_size``, which bounds task
    memory and avoids skew. Each group is packed with best-fit decreasing, then improved by swaps.
    The overhead of grouping is one final, partially filled sequence per group.

    Ties in length are broken by input order. A null length counts as 0, and one below 0 or above
    ``capacity`` raises ``RequestError``. Empty input produces no sequences.
    """
    length = F.coalesce(F.col("length").cast("long"), F.lit(0)).alias("length")
    items = stored(
        nest_columns(chunks, length, F.monotonically_increasing_id().alias("item")),
        "pieces",
    )
    is_valid_length = F.col("length").between(0, capacity)
    n_items, n_invalid = items.agg(F.count("*"), F.count_if(~is_valid_length)).first()
    if n_invalid:
        raise RequestError(f"{n_invalid} lengths do not lie between 0 and {capacity}.")

    def pack(group: pa.Table) -> pa.Table:
        return pack_group(group, capacity)

    n_groups = max(-(-n_items // group_size), 1)
    packed_df = (
        items.select(
            "item", "length", F.pmod(F.xxhash64("item"), F.lit(n_groups)).alias("group")
        )
        .groupBy("group")
        .applyInArrow(pack, "item long, group long, bin long, offset long")
        .hint("merge")
        .join(items, "item")
    )
    sequence_id = F.shiftleft("group", _GROUP_SHIFT) + F.col("bin")
    return unnest_columns(packed_df, sequence_id.alias("sequence_id"), "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, ``length`` and ordered ``pieces``."""
    chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "piece", "length", "ids"))
    )
    return packed_df.groupBy("sequence_id").agg(
        F.aggregate(
            chunks["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.sum("length").alias("length"),
        F.transform(chunks, lambda chunk: chunk.dropFields("ids")).alias("pieces"),
    )
