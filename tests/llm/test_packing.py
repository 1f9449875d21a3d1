"""Tests for sequence packing: lossless token ID round trips and bin consolidation."""

from __future__ import annotations

import random
from collections import Counter
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from pressbox.errors import RequestError
from pressbox.llm import jobs
from pressbox.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from pressbox.llm.tasks.bins import pack_best_fit, consolidate_bins
from pressbox.llm.tasks.pieces import TokenChunker
from tests.llm.corpus import (
    assert_packed_without_gaps,
    assert_colliding_columns_preserved,
    generate_edge_case_texts,
    create_documents_df,
    make_edge_case_documents,
    add_colliding_columns,
)
from tests.support.frames import assert_rows_equal, create_df, read_records


def compute_expected_segments(
    rows: list[tuple], tokenizer_file: str, capacity: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(jobs.get_tokenizer_path(tokenizer_file))
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    return [
        (doc_id, start // capacity, start, len(chunk), chunk.tobytes())
        for (doc_id, _), encoding in zip(rows, encodings, strict=True)
        for ids in [np.array([*encoding.ids, 1], "<u4")]
        for start in range(0, len(ids), capacity)
        for chunk in [ids[start : start + capacity]]
    ]


def test_consolidation_uses_fewer_bins_than_best_fit():
    sizes = [44] * 60 + [28] * 120
    assert len(pack_best_fit(sizes, 100)) == 70
    assert len(consolidate_bins(pack_best_fit(sizes, 100), 100)) == 60

    rng = random.Random(5)
    sizes = sorted((rng.randint(800, 2000) for _ in range(3000)), reverse=True)
    lower_bound = sum(sizes) / 4096
    excess_bins = len(pack_best_fit(sizes, 4096)) - lower_bound
    assert excess_bins > 0.05 * lower_bound
    assert (
        len(consolidate_bins(pack_best_fit(sizes, 4096), 4096)) - lower_bound
        < excess_bins / 2
    )


@given(st.lists(st.integers(0, 30), max_size=60))
@settings(deadline=None, database=None)
def test_consolidation_preserves_items_and_respects_capacity(sizes):
    initial_bins = pack_best_fit(sizes, 30)
    initial_sum_of_squares = sum(sum(items) ** 2 for items in initial_bins)
    bins = consolidate_bins(initial_bins, 30)
    assert Counter(chain(*bins)) == Counter(sizes)
    assert all(items and sum(items) <= 30 for items in bins)
    assert sum(sum(items) ** 2 for items in bins) >= initial_sum_of_squares


@pytest.mark.parametrize("special", [(), ("<|endoftext|>", "<|EndOfText|>")])
def test_per_word_encoding_matches_full_text_encoding(special):
    rows = list(enumerate(generate_edge_case_texts(*special)))
    with open(
        jobs.get_tokenizer_path(jobs.PACKING_TOKENIZER), encoding="utf-8"
    ) as file:
        chunker = TokenChunker(file.read(), end_id=1, capacity=16, by_word=True)
    table = pa.table(list(zip(*rows)), names=["doc_id", "text"])
    chunks = pa.Table.from_batches(chunker(iter(table.to_batches(100))))
    assert_rows_equal(
        chunks, compute_expected_segments(rows, jobs.PACKING_TOKENIZER, 16)
    )


@pytest.mark.parametrize("change", ["none", "added word", "prefix"])
def test_plain_word_fast_path_matches_full_tokenizer(change):
    tokenizer = Tokenizer.from_file(jobs.get_tokenizer_path(jobs.PACKING_TOKENIZER))
    if change == "added word":
        tokenizer.add_tokens(["ez"])
    if change == "prefix":
        steps = [
            pre_tokenizers.Whitespace(),
            pre_tokenizers.ByteLevel(add_prefix_space=True),
        ]
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(steps)
    rng = random.Random(3)
    doc_text = "".join(rng.choices("aeinstzßàäçéñöüþÿÉ7   ", k=5000))
    chunker = TokenChunker(tokenizer.to_str(), end_id=1, capacity=10**5, by_word=True)
    [chunks] = chunker(iter([pa.record_batch({"doc_id": [1], "text": [doc_text]})]))
    expected = tokenizer.encode(doc_text, add_special_tokens=False).ids
    assert np.frombuffer(chunks["ids"][0].as_py(), "<u4").tolist() == [*expected, 1]


def test_assembled_sequences_round_trip_all_documents(spark, many_tasks):
    tokenizer_file = jobs.COUNTING_TOKENIZER
    docs_df = add_colliding_columns(
        create_documents_df(spark, make_edge_case_documents()), "length"
    )
    chunks_df = tokenize_and_chunk(
        docs_df, jobs.get_tokenizer_path(tokenizer_file), end_id=1, capacity=300
    )
    actual = [
        (
            chunk.doc_id,
            chunk.piece,
            chunk.piece * 300,
            chunk.length,
            ids[: 4 * chunk.length],
        )
        for sequence in assemble_sequences(
            pack_chunks(chunks_df, 300, group_size=100)
        ).collect()
        for chunk in sequence.pieces
        for ids in [bytes(sequence.ids[4 * chunk.offset :])]
    ]
    assert Counter(actual) == Counter(
        compute_expected_segments(make_edge_case_documents(), tokenizer_file, 300)
    )


def test_packs_any_dataframe_with_valid_lengths(spark):
    lengths_df = create_df(spark, "length int", [(5,)] * 40 + [(10,), (0,), (None,)])
    packed = pack_chunks(
        add_colliding_columns(lengths_df, "offset", "item", "group"), 10
    ).collect()
    assert len(packed) == 43 and len({row.sequence_id for row in packed}) == 21
    assert_colliding_columns_preserved(packed)
    with pytest.raises(RequestError, match="1 lengths"):
        pack_chunks(lengths_df.withColumn("length", F.col("length") + 1), 10)


def test_job_packing_is_near_optimal(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_records(small_dir, "documents")
    ]
    chunks = compute_expected_segments(rows, jobs.PACKING_TOKENIZER, 4096)
    packed = jobs.packed_sequences(spark, small_dir).toArrow()
    expected = [(*metadata, crc32(ids)) for *metadata, ids in chunks]
    assert_rows_equal(packed.drop_columns(["sequence_id", "offset"]), expected)
    assert_packed_without_gaps(packed, 4096)
    assert (
        len(packed["sequence_id"].unique())
        <= sum(chunk[3] for chunk in chunks) // 4096 + 2
    )
