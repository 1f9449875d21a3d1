"""Test token counts against the tokenizers library."""

from __future__ import annotations

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pressbox.errors import RequestError
from pressbox.llm import jobs
from pressbox.llm.tasks import words
from pressbox.llm.tasks.byte_pairs import MergeTable
from pressbox.llm.token_counts import count_tokens
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    generate_edge_case_texts,
    write_input_tables,
    create_documents_df,
    make_edge_case_documents,
    add_colliding_columns,
)
from tests.support.frames import assert_rows_equal, get_physical_plan, read_records


def count_merges(pretoken: bytes, *merges: tuple[str, str]) -> int:
    return len(pretoken) - MergeTable(merges).count_tokens([pretoken]).item()


def test_merges_apply_by_lowest_rank_then_leftmost_position():
    assert count_merges(b"abc", ("b", "c"), ("a", "b"), ("ab", "c")) == 1
    assert count_merges(b"aaa", ("a", "a"), ("aa", "a")) == 2
    assert count_merges(b"aaa", ("a", "a"), ("a", "aa")) == 1
    assert count_merges(b"") == 0


def test_merges_do_not_cross_pretoken_boundaries():
    merge_table = MergeTable([("a", "b"), ("ab", "ab")])
    pretokens = [b"a", b"b", b"", b"ab", b"ab", b"ababa"]
    assert merge_table.count_tokens(pretokens).tolist() == [1, 1, 0, 1, 1, 2]
    assert merge_table.count_tokens([]).tolist() == []


def test_counts_match_tokenizers_library(spark, tiny_dir, tmp_path):
    samples = [row["text"] for row in read_records(tiny_dir, "documents")]
    texts = [
        *generate_edge_case_texts("<|endoftext|>"),
        *samples,
        " a" * 512,
        " a" * 513,
    ]
    rows = [*enumerate(texts), *make_edge_case_documents()]
    tokenizer = Tokenizer.from_file(jobs.get_tokenizer_path(jobs.COUNTING_TOKENIZER))
    counts = map(
        len,
        tokenizer.encode_batch([t or "" for _, t in rows], add_special_tokens=False),
    )
    expected = [
        (i, len((t or "").encode()), n, n > 512) for (i, t), n in zip(rows, counts)
    ]
    result_df = jobs.token_counts(spark, write_input_tables(tmp_path, rows))
    assert "Exchange" not in get_physical_plan(result_df)
    assert_rows_equal(result_df, expected)


def test_counts_invalid_utf8_and_preserves_other_columns(spark):
    docs_df = create_documents_df(spark, [(1, None)]).selectExpr(
        "doc_id", "string(X'61FF') AS text"
    )
    tokenizer_path = jobs.get_tokenizer_path(jobs.COUNTING_TOKENIZER)
    [row] = count_tokens(
        add_colliding_columns(docs_df, "N_TOKENS"), tokenizer_path
    ).collect()
    assert (row.n_bytes, row.n_tokens) == (4, 2) and "N_TOKENS" not in row.asDict()
    assert_colliding_columns_preserved([row])


def test_cache_computes_each_string_once_until_full(monkeypatch):
    cache_misses = []
    cache = words.StringCache(
        lambda keys: cache_misses.extend(keys) or pa.array(map(len, keys), pa.int64())
    )
    assert cache.of(pa.array(["a", "bb"])).to_pylist() == [1, 2]
    assert cache.of(pa.array(["ccc", "a"])).to_pylist() == [3, 1]
    monkeypatch.setattr(words, "MEMO_BYTES", 0)
    assert cache.of(pa.array(["bb"])).to_pylist() == [2]
    assert cache_misses == ["a", "bb", "ccc", "bb"]


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(RequestError, match="byte-level"):
        count_tokens(
            create_documents_df(spark, []),
            jobs.get_tokenizer_path(jobs.PACKING_TOKENIZER),
        )
