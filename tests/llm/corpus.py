"""Helpers for building small test corpora from synthetic words."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.frames import create_df, get_physical_plan

Document = tuple[int | None, str | None]

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu".split()
TOXIC_WORDS = ("grobnick", "snarfwit", "blorgth")
# Column names that the operators use internally, plus one that needs quoting.
INTERNAL_COLUMN_NAMES = (
    "row",
    "variant",
    "measured",
    "added",
    "node",
    "key",
    "blob",
    "result",
    "a.b c",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(
    seed: object, length: int, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(length)]


def text(*parts: Iterable[str]) -> str:
    return " ".join(word for part in parts for word in part)


def replace_words(
    words: Sequence[str], positions: Iterable[int], suffix: object = ""
) -> list[str]:
    """Return a copy of ``words`` with the words at the given positions modified."""
    position_set = set(positions)
    return [
        f"{word}q{suffix}" if i in position_set else word
        for i, word in enumerate(words)
    ]


def generate_sentences(
    seed: object, toxic_word: str | None = None, sentences: int = 8
) -> str:
    """Generate sentences, appending ``toxic_word`` to one of them if given."""
    parts = [generate_words((seed, i), 9) for i in range(sentences)]
    random.Random(str(seed)).choice(parts).extend([toxic_word] if toxic_word else [])
    return " ".join(f"{text(part).capitalize()}." for part in parts)


def generate_edge_case_texts(*extra_fragments: str) -> list[str]:
    """Generate random strings from characters that tokenizers tend to handle differently."""
    fragments = [
        *"  \n\t\r\x0b\x1c\x7f\x85\xa0\u2003\u3000\u0301\u030c.,!)'<|#07²JAaΣİé漢😀",
        *extra_fragments,
    ]
    fragments += [" the", "The", "'s", "'LL", "  ", "ing", "e\u0301"]
    rng = random.Random(7)
    return ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)]


def make_edge_case_documents() -> list[Document]:
    """Return documents with nulls, blanks, unusual characters, long texts and duplicate rows/IDs."""
    duplicate_text = text(generate_words("twin", 40))
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\x0b\x0c\r "),
        (903, "one"),
        (904, "Ünï cödé İ ΟΔΟΣ 漢字 かな 😀👍🏽 é \x00 \x1c\x7f   end\r\n"),
        (905, "x" * 50_000),
        (906, text(generate_words("long", 30_000))),
        (907, duplicate_text),
        (907, duplicate_text),
        (908, text(generate_words("first", 30))),
        (908, text(generate_words("second", 30))),
        (None, text(generate_words("nameless", 30))),
        (None, None),
        (-(2**63), text(generate_words("least", 30))),
        (2**63 - 1, text(generate_words("greatest", 30))),
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[Document], num_partitions: int = 3
) -> DataFrame:
    return create_df(spark, "doc_id long, text string", rows).repartition(
        num_partitions
    )


def write_input_tables(
    output_dir: Path,
    rows: Sequence[tuple],
    labels: Sequence[tuple] = (),
    items: Sequence[tuple] = (),
) -> str:
    """Write the jobs' three input tables. Document rows are ``(doc_id, text[, lang])``."""
    long_type, string_type = pa.int64(), pa.string()
    docs = [
        (doc_id, body, *(lang or [None]), None, len(body or ""))
        for doc_id, body, *lang in rows
    ]
    metadata_fields = dict(lang=string_type, source=string_type, n_chars=long_type)
    tables = {
        "documents": (
            docs,
            dict(doc_id=long_type, text=string_type, **metadata_fields),
        ),
        "labels": (
            labels,
            dict(doc_id=long_type, quality=pa.int32(), toxic=pa.int32()),
        ),
        "benchmark": (items, dict(item_id=long_type, text=string_type)),
    }
    for name, (records, columns) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(columns, r)) for r in records], pa.schema(columns)
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search(r"EvalPython|In(Arrow|Pandas)", get_physical_plan(df))


def assert_packed_without_gaps(packed: pa.Table, capacity: int) -> None:
    sequence_lengths = Counter()
    for chunk in packed.sort_by("offset").to_pylist():
        assert chunk["offset"] == sequence_lengths[chunk["sequence_id"]]
        sequence_lengths[chunk["sequence_id"]] += chunk["length"]
    assert max(sequence_lengths.values()) <= capacity


def add_colliding_columns(docs: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns that collide with internal column names, each with its name as its value."""
    return docs.select(
        "*",
        *(F.lit(name).alias(name) for name in (*INTERNAL_COLUMN_NAMES, *extra_names)),
    )


def assert_colliding_columns_preserved(rows: Sequence) -> None:
    assert all(row[name] == name for row in rows for name in INTERNAL_COLUMN_NAMES)
