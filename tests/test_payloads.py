"""Decoding inside tasks: what a choice skips, and files that were damaged on purpose."""

from __future__ import annotations

import io
import random

import pyarrow as pa
import pyarrow.parquet as pq

from pressbox.sources import arrow_tasks
from tests.support.publisher import batting, to_parquet_bytes


def decode_column(content: bytes, column: str, **choices: list[str]) -> list[str]:
    chosen = [{"columns": [name], "texts": texts} for name, texts in choices.items()]
    piece = {
        "n": 0,
        "content": content,
        "part": None,
        "names": [column],
        "choices": chosen,
    }
    pieces = [pa.RecordBatch.from_pylist([piece])]
    blocks = arrow_tasks.decode_pieces(iter(pieces), arrow_tasks.as_text_map)
    return [value for block in blocks for [(_, value)] in block[1].to_pylist()]


def test_row_groups_that_a_choice_rules_out_are_not_read():
    sink = io.BytesIO()
    pq.write_table(
        pa.concat_tables([batting(2023, 1, 2), batting(2024, 3, 4)]), sink, 2
    )
    first_group_ruined = b"PAR1" + b"\xff" * 24 + sink.getvalue()[28:]
    assert decode_column(
        first_group_ruined, "gid", season=["2024", "x"], b_hr=["4", "1"]
    ) == ["g1"]
    assert decode_column(first_group_ruined, "gid", team=["A"]) == []
    assert decode_column(first_group_ruined, "gid", absent=["A"]) == []


def test_a_file_that_passes_inspection_can_always_be_decoded():
    rows = batting(2024, *range(100))
    chance = random.Random(1)
    files = [bytearray(to_parquet_bytes(rows)) for _ in range(1500)]
    for content in files:
        content[chance.randrange(len(content))] = chance.randrange(256)
    pieces = pa.record_batch(
        {"content": list(map(bytes, files)), "part": pa.nulls(len(files))}
    )
    [facts] = arrow_tasks.describe_pieces(iter([pieces]), decode=True)
    passed = [
        bytes(content)
        for content, found in zip(files, facts.to_pylist(), strict=True)
        if found["decodes"]
        and found["key"] == rows.column_names
        and "Other" not in found["value"]
    ]
    assert 0 < len(passed) < len(files)
    for content in passed:
        decode_column(content, "b_hr", team=["ROV"], season=["2024"])
