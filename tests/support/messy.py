"""Copy the sample tables and inject nulls, boundary values, duplicates and key skew.

The only remaining guarantees are that ``NON_NULL_COLUMNS`` contain no nulls and that rows with
the same ``KEY_COLUMNS`` values are exact duplicates.
"""

from __future__ import annotations

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_STAT_LINE_COLUMNS = ("gid", "id", "season", "stattype", "team")
NON_NULL_COLUMNS = {
    "plays": ("gid", "pn", "season"),
    "game_info": ("gid", "season"),
    "batting": _STAT_LINE_COLUMNS,
    "pitching": _STAT_LINE_COLUMNS,
    "fielding": _STAT_LINE_COLUMNS,
    "team_stats": _STAT_LINE_COLUMNS,
    "all_players": ("id", "season", "team"),
    "people": ("player_id",),
    "season_batting": ("player_id", "year_id"),
    "pointer_polls": ("poll_id", "source"),
    "manifests": ("cached", "source", "tag"),
    "data_files": ("modified_at", "path", "place", "source"),
}
KEY_COLUMNS = {
    "plays": ("gid", "pn"),
    "game_info": ("gid",),
    "pointer_polls": ("poll_id",),
}
TABLES_WITHOUT_DUPLICATES = ("people", "manifests", "data_files")
SKEWED_COLUMNS = {
    "plays": "batter",
    "batting": "id",
    "pitching": "id",
    "season_batting": "player_id",
}
BOUNDARY_VALUES = {
    pa.int8(): (-128, -1, 127),
    pa.int16(): (-32768, 32767),
    pa.int32(): (-1, 20230230),
}
FILES_PER_TABLE = 3


def write_messy_copy(source_dir: Path, target_dir: Path, seed: int = 7) -> None:
    """Write a corrupted copy of each table as a directory of Parquet part files."""
    rng = random.Random(seed)
    for table_name in NON_NULL_COLUMNS:
        source_table = pq.read_table(source_dir / f"{table_name}.parquet")
        rows = _corrupt_rows(table_name, source_table, rng)
        rng.shuffle(rows)
        table_dir = target_dir / f"{table_name}.parquet"
        table_dir.mkdir()
        for part in range(FILES_PER_TABLE):
            part_table = pa.Table.from_pylist(
                rows[part::FILES_PER_TABLE], source_table.schema
            )
            pq.write_table(part_table, table_dir / f"part-{part}.parquet")


def _corrupt_rows(
    table_name: str, source_table: pa.Table, rng: random.Random
) -> list[dict]:
    rows = source_table.to_pylist()
    if table_name in KEY_COLUMNS:
        rows = list(
            {
                tuple(row[key] for key in KEY_COLUMNS[table_name]): row for row in rows
            }.values()
        )
    elif table_name not in TABLES_WITHOUT_DUPLICATES:
        rows += [dict(row) for row in rng.sample(rows, len(rows) // 20)]

    def sample_rows(fraction: float) -> list[dict]:
        return rng.sample(rows, round(len(rows) * fraction))

    if table_name in SKEWED_COLUMNS:
        hot_key = rows[0][SKEWED_COLUMNS[table_name]]
        for row in sample_rows(1 / 3):
            row[SKEWED_COLUMNS[table_name]] = hot_key
    if "season" in source_table.column_names:
        for row in sample_rows(0.005):
            row["season"] = rng.choice([1850, 2022, 2024])
    if "body" in source_table.column_names:
        for row in rows:
            row["body"] = _drop_random_json_fields(row["body"], rng)
    for field in source_table.schema:
        if field.name in NON_NULL_COLUMNS[table_name]:
            continue
        for row in sample_rows(0.01):
            row[field.name] = _pick_edge_case_value(row[field.name], field.type, rng)
        for row in sample_rows(0.02):
            row[field.name] = None
    if table_name not in TABLES_WITHOUT_DUPLICATES:
        rows += sample_rows(0.05) + [rng.choice(rows)] * (len(rows) // 10)
    return rows


def _pick_edge_case_value(value, data_type: pa.DataType, rng: random.Random):
    if isinstance(value, str):
        return rng.choice(["", f"{value} ", f" {value}", f"é{value}", value[:-1]])
    return rng.choice(BOUNDARY_VALUES.get(data_type, [value]))


def _drop_random_json_fields(body: str | None, rng: random.Random) -> str | None:
    def drop_fields(pairs: list[tuple]) -> dict:
        is_column_schema = any(value == "String" for _, value in pairs)
        return {
            key: value
            for key, value in pairs
            if is_column_schema or rng.random() > 0.02
        }

    try:
        return json.dumps(json.loads(body, object_pairs_hook=drop_fields))
    except (TypeError, ValueError):
        return body
