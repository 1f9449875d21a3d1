"""Brute-force reference implementations of the release jobs that read data files."""

from __future__ import annotations

import hashlib
import io
import json
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.frames import read_records

TYPES = {
    "string": "String",
    "int8": "Int8",
    "int16": "Int16",
    "int32": "Int32",
    "date32[day]": "Date",
}
Rows = Iterator[tuple]


class ManifestEntry(NamedTuple):
    source: str
    tag: str
    name: str
    key: str
    table: dict
    file: dict

    @property
    def url(self) -> str | None:
        return self.file.get("url")

    @property
    def cache_path(self) -> str:
        if self.table.get("partitioned"):
            return f"{self.source}/objects/{self.file.get('sha256')}.parquet"
        return f"{self.source}/{self.tag}/{self.name}.parquet"


class FileCopy(NamedTuple):
    outcome: str
    tag: str
    path: str


def read_document(body: str | None) -> dict | None:
    try:
        document = json.loads(body)
    except (TypeError, ValueError):
        return None
    return document if isinstance(document, dict) else None


def _sum_column(rows: list[dict], column: str) -> int:
    return sum(row.get(column) or 0 for row in rows)


def _is_regular_season_value(row: dict) -> bool:
    return (row["gametype"], row["stattype"]) == ("regular", "value")


class Archive:
    """In-memory view of the three release tables in a data directory."""

    def __init__(self, data_dir: str):
        self.files = {row["path"]: row for row in read_records(data_dir, "data_files")}
        self.releases = {
            row["tag"]: {**manifest, **row}
            for row in read_records(data_dir, "manifests")
            if (manifest := read_document(row["body"])) is not None
        }
        self.pointers = {}
        for poll in sorted(
            read_records(data_dir, "pointer_polls"), key=lambda row: row["poll_id"]
        ):
            self.pointers.setdefault(poll["source"], {})
            if poll["status"] == 200 and read_document(poll["body"]) is not None:
                self.pointers[poll["source"]] = read_document(poll["body"])
        tags = (
            pointer.get("by_schema", {}).get("1") for pointer in self.pointers.values()
        )
        self.current = [tag for tag in tags if tag in self.releases]

    def tables(self, tag: str) -> dict:
        return self.releases[tag].get("tables", {})

    def entries(self, tag: str, name: str) -> dict[str, ManifestEntry]:
        table = self.tables(tag).get(name)
        if table is None:
            return {}
        files = table.get("partitions", {}) if table.get("partitioned") else {"": table}
        source = self.releases[tag]["source"]
        return {
            key: ManifestEntry(source, tag, name, key, table, file)
            for key, file in files.items()
        }

    def all_entries(self, tags) -> list[ManifestEntry]:
        return [
            e
            for tag in tags
            for n in self.tables(tag)
            for e in self.entries(tag, n).values()
        ]

    def has_split_table(self, tag: str) -> bool:
        return any(table.get("partitioned") for table in self.tables(tag).values())

    def is_usable(self, tag: str) -> bool:
        listed_releases = self.pointers.get(self.releases[tag]["source"], {}).get(
            "releases", []
        )
        is_withdrawn = any(
            item.get("tag") == tag and item.get("withdrawn") for item in listed_releases
        )
        return self.releases[tag].get("schema_version") == 1 and not is_withdrawn

    def columns(self, path: str) -> dict | None:
        try:
            schema = pq.read_schema(io.BytesIO(self.files[path]["content"]))
        except (pa.ArrowException, OSError):
            return None
        return {field.name: TYPES.get(str(field.type), "Other") for field in schema}

    def rows(self, path: str) -> list[dict]:
        return (
            pq.ParquetFile(io.BytesIO(self.files[path]["content"])).read().to_pylist()
        )

    def fault(self, entry: ManifestEntry, path: str | None) -> str | None:
        if path not in self.files:
            return "missing"
        content = self.files[path]["content"]
        if content is None or hashlib.sha256(content).hexdigest() != entry.file.get(
            "sha256"
        ):
            return "checksum"
        return (
            None if self.columns(path) == entry.table.get("columns", {}) else "columns"
        )

    def serve(
        self, entry: ManifestEntry | None, online: bool = True, admissible: bool = False
    ) -> FileCopy | None:
        if entry is None:
            return None
        if not self.fault(entry, entry.cache_path):
            return FileCopy("cached", entry.tag, entry.cache_path)
        if online and not self.fault(entry, entry.url):
            return FileCopy("fetched", entry.tag, entry.url)
        for tag, release in sorted(self.releases.items(), reverse=True):
            if (
                release["cached"]
                and release["source"] == entry.source
                and tag != entry.tag
            ):
                fallback = self.entries(tag, entry.name).get(entry.key)
                if admissible and not (tag < entry.tag and self.is_usable(tag)):
                    continue
                if fallback and not self.fault(fallback, fallback.cache_path):
                    return FileCopy("fallback", tag, fallback.cache_path)
        return None

    def batting_loads(
        self, keys: list[str]
    ) -> Iterator[list[tuple[ManifestEntry, FileCopy]]]:
        for tag in self.current:
            entries = [self.entries(tag, "batting").get(key) for key in keys]
            copies = [self.serve(entry) for entry in entries]
            if all(copies):
                yield list(zip(entries, copies))


def load_season_partitions(archive: Archive) -> Rows:
    for partitions in archive.batting_loads(["2024", "2023"]):
        for entry, copy in partitions:
            for row in filter(_is_regular_season_value, archive.rows(copy.path)):
                values = (row[name] for name in ("gid", "id", "team", "b_h", "b_hr"))
                yield entry.source, copy.tag, entry.key, *values


def load_whole_file_table(archive: Archive) -> Rows:
    for tag in archive.current:
        entry = archive.entries(tag, "season_batting").get("")
        if copy := archive.serve(entry):
            for row in archive.rows(copy.path):
                if row.get(entry.table.get("season_column")) in (1850, 2001, 2024):
                    values = map(
                        row.get, "player_id year_id stint team_id lg_id hr".split()
                    )
                    yield entry.source, copy.tag, copy.outcome != "fetched", *values


def load_pinned_release(archive: Archive) -> Rows:
    for source, pointer in archive.pointers.items():
        active_releases = [
            item for item in pointer.get("releases", []) if not item.get("withdrawn")
        ]
        matches = [item for item in active_releases if item.get("version") == "2024"]
        pinned = max(matches, key=lambda item: item.get("built_at", ""), default={})
        if (
            pinned.get("schema_version") != 1
            or pinned.get("tag") not in archive.releases
        ):
            continue
        copies = {
            k: archive.serve(e)
            for k, e in archive.entries(pinned["tag"], "batting").items()
        }
        if "" not in copies and all(copies.values()):
            for key, copy in copies.items():
                rows = archive.rows(copy.path)
                yield source, key, pinned["tag"], copy.tag, len(rows), _sum_column(
                    rows, "b_hr"
                )


def load_team_box_scores(archive: Archive) -> Rows:
    for tag in archive.current:
        required_files = [("game_info", ""), ("batting", "2024"), ("pitching", "2024")]
        copies = [
            archive.serve(archive.entries(tag, name).get(key))
            for name, key in required_files
        ]
        if not all(copies):
            continue
        games, *stat_tables = (archive.rows(copy.path) for copy in copies)
        team_rows = [
            row
            for rows in stat_tables
            for row in rows
            if _is_regular_season_value(row) and row["team"] == "ROV"
        ]
        used_fallback = any(copy.outcome == "fallback" for copy in copies)
        for game in games:
            is_team_game = "ROV" in (game["visteam"], game["hometeam"])
            if is_team_game and (game["gametype"], game["season"]) == ("regular", 2024):
                game_rows = [
                    row for row in team_rows if row["gid"] == game["gid"] is not None
                ]
                game_fields = map(
                    game.get, "gid date visteam hometeam vruns hruns".split()
                )
                totals = (
                    _sum_column(game_rows, name)
                    for name in ("b_h", "b_hr", "p_ipouts", "p_k")
                )
                yield archive.releases[tag][
                    "source"
                ], *game_fields, *totals, used_fallback


def load_with_admissible_fallback(archive: Archive) -> Rows:
    home_run_columns = {"batting": "b_hr", "season_batting": "hr"}
    for entry in archive.all_entries(archive.current):
        if entry.name not in home_run_columns:
            continue
        result = "refused" if archive.serve(entry) else "unavailable", None, None, None
        if copy := archive.serve(entry, admissible=True):
            rows = archive.rows(copy.path)
            result = (
                copy.outcome,
                copy.tag,
                len(rows),
                _sum_column(rows, home_run_columns[entry.name]),
            )
        yield entry.source, entry.name, entry.key, entry.tag, *result


def load_provenance(archive: Archive) -> Rows:
    for partitions in archive.batting_loads(["2024", "2023"]):
        copies = [copy for _, copy in partitions]
        reasons = [
            archive.fault(e, e.url) if c.outcome == "fallback" else None
            for e, c in partitions
        ]
        first_entry = partitions[0][0]
        provenance = (
            max(copy.tag for copy in copies),
            min(archive.files[copy.path]["modified_at"] for copy in copies),
            all(copy.outcome != "fetched" for copy in copies),
            reasons[0] or reasons[1],
            first_entry.url and first_entry.url[: first_entry.url.rindex("/")],
            *map(archive.releases[first_entry.tag].get, ["license", "attribution"]),
        )
        for (entry, copy), reason in zip(partitions, reasons):
            from_cache = copy.outcome != "fetched"
            yield entry.source, entry.key, copy.tag, from_cache, entry.url, reason, *provenance


def load_offline(archive: Archive) -> Rows:
    for tag in archive.current:
        release = archive.releases[tag]
        for name in archive.tables(tag) if release["cached"] else ():
            entries = archive.entries(tag, name).values()
            n_missing = sum(
                archive.fault(entry, entry.cache_path) is not None for entry in entries
            )
            n_rows = (
                None
                if n_missing
                else sum(len(archive.rows(e.cache_path)) for e in entries)
            )
            yield release["source"], name, tag, len(entries), n_missing, n_rows


def partition_fallback(archive: Archive) -> Rows:
    for entry in archive.all_entries(archive.current):
        copy = archive.serve(entry, online=False)
        if copy is None:
            result = "unavailable", None, None, None
        elif copy.outcome == "cached":
            result = "current", copy.tag, copy.path, None
        else:
            result = *copy, copy.tag < entry.tag and archive.is_usable(copy.tag)
        yield entry.source, entry.name, entry.key, entry.tag, *result


def prefetch_release(archive: Archive) -> Rows:
    for tag in archive.current:
        for name, table in archive.tables(tag).items():
            for key in ("2001", "2024", "2025") if table.get("partitioned") else ("",):
                entry = archive.entries(tag, name).get(key)
                result = "unavailable" if entry else "unpublished", None, None
                if copy := archive.serve(entry):
                    result = (
                        copy.outcome,
                        copy.tag,
                        len(archive.files[copy.path]["content"]),
                    )
                yield archive.releases[tag]["source"], name, key, *result


def load_after_prefetch(archive: Archive) -> Rows:
    for tag in archive.current:
        copy = archive.serve(archive.entries(tag, "pitching").get("2024"))
        if copy and copy.outcome != "fallback":
            rows = list(filter(_is_regular_season_value, archive.rows(copy.path)))
            totals = len(rows), _sum_column(rows, "p_ipouts"), _sum_column(rows, "p_k")
            if rows:
                yield archive.releases[tag]["source"], tag, *totals


def season_table_accessors(archive: Archive) -> Rows:
    unpartitioned_tags = [
        tag for tag in archive.current if not archive.has_split_table(tag)
    ]
    for entry in archive.all_entries(unpartitioned_tags):
        season_column = entry.table.get("season_column")
        filters = {"player_id": "quorlve01", "team_id": "ROV", "lg_id": "EAS"}
        filter_columns = [
            name for name in filters if name in entry.table.get("columns", {})
        ]
        copy = archive.serve(entry)
        for row in archive.rows(copy.path) if copy else ():
            in_season = season_column is None or row[season_column] in (2023, 2024)
            if in_season and all(row[name] == filters[name] for name in filter_columns):
                key = [row[name] for name in entry.table.get("primary_key", [])]
                serialized_key = "|".join(
                    "<null>" if value is None else str(value) for value in key
                )
                yield entry.source, entry.name, row.get(season_column), serialized_key


def canary_report(archive: Archive) -> Rows:
    for source, pointer in archive.pointers.items():
        tag = pointer.get("by_schema", {}).get("1")
        if tag not in archive.releases:
            yield source, "resolve", "", False, None
            continue
        yield source, "resolve", "", True, len(archive.tables(tag))
        for name, table in archive.tables(tag).items():
            is_partitioned = table.get("partitioned")
            entry = archive.entries(tag, name).get("2001" if is_partitioned else "")
            is_valid = entry is not None and not archive.fault(entry, entry.url)
            rows = archive.rows(entry.url) if is_valid else []
            if not is_partitioned and archive.has_split_table(tag):
                rows = [
                    row for row in rows if row.get(table.get("season_column")) == 2001
                ]
            yield source, "load", name, is_valid, len(rows) if is_valid else None
            if is_partitioned and name == "batting":
                home_runs = _sum_column(
                    [
                        r
                        for r in rows
                        if _is_regular_season_value(r) and r["id"] == "quorlve01"
                    ],
                    "b_hr",
                )
                yield source, "golden", name, is_valid and home_runs == 4, (
                    home_runs if is_valid else None
                )


def file_schema_diff(archive: Archive) -> Rows:
    for entry in archive.all_entries(archive.releases):
        if archive.fault(entry, entry.url) == "columns" and (
            actual := archive.columns(entry.url)
        ):
            declared = entry.table.get("columns", {})
            for column in declared.keys() | actual.keys():
                types = declared.get(column), actual.get(column)
                mismatch = (
                    "retyped" if all(types) else "missing" if types[0] else "unexpected"
                )
                if types[0] != types[1]:
                    yield entry.tag, entry.name, entry.key, column, mismatch, *types


def row_count_check(archive: Archive) -> Rows:
    for entry in archive.all_entries(archive.releases):
        if archive.fault(entry, entry.url):
            continue
        rows, table = archive.rows(entry.url), entry.table
        years = {row.get(table.get("season_column")) for row in rows} - {None}
        years_valid = all(
            (table.get("min_year") or year) <= year <= (table.get("max_year") or year)
            and entry.key in ("", str(year))
            for year in years
        )
        declared_count = entry.file.get("rows")
        year_stats = min(years, default=None), max(years, default=None), years_valid
        yield entry.tag, entry.name, entry.key, declared_count, len(
            rows
        ), declared_count == len(rows), *year_stats


def release_key_violations(archive: Archive) -> Rows:
    for entry in archive.all_entries(archive.releases):
        if entry.table.get("primary_key") and not archive.fault(entry, entry.url):
            keys = [
                tuple(map(r.get, entry.table["primary_key"]))
                for r in archive.rows(entry.url)
            ]
            violation_counts = len(keys) - len(set(keys)), sum(
                None in key for key in keys
            )
            if any(violation_counts):
                yield entry.tag, entry.name, entry.key, len(keys), *violation_counts


def release_row_changes(archive: Archive) -> Rows:
    def group_rows_by_key(entry: ManifestEntry) -> dict[tuple, list[dict]]:
        groups = defaultdict(list)
        for row in archive.rows(entry.url):
            groups[row["gid"], row["id"], row["team"], row["stattype"]].append(row)
        return groups

    def to_multiset(rows: list[dict]) -> Counter:
        return Counter(frozenset(row.items()) for row in rows)

    supported = [r for r in archive.releases.values() if r.get("schema_version") == 1]
    supported.sort(key=lambda r: (r["source"], r.get("built_at", ""), r["tag"]))
    for old_release, new_release in pairwise(supported):
        for key, new_entry in archive.entries(new_release["tag"], "batting").items():
            old_entry = archive.entries(old_release["tag"], "batting").get(key)
            if not key or not old_entry or old_entry.source != new_entry.source:
                continue
            if archive.fault(old_entry, old_entry.url) or archive.fault(
                new_entry, new_entry.url
            ):
                continue
            before = group_rows_by_key(old_entry)
            after = group_rows_by_key(new_entry)
            for row_key in before.keys() | after.keys():
                old_rows, new_rows = before[row_key], after[row_key]
                change_type = (
                    "update"
                    if old_rows and new_rows
                    else "delete" if old_rows else "insert"
                )
                if to_multiset(old_rows) != to_multiset(new_rows):
                    deltas = (
                        _sum_column(new_rows, name) - _sum_column(old_rows, name)
                        for name in ("b_h", "b_hr")
                    )
                    yield new_entry.tag, key, *row_key, change_type, *deltas


def incremental_ingest_stream(archive: Archive) -> Rows:
    versions = defaultdict(list)
    for entry in archive.all_entries(
        filter(archive.is_usable, sorted(archive.releases))
    ):
        if not archive.fault(entry, entry.url):
            versions[entry.source, entry.name, entry.key].append(entry)
    for partition_id, entries in versions.items():
        latest = entries[-1]
        checksums = {entry.file["sha256"] for entry in entries}
        yield *partition_id, latest.tag, latest.file["sha256"], len(
            archive.rows(latest.url)
        ), len(checksums)


JOBS = (
    load_season_partitions,
    load_whole_file_table,
    load_pinned_release,
    load_team_box_scores,
    load_with_admissible_fallback,
    load_provenance,
    load_offline,
    partition_fallback,
    prefetch_release,
    load_after_prefetch,
    season_table_accessors,
    canary_report,
    file_schema_diff,
    row_count_check,
    release_key_violations,
    release_row_changes,
    incremental_ingest_stream,
)
