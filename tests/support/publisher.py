"""A fake publisher and file cache that tests can populate and corrupt."""

from __future__ import annotations

import hashlib
import io
import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from pressbox.sources import schemas
from pressbox.sources.arrow_tasks import TYPE_NAMES
from pressbox.sources.files import FileTable
from pressbox.sources.mirror import Mirror
from tests.support.frames import create_df

DOWNLOAD_BASE_URL = "https://releases.invalid/download"
START_TIME = datetime(2026, 1, 1, tzinfo=UTC)


def batting(
    season: int, *home_runs: int, hr_type: pa.DataType | None = None
) -> pa.Table:
    """Build a batting partition with one regular-season row per home run count."""
    num_rows = len(home_runs)
    return pa.table(
        {
            "gid": pa.array([f"g{index}" for index in range(num_rows)], pa.string()),
            "id": pa.array(["quorlve01"] * num_rows, pa.string()),
            "team": pa.array(["ROV"] * num_rows, pa.string()),
            "stattype": pa.array(["value"] * num_rows, pa.string()),
            "gametype": pa.array(["regular"] * num_rows, pa.string()),
            "b_hr": pa.array(home_runs, hr_type or pa.int8()),
            "season": pa.array([season] * num_rows, pa.int16()),
        }
    )


def to_parquet_bytes(table: pa.Table) -> bytes:
    sink = io.BytesIO()
    pq.write_table(table, sink)
    return sink.getvalue()


class FakePublisher:
    """In-memory publisher with mutable ``pointers`` by source, ``manifests`` by tag and ``files`` by path."""

    def __init__(self):
        self.pointers: dict[str, dict] = {}
        self.manifests: dict[str, dict] = {}
        self.cached: set[str] = set()
        self.files: dict[str, bytes | None] = {}

    def release(
        self, tag: str, tables: dict, cached: bool = False, **metadata
    ) -> FakePublisher:
        """Publish and list a release. Each table is an Arrow table or a dict of season partitions."""
        source = tag.split("-2026")[0]
        metadata = {
            **{"tag": tag, "version": "2025", "schema_version": 1, "withdrawn": False},
            "built_at": (START_TIME + timedelta(days=len(self.manifests))).isoformat(),
            **metadata,
        }
        table_entries = {
            name: self._table(source, tag, name, t, cached)
            for name, t in tables.items()
        }
        license_info = {"license": "Free", "attribution": f"Scored by {source}"}
        self.manifests[tag] = {
            "source": source,
            **metadata,
            **license_info,
            "tables": table_entries,
        }
        if cached:
            self.cached.add(tag)
        pointer = self.pointers.setdefault(source, {"by_schema": {}, "releases": []})
        pointer["releases"].append(metadata)
        if not metadata["withdrawn"]:
            pointer["latest"] = pointer["by_schema"][
                str(metadata["schema_version"])
            ] = tag
        return self

    def entry(self, tag: str, table: str, season: int | None = None) -> dict:
        table_entry = self.manifests[tag]["tables"][table]
        return table_entry if season is None else table_entry["partitions"][str(season)]

    def damage_pages(self, tag: str, table: str, season: int | None = None) -> None:
        """Corrupt a file's first Parquet page, leaving the footer intact, and update its manifest checksum."""
        entry = self.entry(tag, table, season)
        content = self.files[entry["url"]]
        self.files[entry["url"]] = corrupted = content[:4] + b"\xff" * 24 + content[28:]
        entry["sha256"] = hashlib.sha256(corrupted).hexdigest()

    def rows(self) -> dict[str, list[tuple]]:
        """Return the rows of the three mirror tables, keyed by table name."""
        return {
            "pointer_polls": [
                (
                    poll_id,
                    source,
                    START_TIME.isoformat(),
                    200,
                    "etag",
                    json.dumps(pointer),
                )
                for poll_id, (source, pointer) in enumerate(self.pointers.items())
            ],
            "manifests": [
                (tag, manifest["source"], tag in self.cached, json.dumps(manifest))
                for tag, manifest in self.manifests.items()
            ],
            "data_files": [
                (
                    path,
                    *self._whereabouts(path),
                    START_TIME + timedelta(hours=index),
                    content,
                )
                for index, (path, content) in enumerate(self.files.items())
            ],
        }

    def mirror(self, spark: SparkSession) -> Mirror:
        polls_df, manifests_df, files_df = (
            create_df(spark, getattr(schemas, name.upper()), rows)
            for name, rows in self.rows().items()
        )
        return Mirror(polls_df, manifests_df, FileTable(files_df.coalesce(1)))

    def write_tables(self, output_dir: Path) -> str:
        for name, rows in self.rows().items():
            schema = to_arrow_schema(getattr(schemas, name.upper()))
            records = [dict(zip(schema.names, row)) for row in rows]
            pq.write_table(
                pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
            )
        return str(output_dir)

    def write_folders(self, cache_dir: Path, download_dir: Path) -> None:
        contents = {
            root / source / "latest.json": pointer
            for source, pointer in self.pointers.items()
            for root in (cache_dir, download_dir)
        }
        cache_metadata = {
            source: {"last_checked": START_TIME.isoformat()} for source in self.pointers
        }
        contents[cache_dir / "metadata.json"] = cache_metadata
        for tag, manifest in self.manifests.items():
            contents[download_dir / tag / "manifest.json"] = manifest
            if tag in self.cached:
                contents[cache_dir / manifest["source"] / tag / "manifest.json"] = (
                    manifest
                )
        for path, content in self.files.items():
            root = download_dir if path.startswith(DOWNLOAD_BASE_URL) else cache_dir
            contents[root / path.removeprefix(f"{DOWNLOAD_BASE_URL}/")] = content
        for path, content in contents.items():
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(
                json.dumps(content).encode() if isinstance(content, dict) else content
            )

    def _table(self, source: str, tag: str, name: str, table, cached: bool) -> dict:
        def publish_file(data: pa.Table, partition_key: str) -> dict:
            content = to_parquet_bytes(data)
            sha256 = hashlib.sha256(content).hexdigest()
            url = f"{DOWNLOAD_BASE_URL}/{tag}/{name}{partition_key}.parquet"
            cache_path = (
                f"{source}/objects/{sha256}.parquet"
                if partition_key
                else f"{source}/{tag}/{name}.parquet"
            )
            self.files.update(
                dict.fromkeys([url, cache_path] if cached else [url], content)
            )
            file_stats = {"rows": data.num_rows, "bytes": len(content)}
            return {
                "url": url,
                "sha256": sha256,
                "cached_copy": cache_path,
                **file_stats,
            }

        is_partitioned = isinstance(table, dict)
        schema = next(iter(table.values())).schema if is_partitioned else table.schema
        table_entry = {
            "columns": {field.name: TYPE_NAMES[field.type] for field in schema},
            "primary_key": schema.names[:1],
            "season_column": next(
                (c for c in ("season", "year_id") if c in schema.names), None
            ),
        }
        if not is_partitioned:
            return {**table_entry, **publish_file(table, "")}
        partitions = {
            str(season): publish_file(data, str(season))
            for season, data in table.items()
        }
        return {**table_entry, "partitioned": True, "partitions": partitions}

    @staticmethod
    def _whereabouts(path: str) -> tuple[str, str]:
        if path.startswith(DOWNLOAD_BASE_URL):
            return path.split("/")[-2].split("-2026")[0], "origin"
        return path.split("/")[0], "cache"
