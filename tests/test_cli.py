"""Tests for the CLI, run against the shared test SparkSession."""

from __future__ import annotations

import pytest

from pressbox import cli
from tests.support.frames import assert_rows_equal
from tests.support.publisher import FakePublisher, batting


@pytest.fixture(autouse=True)
def own_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


@pytest.fixture
def mirror_dir(tmp_path) -> str:
    publisher = FakePublisher().release(
        "good-2026-01-01", {"batting": {2001: batting(2001, 1, 3)}}
    )
    publisher.release("bad-2026-01-01", {"batting": {2001: batting(2001, 5)}})
    return publisher.write_tables(tmp_path)


def test_lists_and_runs_jobs(spark, tiny_dir, tmp_path, capsys):
    assert cli.main(["jobs"]) == 0
    assert "team_standings" in capsys.readouterr().out
    output_path = str(tmp_path / "result")
    assert (
        cli.main(["run", tiny_dir, "top_home_run_hitters", "--output", output_path])
        == 0
    )
    assert spark.read.parquet(output_path).count() == 10


def test_invalid_request_prints_error_and_exits_nonzero(tiny_dir, capsys):
    assert cli.main(["run", tiny_dir, "team_standing"]) == 1
    assert "'team_standings' was meant" in capsys.readouterr().err
    assert cli.main(["run", tiny_dir, "team_standings", "--store", "unused"]) == 1


def test_canary_exits_nonzero_on_failure(mirror_dir, capsys):
    assert cli.main(["canary", mirror_dir, "--source", "good"]) == 0
    assert cli.main(["canary", mirror_dir]) == 1
    message = capsys.readouterr().err
    assert "bad golden batting: The known figure is 4, but the file gives 5." in message


def test_prefetch_load_offline_and_purge(spark, mirror_dir, tmp_path):
    cache_args = ["--source", "good", "--cache-dir", str(tmp_path / "cache")]
    load_args = [
        "load",
        mirror_dir,
        "batting",
        *cache_args,
        "--offline",
        "--seasons",
        "2001",
    ]
    assert cli.main(["prefetch", mirror_dir, *cache_args]) == 0
    assert cli.main([*load_args, "--output", str(tmp_path / "rows")]) == 0
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "rows")).select("b_hr"), [(1,), (3,)]
    )
    assert cli.main(["purge", mirror_dir, *cache_args]) == 0
    assert cli.main(load_args) == 1


def test_publish_and_sync(tiny_dir, tmp_path, capsys):
    release_args = [
        "--source",
        "s",
        "--tag",
        "s-2026-01-01",
        "--version",
        "1",
        "--tables",
        "people",
    ]
    assert cli.main(["publish", tiny_dir, str(tmp_path), *release_args]) == 0
    assert (tmp_path / "s/s-2026-01-01/manifest.json").exists()
    load_args = [
        "load",
        str(tmp_path),
        "people",
        "--publisher",
        "--report-dir",
        str(tmp_path / "notes"),
    ]
    assert cli.main(load_args) == 0
    assert f"listed in {tmp_path}/notes/report-" in capsys.readouterr().out
    assert cli.main(["sync", tiny_dir, "pitching", str(tmp_path / "store")]) == 0
    assert "added" in capsys.readouterr().out
