"""Compare the built-in jobs with SQL or brute-force references on sample tables and a corrupted copy."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from pressbox.plans.registry import discover_jobs
from pressbox.plans.sql import get_equivalent_sql
from tests.support import brute_force
from tests.support.frames import (
    assert_output_schema,
    assert_rows_equal,
    database,
    run_query,
)

JOBS = discover_jobs()
SQL = get_equivalent_sql()
REFERENCE_JOBS = {job.__name__: job for job in brute_force.JOBS}

# Jobs that choose a join strategy by measuring the size of one side.
MEASURING_JOBS = (
    "batting_game_logs",
    "season_batting_lookup",
    "player_season_batting",
    "win_probability_added",
    "validate_and_quarantine",
    "load_season_partitions",
    "row_count_check",
    "release_row_changes",
)


def compute_expected_rows(job_name: str, data_dir: str) -> list[tuple]:
    if job_name in SQL:
        return run_query(data_dir, SQL[job_name])
    return list(REFERENCE_JOBS[job_name](brute_force.Archive(data_dir)))


@pytest.fixture(scope="module")
def runs(request, spark):
    """Yield futures for the selected jobs, run concurrently as no single job saturates the machine."""

    def run_job(job_name: str, data_dir: str) -> pa.Table:
        return JOBS[job_name](spark, data_dir).toArrow()

    selected = [
        item for item in request.session.items if item.originalname == "test_job"
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(run_job, case[0], request.getfixturevalue(case[1]))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small_dir", "messy_dir"])
@pytest.mark.parametrize("name", [*SQL, *REFERENCE_JOBS])
def test_job(request, runs, name, tables):
    data_dir = request.getfixturevalue(tables)
    result = runs[name, tables].result()
    assert_rows_equal(result, compute_expected_rows(name, data_dir))
    assert_output_schema(name, from_arrow_schema(result.schema))
    if name in SQL:
        assert result.column_names == database(data_dir).sql(SQL[name]).columns
    if tables == "small_dir":
        assert result.num_rows > 0


@pytest.mark.parametrize("name", MEASURING_JOBS)
def test_job_matches_reference_without_broadcast_joins(
    spark, small_dir, no_broadcasts, name
):
    assert_rows_equal(
        JOBS[name](spark, small_dir), compute_expected_rows(name, small_dir)
    )


def test_every_job_has_a_docstring():
    assert [name for name, job in JOBS.items() if not job.__doc__] == []
