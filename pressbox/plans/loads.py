"""Jobs that load data from each source's releases and populate or purge the cache."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pressbox.functions.baseball import BEST_ESTIMATE, REGULAR_SEASON
from pressbox.functions.numbers import named_sums
from pressbox.plans.lookups import CLUB
from pressbox.releases import availability, box_scores, inventory
from pressbox.releases.canary import ExpectedMetric, run_canary
from pressbox.releases.catalog import PARTITION_KEY
from pressbox.releases.client import ReleaseClient
from pressbox.releases.register_search import find_register_rows
from pressbox.sources.mirror import Mirror
from pressbox.sources.payloads import read_columns
from pressbox.sources.schemas import BATTING, PITCHING, SEASON_BATTING, project_schema
from pressbox.workspace import make_unique_path

# Filter for the stat rows that count towards season totals.
SEASON_LINES = {"gametype": REGULAR_SEASON, "stattype": BEST_ESTIMATE}
# A player who appears in every source, and a known-good metric for that player.
KNOWN_PLAYER = "quorlve01"
CANARY_SEASON = 2001
CANARY_FIGURE = ExpectedMetric(
    table="batting",
    counter="b_hr",
    where={"id": KNOWN_PLAYER, **SEASON_LINES},
    expected=4,
)


def _create_caching_client(
    spark: SparkSession, data_dir: str, cache_dir: str | None
) -> ReleaseClient:
    mirror = Mirror.from_tables(spark, data_dir)
    return ReleaseClient(mirror, cache_dir or make_unique_path(spark, "cache"))


def load_season_partitions(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Load 2024 and 2023 regular-season batting from each source that can serve both seasons."""
    schema = project_schema(BATTING, ["gid", "id", "team", "b_h", "b_hr"])
    load = _create_caching_client(spark, data_dir, cache_dir).load(
        "batting",
        [2024, "2023", "2024"],
        columns=schema,
        where=SEASON_LINES,
        split=True,
    )
    return load.rows(["source", "served_tag", "season_key"])


def load_whole_file_table(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Load three seasons of season-level batting from each source that publishes it as one file."""
    schema = project_schema(
        SEASON_BATTING, "player_id year_id stint team_id lg_id hr".split()
    )
    load = _create_caching_client(spark, data_dir, cache_dir).load(
        "season_batting", [1850, 2001, 2024], columns=schema, split=False
    )
    return load.rows(["source", "served_tag", "from_cache"])


def load_pinned_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count batting rows and home runs per season, with each source pinned to version 2024."""
    schema = StructType().add("b_hr", "long")
    load = ReleaseClient(Mirror.from_tables(spark, data_dir)).load(
        "batting", all_seasons=True, columns=schema, version="2024", split=True
    )
    group_keys = ["source", "season_key"]
    totals = load.rows(group_keys).groupBy(*group_keys).agg(*named_sums(hr="b_hr"))
    return (
        load.files()
        .join(totals, group_keys, "left")
        .select(
            *group_keys, F.col("tag").alias("pinned_tag"), "served_tag", "n_rows", "hr"
        )
        .fillna(0, "hr")
    )


def load_team_box_scores(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Load the team's 2024 box scores from each source that can serve games, batting and pitching."""
    client = ReleaseClient(Mirror.from_tables(spark, data_dir), cache_dir)
    return box_scores.build_team_box_scores(client, 2024, CLUB)


def load_with_admissible_fallback(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Count rows and home runs per batting file, falling back only to older, still-valid releases."""
    client = replace(
        _create_caching_client(spark, data_dir, cache_dir), admissible_only=True
    )
    served = client.acquire(tables=["batting", "season_batting"])
    hr_columns = F.array(
        F.when(F.col("table_name") == "batting", "b_hr").otherwise("hr")
    )
    batting = read_columns(
        served.copies(*PARTITION_KEY),
        PARTITION_KEY,
        StructType().add("hr", "string"),
        hr_columns,
    )
    totals = batting.groupBy(*PARTITION_KEY).agg(
        *named_sums(hr=F.col("hr").try_cast("bigint"))
    )
    return served.entries.join(totals, PARTITION_KEY, "left").select(
        *(
            *PARTITION_KEY,
            "tag",
            F.col("outcome").alias("status"),
            "served_tag",
            "n_rows",
        ),
        F.when(F.isnotnull("path"), F.coalesce("hr", F.lit(0))).alias("hr"),
    )


def load_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report partition- and load-level provenance for each source's 2024 and 2023 batting."""
    client = ReleaseClient(Mirror.from_tables(spark, data_dir))
    provenance = client.load("batting", [2024, 2023], split=True).provenance()
    load_column_renames = {
        "tag": "load_tag",
        "fetched_at": "load_fetched_at",
        "from_cache": "load_from_cache",
        "fallback_reason": "load_reason",
        "url": "load_url",
    }
    return (
        provenance.withColumnsRenamed(load_column_renames)
        .select("*", F.inline("partitions"))
        .select(
            *(
                "source",
                "season_key",
                "served_tag",
                "from_cache",
                "url",
                "fallback_reason",
            ),
            *load_column_renames.values(),
            *("license", "attribution"),
        )
    )


def load_offline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which tables of each current release are available offline, with their row counts."""
    return availability.get_offline_availability(
        Mirror.from_tables(spark, data_dir)
    ).drop("missing")


def partition_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fallback copy for each current file if its publisher were unreachable."""
    return availability.build_outage_plan(Mirror.from_tables(spark, data_dir))


def season_table_accessors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up one player, team and league for 2023 and 2024 in every source's season-level tables."""
    mirror = Mirror.from_tables(spark, data_dir)
    return find_register_rows(
        mirror, [2023, 2024], player_id=KNOWN_PLAYER, team_id="ROV", lg_id="EAS"
    )


def prefetch_release(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Prefetch 2001, 2024 and 2025 for every table of each current release and report outcomes."""
    served = _create_caching_client(spark, data_dir, cache_dir).prefetch(
        seasons=[2001, 2024, 2025]
    )
    return served.select(*PARTITION_KEY, "outcome", "served_tag", "n_bytes")


def load_after_prefetch(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Prefetch 2024 pitching, then compute each source's regular-season totals offline."""
    client = _create_caching_client(spark, data_dir, cache_dir)
    client.prefetch(tables=["pitching"], seasons=2024)
    schema = project_schema(PITCHING, ["p_ipouts", "p_k"])
    load = replace(client, offline=True).load(
        "pitching", 2024, columns=schema, where=SEASON_LINES, split=True
    )
    return (
        load.rows(["source", "served_tag"])
        .groupBy("source", "served_tag")
        .agg(
            F.count("*").alias("n_lines"),
            *named_sums(outs="p_ipouts", strikeouts="p_k"),
        )
    )


def purge_release(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Purge each source's oldest cached release and report the outcome for each cached file."""
    client = _create_caching_client(spark, data_dir, cache_dir)
    return client.purge_releases(inventory.get_oldest_cached_releases(client.mirror()))


def canary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each source resolves, loads and returns the expected metric with a cold cache."""
    mirror = Mirror.from_tables(spark, data_dir)
    return run_canary(mirror, CANARY_SEASON, CANARY_FIGURE).drop("message")
