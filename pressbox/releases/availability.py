"""Report what current releases can serve from the cache when their publishers are unreachable."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressbox.functions.numbers import sum_or_zero
from pressbox.releases.catalog import (
    PARTITION_KEY,
    get_current_manifests,
    explode_table_entries,
    explode_manifest_tables,
)
from pressbox.releases.notices import (
    report_findings,
    build_entry_findings,
    format_season_keys,
)
from pressbox.releases.serving import (
    CACHED,
    FALLBACK,
    OFFLINE,
    OUTAGE,
    UNAVAILABLE,
    resolve_cached_copies,
    with_admissibility,
)
from pressbox.sources.mirror import Mirror
from pressbox.workspace import materialize


def get_offline_availability(mirror: Mirror) -> DataFrame:
    """Summarize, per table, what each cached current release can serve from its own cached copies.

    Tables are never served partially, so ``n_rows`` is null if ``n_missing`` is not 0.
    ``missing`` lists the seasons without a verified cached copy.
    """
    cached_mirror = replace(mirror, manifests=mirror.manifests.where("cached"))
    tables = materialize(explode_manifest_tables(get_current_manifests(cached_mirror)))
    served = resolve_cached_copies(
        cached_mirror, explode_table_entries(tables), OFFLINE
    )
    report_findings([build_entry_findings(served)])
    table_key = ["source", "table_name", "tag"]
    is_missing = F.col("outcome") == UNAVAILABLE
    return (
        tables.select(*table_key)
        .join(served, table_key, "left")
        .groupBy(*table_key)
        .agg(
            F.count("season_key").alias("n_files"),
            F.count_if(is_missing).alias("n_missing"),
            F.when(F.count_if(is_missing) == 0, sum_or_zero("n_rows")).alias("n_rows"),
            F.collect_list(F.when(is_missing, F.col("season_key"))).alias("missing"),
        )
        .withColumn("missing", format_season_keys("missing"))
    )


def build_outage_plan(mirror: Mirror, strict: bool = False) -> DataFrame:
    """Return the copy that would serve each entry of each current release if all fetches failed.

    ``status`` is current, fallback or unavailable. Entries are resolved independently, so a table's
    seasons may come from different releases. ``admissible`` indicates whether a fallback release is
    older, supported and not withdrawn. Strict mode raises instead of warning.
    """
    tables = materialize(explode_manifest_tables(get_current_manifests(mirror)))
    served = resolve_cached_copies(mirror, explode_table_entries(tables), OUTAGE)
    report_findings([build_entry_findings(served)], strict)
    status = F.when(F.col("outcome") == CACHED, "current").otherwise(F.col("outcome"))
    admissible = F.when(F.col("outcome") == FALLBACK, F.col("admissible"))
    return with_admissibility(served, mirror.polls).select(
        *PARTITION_KEY,
        "tag",
        status.alias("status"),
        "served_tag",
        "path",
        admissible.alias("admissible"),
    )
