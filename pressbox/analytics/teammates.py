"""Graph analysis of players who shared a roster (the same team and season)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressbox.operators.graphs import bipartite_shortest_paths, bipartite_components


def teammate_networks(all_players: DataFrame) -> DataFrame:
    """Return each player's connected component, labelled by its smallest id, and its size."""
    return bipartite_components(_rosters(all_players)).toDF(
        "id", "network", "network_size"
    )


def degrees_of_separation(all_players: DataFrame, source_ids: DataFrame) -> DataFrame:
    """Compute each player's minimum ``hops`` from any of ``source_ids``, a single-column DataFrame.

    ``via`` is the smallest id among teammates one hop closer. Both are null for unreachable players.
    """
    return bipartite_shortest_paths(_rosters(all_players), source_ids).toDF(
        "id", "hops", "via"
    )


def _rosters(all_players: DataFrame) -> DataFrame:
    # The season contains no spaces, so the concatenated key uniquely identifies a roster.
    return all_players.select("id", F.concat_ws(" ", "season", "team"))
