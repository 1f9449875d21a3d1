"""Compare teammate graph results with breadth-first search, and team ratings with a dense solver."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from pressbox.analytics import teammates
from pressbox.operators.equations import solve_damped_laplacian
from pressbox.plans import statistics
from tests.support.frames import (
    assert_rows_equal,
    create_df,
    run_query,
    read_records,
    collect_sorted_rows,
    table,
)


def build_teammate_graph(rosters: list[dict]) -> dict[str, set[str]]:
    members = defaultdict(set)
    for row in rosters:
        members[row["team"], row["season"]].add(row["id"])
    neighbours = defaultdict(set)
    for row in rosters:
        neighbours[row["id"]] |= members[row["team"], row["season"]]
    return neighbours


def compute_hop_counts(origin: str, neighbours: dict[str, set[str]]) -> dict[str, int]:
    hops, queue = {origin: 0}, [origin]
    for player in queue:
        for teammate in neighbours[player] - hops.keys():
            hops[teammate] = hops[player] + 1
            queue.append(teammate)
    return hops


def compute_expected_components(rosters: list[dict]) -> list[tuple]:
    neighbours = build_teammate_graph(rosters)
    reachable = {
        player: compute_hop_counts(player, neighbours) for player in neighbours
    }
    return [
        (player, min(component), len(component))
        for player, component in reachable.items()
    ]


def compute_expected_distances(rosters: list[dict], origin: str) -> list[tuple]:
    neighbours = build_teammate_graph(rosters)
    hops = compute_hop_counts(origin, neighbours)

    def find_predecessor(player: str) -> str | None:
        predecessors = (
            teammate
            for teammate in neighbours[player]
            if hops[teammate] == hops[player] - 1
        )
        return min(predecessors) if hops.get(player) else None

    return [
        (player, hops.get(player), find_predecessor(player)) for player in neighbours
    ]


def make_edge_case_rosters(chain_length: int) -> list[dict]:
    """Build chained two-player rosters, a large roster, duplicates and isolated players on similar team IDs."""
    chain = [
        {
            "id": f"c{(edge + endpoint) * 37 % 101:03}",
            "team": "A",
            "season": 1900 + edge,
        }
        for edge in range(chain_length)
        for endpoint in (0, 1)
    ]
    large_roster = [{"id": f"r{i}", "team": "ROV", "season": 2025} for i in range(200)]
    isolated_players = [
        {"id": f"loner {team}", "team": team, "season": 1900} for team in ("A ", "a")
    ]
    return [*chain, *large_roster, *isolated_players, *chain[:3]]


def test_connected_components_on_sample_tables(spark, data_dir):
    expected = compute_expected_components(read_records(data_dir, "all_players"))
    assert_rows_equal(statistics.teammate_components(spark, data_dir), expected)


def test_distances_on_sample_tables(spark, data_dir):
    rosters = read_records(data_dir, "all_players")
    origin = min(
        row["id"] for row in rosters if (row["team"], row["season"]) == ("ROV", 2025)
    )
    assert_rows_equal(
        statistics.teammate_distance(spark, data_dir),
        compute_expected_distances(rosters, origin),
    )


def test_long_chain_forms_one_connected_component(spark, no_broadcasts):
    rosters = make_edge_case_rosters(100)
    assert_rows_equal(
        teammates.teammate_networks(table(spark, "all_players", rosters)),
        compute_expected_components(rosters),
    )


def test_degrees_of_separation_traverses_entire_chain(spark, no_broadcasts):
    rosters = make_edge_case_rosters(9)
    origin = create_df(spark, "id string", [("c000",)])
    result = teammates.degrees_of_separation(
        table(spark, "all_players", rosters), origin
    )
    assert_rows_equal(result, compute_expected_distances(rosters, "c000"))


def test_empty_origin_leaves_all_players_unreachable(spark):
    rosters = table(spark, "all_players", [{"id": "a", "team": "A"}])
    result = teammates.degrees_of_separation(rosters, create_df(spark, "id string", []))
    assert_rows_equal(result, [("a", None, None)])


def solve_dense_system(edges: list[tuple], damping: float) -> dict[tuple, float]:
    nodes = sorted({edge[:2] for edge in edges})
    matrix = damping * np.eye(len(nodes))
    targets = np.zeros(len(nodes))
    for system, node, neighbour, weight, target in edges:
        row = nodes.index((system, node))
        column = nodes.index((system, neighbour))
        matrix[row, row] += weight
        matrix[row, column] -= weight
        targets[row] += target
    return dict(zip(nodes, np.linalg.solve(matrix, targets)))


def test_team_ratings_match_dense_solver(spark, data_dir):
    games = run_query(
        data_dir,
        """
        SELECT DISTINCT gid, season, hometeam, visteam, hruns::INT - vruns AS margin FROM game_info
        WHERE gametype = 'regular' AND hometeam <> visteam AND margin IS NOT NULL
        """,
    )
    edges = [(season, home, away, 1, margin) for _, season, home, away, margin in games]
    edges += [
        (season, away, home, 1, -margin) for _, season, home, away, margin in games
    ]
    strengths = solve_dense_system(edges, damping=10)

    ratings = collect_sorted_rows(statistics.team_strength_ratings(spark, data_dir))
    assert [row[:2] for row in ratings] == list(strengths)
    for season, team, n_games, margin, rating in ratings:
        team_margins = [edge[4] for edge in edges if edge[:2] == (season, team)]
        assert (n_games, margin) == (len(team_margins), sum(team_margins))
        assert rating == pytest.approx(100 + strengths[season, team], abs=1e-5)


def test_solves_multiple_systems_with_skewed_weights(spark):
    hub_edges = [
        (1, "hub", f"n{spoke}", 500 * spoke, 90 * spoke - 200) for spoke in range(1, 5)
    ]
    edges = [*hub_edges, (1, "n1", "n2", 3, -7), (2, "a", "b", 4, 9)]
    edges += [
        (system, neighbour, node, weight, -target)
        for system, node, neighbour, weight, target in edges
    ]
    schema = "system int, node string, other string, weight bigint, target bigint"
    solution = solve_damped_laplacian(create_df(spark, schema, edges), damping=10.0)
    actual = {(system, node): x for system, node, x in collect_sorted_rows(solution)}
    assert actual == pytest.approx(solve_dense_system(edges, damping=10), abs=1e-6)
