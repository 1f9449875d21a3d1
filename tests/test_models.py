"""Tests for the models on held-out data and with insufficient training data."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pressbox.models import batter_profiles, home_runs, strikeouts, win_chance
from pressbox.plans import forecasts
from pressbox.sources.readers import read_table, read_tables
from tests.support.frames import (
    assert_rows_equal,
    create_df,
    get_physical_plan,
    run_query,
    collect_sorted_rows,
    table,
)

DECIDED_PLAYS_SQL = """
    SELECT DISTINCT gid, pn, hruns > vruns AS home_won, p.season
    FROM plays p JOIN game_info USING (gid) WHERE p.gametype = 'regular' AND hruns <> vruns
"""
YEARLY_HR_RATES_SQL = """
    SELECT player_id, year_id, sum(hr) / sum(ab) AS rate, sum(ab)::BIGINT AS ab
    FROM (SELECT DISTINCT * FROM season_batting WHERE ab > 0 AND hr BETWEEN 0 AND ab) GROUP BY ALL
"""
PROFILES_SQL = """
    SELECT id, sum(b_pa)::BIGINT, sum(coalesce(b_k, 0)) / sum(b_pa),
           sum(coalesce(b_w, 0)) / sum(b_pa), sum(coalesce(b_h, 0)) / sum(b_pa),
           sum(coalesce(b_hr, 0)) / sum(b_pa)
    FROM (SELECT DISTINCT * FROM batting WHERE gametype = 'regular' AND stattype = 'value')
    GROUP BY id HAVING sum(b_pa) >= 50 ORDER BY id
"""
PROFILE_SCHEMA = (
    "id string, k_rate double, walk_rate double, hit_rate double, hr_rate double"
)


@pytest.fixture(params=["small_dir", "large_dir"])
def sample_dir(request) -> str:
    return request.getfixturevalue(request.param)


def log_loss(y_true: pd.Series, y_prob) -> float:
    return -np.mean(np.log(np.where(y_true, y_prob, 1 - y_prob)))


def test_win_probability_model_beats_base_rate(spark, sample_dir):
    result = forecasts.win_probability_model(spark, sample_dir)
    holdout_sql = (
        f"SELECT gid, pn, home_won FROM ({DECIDED_PLAYS_SQL}) WHERE season = 2025"
    )
    assert_rows_equal(result.drop("p_home_win"), run_query(sample_dir, holdout_sql))

    scored = result.toPandas()
    base_rate_sql = (
        f"SELECT avg(home_won::INT) FROM ({DECIDED_PLAYS_SQL}) WHERE season < 2025"
    )
    [(base_rate,)] = run_query(sample_dir, base_rate_sql)
    loss_ratio = log_loss(scored.home_won, scored.p_home_win) / log_loss(
        scored.home_won, base_rate
    )
    assert scored.p_home_win.between(0, 1, inclusive="neither").all()
    assert loss_ratio < 0.85


def test_strikeout_model_meets_auc_and_calibration_thresholds(spark, sample_dir):
    result = forecasts.strikeout_model(spark, sample_dir)
    holdout_sql = """
        SELECT DISTINCT gid, pn, k = 1 FROM plays
        WHERE season = 2025 AND gametype = 'regular' AND pa = 1 AND k IN (0, 1)
          AND batter IS NOT NULL AND pitcher IS NOT NULL
    """
    assert_rows_equal(result.drop("p_strikeout"), run_query(sample_dir, holdout_sql))

    scored = result.toPandas()
    n_positive = scored.struck_out.sum()
    n_negative = (~scored.struck_out).sum()
    mean_rank = scored.p_strikeout.rank()[scored.struck_out].mean()
    auc = (mean_rank - (n_positive + 1) / 2) / n_negative
    assert auc >= 0.56
    assert abs(scored.p_strikeout.mean() - scored.struck_out.mean()) < 0.04


def test_plays_are_not_shuffled_by_handedness(spark, tiny_dir, no_broadcasts):
    plan = get_physical_plan(forecasts.strikeout_model(spark, tiny_dir))
    single_column_keys = set(re.findall(r"hashpartitioning\((\w+)#\d+, \d+\)", plan))
    assert single_column_keys == {"batter", "pitcher"}


def test_projections_beat_last_years_rate(spark, sample_dir):
    result = forecasts.home_run_projection(spark, sample_dir)
    rates_sql = f"""
        WITH years AS ({YEARLY_HR_RATES_SQL})
        SELECT a.player_id, a.rate, b.rate, b.ab
        FROM years a LEFT JOIN years b ON b.player_id = a.player_id AND b.year_id = 2025
        WHERE a.year_id = 2024
    """
    observed_rates = run_query(sample_dir, rates_sql)
    assert_rows_equal(
        result.drop("projected_rate"), [row[:3] for row in observed_rates]
    )

    players = result.toPandas()
    assert players.projected_rate.between(0, 1).all()
    players = players.dropna()
    at_bats = players.player_id.map({row[0]: row[3] for row in observed_rates})

    def weighted_mse(predicted: pd.Series) -> float:
        return np.average((predicted - players.actual_rate) ** 2, weights=at_bats)

    assert weighted_mse(players.projected_rate) < 0.85 * weighted_mse(players.last_rate)


def test_style_clusters_meet_explained_variance_threshold(spark, sample_dir):
    result = forecasts.batter_style_clusters(spark, sample_dir)
    assert_rows_equal(result.drop("style"), run_query(sample_dir, PROFILES_SQL))

    batters = result.toPandas()
    rates = batters[list(batter_profiles.RATES)]
    z_scores = (rates - rates.mean()) / rates.std()
    residuals = z_scores - z_scores.groupby(batters["style"]).transform("mean")
    assert set(batters["style"]) == {0, 1, 2, 3}
    assert (residuals**2).sum().sum() <= 0.6 * (z_scores**2).sum().sum()


def test_similar_batters_are_exact_nearest_neighbours(spark, sample_dir):
    profiles = run_query(sample_dir, PROFILES_SQL)
    ids = [row[0] for row in profiles]
    points = np.array([row[2:] for row in profiles])
    expected = []
    for index, point in enumerate(points):
        distances = np.sqrt(((points - point) ** 2).sum(axis=1))
        nearest = [
            neighbour
            for neighbour in np.argsort(distances, kind="stable")[:6]
            if neighbour != index
        ]
        expected += [
            (ids[index], rank, ids[neighbour], distances[neighbour])
            for rank, neighbour in enumerate(nearest[:5], start=1)
        ]
    assert_rows_equal(forecasts.similar_batters(spark, sample_dir), expected)


def test_win_probabilities_are_independent_of_holdout_labels_and_partitioning(
    spark, small_dir
):
    plays, games = read_tables(spark, small_dir, "plays", "game_info")
    is_holdout = F.col("season") == 2025
    flipped_games = games.withColumns(
        {
            "vruns": F.when(is_holdout, F.col("hruns")).otherwise(F.col("vruns")),
            "hruns": F.when(is_holdout, F.col("vruns")).otherwise(F.col("hruns")),
        }
    )
    baseline = win_chance.predict_home_wins(plays, games, 2025)
    perturbed = win_chance.predict_home_wins(plays.repartition(5), flipped_games, 2025)
    assert collect_sorted_rows(baseline.drop("home_won")) == collect_sorted_rows(
        perturbed.drop("home_won")
    )


def test_strikeout_probabilities_are_independent_of_holdout_labels_and_partitioning(
    spark, small_dir
):
    plays = read_table(spark, small_dir, "plays")
    flipped_label = F.when(F.col("season") == 2025, 1 - F.col("k")).otherwise(
        F.col("k")
    )
    baseline = strikeouts.predict_strikeouts(plays, 2025)
    perturbed = strikeouts.predict_strikeouts(
        plays.withColumn("k", flipped_label).repartition(5), 2025
    )
    assert collect_sorted_rows(baseline.drop("struck_out")) == collect_sorted_rows(
        perturbed.drop("struck_out")
    )


def test_projections_are_independent_of_future_years_and_partitioning(spark, small_dir):
    season_batting, people = read_tables(spark, small_dir, "season_batting", "people")
    baseline = home_runs.project_home_runs(season_batting, people, 2024)
    perturbed = home_runs.project_home_runs(
        season_batting.where("year_id < 2025").repartition(5), people, 2024
    )
    assert collect_sorted_rows(baseline.drop("actual_rate")) == collect_sorted_rows(
        perturbed.drop("actual_rate")
    )


def test_style_clusters_are_independent_of_partitioning(spark, small_dir):
    profiles = batter_profiles.career_profiles(read_table(spark, small_dir, "batting"))
    baseline, repartitioned = map(
        batter_profiles.with_styles, [profiles, profiles.repartition(5, "pa")]
    )
    assert collect_sorted_rows(baseline) == collect_sorted_rows(repartitioned)


@pytest.mark.parametrize("earlier_seasons", [[], [2024]])
def test_play_models_handle_empty_or_single_class_training_data_and_nulls(
    spark, earlier_seasons
):
    games = [
        {"gid": f"g{season}", "season": season} for season in [*earlier_seasons, 2025]
    ]
    plays = table(spark, "plays", games, pn=1, pa=1, k=1, batter="b", pitcher="p")
    game_info = table(spark, "game_info", games, vruns=0, hruns=1)
    [(_, _, _, p_home_win)] = collect_sorted_rows(
        win_chance.predict_home_wins(plays, game_info, 2025)
    )
    [(_, _, _, p_strikeout)] = collect_sorted_rows(
        strikeouts.predict_strikeouts(plays, 2025)
    )
    assert 0 < p_home_win < 1 and 0 < p_strikeout < 1


def test_projection_handles_missing_history_and_person_record(spark):
    season_batting = table(
        spark,
        "season_batting",
        [{"player_id": "a", "year_id": 2024, "ab": 10, "hr": 1}],
    )
    projected = home_runs.project_home_runs(
        season_batting, table(spark, "people", []), 2024
    )
    assert_rows_equal(projected, [("a", 0.1, None, 0.1)])


@pytest.mark.parametrize("n_kinds", [0, 1, 2])
def test_fewer_distinct_profiles_than_clusters(spark, n_kinds):
    rows = [
        (f"{profile}-{i}", profile / 10, 0.1, 0.2, 0.0)
        for profile in range(n_kinds)
        for i in range(3)
    ]
    clustered = batter_profiles.with_styles(create_df(spark, PROFILE_SCHEMA, rows))
    assert_rows_equal(
        clustered.select("k_rate", "style").distinct(),
        [(k / 10, k) for k in range(n_kinds)],
    )
