"""Jobs that compute totals, leaderboards and other baseball statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressbox.analytics import (
    aging,
    baserunning,
    batting,
    estimates,
    fielding,
    pitch_counts,
    pitching,
    register,
    run_values,
    streaks,
    teammates,
    teams,
    win_values,
)
from pressbox.plans.lookups import CLUB, LAST_DECADE
from pressbox.sources.accessors import GameTables
from pressbox.sources.readers import read_table, read_tables


def top_home_run_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten batters with the most regular-season home runs from 2015 to 2024."""
    game_tables = GameTables.at(spark, data_dir, check_seasons=False)
    return batting.home_run_leaders(game_tables, LAST_DECADE, count=10)


def player_season_batting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batter's season totals, standard rate stats and home run rank."""
    return batting.season_batting_stats(read_table(spark, data_dir, "batting"))


def totals_by_game_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each season's home run total across game type and stat type filters."""
    return batting.home_runs_by_filter(read_table(spark, data_dir, "batting"))


def per_season_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count batting rows and home runs per season from 2015 to 2024 to sanity-check a load."""
    game_tables = GameTables.at(spark, data_dir, check_seasons=False)
    return batting.season_row_counts(game_tables.load("batting", LAST_DECADE))


def official_record_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare best-estimate season totals with the official totals."""
    return batting.official_totals(read_table(spark, data_dir, "batting"))


def platoon_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batter's career splits by pitcher handedness."""
    return batting.splits_by_pitcher_hand(read_table(spark, data_dir, "plays"))


def baserunning_advancement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each runner's steals and extra bases on hits per season with the average runner's."""
    return baserunning.runner_advancement(read_table(spark, data_dir, "plays"))


def batting_aging_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute aging curves for hit, home run, walk and strikeout rates."""
    return aging.aging_curves(*read_tables(spark, data_dir, "season_batting", "people"))


def hitting_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each batter's longest hitting streak per season."""
    return streaks.longest_hitting_streaks(read_table(spark, data_dir, "batting"))


def pitching_season_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pitcher's season record, earned run average and baserunners per inning."""
    return pitching.season_pitching_stats(read_table(spark, data_dir, "pitching"))


def pitcher_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days of rest and batters faced in the previous 7 and 30 days for each appearance."""
    return pitching.rolling_workloads(
        read_table(spark, data_dir, "pitching"), spans=(7, 30)
    )


def no_hit_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all no-hitters and perfect games, with their pitchers."""
    return pitching.no_hitters(*read_tables(spark, data_dir, "batting", "pitching"))


def fielding_season_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fielder's season stats per position and flag the primary position."""
    return fielding.season_fielding_stats(read_table(spark, data_dir, "fielding"))


def crosswalk_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each regular-season batting line with the player's register ID and name."""
    columns = ["gid", "id", "team", "season", "b_ab", "b_h", "b_hr"]
    batting_lines = GameTables.at(spark, data_dir).batting(
        all_seasons=True, columns=columns
    )
    return register.with_register_ids(
        batting_lines, read_table(spark, data_dir, "people")
    )


def career_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's career batting totals, name and best home run season."""
    return register.careers(*read_tables(spark, data_dir, "season_batting", "people"))


def season_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five per league and season in home runs, hits, runs batted in and steals."""
    tables = read_tables(spark, data_dir, "season_batting", "people")
    return register.leaderboards(*tables, stats=("hr", "h", "rbi", "sb"), places=5)


def team_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute season standings and expected winning percentage from runs scored and allowed."""
    return teams.standings(read_table(spark, data_dir, "game_info"))


def park_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three-season park factors from scoring in each team's home and road games."""
    return teams.home_scoring_factors(read_table(spark, data_dir, "game_info"), years=3)


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each season's teams by run differential, adjusted for strength of schedule."""
    return teams.strength_ratings(
        read_table(spark, data_dir, "game_info"), prior_games=10.0
    )


def run_expectancy_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean runs from each base-out state to the end of the half-inning, per season."""
    return run_values.run_expectancy(read_table(spark, data_dir, "plays"))


def batter_run_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected runs added per batter and season."""
    return run_values.runs_added(read_table(spark, data_dir, "plays"))


def markov_run_expectancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected runs per team and state using 20 Markov steps over observed transitions."""
    return run_values.markov_expectancy(read_table(spark, data_dir, "plays"), steps=20)


def win_probability_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute win probability added (WPA) per batter and season."""
    return win_values.win_chances_added(
        *read_tables(spark, data_dir, "plays", "game_info")
    )


def count_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize batter behavior and plate appearance outcomes by ball-strike count."""
    return pitch_counts.outcomes_by_count(read_table(spark, data_dir, "plays"))


def approx_distinct_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct batters, pitchers and matchups per season."""
    return estimates.approx_matchup_counts(read_table(spark, data_dir, "plays"))


def approx_start_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of starting pitchers' pitch counts per season."""
    return estimates.starter_pitch_count_quantiles(
        *read_tables(spark, data_dir, "plays", "pitching")
    )


def frequent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the event strings that each account for at least 1% of all plays."""
    return estimates.common_events(read_table(spark, data_dir, "plays"), min_share=0.01)


def teammate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all players into connected components of the teammate graph."""
    return teammates.teammate_networks(read_table(spark, data_dir, "all_players"))


def teammate_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute degrees of separation from the lowest-ID player on the team's 2025 roster."""
    game_tables = GameTables.at(spark, data_dir)
    source_player = game_tables.all_players(2025, team=CLUB).agg(F.min("id")).dropna()
    return teammates.degrees_of_separation(game_tables.all_players(), source_player)
