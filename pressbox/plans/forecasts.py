"""Jobs that score the 2025 season with models trained on earlier seasons, and compare batters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pressbox.models import batter_profiles, home_runs, strikeouts, win_chance
from pressbox.sources.readers import read_table, read_tables

SCORED_SEASON = 2025


def win_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the home team's win probability before each play of the scored season."""
    tables = read_tables(spark, data_dir, "plays", "game_info")
    return win_chance.predict_home_wins(*tables, SCORED_SEASON)


def strikeout_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the strikeout probability for each plate appearance of the scored season."""
    return strikeouts.predict_strikeouts(
        read_table(spark, data_dir, "plays"), SCORED_SEASON
    )


def home_run_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's projected and actual home-run rates for the scored season."""
    tables = read_tables(spark, data_dir, "season_batting", "people")
    return home_runs.project_home_runs(*tables, last_year=SCORED_SEASON - 1)


def batter_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster batters into four styles by their career rates."""
    profiles = batter_profiles.career_profiles(read_table(spark, data_dir, "batting"))
    return batter_profiles.with_styles(profiles, n_styles=4)


def similar_batters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each batter's five nearest neighbours by career rates."""
    profiles = batter_profiles.career_profiles(read_table(spark, data_dir, "batting"))
    return batter_profiles.find_similar_batters(profiles, count=5)
