"""Tournament operators: the field, seeds, win counts and performance relative to seed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopframe.columns import LABEL, TEAM_SEASON
from hoopframe.functions.basketball import margin, seed_number
from hoopframe.operators.joins import lookup_join, join_both_teams


def field(tourney_seeds: DataFrame) -> DataFrame:
    """Return the distinct tournament teams for each season."""
    return tourney_seeds.select(*TEAM_SEASON).distinct()


def parse_seed_numbers(tourney_seeds: DataFrame) -> DataFrame:
    """Return each tournament team's seed code and parsed number (null if the code has none)."""
    return (
        tourney_seeds.groupBy(*TEAM_SEASON)
        .agg(F.min("seed_code").alias("seed_code"))
        .withColumn("seed_number", seed_number("seed_code"))
    )


def with_tourney_wins(team_seasons: DataFrame, tourney_results: DataFrame) -> DataFrame:
    """Add the label column: the count of that season's result rows with the team as winner."""
    wins = tourney_results.groupBy("season", F.col("w_team_id").alias("team_id")).agg(
        F.count("*").alias(LABEL)
    )
    labelled = team_seasons.join(wins, list(TEAM_SEASON), "left")
    return labelled.withColumn(LABEL, F.coalesce(LABEL, F.lit(0)))


def with_results_flag(df: DataFrame, tourney_results: DataFrame) -> DataFrame:
    """Add ``has_results`` to distinguish zero wins from a tournament not yet played."""
    played_seasons = tourney_results.select(
        "season", F.lit(True).alias("has_results")
    ).distinct()
    return lookup_join(df, played_seasons, ["season"]).fillna({"has_results": False})


def filter_played_seasons(df: DataFrame, tourney_results: DataFrame) -> DataFrame:
    """Filter to seasons with at least one tournament result."""
    return lookup_join(
        df, tourney_results.select("season").distinct(), ["season"], "left_semi"
    )


def compute_seed_matchup_stats(
    seeds: DataFrame, tourney_results: DataFrame
) -> DataFrame:
    """Compute the upset rate and the better seed's mean margin for each pair of different seeds."""
    games = join_both_teams(
        tourney_results, seeds.selectExpr(*TEAM_SEASON, "seed_number AS seed")
    )
    is_upset = F.col("w_seed") > F.col("l_seed")
    return (
        games.filter("w_seed <> l_seed")
        .groupBy(
            F.least("w_seed", "l_seed").alias("better_seed"),
            F.greatest("w_seed", "l_seed").alias("worse_seed"),
        )
        .agg(
            F.count("*").alias("n_games"),
            F.count_if(is_upset).alias("n_upsets"),
            F.avg(is_upset.cast("int")).alias("upset_rate"),
            F.avg(F.when(is_upset, margin("l", "w")).otherwise(margin("w", "l"))).alias(
                "mean_margin"
            ),
        )
    )


def compute_wins_above_seed(seeds: DataFrame, tourney_results: DataFrame) -> DataFrame:
    """Compare each team's all-time tournament wins with expected wins (mean wins per seed)."""
    appearances = filter_played_seasons(
        with_tourney_wins(seeds.filter("seed_number IS NOT NULL"), tourney_results),
        tourney_results,
    )
    mean_wins_by_seed = appearances.groupBy("seed_number").agg(
        F.avg(LABEL).alias("par")
    )
    return (
        lookup_join(appearances, mean_wins_by_seed, ["seed_number"])
        .groupBy("team_id")
        .agg(
            F.count("*").alias("n_entries"),
            F.sum(LABEL).alias("total_wins"),
            F.sum("par").alias("expected_wins"),
        )
        .withColumn("wins_above", F.expr("total_wins - expected_wins"))
    )
