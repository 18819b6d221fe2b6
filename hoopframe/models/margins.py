"""Ridge regression of game margin on the venue and both teams' pregame performance."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopframe.columns import TEAM_SEASON
from hoopframe.functions.basketball import margin, venue_sign
from hoopframe.functions.numeric import double_sql, means
from hoopframe.operators.form import TEAM_DAY, pregame_means
from hoopframe.operators.games import drop_same_team_games, to_team_games
from hoopframe.operators.joins import team_join_keys, lookup_join
from hoopframe.operators.updates import GAME_KEY

# After this many games, a team's current and previous seasons are weighted equally.
SHRINKAGE_GAMES = 5

# The predictors and the prior weights that the fit shrinks towards.
PRIOR_WEIGHTS = {"venue": 3.0, "form": 1.0, "fading_history": 0.5, "history": 0.0}
TEAM_PREDICTORS = ("form", "fading_history", "history")

# The L2 penalty is added to the summed squared error, so its effect decreases with more games.
L2_PENALTY = 100.0


def build_game_examples(games: DataFrame) -> DataFrame:
    """Return the margin and predictors, relative to ``team_a``, for each game with both scores.

    To avoid leakage, predictors use only the venue and results from earlier days and seasons.
    """
    team_games = (
        to_team_games(drop_same_team_games(games))
        .withColumns({"margin": margin(), "venue": venue_sign("team_loc")})
        .filter("margin IS NOT NULL")
    )
    last_season = team_games.groupBy(
        F.expr("try_add(season, 1) AS season"), "team_id"
    ).agg(F.avg("margin").alias("last_margin"))
    current_season_weight = f"n_prior / (n_prior + {SHRINKAGE_GAMES})"
    pregame_features = (
        pregame_means(team_games, {"margin_so_far": "margin"})
        .join(last_season, list(TEAM_SEASON), "left")
        .fillna(0, ["margin_so_far", "last_margin"])
        .selectExpr(
            *TEAM_DAY,
            f"struct({current_season_weight} * margin_so_far AS form,"
            f" (1 - {current_season_weight}) * last_margin AS fading_history, last_margin AS history) AS known",
        )
    )
    examples = (
        team_games.filter("team_id < opp_id")
        .withColumnsRenamed({"team_id": "team_a", "opp_id": "team_b"})
        .groupBy(*GAME_KEY)
        .agg(*means(["margin", "venue"]))
    )
    for side in ("a", "b"):
        join_keys = {**team_join_keys(f"team_{side}"), "day_num": "day_num"}
        examples = lookup_join(
            examples, pregame_features.withColumnRenamed("known", side), join_keys
        )
    diff_exprs = [f"a.{name} - b.{name} AS {name}" for name in TEAM_PREDICTORS]
    return examples.selectExpr(*GAME_KEY, "margin", "venue", *diff_exprs)


def fit_weights(examples: DataFrame) -> dict[str, float]:
    """Fit the predictor weights in a single pass. Works with any number of examples."""
    columns = [*PRIOR_WEIGHTS, "margin"]
    moment_exprs = [
        f"coalesce(sum({a} * {b}), 0D)" for a in PRIOR_WEIGHTS for b in columns
    ]
    moments = np.reshape(
        list(examples.selectExpr(*moment_exprs).first()), (-1, len(columns))
    )
    weights = np.linalg.solve(
        moments[:, :-1] + L2_PENALTY * np.eye(len(PRIOR_WEIGHTS)),
        moments[:, -1] + L2_PENALTY * np.array(list(PRIOR_WEIGHTS.values())),
    )
    return dict(zip(PRIOR_WEIGHTS, weights.tolist(), strict=True))


def predict_margins(examples: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """Return the actual and predicted margin for each game."""
    prediction_sql = " + ".join(
        f"{double_sql(weight)} * {name}" for name, weight in weights.items()
    )
    return examples.selectExpr(
        *GAME_KEY, "margin", f"{prediction_sql} AS predicted_margin"
    )
