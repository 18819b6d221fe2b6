"""Logistic regression of tournament game outcomes on the two teams' feature differences.

The model is linear in the differences, so it reduces to one strength score per team. A matchup
then needs two scalars instead of two feature rows, and its win probabilities always sum to 1.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopframe.columns import TEAM_SEASON
from hoopframe.functions.numeric import dot_product, double_array, logistic
from hoopframe.operators.brackets import BRACKET_KEY, bracket_pairings
from hoopframe.operators.joins import join_both_teams
from hoopframe.operators.scaling import Scaler
from hoopframe.operators.schedule import MATCHUP_KEY
from hoopframe.sources.scratch import materialize

# The L2 penalty is added to the summed log loss, so its effect decreases with more games.
L2_PENALTY = 100.0


@dataclass(frozen=True)
class MatchupModel:
    """Model of team strength in log odds, as a weighted sum of feature z-scores."""

    scaler: Scaler
    weights: tuple[float, ...]

    @classmethod
    def fit(cls, training: DataFrame, tourney_results: DataFrame) -> MatchupModel:
        """Fit on games between the training teams. All weights are zero if there are no games."""
        scaler = Scaler.fit(training)
        points = scaler.with_point(training).select(*TEAM_SEASON, "point")
        games = join_both_teams(tourney_results.select(*MATCHUP_KEY).distinct(), points)
        # Each game yields two examples: a win, and a loss with the feature differences negated.
        sign = F.expr("2 * label - 1")
        examples = materialize(
            games.withColumn("label", F.expr("explode(array(1D, 0D))")).select(
                "label",
                F.zip_with("w_point", "l_point", lambda a, b: sign * (a - b)).alias(
                    "gaps"
                ),
            )
        )
        n_examples = examples.count()
        if not n_examples:
            return cls(scaler, (0.0,) * len(scaler.features))
        estimator = LogisticRegression(
            fitIntercept=False, regParam=L2_PENALTY / n_examples, tol=1e-5
        )
        model = estimator.fit(
            examples.withColumn("features", array_to_vector(F.col("gaps")))
        )
        return cls(scaler, tuple(model.coefficients.toArray().tolist()))

    def strengths(self, features: DataFrame) -> DataFrame:
        """Return the ``strength`` for each team and season."""
        strength = dot_product("point", double_array(self.weights))
        return self.scaler.with_point(features).select(
            *TEAM_SEASON, strength.alias("strength")
        )


def win_probabilities(strengths: DataFrame, tourney_seeds: DataFrame) -> DataFrame:
    """Return the probability that ``team_a`` beats ``team_b`` for each team pair in a bracket."""
    probability = logistic("strength_a - strength_b").alias("a_win_probability")
    return bracket_pairings(strengths, tourney_seeds).select(
        *BRACKET_KEY, "team_a", "team_b", probability
    )


def log_loss(strengths: DataFrame, tourney_results: DataFrame) -> float | None:
    """Return the mean log loss over distinct games, or None if there are no games to score."""
    games = join_both_teams(tourney_results.select(*MATCHUP_KEY).distinct(), strengths)
    valid_games = games.filter("w_team_id <> l_team_id")
    return valid_games.agg(F.avg(-F.ln(logistic("w_strength - l_strength")))).first()[0]
