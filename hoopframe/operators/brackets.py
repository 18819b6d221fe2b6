"""Single-elimination brackets: possible matchups, draws and advancement probabilities."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hoopframe.columns import FEATURES, TEAM_SEASON
from hoopframe.functions.basketball import game_key, seed_number
from hoopframe.functions.numeric import as_double_array, logistic
from hoopframe.operators.joins import team_join_keys, lookup_join
from hoopframe.operators.pairing import pairs_within_groups
from hoopframe.sources.scratch import LoopState, materialize

BRACKET_KEY = ("season", "bracket_id")
ENTRANT_KEY = (*BRACKET_KEY, "leaf")
PAIRING_KEY = ("season", "team_a", "team_b")

# Regions, and seed lines within a region, in top-to-bottom draw order. Adjacent entries play first.
REGIONS = "WXYZ"
SEED_LINE_ORDER = (1, 16, 8, 9, 5, 12, 4, 13, 6, 11, 3, 14, 7, 10, 2, 15)

# The stage reached after the play-in games and after each subsequent win.
BRACKET_STAGES = (
    "last_64",
    "last_32",
    "last_16",
    "last_8",
    "last_4",
    "final",
    "champion",
)


def bracket_pairings(team_seasons: DataFrame, tourney_seeds: DataFrame) -> DataFrame:
    """Return all pairs of the given teams within each bracket, with ``team_a < team_b``."""
    brackets = tourney_seeds.select(*BRACKET_KEY, "team_id").distinct()
    pairs = pairs_within_groups(
        team_seasons.join(brackets, list(TEAM_SEASON)), BRACKET_KEY, "team_id"
    )
    return pairs.withColumnsRenamed({"team_id_a": "team_a", "team_id_b": "team_b"})


def matchup_features(
    features: DataFrame, tourney_seeds: DataFrame, tourney_results: DataFrame
) -> DataFrame:
    """Return feature differences (``a - b``) and head-to-head wins for every possible matchup."""
    teams = features.select(*TEAM_SEASON, as_double_array(FEATURES).alias("values"))
    outcomes = (
        tourney_results.withColumns(game_key())
        .groupBy(*PAIRING_KEY)
        .agg(
            F.expr("count_if(w_team_id = team_a) AS a_wins"),
            F.expr("count_if(w_team_id = team_b) AS b_wins"),
        )
    )
    feature_diffs = F.zip_with("values_a", "values_b", lambda a, b: a - b)
    return (
        bracket_pairings(teams, tourney_seeds)
        .withColumn("feature_gaps", feature_diffs)
        .join(outcomes, list(PAIRING_KEY), "left")
        .select(*BRACKET_KEY, "team_a", "team_b", "feature_gaps", "a_wins", "b_wins")
        .fillna(0, ["a_wins", "b_wins"])
    )


def build_draw(tourney_seeds: DataFrame) -> DataFrame:
    """Assign each entrant a ``slot`` (0 to 63 from the top) and a ``seat`` index within that slot.

    Teams that share a slot compete in a play-in. A team whose seed code has no valid seed line
    fills a vacancy in its region: first a play-in missing its second team, then the weakest empty
    seed line. If no vacancy remains, it joins the play-in for the last seed line.
    """
    entrants = _parse_seed_codes(tourney_seeds)
    fill_rank = F.row_number().over(
        Window.partitionBy(*BRACKET_KEY, "region", "slot").orderBy("team_id")
    )
    eligible_vacancies = F.filter(
        "vacancies",
        lambda vacancy: F.isnull("region") | (vacancy["region"] == F.col("region")),
    )
    vacant_slot = F.try_element_at(eligible_vacancies, "turn")["slot"]
    fallback_slot = _slot(F.coalesce("region", F.lit(0)), F.lit(max(SEED_LINE_ORDER)))
    seat = (
        F.row_number().over(Window.partitionBy(*BRACKET_KEY, "slot").orderBy("team_id"))
        - 1
    )
    return (
        lookup_join(
            entrants.withColumn("turn", fill_rank), _vacant_slots(entrants), BRACKET_KEY
        )
        .withColumn("slot", F.coalesce("slot", vacant_slot, fallback_slot))
        .select(*BRACKET_KEY, "team_id", "slot", seat.alias("seat"))
    )


def normalize_published_draw(tourney_draw: DataFrame) -> DataFrame:
    """Convert a published 128-position draw to the ``build_draw`` schema.

    Each pair of adjacent positions forms a play-in.
    """
    draw = tourney_draw.selectExpr(
        *BRACKET_KEY, "team_id", "shiftright(slot, 1) AS slot", "slot & 1 AS seat"
    )
    return draw.distinct()


def with_advancement_probabilities(entrants: DataFrame) -> DataFrame:
    """Add ``chances``: each entrant's exact probability of reaching each of ``BRACKET_STAGES``.

    The probability of winning a round is the sum, over all possible opponents, of the probability
    that the opponent reaches the round times the probability of beating it. A team with no
    possible opponent gets a bye.

    Args:
        entrants: A draw, with each team's ``strength`` in log odds.
    """
    draw = materialize(entrants)
    play_in_steps = (draw.agg(F.max("seat")).first()[0] or 0).bit_length()
    teams = draw.withColumns(
        {
            "leaf": F.expr(f"shiftleft(slot, {play_in_steps}) + seat"),
            "chances": F.lit([1.0]),
        }
    )
    matchups = materialize(
        _possible_matchups(teams.select(*ENTRANT_KEY, "strength")), partition_by="step"
    )

    state = LoopState(entrants.sparkSession)
    for step in range(1, play_in_steps + len(BRACKET_STAGES)):
        reach_probs = teams.selectExpr(
            *BRACKET_KEY, "leaf AS rival", "element_at(chances, -1) AS alive"
        )
        win_probs = (
            lookup_join(
                matchups.filter(F.col("step") == step),
                reach_probs,
                [*BRACKET_KEY, "rival"],
            )
            .groupBy(*ENTRANT_KEY)
            .agg(F.expr("sum(alive * beats) AS survives"))
        )
        advance_prob = F.expr("element_at(chances, -1) * coalesce(survives, 1)")
        teams = state.advance(
            teams.join(win_probs, list(ENTRANT_KEY), "left")
            .withColumn("chances", F.array_append("chances", advance_prob))
            .drop("survives")
        )
    stage_probs = F.slice("chances", play_in_steps + 1, len(BRACKET_STAGES))
    return teams.select(*draw.columns, stage_probs.alias("chances"))


def advancement_odds(entrant_probs: DataFrame) -> DataFrame:
    """Unpivot the output of ``with_advancement_probabilities`` to one row per entrant and stage."""
    stack_args = ", ".join(
        f"{index + 1}, '{stage}', chances[{index}]"
        for index, stage in enumerate(BRACKET_STAGES)
    )
    return entrant_probs.selectExpr(
        *BRACKET_KEY,
        "team_id",
        f"stack({len(BRACKET_STAGES)}, {stack_args}) AS (stage_no, stage, probability)",
    )


def best_picks(entrant_probs: DataFrame) -> DataFrame:
    """Pick the winner of every game to maximize the bracket's expected points.

    Points double each round, and a picked team must also be picked in all its earlier games. A
    bottom-up pass computes the maximum expected points of each subtree if a given entrant is picked
    to win it. A top-down pass keeps the parent round's pick if it is in the subtree, and otherwise
    selects the subtree's best entrant. A bracket has at most 128 entrants, and all windows share
    one shuffle by bracket.

    Args:
        entrant_probs: Output of ``with_advancement_probabilities`` for a draw from
            ``normalize_published_draw``.
    """
    rounds = range(1, len(BRACKET_STAGES) + 1)
    teams = entrant_probs.repartition(*BRACKET_KEY).selectExpr(
        *BRACKET_KEY, "team_id", "2 * slot + seat AS slot", "chances", "0D AS worth_0"
    )
    for round_no in rounds:
        half, points = F.expr(f"shiftright(slot, {round_no - 1}) & 1"), F.col(
            f"worth_{round_no - 1}"
        )
        upper, lower = (
            F.max(F.when(half == side, points)).over(_round_window(round_no))
            for side in (0, 1)
        )
        gain = f"rival_{round_no} + {2 ** (round_no - 1)} * chances[{round_no - 1}]"
        teams = teams.withColumn(
            f"rival_{round_no}", F.when(half == 0, lower).otherwise(upper)
        )
        teams = teams.withColumn(
            f"worth_{round_no}", points + F.expr(f"coalesce({gain}, 0)")
        )

    teams = teams.withColumn("last_round", F.lit(0))
    for round_no in reversed(rounds):
        order_by = [F.desc("last_round"), F.desc(f"worth_{round_no}"), "slot"]
        is_picked = F.row_number().over(_round_window(round_no).orderBy(*order_by)) == 1
        teams = teams.withColumn(
            "last_round", F.greatest("last_round", F.when(is_picked, round_no))
        )

    stack_args = ", ".join(f"{round_no}, rival_{round_no}" for round_no in rounds)
    return (
        teams.selectExpr(
            "*", f"stack({len(rounds)}, {stack_args}) AS (round_no, rival)"
        )
        .filter("round_no <= last_round AND rival IS NOT NULL")
        .selectExpr(
            *BRACKET_KEY,
            "round_no",
            "shiftright(slot, round_no) AS game_no",
            "slot",
            "team_id",
            "chances[round_no - 1] AS advance_probability",
            "shiftleft(1, round_no - 1) AS points",
        )
    )


def with_outcomes(
    picks: DataFrame, tourney_draw: DataFrame, results: DataFrame
) -> DataFrame:
    """Add ``is_right``: whether the pick beat a team from the other half of the game's subtree.

    The flag is null if the season has no results yet.
    """
    loser_slots = tourney_draw.selectExpr(
        *BRACKET_KEY, "team_id", "slot AS l_slot"
    ).distinct()
    defeated_slots = (
        lookup_join(results, loser_slots, team_join_keys("l_team_id"), "inner")
        .groupBy(*BRACKET_KEY, F.col("w_team_id").alias("team_id"))
        .agg(F.collect_set("l_slot").alias("beaten"))
    )
    played_seasons = results.selectExpr("season", "true AS is_played").distinct()
    win_condition = (
        "exists(beaten, other -> shiftright(other ^ slot, round_no - 1) = 1) IS true"
    )
    joined = lookup_join(
        lookup_join(picks, defeated_slots, [*BRACKET_KEY, "team_id"]),
        played_seasons,
        ["season"],
    )
    return joined.selectExpr(
        *picks.columns, f"IF(is_played, {win_condition}, NULL) AS is_right"
    )


def _round_window(round_no: int) -> WindowSpec:
    """Return a window over the entrants that can reach the same game in the given round."""
    return Window.partitionBy(*BRACKET_KEY, F.shiftright("slot", round_no))


def _slot(region: Column, seed_line: Column) -> Column:
    """Return the slot for a region and seed line, or null if either is unknown."""
    offset = F.nullifzero(F.array_position(F.lit(list(SEED_LINE_ORDER)), seed_line)) - 1
    return region * len(SEED_LINE_ORDER) + offset


def _parse_seed_codes(tourney_seeds: DataFrame) -> DataFrame:
    region_code = F.expr("upper(left(trim(seed_code), 1))")
    return (
        tourney_seeds.select(*BRACKET_KEY, "team_id", "seed_code")
        .distinct()
        .withColumn("plays_in", F.col("seed_code").rlike("[0-9][abAB]"))
        .withColumn(
            "region",
            F.nullifzero(F.array_position(F.lit(list(REGIONS)), region_code)) - 1,
        )
        .withColumn("slot", _slot(F.col("region"), seed_number("seed_code")))
    )


def _vacant_slots(entrants: DataFrame) -> DataFrame:
    """Collect the slots missing a team in each bracket's regions, sorted by fill priority."""
    slots = (
        entrants.select(*BRACKET_KEY, "region")
        .dropna()
        .distinct()
        .withColumn("line", F.explode(F.lit(list(SEED_LINE_ORDER))))
        .withColumn("slot", _slot(F.col("region"), F.col("line")))
    )
    occupied_slots = entrants.groupBy(*BRACKET_KEY, "slot").agg(
        F.expr("count(*) = 1 AND any(plays_in) AS half_empty")
    )
    sort_key = F.expr("struct(half_empty IS NULL, -line, region, slot)")
    return (
        slots.join(occupied_slots, [*BRACKET_KEY, "slot"], "left")
        .filter("half_empty IS NOT false")
        .groupBy(*BRACKET_KEY)
        .agg(F.sort_array(F.collect_list(sort_key)).alias("vacancies"))
    )


def _possible_matchups(entrants: DataFrame) -> DataFrame:
    """Return every possible matchup in both directions, with its win probability.

    The highest bit in which two leaf indices differ gives the step at which the teams meet.
    """
    return (
        pairs_within_groups(entrants, BRACKET_KEY, "leaf")
        .withColumn("a_wins", logistic("strength_a - strength_b"))
        .selectExpr(
            *BRACKET_KEY,
            "length(bin(leaf_a ^ leaf_b)) AS step",
            "stack(2, leaf_a, leaf_b, a_wins, leaf_b, leaf_a, 1 - a_wins) AS (leaf, rival, beats)",
        )
    )
