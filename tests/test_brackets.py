"""Tests for bracket draws, advancement probabilities and picks."""

import random
from collections import defaultdict
from pathlib import Path

from pytest import approx

from hoopframe.operators.brackets import (
    BRACKET_STAGES,
    advancement_odds,
    best_picks,
    build_draw,
    normalize_published_draw,
    with_advancement_probabilities,
    with_outcomes,
)
from hoopframe.plans import forecasts
from hoopframe.sources.schemas import LEAGUE_TABLE_SCHEMAS
from hoopframe.sources.scratch import create_small_dataframe
from tests.compare import by_key
from tests.leagues import make_dataframe, game


def make_seeds(spark, codes):
    rows = [(2015, code, team, 1) for team, code in enumerate(codes)]
    return make_dataframe(spark, "tourney_seeds", rows + rows[:1])


def get_draw_slots(spark, codes):
    return [
        row.slot
        for _, row in sorted(
            by_key(build_draw(make_seeds(spark, codes)), "team_id").items()
        )
    ]


def test_seed_codes_map_to_slots_regardless_of_formatting(spark):
    assert get_draw_slots(spark, ["W01", " w16a ", "W16b (rev 2)", "X1", "Z15"]) == [
        0,
        1,
        1,
        16,
        63,
    ]


def test_seed_code_without_number_gets_vacant_slot_in_region(spark):
    other_codes = [f"X{seed:02}" for seed in range(1, 17) if seed != 9]
    assert get_draw_slots(spark, ["X", "W", "W11a", *other_codes])[:3] == [19, 9, 9]
    assert get_draw_slots(spark, ["X", "X09", *other_codes])[0] == 17


def test_advancement_odds_match_exhaustive_enumeration(spark):
    codes = ["W01", "W16a", "W16b", "W16", "W08", "W02", "X01", "Z03"]
    tree = (((((0, ((1, 2), 3)), 4), 5), 6), 7)

    def win_probability(a, b):
        return (a % 3 + 1) / (a % 3 + b % 3 + 2)

    def enumerate_outcomes(node):
        """Return (winner, probability) for every possible outcome of a bracket subtree."""
        if isinstance(node, int):
            return [(node, 1.0)]
        return [
            (winner, p * q * win_probability(winner, loser))
            for a, p in enumerate_outcomes(node[0])
            for b, q in enumerate_outcomes(node[1])
            for winner, loser in ((a, b), (b, a))
        ]

    entrants_df = build_draw(make_seeds(spark, codes)).selectExpr(
        "*", "ln(team_id % 3 + 1) AS strength"
    )
    odds = by_key(
        advancement_odds(with_advancement_probabilities(entrants_df)),
        "team_id",
        "stage",
    )
    for stage, subtree in (
        ("champion", tree),
        ("last_4", tree[0][0]),
        ("last_64", ((1, 2), 3)),
    ):
        expected = defaultdict(float)
        for winner, probability in enumerate_outcomes(subtree):
            expected[winner] += probability
        assert {team: odds[team, stage].probability for team in expected} == approx(
            expected
        )
    assert odds[7, "final"].probability == 1


def test_predicted_odds_cover_every_stage_without_published_draw(
    spark, sample_dir, tmp_path
):
    for name in LEAGUE_TABLE_SCHEMAS:
        (tmp_path / f"{name}.parquet").symlink_to(Path(sample_dir, f"{name}.parquet"))
    odds = (
        forecasts.bracket_advancement_odds(spark, str(tmp_path)).toArrow().to_pandas()
    )
    assert set(odds.season) == {2018, 2019}
    for _, bracket in odds.groupby(["season", "bracket_id"]):
        by_stage = bracket.pivot(
            index="team_id", columns="stage_no", values="probability"
        )
        assert by_stage.shape == (68, len(BRACKET_STAGES))
        assert list(by_stage.sum()) == approx([64, 32, 16, 8, 4, 2, 1])
        assert (by_stage.diff(axis=1).iloc[:, 1:] < 0).all(axis=None)


def test_best_picks_maximize_expected_points_over_valid_brackets(spark):
    rng = random.Random(1)
    positions = [0, 1, 2, 5, 6, 7, 8, 40, 64, 126, 127]
    probabilities = {
        (bracket, slot): [rng.random() / 2**round_index for round_index in range(7)]
        for bracket in range(20)
        for slot in rng.sample(positions, 1 + bracket % 9)
    }

    def enumerate_picks(bracket, round_no, block):
        """Return (winner, expected points, picks) for every valid set of picks in a block."""
        if round_no == 0:
            return [(block, 0, [])] if (bracket, block) in probabilities else []
        upper, lower = (
            enumerate_picks(bracket, round_no - 1, 2 * block + half) for half in (0, 1)
        )
        candidates = [
            (
                winner,
                a[1]
                + b[1]
                + 2 ** (round_no - 1) * probabilities[bracket, winner][round_no - 1],
                [*a[2], *b[2], (bracket, round_no, block, winner)],
            )
            for a in upper
            for b in lower
            for winner in (a[0], b[0])
        ]
        return candidates or upper or lower

    rows = [
        (2015, *entrant, *divmod(entrant[1], 2), probs)
        for entrant, probs in probabilities.items()
    ]
    schema = "season int, bracket_id long, team_id long, slot int, seat int, chances array<double>"
    picks_df = best_picks(create_small_dataframe(spark, rows, schema))
    optimal = [
        max(enumerate_picks(bracket, 7, 0), key=lambda candidate: candidate[1])
        for bracket in range(20)
    ]
    actual = picks_df.select("bracket_id", "round_no", "game_no", "slot").collect()
    assert sorted(actual) == sorted(
        pick for candidate in optimal for pick in candidate[2]
    )


def test_pick_is_correct_only_if_team_beats_opponent_from_other_half(spark):
    entrants = [
        (season, 1, slot, 10 + slot)
        for season in (2015, 2016)
        for slot in (0, 1, 2, 64)
    ]
    draw_df = make_dataframe(spark, "tourney_draw", entrants + entrants)
    probabilities_df = normalize_published_draw(draw_df).selectExpr(
        "*", "array_repeat(1 / team_id, 7) AS chances"
    )
    results_df = make_dataframe(
        spark, "tourney_results", [game(134, 10, 11), game(136, 12, 10)] * 2
    )
    picks = by_key(
        with_outcomes(best_picks(probabilities_df), draw_df, results_df),
        "season",
        "round_no",
    )
    assert {
        key: (row.team_id, row.points, row.is_right) for key, row in picks.items()
    } == {
        (2015, 1): (10, 1, True),
        (2015, 2): (10, 2, False),
        (2015, 7): (10, 64, False),
        (2016, 1): (10, 1, None),
        (2016, 2): (10, 2, None),
        (2016, 7): (10, 64, None),
    }


def test_at_least_half_of_predicted_picks_are_correct(spark, large_dir):
    picks = forecasts.pick_brackets(spark, large_dir).toArrow().to_pandas()
    assert set(picks.groupby(["season", "bracket_id"]).size()) == {67}
    assert picks[picks.season == 2018].is_right.mean() >= 0.5
    assert picks[picks.season == 2019].is_right.isna().all()
