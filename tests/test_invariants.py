"""Tests for invariants that hold for any league."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from hoopframe import League
from hoopframe.columns import DIFFERENTIALS, WIN_RATES
from hoopframe.plans import charts
from hoopframe.plans.workflow import Workflow
from hoopframe.sources.scratch import materialize
from tests.compare import assert_same_rows
from tests.leagues import make_dataframe, game, write_league

TEAM_ID_STRATEGY = st.integers(1, 5)
COUNT_STRATEGY = st.none() | st.integers(-1, 90)
GAME_STRATEGY = st.builds(
    game,
    st.integers(0, 133),
    TEAM_ID_STRATEGY,
    TEAM_ID_STRATEGY,
    w_loc=st.sampled_from(["H", "A", "N", "x", None]),
    **dict.fromkeys(["w_score", "l_score", "w_fga", "l_fta", "w_blk"], COUNT_STRATEGY),
)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(st.lists(GAME_STRATEGY, min_size=1, max_size=30))
def test_wins_and_differentials_balance_over_a_season(spark, games):
    workflow = Workflow(
        League(
            lambda name: make_dataframe(spark, name, games if name == "games" else [])
        )
    )
    team_games = (
        workflow.differentials.select("win", *DIFFERENTIALS).toArrow().to_pandas()
    )
    assert (len(team_games), team_games.win.sum()) == (2 * len(games), len(games))
    assert list(team_games[list(DIFFERENTIALS)].sum()) == approx(
        [0] * len(DIFFERENTIALS), abs=1e-9
    )
    rates = np.array(workflow.win_rates.select(*WIN_RATES).collect())
    assert ((rates >= 0) & (rates <= 1)).all()


def test_features_do_not_depend_on_row_order_or_partitioning(spark, sample_dir):
    league = League.read(spark, sample_dir)
    shuffled = League(lambda name: materialize(league.open_table(name).repartition(5)))
    assert_same_rows(Workflow(shuffled).feature_table, Workflow(league).feature_table)


def test_isolated_team_pair_shares_one_adjusted_scoring_bin(spark, tmp_path):
    games = [
        game(day, 1, 2, w_score=71 + day**2, l_score=50 + day**3) for day in (0, 1, 3)
    ]
    bins_df = charts.team_histograms(spark, write_league(tmp_path, games=games))
    assert bins_df.where("measure = 'points_scored_diff'").select(
        "bin_no", "n"
    ).collect() == [(0, 2)]
