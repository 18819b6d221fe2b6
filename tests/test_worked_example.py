"""Tests against hand-calculated expected values for a three-team league."""

import pytest
from pytest import approx

from hoopframe import Settings
from hoopframe.columns import FEATURE_TABLE, FEATURES
from hoopframe.operators.games import to_team_games, with_metrics
from hoopframe.operators.scaling import Scaler
from hoopframe.plans.workflow import Workflow
from hoopframe.sources.scratch import materialize
from tests.compare import by_key
from tests.leagues import INT_MAX, make_dataframe, game, write_league

ALPHA, BETA, GAMMA = 1, 2, 3


@pytest.fixture(scope="module")
def league_dir(tmp_path_factory):
    def make_game(day, winner, loser, scores, venue, free_throws):
        columns = ("w_score", "l_score", "w_ftm", "w_fta", "l_ftm", "l_fta")
        return game(
            day, winner, loser, w_loc=venue, **dict(zip(columns, scores + free_throws))
        )

    ranks = [(128, GAMMA, 1), (133, ALPHA, 5), (133, BETA, 150), (134, GAMMA, 1)]
    return write_league(
        tmp_path_factory.mktemp("worked"),
        teams=[(ALPHA, "Alpha"), (BETA, "Beta"), (GAMMA, "Gamma")],
        games=[
            make_game(10, ALPHA, BETA, (80, 70), "H", (10, 20, 0, 0)),
            make_game(20, BETA, GAMMA, (65, 60), "A", (9, 10, 5, 10)),
            make_game(133, GAMMA, ALPHA, (75, 61), "N", (3, 4, 10, 10)),
            make_game(134, ALPHA, GAMMA, (99, 50), "H", (1, 2, 1, 2)),
        ],
        rankings=[(2015, day, "SEL", team, rank) for day, team, rank in ranks],
        tourney_seeds=[
            (2015, "W01", ALPHA, 1),
            (2015, "X16a", BETA, 1),
            (2015, "Y08", GAMMA, 1),
            (2015, "Z02", 4, 1),
        ],
        tourney_results=[game(136, ALPHA, BETA), game(138, ALPHA, GAMMA)],
    )


@pytest.fixture(scope="module")
def features(spark, league_dir):
    return materialize(Workflow.read(spark, league_dir).feature_table)


def get_column_values(df, column):
    return [row[column] for _, row in sorted(by_key(df, "team_id").items())]


def test_feature_table_has_expected_columns_and_one_row_per_seeded_team_with_games(
    features,
):
    assert tuple(features.columns) == FEATURE_TABLE
    assert (len(FEATURE_TABLE), len(FEATURES)) == (63, 59)
    assert get_column_values(features, "team_name") == ["Alpha", "Beta", "Gamma"]


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("team_score", [70, 68, 68]),
        ("opp_score", [72, 70, 63]),
        ("team_ft_pct", [0.75, 0.9, 0.625]),
        ("points_scored_diff", [4, 0, -4]),
        ("points_allowed_diff", [-5, -1, 6]),
        ("win_rate", [0.5, 0.5, 0.5]),
        ("last10_win_rate", [0.5, 0.5, 0.5]),
        ("home_win_rate", [1, 0, 0]),
        ("away_win_rate", [0, 0.5, 0]),
        ("neutral_win_rate", [0, 0, 1]),
        ("vs_top_win_rate", [1, 0, 0.5]),
        ("sel_rank", [5, 150, None]),
        ("seed_number", [1, 16, 8]),
        ("tourney_wins", [2, 0, 0]),
    ],
)
def test_feature_value(features, name, expected):
    assert get_column_values(features, name) == expected


def test_means_before_rounding(spark, league_dir):
    workflow = Workflow.read(spark, league_dir)
    assert get_column_values(workflow.averages, "team_score") == [70.5, 67.5, 67.5]
    assert get_column_values(workflow.adjusted, "points_scored_diff") == [
        4,
        -0.25,
        -3.75,
    ]


def test_scaler_imputes_untruncated_mean_and_uses_population_stddev(features):
    scaler = Scaler.fit(features)
    assert get_column_values(scaler.fill(features), "sel_rank") == [5, 150, 77.5]
    standardized_df = scaler.standardize(features)
    assert get_column_values(standardized_df, "sel_rank") == approx(
        [-1.224745, 1.224745, 0]
    )
    assert get_column_values(standardized_df, "win_rate") == [0, 0, 0]


def test_custom_settings_change_features(spark, league_dir):
    settings = Settings(cutoff_day=135, recent_games=1, top_teams=1)
    features_df = materialize(Workflow.read(spark, league_dir, settings).features)
    assert get_column_values(features_df, "team_score") == [80, 68, 62]
    assert get_column_values(features_df, "last10_win_rate") == [1, 1, 0]
    assert get_column_values(features_df, "sel_rank") == [None, None, 1]
    assert get_column_values(features_df, "vs_top_win_rate") == [0.5, 1, 0]


def test_settings_reject_invalid_values():
    with pytest.raises(ValueError, match="recent_games"):
        Settings(recent_games=0)
    with pytest.raises(ValueError, match="correlation_threshold"):
        Settings(correlation_threshold=1.5)


def test_single_game_metrics(spark):
    winner = {
        "w_score": 80,
        "w_fgm": 30,
        "w_fga": 60,
        "w_fgm3": 10,
        "w_fta": 20,
        "w_to": 12,
    }
    loser = {"l_score": 70, "l_fga": 64, "l_fta": 0, "l_or": 8, "l_to": 16}
    games_df = make_dataframe(
        spark, "games", [game(1, ALPHA, BETA, w_loc="X", **winner, **loser)]
    )
    metrics_by_team = by_key(with_metrics(to_team_games(games_df), 0.4), "team_id")
    winner_row = metrics_by_team[ALPHA]
    loser_row = metrics_by_team[BETA]
    assert (winner_row.team_poss, winner_row.opp_poss, winner_row.pace) == (70, 72, 71)
    assert (winner_row.team_oe, winner_row.team_de) == approx((8 / 7, 35 / 36))
    assert (winner_row.team_efg_pct, winner_row.team_to_rate) == approx(
        (7 / 12, 6 / 35)
    )
    assert (loser_row.team_oe, loser_row.team_de) == (
        winner_row.team_de,
        winner_row.team_oe,
    )
    assert (winner_row.team_loc, loser_row.team_loc, loser_row.team_ft_pct) == (
        "X",
        None,
        None,
    )


def test_max_int_values_do_not_overflow(spark):
    games_df = make_dataframe(
        spark, "games", [game(1, 1, 2, w_fga=INT_MAX, w_to=INT_MAX, w_or=-1, w_fta=0)]
    )
    assert (
        by_key(with_metrics(to_team_games(games_df), 0.4), "win")[1].team_poss
        == 2 * INT_MAX + 1
    )
