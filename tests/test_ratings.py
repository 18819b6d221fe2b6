"""Compare iterative ratings with exact solutions computed per season in NumPy."""

from collections import defaultdict

import numpy as np
import pytest
from pytest import approx

from hoopframe.plans import ratings
from hoopframe.plans.workflow_sql import WORKFLOW_CTES
from hoopframe.ratings import mutual
from hoopframe.ratings.components import find_connected_components
from hoopframe.ratings.fixed_point import Equations, solve
from hoopframe.sources.scratch import LoopHistory, create_small_dataframe
from tests.compare import by_key, run_sql
from tests.leagues import make_dataframe, game, make_edge_case_tables, write_league


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write the edge-case league plus one heavily skewed matchup and a 12-team cycle."""
    games = make_edge_case_tables()["games"] + [game(50, 20, 21, 2014)] * 200
    games += [game(day, 500 + day, 500 + (day + 1) % 12, 2016) for day in range(12)]
    return write_league(tmp_path_factory.mktemp("ratings"), games=games)


@pytest.fixture(autouse=True)
def salt_busy_teams(monkeypatch):
    monkeypatch.setattr("hoopframe.ratings.fixed_point.LINKS_PER_KEY", 6)


def seasons(data_dir, result_df, predicate="true"):
    """Yield each season's team-games, with team indices in ``own`` and ``opp``, and its ratings."""
    games = run_sql(
        f"{WORKFLOW_CTES} SELECT * FROM contests WHERE {predicate}", data_dir
    ).to_pandas()
    team_ratings = result_df.toArrow().to_pandas().sort_values("team_id")
    assert set(team_ratings.season) == set(games.season)
    for season, season_games in games.groupby("season"):
        teams = team_ratings[team_ratings.season == season]
        assert list(teams.team_id) == sorted(set(season_games.team_id))
        index_of = teams.team_id.to_numpy().searchsorted
        yield season_games.assign(
            own=index_of(season_games.team_id), opp=index_of(season_games.opp_id)
        ), teams


def build_matchup_matrix(games, weights=1):
    matrix = np.zeros((games.own.max() + 1,) * 2)
    np.add.at(matrix, (games.own, games.opp), np.asarray(weights))
    return matrix


def test_margin_ratings_solve_their_equations(spark, data_dir):
    result_df = ratings.margin_ratings(spark, data_dir)
    for games, teams in seasons(
        data_dir, result_df, "team_score + opp_score IS NOT NULL"
    ):
        margin = games.team_score - games.opp_score
        venue = games.team_loc.map({"H": 1, "A": -1}).fillna(0)
        counts = build_matchup_matrix(games)
        targets = np.bincount(games.own, margin - margin[venue == 1].mean() * venue)
        exact = np.linalg.solve(np.diag(counts.sum(axis=1) + 4) - counts, targets)
        assert list(teams.n_games) == list(counts.sum(axis=1))
        assert list(teams.rating) == approx(exact, abs=0.04)


def test_adjusted_efficiencies_solve_their_equations(spark, data_dir):
    result_df = ratings.iterated_adjusted_efficiency(spark, data_dir)
    predicate = "team_score + opp_score IS NOT NULL AND team_poss > 0 AND opp_poss > 0"
    for games, teams in seasons(data_dir, result_df, predicate):
        counts = build_matchup_matrix(games)
        weight = counts.sum(axis=1) + 4
        system = np.block([[np.diag(weight), counts], [counts, np.diag(weight)]])
        totals = [
            np.bincount(games.own, games[column]) for column in ("team_oe", "team_de")
        ]
        exact = np.linalg.solve(
            system, np.concatenate(totals + weight * games.team_oe.mean())
        )
        assert list(teams.n_games) == list(weight - 4)
        assert [*teams.adj_oe, *teams.adj_de] == approx(exact, rel=1e-3)


def test_win_graph_ratings_solve_their_equations(spark, data_dir):
    for games, teams in seasons(data_dir, ratings.win_graph_ratings(spark, data_dir)):
        wins = build_matchup_matrix(games, games.win)
        n, losses = len(wins), wins.sum(axis=0)
        transition_matrix = np.where(losses > 0, wins / np.maximum(losses, 1), 1 / n)
        exact = np.linalg.solve(
            np.eye(n) - 0.85 * transition_matrix, np.full(n, 0.15 / n)
        )
        assert [list(teams.n_wins), list(teams.n_losses)] == [
            list(wins.sum(axis=1)),
            list(losses),
        ]
        assert list(teams.rating) == approx(exact, rel=1e-3)


def test_paired_strengths_make_expected_wins_match_actual_ones(spark, data_dir):
    for games, teams in seasons(
        data_dir, ratings.paired_comparison_strengths(spark, data_dir)
    ):
        strengths = teams.strength.to_numpy()
        win_probs = strengths[games.own] / (strengths[games.own] + strengths[games.opp])
        expected = 2 * strengths / (strengths + 1) + np.bincount(games.own, win_probs)
        assert list(teams.n_wins) == list(np.bincount(games.own, games.win))
        assert expected == approx(teams.n_wins.to_numpy() + 1, rel=5e-3)


def test_elo_ratings_update_weekly(spark, data_dir):
    for games, teams in seasons(data_dir, ratings.elo_ratings(spark, data_dir)):
        elo = np.full(len(teams), 1500.0)
        peak = elo.copy()
        for _, week in games.groupby(games.day_num // 7):
            expected = 1 / (1 + 10 ** ((elo[week.opp] - elo[week.own]) / 400))
            mean_residuals = (week.win - expected).groupby(week.own).mean()
            elo[mean_residuals.index] += 40 * mean_residuals.to_numpy()
            peak = np.maximum(peak, elo)
        assert list(teams.n_games) == list(np.bincount(games.own))
        assert [*teams.elo, *teams.peak_elo] == approx([*elo, *peak], rel=1e-12)


def test_connected_components_match_breadth_first_search(spark, data_dir):
    neighbours = defaultdict(set)
    for row in run_sql(
        f"{WORKFLOW_CTES} SELECT season, team_id, opp_id FROM sides", data_dir
    ).to_pylist():
        neighbours[row["season"], row["team_id"]].add(row["opp_id"])
    actual = by_key(ratings.schedule_components(spark, data_dir), "season", "team_id")
    assert actual.keys() == neighbours.keys()
    for season, team in neighbours:
        visited, frontier = set(), {team}
        while frontier:
            visited |= frontier
            frontier = (
                set().union(*(neighbours[season, member] for member in frontier))
                - visited
            )
        assert actual[season, team][2:] == (min(visited), len(visited))


def test_long_chain_of_games_is_one_component(spark):
    chain_df = make_dataframe(
        spark, "games", [game(1, team, team + 1) for team in range(1, 150)]
    )
    components_df = (
        find_connected_components(chain_df)
        .select("component_id", "component_size")
        .distinct()
    )
    assert components_df.collect() == [(1, 150)]


def test_solve_raises_when_ratings_do_not_converge(spark):
    teams_df = create_small_dataframe(
        spark, [(2015, 1, 0.0)], "season int, team_id long, x double"
    )
    links_df = create_small_dataframe(
        spark, [(2015, 1, 1)], "season int, team_id long, opp_id long"
    )
    divergent = Equations(
        {"total": "opp_x"}, {"x": "total + 1"}, "max(abs(x_change))", tolerance=0.1
    )
    with pytest.raises(ArithmeticError, match="did not settle"):
        solve(teams_df, links_df, divergent, max_steps=2)


@pytest.mark.parametrize("job", [ratings.margin_ratings, ratings.elo_ratings])
def test_empty_input_returns_no_ratings(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0


@pytest.fixture
def steps(monkeypatch):
    """Capture the DataFrame stored by each iteration, with every season partitioned into blocks."""
    stored_dfs = []
    original_append = LoopHistory.append

    def capture_and_append(self, step, df):
        stored_dfs.append(df)
        original_append(self, step, df)

    monkeypatch.setattr(LoopHistory, "append", capture_and_append)
    monkeypatch.setattr("hoopframe.ratings.fixed_point.LINKS_PER_BLOCK", 4)
    monkeypatch.setattr("hoopframe.ratings.fixed_point.MIN_LINKS_PER_TASK", 4)
    return stored_dfs


@pytest.fixture(scope="module")
def hub_dir(tmp_path_factory):
    """Write a skewed season in which team 9 plays every other team repeatedly."""
    games = [game(day, 1 + day % 3, 9, w_score=61 + day) for day in range(14)]
    games += [game(20, 9, 1, w_loc="A"), game(21, 1, 2, w_loc="N"), game(22, 2, 3)]
    return write_league(tmp_path_factory.mktemp("hub"), games=games)


def test_efficiencies_are_correct_across_blocks_with_skew(
    spark, hub_dir, steps, monkeypatch
):
    monkeypatch.setattr("hoopframe.ratings.mutual.BUSY_GAMES", 10)
    test_adjusted_efficiencies_solve_their_equations(spark, hub_dir)
    assert {len(df.columns) for df in steps} == {5}
    assert spark.sql("SHOW TABLES LIKE 'hoopframe_history_*'").isEmpty()


def test_pagerank_iterations_store_only_their_result_and_delta(spark, hub_dir, steps):
    test_win_graph_ratings_solve_their_equations(spark, hub_dir)
    assert {tuple(df.columns) for df in steps} == {
        ("block", "part_result", "part_change")
    }


def test_margin_ratings_are_correct_across_blocks_with_skew(
    spark, hub_dir, steps, monkeypatch
):
    monkeypatch.setattr("hoopframe.ratings.mutual.BUSY_GAMES", 10)
    test_margin_ratings_solve_their_equations(spark, hub_dir)
    assert {len(df.columns) for df in steps} == {3}


def test_bradley_terry_iteration_shuffles_only_messages(
    spark, hub_dir, steps, monkeypatch
):
    original_append, shuffles = LoopHistory.append, []

    def iter_shuffled_columns(plan):
        if plan.nodeName() == "Exchange":
            yield list(plan.schema().fieldNames())
        for child_index in range(plan.children().size()):
            yield from iter_shuffled_columns(plan.children().apply(child_index))

    def inspect_and_append(self, step, df):
        plan = df._jdf.queryExecution().executedPlan().executedPlan()
        shuffles.append(list(iter_shuffled_columns(plan)))
        original_append(self, step, df)

    monkeypatch.setattr(LoopHistory, "append", inspect_and_append)
    test_paired_strengths_make_expected_wins_match_actual_ones(spark, hub_dir)
    assert len(steps) > 1 and shuffles == [[["sender", "block", "sent_log_s"]]] * len(
        steps
    )


def test_solve_supports_directed_links_across_blocks(spark, steps):
    ids = range(1, 13)
    teams_df = create_small_dataframe(
        spark, [(2015, n, 0.0) for n in ids], "season int, team_id long, x double"
    )
    directed_links = [(2015, n, n + 6, 1) if n <= 6 else (2015, n, n, 0) for n in ids]
    links_df = create_small_dataframe(
        spark, directed_links, "season int, team_id long, opp_id long, share int"
    )
    terms = {"total": "share * opp_x"}
    updates = {"x": "team_id + total"}
    equations = Equations(terms, updates, "max(abs(x_change))", tolerance=1e-6)
    actual = dict(
        solve(teams_df, links_df, equations, max_steps=8)
        .select("team_id", "x")
        .collect()
    )
    assert actual == approx({n: 2 * n + 6 if n <= 6 else n for n in ids}, abs=1e-5)


@pytest.fixture
def prepare(spark, tmp_path, monkeypatch):
    """Return a function that runs a job on five games with the solver stubbed out.

    The function returns the solver's input teams and links, and the number of stored records.
    """
    games = [
        game(1, 1, 2, w_score=70, l_score=60, w_loc="H"),
        game(2, 1, 2, w_score=64, l_score=60, w_loc="A"),
        game(3, 2, 1, w_score=63, l_score=60, w_loc="H"),
        game(4, 2, 3, w_score=65, l_score=60, w_loc="N"),
        game(5, 4, 3, w_score=61, l_score=60, w_loc="N"),
    ]
    league_dir = write_league(tmp_path, games=games)
    captured = {}
    store_records = mutual.opponent_records

    def store_and_count(team_games, **totals):
        records_df = store_records(team_games, **totals)
        captured["n_stored"] = records_df.count()
        return records_df

    def capture_solver_inputs(teams_df, links_df, _equations):
        captured.update(
            teams=teams_df.orderBy("team_id").collect(),
            links=links_df.drop("season").collect(),
        )
        return teams_df

    def run_job(job):
        job(spark, league_dir)
        return captured["teams"], sorted(captured["links"]), captured["n_stored"]

    monkeypatch.setattr(mutual, "opponent_records", store_and_count)
    monkeypatch.setattr(mutual, "solve", capture_solver_inputs)
    return run_job


def test_win_graph_links_teams_only_to_defeated_opponents(prepare):
    teams, links, n_stored = prepare(ratings.win_graph_ratings)
    assert [(team.n_wins, team.n_losses) for team in teams] == [
        (2, 1),
        (2, 2),
        (0, 2),
        (1, 0),
    ]
    assert links == [(1, 2, 2), (2, 1, 1), (2, 3, 1), (3, 3, 0), (4, 3, 1)]
    assert n_stored == 4


def test_margins_are_stored_once_per_pair_and_count_for_both_teams(prepare):
    teams, links, n_stored = prepare(ratings.margin_ratings)
    assert [team.neutral_lead for team in teams] == [14, -9, -6, 1]
    assert links == [(1, 2, 3), (2, 1, 3), (2, 3, 1), (3, 2, 1), (3, 4, 1), (4, 3, 1)]
    assert n_stored == 3


def test_efficiencies_are_stored_once_per_pair(prepare):
    teams, links, n_stored = prepare(ratings.iterated_adjusted_efficiency)
    assert [team.n_games for team in teams] == [3, 4, 2, 1]
    assert (len(links), n_stored) == (6, 3)


def test_wins_are_stored_once_per_pair_and_count_for_both_teams(prepare):
    teams, links, n_stored = prepare(ratings.paired_comparison_strengths)
    assert [(team.n_games, team.n_wins) for team in teams] == [
        (3, 2),
        (4, 2),
        (2, 0),
        (1, 1),
    ]
    assert links[:3] == [(1, 2, 3, 2), (2, 1, 3, 1), (2, 3, 1, 1)]
    assert links[3:] == [(3, 2, 1, 0), (3, 4, 1, 0), (4, 3, 1, 1)]
    assert n_stored == 3
