"""Model tests covering held-out accuracy, brute-force reference results and data leakage."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from hoopframe.columns import FEATURES
from hoopframe.models import clusters, margins, matchups
from hoopframe.models.wins import Hyperparameters, TrainingSummary, WinsModel
from hoopframe.operators.scaling import FeatureScale, Scaler
from hoopframe.plans import forecasts
from hoopframe.plans.workflow import Workflow
from hoopframe.plans.workflow_sql import WORKFLOW_CTES
from hoopframe.sources.scratch import materialize, create_small_dataframe
from hoopframe.sources.season_table import SeasonTable
from tests.compare import assert_same_rows, by_key, run_sql
from tests.leagues import make_dataframe, game, make_edge_case_tables, write_league


def to_pandas(df):
    return df.toArrow().to_pandas()


def compute_error_ratio(pdf, label_col, prediction_col, baseline):
    return np.linalg.norm(pdf[prediction_col] - pdf[label_col]) / np.linalg.norm(
        baseline - pdf[label_col]
    )


def load_z_scores(data_dir):
    long_pdf = run_sql(
        f"{WORKFLOW_CTES} SELECT * FROM standardized", data_dir
    ).to_pandas()
    wide_pdf = long_pdf.pivot(
        index=["season", "team_id"], columns="feature", values="z_score"
    )
    return wide_pdf[list(FEATURES)]


def build_league_with_reversed_results(output_dir, table_name, season, from_day=0):
    """Write the edge-case league, swapping a season's winners and losers from ``from_day`` but keeping venues."""
    tables = make_edge_case_tables()
    tables[table_name] = [
        (
            {
                **row,
                "w_team_id": row["l_team_id"],
                "l_team_id": row["w_team_id"],
                "w_loc": {"H": "A", "A": "H"}.get(row["w_loc"]),
            }
            if row["season"] == season and row["day_num"] >= from_day
            else row
        )
        for row in tables[table_name]
    ]
    return write_league(output_dir, **tables)


def test_predicted_wins_beat_mean_baseline_on_test_season(spark, large_dir, reports):
    predictions = to_pandas(forecasts.predict_tourney_wins(spark, large_dir))
    assert (
        set(predictions.season) == {2018, 2019}
        and (predictions.predicted_wins >= 0).all()
    )
    held_out = predictions[predictions.season == 2018]
    assert (
        compute_error_ratio(
            held_out, "tourney_wins", "predicted_wins", held_out.baseline_wins
        )
        < 0.9
    )
    rmse = np.sqrt(((held_out.predicted_wins - held_out.tourney_wins) ** 2).mean())
    assert f"RMSE of predicted_wins in 2018: {rmse:.4f}, baseline" in reports.text


def test_cross_validated_wins_beat_training_mean_baseline(spark, sample_dir, reports):
    predictions = to_pandas(forecasts.season_cross_validation(spark, sample_dir))
    assert set(predictions.season) == set(range(2013, 2019))
    for season, held_out in predictions.groupby("season"):
        train = predictions[predictions.season != season]
        assert held_out.baseline_wins.values == approx(train.tourney_wins.mean())
    assert (
        compute_error_ratio(
            predictions, "tourney_wins", "predicted_wins", predictions.baseline_wins
        )
        < 0.9
    )
    assert reports.text.count("RMSE of predicted_wins") == 6


def test_matchup_log_loss_beats_chance_on_test_season(spark, large_dir, reports):
    pairs = by_key(
        forecasts.predict_matchup_winner(spark, large_dir), "season", "team_a", "team_b"
    )
    assert all(0 < row.a_win_probability < 1 for row in pairs.values())
    games_sql = (
        "SELECT DISTINCT w_team_id, l_team_id FROM tourney_results WHERE season = 2018"
    )
    winner_probs = [
        pair.a_win_probability if winner < loser else 1 - pair.a_win_probability
        for winner, loser in run_sql(games_sql, large_dir).to_pandas().values
        if (pair := pairs.get((2018, min(winner, loser), max(winner, loser))))
    ]
    assert len(winner_probs) > 500 and -np.log(winner_probs).mean() < 0.62
    (reported_loss,) = [
        record.args[0] for record in reports.records if "Log loss" in record.msg
    ]
    assert reported_loss == approx(-np.log(winner_probs).mean(), abs=1e-3)


def test_predicted_margins_beat_zero_margin_baseline(spark, sample_dir, reports):
    predictions = to_pandas(forecasts.predict_game_margin(spark, sample_dir))
    assert (
        set(predictions.season) == {2019}
        and np.isfinite(predictions.predicted_margin).all()
    )
    assert compute_error_ratio(predictions, "margin", "predicted_margin", 0) < 0.85
    assert "RMSE of predicted_margin in 2019" in reports.text


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (forecasts.predict_tourney_wins, "predicted_wins"),
        (forecasts.season_cross_validation, "predicted_wins"),
        (forecasts.predict_matchup_winner, "a_win_probability"),
    ],
)
def test_tournament_results_do_not_leak_into_own_forecast(
    spark, odd_dir, tmp_path, job, column
):
    reversed_dir = build_league_with_reversed_results(tmp_path, "tourney_results", 2016)
    original_df, reversed_df = (
        job(spark, d).where("season = 2016") for d in (odd_dir, reversed_dir)
    )
    assert original_df.select(column).distinct().count() > 1
    assert_same_rows(original_df.drop("tourney_wins"), reversed_df.drop("tourney_wins"))


def test_same_day_results_do_not_leak_into_predicted_margins(spark, odd_dir, tmp_path):
    reversed_dir = build_league_with_reversed_results(
        tmp_path, "games", 2018, from_day=70
    )
    original_df, reversed_df = (
        forecasts.predict_game_margin(spark, data_dir).where("day_num <= 70")
        for data_dir in (odd_dir, reversed_dir)
    )
    assert original_df.where("day_num = 70").count() > 0
    assert_same_rows(original_df.drop("margin"), reversed_df.drop("margin"))


def test_no_prior_tournaments_yields_no_win_predictions_and_even_odds(spark, tmp_path):
    tables = make_edge_case_tables()
    tables["tourney_results"] = [
        row for row in tables["tourney_results"] if row["season"] == 2016
    ]
    data_dir = write_league(tmp_path, **tables)
    assert forecasts.predict_tourney_wins(spark, data_dir).count() == 0
    pairs = to_pandas(forecasts.predict_matchup_winner(spark, data_dir))
    assert set(pairs.a_win_probability) == {0.5}


def test_ridge_weights_match_closed_form_solution(spark, odd_dir):
    features_df = materialize(Workflow.read(spark, odd_dir).labelled_features)
    labels = (
        to_pandas(features_df)
        .set_index(["season", "team_id"])
        .sort_index()
        .tourney_wins
    )
    z_scores = load_z_scores(odd_dir).to_numpy()
    expected = np.linalg.solve(
        z_scores.T @ z_scores + 20 * np.eye(59), z_scores.T @ labels
    )
    summary = TrainingSummary.of(features_df)
    assert summary.fit().most_wins == labels.max()
    assert summary.fit(Hyperparameters(penalty=20)).weights == approx(
        expected, abs=1e-9
    )

    dropped = set(
        run_sql(f"{WORKFLOW_CTES} SELECT feature_b FROM strong_pairs", odd_dir)[
            0
        ].to_pylist()
    )
    pruned_weights = summary.fit(Hyperparameters(20, correlation_threshold=0.9)).weights
    assert {
        name for name, weight in zip(FEATURES, pruned_weights) if weight == 0
    } == dropped


def test_predictions_stay_in_range_for_extreme_and_null_features(spark):
    df = create_small_dataframe(
        spark,
        [(2015, 1, 0, 1e9), (2015, 2, 0, -1e9), (2015, 3, 0, None)],
        "season int, team_id long, tourney_wins long, x double",
    )
    scaler = Scaler((FeatureScale("x", deviation=1.0),))
    model = WinsModel(scaler, baseline=1.0, most_wins=9.0, weights=(0.5,))
    assert [row.predicted_wins for row in model.predict(df).collect()] == [9, 0, 1]


def test_extreme_probabilities_are_preserved_but_never_zero_or_one(spark):
    strengths = [(2015, 1, 0.0), (2015, 2, -10.0), (2015, 3, 1e4), (2015, 4, -1e4)]
    strengths_df = create_small_dataframe(
        spark, strengths, "season int, team_id long, strength double"
    )
    seeds_df = make_dataframe(
        spark, "tourney_seeds", [(2015, "W01", team, 1) for _, team, _ in strengths]
    )
    pairs = by_key(
        matchups.win_probabilities(strengths_df, seeds_df), "team_a", "team_b"
    )
    assert pairs[1, 2].a_win_probability == approx(1 / (1 + np.exp(-10)), abs=1e-12)
    assert all(0 < row.a_win_probability < 1 for row in pairs.values())


def test_small_sample_shifts_margin_weights_from_prior(spark):
    home_wins_by_21 = [game(1, team, team + 100, w_score=81) for team in range(20)]
    examples_df = materialize(
        margins.build_game_examples(make_dataframe(spark, "games", home_wins_by_21))
    )
    assert margins.fit_weights(examples_df) == approx(
        {**margins.PRIOR_WEIGHTS, "venue": 6}
    )
    assert margins.fit_weights(examples_df.limit(0)) == approx(margins.PRIOR_WEIGHTS)


def test_feature_contributions_and_baseline_sum_to_prediction(spark, sample_dir):
    result = to_pandas(forecasts.feature_importance(spark, sample_dir))
    by_team = result[result.predicted_wins > 0].groupby(["season", "team_id"])
    baselines = by_team.predicted_wins.first() - by_team.contribution.sum()
    assert (
        baselines.values == approx(baselines.iloc[0]) and 0.9 < baselines.iloc[0] < 1.1
    )
    for _, team in by_team:
        assert team.sort_values("team_rank").contribution.abs().is_monotonic_decreasing
    by_rank = result.assign(size=result.contribution.abs()).groupby("overall_rank")
    assert by_rank.importance.first().values == approx(by_rank["size"].mean().values)
    assert by_rank.importance.first().is_monotonic_decreasing and len(by_rank) == 59


def test_tuning_saves_model_with_lowest_validation_rmse(spark, sample_dir, tmp_path):
    candidates = to_pandas(
        forecasts.tune_tourney_model(spark, sample_dir, output_dir=str(tmp_path))
    )
    (best,) = candidates[candidates.is_best].itertuples()
    assert (
        len(candidates) == 20
        and best.rmse == candidates.rmse.min() < 0.9 * best.baseline_rmse
    )
    features_df = materialize(Workflow.read(spark, sample_dir).played_features)
    refit_model = TrainingSummary.of(features_df).fit(
        Hyperparameters(best.penalty, best.correlation_threshold)
    )
    saved_model = WinsModel.load(spark, str(tmp_path))
    assert_same_rows(saved_model.predict(features_df), refit_model.predict(features_df))


@pytest.mark.parametrize("league", ["odd_dir", "large_dir"])
def test_similar_teams_have_high_nearest_neighbor_recall(spark, request, league):
    data_dir = request.getfixturevalue(league)
    z_scores = load_z_scores(data_dir)
    latest_season = z_scores.index[-1][0]
    past_z_scores = z_scores.drop(index=latest_season)
    result = to_pandas(forecasts.similar_past_teams(spark, data_dir)).sort_values(
        "neighbor_no"
    )
    assert set(result.team_id) == set(z_scores.loc[latest_season].index)
    hits, past_points = [], past_z_scores.to_numpy()
    index_by_key = {key: i for i, key in enumerate(past_z_scores.index)}
    for team, neighbors in result.groupby("team_id"):
        distances = np.linalg.norm(
            past_points - z_scores.loc[latest_season, team].to_numpy(), axis=1
        )
        neighbor_indices = [
            index_by_key[key]
            for key in zip(neighbors.past_season, neighbors.past_team_id)
        ]
        assert (
            len(set(neighbor_indices)) == 5
            and neighbors.distance.is_monotonic_increasing
        )
        assert neighbors.distance.values == approx(distances[neighbor_indices])
        hits += list(neighbors.distance <= np.sort(distances)[4] + 1e-9)
    assert np.mean(hits) >= 0.97


@pytest.mark.parametrize("league", ["odd_dir", "sample_dir"])
def test_team_styles_form_six_low_inertia_clusters(spark, request, league):
    result = to_pandas(
        forecasts.team_style_clusters(spark, request.getfixturevalue(league))
    )
    features = result[list(forecasts.STYLE_FEATURES)]
    points = ((features - features.mean()) / features.std(ddof=0)).to_numpy()

    def compute_centroid_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return np.linalg.norm(points[:, None] - centroids, axis=2)

    distances = compute_centroid_distances(result.cluster_no.to_numpy())
    assert set(result.cluster_no) == set(range(6))
    assert result.distance.values == approx(
        distances[np.arange(len(result)), result.cluster_no]
    )
    assert (distances.argmin(axis=1) == result.cluster_no).mean() >= 0.97
    for seed in range(30):
        labels = np.random.default_rng(seed).integers(6, size=len(points))
        for _ in range(30):
            labels = compute_centroid_distances(labels).argmin(axis=1)
        assert (result.distance**2).sum() <= 1.15 * (
            compute_centroid_distances(labels).min(axis=1) ** 2
        ).sum()


@pytest.mark.parametrize(
    "values", [[5] * 4, [1, 2, 2], [0] * 50 + [1, 2, 3, 1e3, 1e6, 1e9]]
)
def test_cluster_count_is_min_of_k_and_distinct_points(spark, values):
    clustered_df = clusters.cluster(
        create_small_dataframe(spark, [(x,) for x in values], "x double"), ["x"], 6
    )
    assert clustered_df.agg(F.count_distinct("cluster_no")).first()[0] == min(
        6, len(set(values))
    )


def test_principal_components_match_leading_eigenvectors(spark, sample_dir, tmp_path):
    output_dir = str(tmp_path)
    result = to_pandas(
        forecasts.feature_principal_components(spark, sample_dir, output_dir=output_dir)
    )
    loadings = result.pivot(index="component_no", columns="feature", values="loading")[
        list(FEATURES)
    ]
    z_scores = load_z_scores(sample_dir)
    _, singular_values, eigenvectors = np.linalg.svd(
        z_scores.to_numpy(), full_matrices=False
    )
    assert np.abs(loadings.to_numpy() @ eigenvectors[:10].T) == approx(
        np.eye(10), abs=1e-6
    )
    assert (loadings.max(axis=1) == loadings.abs().max(axis=1)).all()
    variance_ratios = result.groupby("component_no").explained_share.first()
    assert variance_ratios.values == approx(
        singular_values[:10] ** 2 / (singular_values**2).sum()
    )
    scores = to_pandas(
        SeasonTable(spark, output_dir, forecasts.COMPONENT_SCORES_TABLE).read()
    )
    expected = (z_scores @ loadings.T).to_numpy()
    assert scores.set_index(["season", "team_id"]).sort_index().to_numpy() == approx(
        expected
    )
