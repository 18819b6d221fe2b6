"""Unit tests for individual operators on hand-built DataFrames."""

import random
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from hoopframe.functions.basketball import seed_number
from hoopframe.functions.numeric import pearson, round_half_even
from hoopframe.operators import distributions, quality, rankings, systems
from hoopframe.operators.agreement import pairwise_rank_agreement
from hoopframe.operators.joins import lookup_join
from hoopframe.operators.ordering import with_running_totals
from hoopframe.operators.pairing import (
    BLOCK_COLUMNS,
    replicate_to_tiles,
    pairs_within_groups,
)
from hoopframe.operators.scaling import Scaler
from hoopframe.plans import charts, rankings_sql
from hoopframe.plans import rankings as ranking_jobs
from hoopframe.plans.workflow import Workflow
from hoopframe.sources.scratch import create_small_dataframe
from tests.compare import assert_matches_sql, by_key, run_sql
from tests.leagues import INT_MAX, make_dataframe, game


def test_round_half_even_matches_numpy(spark):
    values = [step / 2000 for step in range(-2000, 2000)] + [0.5015, 2.5, 3.5, -0.4]
    df = create_small_dataframe(spark, [(value,) for value in values], "x double")
    for x, rounded_0dp, rounded_3dp in df.select(
        "x", round_half_even("x"), round_half_even("x", 3)
    ).collect():
        assert (rounded_0dp, rounded_3dp) == (np.round(x), np.round(x, 3))


def test_denoised_rounding_ignores_floating_point_error(spark):
    df = create_small_dataframe(
        spark, [(2.5 - 1e-14,), (2.5,), (2.5 + 1e-14,), (2.5 + 1e-8,)], "x double"
    )
    rounded_df = df.select(round_half_even("x", denoise=True))
    assert [value for (value,) in rounded_df.collect()] == [2, 2, 2, 3]


def test_seed_number_parses_first_ascii_digit_sequence(spark):
    expected = {
        "X16a": 16,
        " w01 (rev 2)": 1,
        "W": None,
        "Y٣": None,
        "9" * 20: None,
        "W-3": 3,
    }
    codes_df = create_small_dataframe(
        spark, [(code,) for code in expected], "code string"
    )
    assert dict(codes_df.select("code", seed_number("code")).collect()) == expected


def test_top_ranked_teams_limits_rows_and_breaks_ties_by_lower_id(spark):
    ranks = [(2015, 9, 1), (2015, 8, 2), (2015, 7, 2), (2015, 6, None), (2016, 5, 400)]
    snapshot_df = create_small_dataframe(
        spark, ranks, "season int, team_id long, sel_rank long"
    )
    top_teams = by_key(rankings.get_top_ranked_teams(snapshot_df, 2), "team_id")
    assert {team: row.place for team, row in top_teams.items()} == {9: 1, 7: 2, 5: 1}


def test_lookup_join_keeps_unmatched_rows_and_drops_right_join_key(spark):
    df = create_small_dataframe(
        spark, [(1, "a"), (1, "b"), (2, "c")], "id int, tag string"
    )
    lookup_df = create_small_dataframe(spark, [(1, 10)], "key long, value int")
    assert sorted(lookup_join(df, lookup_df, {"id": "key"}).collect()) == [
        (1, "a", 10),
        (1, "b", 10),
        (2, "c", None),
    ]


def test_running_totals_accumulate_across_range_partitions(spark, uncoalesced):
    rng = random.Random(1)
    counts_by_group = {"hot": [rng.randint(0, 5) for _ in range(500)], "lone": [3]}
    rows = [
        (g, i, n) for g, counts in counts_by_group.items() for i, n in enumerate(counts)
    ]
    df = create_small_dataframe(
        spark, rng.sample(rows, len(rows)), "g string, at int, n long"
    )
    totals = by_key(with_running_totals(df, ["g"], ["at"], ["n"]), "g", "at")
    for group, counts in counts_by_group.items():
        actual = [totals[group, i] for i in range(len(counts))]
        assert [row.n_before for row in actual] == [0, *accumulate(counts)][:-1]
        assert {row.n_total for row in actual} == {sum(counts)}


def test_all_pairs_are_generated_when_group_spans_multiple_blocks(spark):
    groups = {1: range(40), 2: range(2), 3: range(1)}
    rows = [(group, member) for group, members in groups.items() for member in members]
    pairs_df = pairs_within_groups(
        create_small_dataframe(spark, rows, "g int, id int"), ["g"], "id", block_size=7
    )
    expected = [
        (g, *pair) for g, members in groups.items() for pair in combinations(members, 2)
    ]
    assert sorted(pairs_df.collect()) == expected


def test_large_group_tiles_stay_near_block_size(spark):
    members_df = spark.range(2000).withColumn("g", F.lit(1))
    left_df, _ = replicate_to_tiles(
        members_df, members_df, ["g"], ["id"], block_size=100
    )
    assert left_df.groupBy(*BLOCK_COLUMNS).count().agg(F.max("count")).first()[0] < 150


def test_scaler_imputes_per_column_and_scales_constants_to_zero(spark, tmp_path):
    df = create_small_dataframe(
        spark,
        [(1.0, 1.0, 0.1, None), (2.0, 2.0, 0.1, None), (None, None, 0.1, None)],
        "by_mean double, by_zero double, constant double, absent double",
    )
    scaler = Scaler.fit(df, df.columns, mean_filled=["by_mean", "absent"])
    assert scaler.fill(df).collect()[2] == (1.5, 0, 0.1, 0)
    z_scores = np.array(scaler.standardize(df).collect())
    assert z_scores.mean(axis=0) == approx([0, 0, 0, 0])
    assert z_scores.std(axis=0) == approx([1, 1, 0, 0])
    scaler.save(spark, str(tmp_path))
    assert Scaler.load(spark, str(tmp_path)) == scaler


def test_constant_column_has_zero_variance_across_partitions(spark):
    df = spark.range(0, 49 * 3, numPartitions=3).selectExpr("id", "1D AS constant")
    assert Scaler.fit(df, ["constant"]).scales[0].deviation == 0
    assert df.agg(pearson("id", "constant")).first()[0] is None


def test_rank_agreement_matches_sql_when_teams_span_multiple_blocks(spark, odd_dir):
    rankings_df = systems.get_final_rankings(
        Workflow.read(spark, odd_dir).league.rankings, 134
    )
    agreement_df = pairwise_rank_agreement(rankings_df, rows_per_block=10)
    assert_matches_sql(agreement_df, rankings_sql.RANKING_SYSTEM_AGREEMENT, odd_dir)


def create_measures_df(spark, **values_by_measure):
    rows = [
        (name, float(value))
        for name, values in values_by_measure.items()
        for value in values
    ]
    return create_small_dataframe(spark, rows, "measure string, value double")


def test_histogram_last_bin_is_inclusive_and_constant_gets_one_bin(spark):
    bins_df = distributions.histogram(
        create_measures_df(spark, a=[0, 5, 10], b=[4, 4]), ["measure"], 2
    )
    assert sorted(bins_df.collect()) == [
        ("a", 0, 0, 5, 1),
        ("a", 1, 5, 10, 2),
        ("b", 0, 4, 4, 2),
    ]


def test_box_plot_stats_interpolate_quartiles_and_count_outliers(spark, uncoalesced):
    stats_df = distributions.box_plot_stats(
        create_measures_df(spark, a=[1, 2, 3, 10], b=[6]), ["measure"]
    )
    assert sorted(stats_df.collect()) == [
        ("a", 4, 1.75, 2.5, 4.75, 1, 3, 1),
        ("b", 1, 6, 6, 6, 6, 6, 0),
    ]


def test_quality_check_lists_all_rule_violations_per_game(spark):
    valid_stats = {"l_score": 60, "l_fgm": 20}
    games = [
        game(1, 1, 2, **valid_stats),
        game(2, 1, 1, **valid_stats, w_loc="h", w_blk=-1),
        game(3, 1, 2, **valid_stats, w_score=None),
        game(4, 1, 2, **valid_stats, w_fgm=INT_MAX),
    ]
    results_by_day = by_key(
        quality.with_broken_rules(make_dataframe(spark, "games", games)), "day_num"
    )
    assert [results_by_day[day].broken_rules for day in (1, 2, 3, 4)] == [
        [],
        ["same_team", "bad_venue", "negative_value"],
        ["missing_value"],
        ["made_over_attempted", "points_mismatch"],
    ]


@pytest.mark.parametrize("league", ["odd_dir", "large_dir"])
def test_approx_quantile_rank_error_is_within_half_a_percent(spark, request, league):
    data_dir = request.getfixturevalue(league)
    measures = ["team_score", "team_oe", "team_efg_pct", "pace"]
    metrics_df = Workflow.read(spark, data_dir).metrics.select("season", *measures)
    metrics_by_season = dict(list(metrics_df.toArrow().to_pandas().groupby("season")))
    estimates = charts.approx_metric_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(metrics_by_season) * len(measures) * 7
    for season, measure, pct, n, estimate in estimates:
        values = metrics_by_season[season][measure].dropna()
        assert n == len(values)
        assert 100 * (values < estimate).mean() <= pct + 0.5
        assert 100 * (values <= estimate).mean() >= pct - 0.5


@pytest.mark.parametrize("league", ["odd_dir", "large_dir"])
def test_approx_team_counts_are_close_to_exact_counts(spark, request, league):
    data_dir = request.getfixturevalue(league)
    exact_counts = run_sql(
        "SELECT season, system_name, count(*) AS n, count(DISTINCT team_id) AS teams FROM rankings"
        " WHERE ordinal_rank IS NOT NULL GROUP BY CUBE (season, system_name)",
        data_dir,
    ).to_pylist()
    estimates = by_key(
        ranking_jobs.approx_ranked_team_counts(spark, data_dir), "season", "system_name"
    )
    assert len(estimates) == len(exact_counts)
    for row in exact_counts:
        estimate = estimates[row["season"], row["system_name"]]
        assert estimate.n_rows == row["n"]
        assert estimate.approx_teams == approx(row["teams"], rel=0.05, abs=2)


def test_team_count_sketches_stay_accurate_at_high_cardinality(spark):
    rankings_df = spark.range(300_000).selectExpr(
        "2015 AS season", "'SEL' AS system_name", "id AS team_id", "1 AS ordinal_rank"
    )
    for row in systems.estimate_team_counts(rankings_df).collect():
        assert row.approx_teams == approx(300_000, rel=0.03)
