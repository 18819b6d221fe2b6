"""Tests for executed query plans with large tables and a skewed key."""

import re

import pytest
from pyspark.sql import functions as F

from hoopframe import Settings
from hoopframe.columns import DIFFERENTIALS
from hoopframe.operators import form, rankings, schedule, strength
from hoopframe.plans import inspection, teams, workflow
from hoopframe.plans.workflow import GAME_STEPS, STAGES, Workflow
from hoopframe.sources.league import League
from hoopframe.sources.scratch import materialize
from tests.compare import assert_same_rows


def get_executed_plan(df, capsys):
    df.toArrow()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.fixture(scope="module")
def hot_league(spark, sample_dir):
    """Return the sample league as one multi-file season where one team loses about a third of all games."""
    sample_league = League.read(spark, sample_dir)
    loser_id = F.when(F.rand(1) < 1 / 3, 1000).otherwise(F.col("l_team_id"))
    games_df = sample_league.games.withColumns(
        {"season": F.lit(2016), "l_team_id": loser_id}
    )
    skewed_df = materialize(games_df.repartition(8))
    return League(
        lambda name: skewed_df if name == "games" else sample_league.open_table(name)
    )


@pytest.fixture
def as_if_large(configure):
    """Disable auto-broadcast joins and lower the AQE thresholds so a hot partition counts as skewed."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
        }
    )


TEAM_KEY_JOINS = {
    "names": lambda flow: flow.named(flow.games),
    "opponent averages": lambda flow: flow.adjusted,
    "top opponents": lambda flow: flow.win_rates,
    "ranks": lambda flow: rankings.with_ranks_at_game_time(
        flow.games, rankings.build_rank_periods(flow.league.rankings, "SEL")
    ),
}


@pytest.mark.parametrize("join", TEAM_KEY_JOINS)
def test_aqe_splits_skewed_team_partition(hot_league, as_if_large, capsys, join):
    assert "skew=true" in get_executed_plan(
        TEAM_KEY_JOINS[join](Workflow(hot_league)), capsys
    )


@pytest.mark.parametrize(
    "operator", [strength.adjusted_scoring, form.streaks, schedule.schedule_strength]
)
def test_skew_join_splitting_does_not_change_result(hot_league, request, operator):
    expected_df = materialize(operator(Workflow(hot_league).contests))
    request.getfixturevalue("as_if_large")
    assert_same_rows(operator(Workflow(hot_league).contests), expected_df)


def test_feature_plan_uses_only_equi_joins_and_jvm_operators(spark, sample_dir, capsys):
    plan = get_executed_plan(Workflow.read(spark, sample_dir).feature_table, capsys)
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)


@pytest.mark.parametrize(
    "job", [inspection.last_ten_games, inspection.stage_preview, teams.pregame_form]
)
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, capsys, job):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(job(spark, sample_dir), capsys),
    )


def test_team_games_scan_uses_column_pruning_and_predicate_pushdown(
    spark, sample_dir, configure, capsys
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    flow = Workflow.read(spark, sample_dir, Settings(seasons=(2015,)))
    plan = get_executed_plan(flow.averages.select("team_id", "team_blk"), capsys)
    (read_schema,) = re.findall("ReadSchema: struct<(.*)>", plan)
    scanned_columns = re.findall(r"(\w+):", read_schema)
    assert scanned_columns == "season day_num w_team_id l_team_id w_blk l_blk".split()
    assert "EqualTo(season,2015)" in plan and "LessThan(day_num,134)" in plan


def test_game_stages_share_three_joins(hot_league, as_if_large, monkeypatch, capsys):
    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    monkeypatch.setattr(workflow, "materialize", explain_and_materialize)
    materialized_flow = Workflow(hot_league, stored=GAME_STEPS, named_games=True)
    lazy_flow = Workflow(hot_league)
    game_stages = [
        STAGES[name] for name in STAGES if name.startswith(("reg_season", "game_df"))
    ]
    assert len(game_stages) == 5
    for stage in game_stages:
        materialized_flow.named(stage(materialized_flow)).explain()
        assert_same_rows(
            materialized_flow.named(stage(materialized_flow)),
            lazy_flow.named(stage(lazy_flow)),
        )
    assert len(re.findall(r"\w+Join ", capsys.readouterr().out)) == 3


def test_snapshot_scan_pushes_down_day_filter(spark, sample_dir, configure, capsys):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_executed_plan(Workflow.read(spark, sample_dir).snapshot, capsys)
    assert "And(EqualTo(season,2014),EqualTo(ranking_day_num,128))" in plan


def test_stored_comparisons_are_clustered_by_opponent(spark, sample_dir):
    flow = Workflow.read(spark, sample_dir, stored=["averages", "comparisons"])
    opponents = flow.comparisons.select("season", "opp_id").collect()
    n_runs = 1 + sum(a != b for a, b in zip(opponents, opponents[1:]))
    assert n_runs == len(set(opponents))


def test_games_are_stored_as_zstd_parquet_without_shuffle(spark, sample_dir):
    stored_df = Workflow.read(spark, sample_dir, stored=["games"]).games
    assert all(path.endswith(".zstd.parquet") for path in stored_df.inputFiles())
    assert stored_df.collect() == Workflow.read(spark, sample_dir).games.collect()


def test_team_stats_are_aggregated_before_name_join_shuffles_games(spark, sample_dir):
    flow = Workflow(League.read(spark, sample_dir), stored=["games"], named_games=True)
    for stats_df in (flow.averages, flow.win_rates):
        assert set(flow.league.games.inputFiles()) <= set(stats_df.inputFiles())
        assert set(flow.games.inputFiles()).isdisjoint(stats_df.inputFiles())


def test_differentials_are_derived_from_stored_comparisons(spark, odd_dir):
    comparisons_df = Workflow.read(spark, odd_dir, stored=["comparisons"]).comparisons
    stored_df = spark.read.parquet(*comparisons_df.inputFiles())
    assert set(stored_df.columns).isdisjoint(DIFFERENTIALS)
    assert_same_rows(comparisons_df, Workflow.read(spark, odd_dir).comparisons)
