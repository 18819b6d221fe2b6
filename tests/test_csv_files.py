"""Tests for CSV ingestion and export. All file contents are synthetic."""

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from hoopframe.plans.intake import import_league, compute_league_control_totals
from hoopframe.sources.csv_files import (
    INPUT_FILES,
    OPTIONAL_COLUMNS,
    load_csv,
    load_league,
    write_csv,
)
from hoopframe.sources.league import League, read_table
from hoopframe.sources.schemas import (
    LEAGUE_TABLE_SCHEMAS,
    TEAMS_SCHEMA,
    TOURNEY_SEEDS_SCHEMA,
)
from hoopframe.sources.scratch import new_scratch_path, create_small_dataframe
from tests.compare import assert_same_rows, by_key
from tests.leagues import EDGE_CASE_NAMES, write_league

EDGE_CASE_TEXT = st.text(
    st.sampled_from(list("ab ,\"\\\n\r\t#'é🏀\x00\ufeff\u2028")), max_size=6
)


def load_text(spark, tmp_path, text, **options):
    path = tmp_path / "delivered.csv"
    path.write_bytes(text.encode())
    return load_csv(spark, str(path), TOURNEY_SEEDS_SCHEMA, **options)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.none() | EDGE_CASE_TEXT, min_size=200, max_size=200))
@example([*EDGE_CASE_NAMES, "x" * 50_000])
def test_arbitrary_text_round_trips_through_csv(spark, names):
    rows = [(name, team_id) for team_id, name in enumerate(names)]
    output_dir = new_scratch_path(spark, "test")
    exported_df = write_csv(
        create_small_dataframe(spark, rows, "team_name string, team_id long"),
        output_dir,
        "t",
    )
    assert exported_df.orderBy("team_id").collect() == rows
    loaded_df = load_csv(
        spark, f"{output_dir}/t", TEAMS_SCHEMA, defaults=OPTIONAL_COLUMNS
    )
    actual = [row.team_name for row in loaded_df.orderBy("team_id").collect()]
    assert actual == [name or None for name in names]


def test_columns_are_matched_by_header(spark, tmp_path):
    text = "\ufeffTeamID,Note,Seed,Season\r\n5000000000,x, W01 ,2015\r\n7,,,\r\n"
    df = load_text(spark, tmp_path, text, defaults=OPTIONAL_COLUMNS)
    assert df.schema.simpleString() == TOURNEY_SEEDS_SCHEMA.simpleString()
    assert df.collect() == [(2015, " W01 ", 5_000_000_000, 1), (None, None, 7, 1)]


def test_file_without_multiline_fields_is_split_across_tasks(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "1k"})
    text = "Season,Seed,TeamID,BracketID\n" + '2015,"W,01",1,1\n' * 1000
    df = load_text(spark, tmp_path, text)
    assert df.filter("seed_code = 'W,01'").count() == 1000
    assert len(df.inputFiles()) > 10


@pytest.mark.parametrize(("strays", "line"), [({3}, 4), ({3, 900}, 901)])
def test_unclosed_quote_raises_with_line_number(spark, tmp_path, strays, line):
    notes = ['"oops' if team in strays else "fine" for team in range(1, 1001)]
    lines = [f"2015,W01,{team},1,{note}\n" for team, note in enumerate(notes)]
    with pytest.raises(
        ValueError, match=f"delivered.csv has a quote .* in line {line}$"
    ):
        load_text(
            spark, tmp_path, "Season,Seed,TeamID,BracketID,Note\n" + "".join(lines)
        )


@pytest.mark.parametrize(
    ("teams", "problem"),
    [
        ("1,One\n,None", "has an empty key: ,None"),
        ("1,One\n1,Uno", "team 1 more than once"),
    ],
)
def test_rejects_empty_keys_and_duplicate_teams(spark, tmp_path, teams, problem):
    for table, file_name in INPUT_FILES.items():
        (tmp_path / file_name).write_text(",".join(LEAGUE_TABLE_SCHEMAS[table].names))
    (tmp_path / INPUT_FILES["teams"]).write_text(f"TeamID,TeamName\n{teams}")
    with pytest.raises(ValueError, match=f"{INPUT_FILES['teams']} .*{problem}"):
        load_league(spark, str(tmp_path), defaults=OPTIONAL_COLUMNS)


@pytest.mark.parametrize(
    ("header", "problem"),
    [
        ("Season,Seed,BracketID", "lacks"),
        ("Season,Seed,TeamID,team_id,BracketID", "has"),
    ],
)
def test_missing_or_duplicate_column_raises_with_column_name(
    spark, tmp_path, header, problem
):
    with pytest.raises(ValueError, match=f"delivered.csv {problem} the column team_id"):
        load_text(spark, tmp_path, header + "\n")


@pytest.mark.parametrize("sound", ["2015,W01,1,1", '2015,"W\n01",1,1'])
@pytest.mark.parametrize(
    "bad", ["soon,W01,1,1", "2015,W01,1.5,1", "9999999999,W,1,1", "2015,W01"]
)
def test_malformed_line_raises_with_raw_text(spark, tmp_path, sound, bad):
    text = f"Season,Seed,TeamID,BracketID\n{sound}\n{bad}\n"
    with pytest.raises(
        ValueError, match=f"delivered.csv has a line that does not fit .*: {bad}"
    ):
        load_text(spark, tmp_path, text, seasons=[2015])


def test_first_missing_file_is_reported_before_reading(spark, tmp_path):
    (tmp_path / INPUT_FILES["games"]).write_text("not a header")
    with pytest.raises(FileNotFoundError, match=INPUT_FILES["teams"]):
        load_league(spark, str(tmp_path))
    with pytest.raises(ValueError, match="not set"):
        load_league(spark, None)


def test_league_round_trips_through_csv(spark, odd_dir, tmp_path):
    for table, file_name in INPUT_FILES.items():
        write_csv(read_table(spark, odd_dir, table), str(tmp_path), file_name)
    import_league(spark, str(tmp_path), str(tmp_path / "tables"))
    imported_league = League.read(spark, str(tmp_path / "tables"))
    for table in INPUT_FILES:
        expected_df = read_table(spark, odd_dir, table).replace("", None)
        assert_same_rows(imported_league.open_table(table), expected_df)


def test_control_totals_count_code_points_and_do_not_overflow(spark, tmp_path):
    data_dir = write_league(
        tmp_path, teams=[(2**62, "é🏀"), (2**62 + 1, None), (2**62 + 2, " ")]
    )
    totals = by_key(
        compute_league_control_totals(League.read(spark, data_dir)),
        "table_name",
        "column_name",
    )
    assert totals["teams", "team_id"][2:] == (3, 0, 3 * 2**62 + 3)
    assert totals["teams", "team_name"][2:] == (3, 1, 3)
    assert totals["teams", "last_season"][2:] == (3, 3, 0)
    assert totals["games", "w_loc"][2:] == (0, 0, 0)
