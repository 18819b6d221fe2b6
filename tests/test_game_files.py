"""Tests for parsing raw box-score files. The malformed lines are synthetic."""

import csv
import re

import pytest

from hoopframe.plans import intake
from hoopframe.sources.game_files import GAME_COLUMNS, parse_lines
from hoopframe.sources.league import read_table
from hoopframe.sources.season_table import SeasonTable
from tests.compare import by_key
from tests.leagues import make_dataframe, game

HEADER = ",".join(name.replace("_", "").title() for name in GAME_COLUMNS)


def make_csv_line(**overrides):
    row = {**game(1, 10, 20), **overrides}
    return ",".join(str(row[name]) for name in GAME_COLUMNS)


def parse_in_python(header, text):
    """Return a line's expected status and values, using Python's CSV reader as the reference."""

    def parse_fields(line):
        return [field.strip(" ") for field in next(csv.reader([line + "\n", ""]))]

    names = [name.replace("_", "").lower() for name in parse_fields(header)]
    values = parse_fields(text)
    keys = [name.replace("_", "") for name in GAME_COLUMNS]
    if any(names.count(key) != 1 for key in keys):
        return "bad_header", {}
    if len(values) != len(names) or values[-1].endswith("\n"):
        return "bad_width", {}
    row = {
        name: values[names.index(key)] or None for name, key in zip(GAME_COLUMNS, keys)
    }
    for name, value in row.items():
        if value and name != "w_loc":
            limit = 2 ** (63 if name.endswith("team_id") else 31)
            if not re.fullmatch("-?[0-9]+", value) or not -limit <= int(value) < limit:
                return "bad_number", {}
            row[name] = int(value)
    if None in (row["season"], row["day_num"], row["w_team_id"], row["l_team_id"]):
        return "no_key", {}
    return "ok", row


def get_expected_lines(game_files_df):
    expected = {}
    for file_id, _, text in game_files_df.collect():
        header, *lines = re.split("\r?\n", text or "")
        for line_no, raw_line in enumerate(lines, start=2):
            if raw_line:
                status, row = parse_in_python(header, raw_line)
                expected[file_id, line_no] = (
                    file_id,
                    line_no,
                    status,
                    *map(row.get, GAME_COLUMNS),
                )
    return expected


EXPECTED_STATUS_BY_LINE = {
    make_csv_line(): "ok",
    make_csv_line(w_score=" 71 ", l_score='" 64"', w_loc='"H, ""x"""'): "ok",
    make_csv_line(
        w_score="", w_loc=" ", l_pf="-0", w_team_id=2**63 - 1, day_num="0" * 30
    ): "ok",
    make_csv_line(w_loc='5"3'): "ok",
    make_csv_line(w_loc='"' + 'x""' * 20_000 + '"'): "ok",
    make_csv_line() + ",": "bad_width",
    make_csv_line()[:40]: "bad_width",
    make_csv_line(l_pf='"18'): "bad_width",
    make_csv_line(l_pf='"18""'): "bad_width",
    " ": "bad_width",
    make_csv_line(w_score="7.0"): "bad_number",
    make_csv_line(w_score="+7"): "bad_number",
    make_csv_line(w_score="٧"): "bad_number",
    make_csv_line(w_score="7\t"): "bad_number",
    make_csv_line(w_score=2**31, season=""): "bad_number",
    make_csv_line(l_team_id=2**63): "bad_number",
    make_csv_line(l_team_id=""): "no_key",
    make_csv_line(day_num='""'): "no_key",
}


def test_each_line_gets_first_matching_status(spark):
    game_files_df = make_dataframe(
        spark,
        "game_files",
        [(1, "a.csv", "\n".join([HEADER, *EXPECTED_STATUS_BY_LINE]))],
    )
    parsed_df = parse_lines(game_files_df)
    assert {
        row.raw_text: row.status for row in parsed_df.collect()
    } == EXPECTED_STATUS_BY_LINE
    assert by_key(
        parsed_df.drop("raw_text"), "file_id", "line_no"
    ) == get_expected_lines(game_files_df)


def test_each_file_is_parsed_with_its_own_header(spark):
    def reverse_fields(text):
        return ",".join(reversed(text.split(",")))

    texts = [
        f'"Note",{reverse_fields(HEADER).lower()}\r\n\r\n"a, b",{reverse_fields(make_csv_line())}\r\n',
        f"{HEADER},W_SCORE\n{make_csv_line()},1",
        f"{HEADER.removeprefix('Season,')}\n{make_csv_line()}",
        f"\n{HEADER}",
        HEADER,
        "",
        None,
    ]
    game_files_df = make_dataframe(
        spark, "game_files", [(n, "same.csv", t) for n, t in enumerate(texts)]
    )
    parsed = by_key(parse_lines(game_files_df).drop("raw_text"), "file_id", "line_no")
    assert parsed == get_expected_lines(game_files_df)
    assert [parsed[key].status for key in sorted(parsed)] == ["ok", *["bad_header"] * 3]
    assert parsed[0, 3].l_team_id == 20


@pytest.mark.parametrize("league", ["sample_dir", "large_dir"])
def test_every_input_line_is_saved_or_quarantined(spark, request, tmp_path, league):
    data_dir = request.getfixturevalue(league)
    parsed = by_key(
        intake.parse_game_files(spark, data_dir, str(tmp_path)), "file_id", "line_no"
    )
    assert parsed == get_expected_lines(read_table(spark, data_dir, "game_files"))
    saved_df = SeasonTable(spark, str(tmp_path), intake.PARSED_GAMES_TABLE).read()
    quarantined_df = spark.read.parquet(str(tmp_path / intake.QUARANTINED_LINES_TABLE))
    valid_keys = {key for key, row in parsed.items() if row.status == "ok"}
    assert by_key(saved_df, "file_id", "line_no").keys() == valid_keys
    assert (
        by_key(quarantined_df, "file_id", "line_no").keys()
        == parsed.keys() - valid_keys
    )
    assert quarantined_df.columns == ["file_id", "line_no", "status", "raw_text"]
