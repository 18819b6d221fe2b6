"""Parse box-score CSV files stored in a string column, each with its own header.

Spark's CSV reader requires one schema for all files and cannot report why a line is malformed, so
lines and fields are split with column expressions instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopframe.sources.csv_files import header_key
from hoopframe.sources.schemas import GAMES_SCHEMA, INT, LONG

GAME_COLUMNS = [name for name in GAMES_SCHEMA.names if name != "num_ot"]
KEY_COLUMNS = ("season", "day_num", "w_team_id", "l_team_id")
VENUE_COLUMN = "w_loc"
NUMERIC_COLUMNS = [name for name in GAME_COLUMNS if name != VENUE_COLUMN]
MAX_VALUE_BY_TYPE = {INT: 2**31 - 1, LONG: 2**63 - 1}

LINE_END_PATTERN = r"\r?\n"
INTEGER_PATTERN = r"\A-?[0-9]+\z"
QUOTED_FIELD_PATTERN = r'"([^"]*+(?:""[^"]*+)*+)"'
FIELD_AND_COMMA_PATTERN = rf'\G((?:{QUOTED_FIELD_PATTERN}|(?!"))[^,]*+),'


def parse_lines(game_files: DataFrame) -> DataFrame:
    """Return one row per non-empty data line, with ``line_no``, ``status`` and ``raw_text``.

    The status is the first of ``bad_header``, ``bad_width``, ``bad_number`` and ``no_key`` that
    applies, otherwise ``ok``. The typed game columns are populated only for ``ok`` lines.
    """
    max_values = F.lit(
        [MAX_VALUE_BY_TYPE[GAMES_SCHEMA[name].dataType] for name in NUMERIC_COLUMNS]
    )
    lines = (
        _explode_lines(game_files)
        .withColumn("fields", _fields(F.col("raw_text")))
        .withColumn("cells", F.transform("number_positions", _get_field))
        .withColumn("numbers", F.zip_with("cells", max_values, _parse_integer))
        .withColumn("venue", _get_field(F.col("venue_position")))
    )
    value_exprs = {
        name: f"numbers[{index}]" for index, name in enumerate(NUMERIC_COLUMNS)
    } | {VENUE_COLUMN: "venue"}
    status = (
        F.when(F.expr("header_ok IS NOT true"), "bad_header")
        .when(F.expr("array_size(fields) IS DISTINCT FROM width"), "bad_width")
        .when(
            F.expr("size(array_compact(numbers)) < size(array_compact(cells))"),
            "bad_number",
        )
        .when(
            F.expr(" OR ".join(f"{value_exprs[name]} IS NULL" for name in KEY_COLUMNS)),
            "no_key",
        )
        .otherwise("ok")
    )
    cast_exprs = [
        f"IF(status = 'ok', {value_exprs[name]}, NULL)::{GAMES_SCHEMA[name].dataType.simpleString()} AS {name}"
        for name in GAME_COLUMNS
    ]
    validated = lines.withColumn("status", status)
    return validated.selectExpr(
        "file_id", "lines_above + 1 AS line_no", "status", *cast_exprs, "raw_text"
    )


def _explode_lines(game_files: DataFrame) -> DataFrame:
    """Explode files into data lines with header metadata, repartitioned to avoid file-size skew."""
    expected_keys = sorted(map(header_key, GAME_COLUMNS))

    def get_header_index(key: Column | str) -> Column:
        return (F.array_position("names", key) - 1).cast("int")

    header_names = F.transform(
        _fields(F.col("lines")[0]), lambda n: F.lower(F.replace(n, F.lit("_")))
    )
    matched_keys = F.sort_array(
        F.filter("names", lambda name: name.isin(expected_keys))
    )
    files_with_headers = (
        game_files.select(
            "file_id", F.split("csv_text", LINE_END_PATTERN).alias("lines")
        )
        .withColumn("names", header_names)
        .select(
            "file_id",
            "lines",
            (matched_keys == F.lit(expected_keys)).alias("header_ok"),
            F.array_size("names").alias("width"),
            F.transform(
                F.lit(list(map(header_key, NUMERIC_COLUMNS))), get_header_index
            ).alias("number_positions"),
            get_header_index(header_key(VENUE_COLUMN)).alias("venue_position"),
        )
    )
    return (
        files_with_headers.selectExpr(
            "* EXCEPT (lines)", "posexplode(lines) AS (lines_above, raw_text)"
        )
        .filter("lines_above > 0 AND raw_text <> ''")
        .repartition("file_id", "lines_above")
    )


def _fields(line: Column) -> Column:
    """Split a line into unquoted, trimmed fields. Return null if a quote is unterminated."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(FIELD_AND_COMMA_PATTERN), 1
    )
    is_plain = ~line.contains('"') & ~line.contains(" ")
    is_well_formed = F.array_join(raw_fields, ",") == line
    return F.when(is_plain, F.split(line, ",")).when(
        is_well_formed, F.transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(field, QUOTED_FIELD_PATTERN, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_replace(field, rf"\A{QUOTED_FIELD_PATTERN}", "")
    return F.trim(
        F.when(field.startswith('"'), F.concat(unescaped, suffix)).otherwise(field)
    )


def _get_field(position: Column) -> Column:
    field = F.get("fields", position)
    return F.when(field != "", field)


def _parse_integer(cell: Column, greatest: Column) -> Column:
    """Parse a cell as a plain integer. Return null if malformed or out of range for the type."""
    value = cell.try_cast("bigint")
    return F.when(
        cell.rlike(INTEGER_PATTERN) & value.between(-greatest - 1, greatest), value
    )
