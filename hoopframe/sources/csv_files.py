"""Read the five source CSV files and write CSV exports, all with header rows."""

import csv
import logging
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hoopframe.session import run_concurrently
from hoopframe.sources import files
from hoopframe.sources.csv_records import has_odd_quotes, read_lines, read_records
from hoopframe.sources.league import League
from hoopframe.sources.schemas import LEAGUE_TABLE_SCHEMAS, TEXT, build_schema
from hoopframe.sources.scratch import COMPACT_PARQUET_OPTIONS, materialize

log = logging.getLogger(__name__)

# Source file name for each table, in validation order.
INPUT_FILES = {
    "games": "MRegularSeasonDetailedResults.csv",
    "teams": "MTeams.csv",
    "rankings": "MMasseyOrdinals.csv",
    "tourney_results": "MNCAATourneyDetailedResults.csv",
    "tourney_seeds": "MNCAATourneySeeds.csv",
}

# Source headers that differ from a column's name by more than case and underscores.
HEADER_ALIASES = {
    "seed_code": "Seed",
    "first_season": "FirstD1Season",
    "last_season": "LastD1Season",
}

# Columns that no feature depends on, with the default to use when a file omits them.
OPTIONAL_COLUMNS = {
    "num_ot": None,
    "first_season": None,
    "last_season": None,
    "bracket_id": 1,
}

# Join keys. Each must be non-null in every source table that has the column.
KEY_COLUMNS = (
    "season",
    "day_num",
    "ranking_day_num",
    "team_id",
    "w_team_id",
    "l_team_id",
)

# Standard CSV: quotes inside a field are escaped by doubling, and whitespace is preserved.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV is not splittable (one task reads each file), so cap the output file size.
WRITE_OPTIONS = {**CSV_DIALECT, "maxRecordsPerFile": "500000"}

# Numeric data is ten times larger as text than in Parquet. Higher gzip levels save little more.
GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FOUR"}

# Nulls are written as empty fields and empty strings as "". A null sentinel keeps them distinct.
READ_BACK_OPTIONS = {
    **CSV_DIALECT,
    "multiLine": "true",
    "mode": "FAILFAST",
    "nullValue": "\uffff",
}

CORRUPT_RECORD_COLUMN = "_bad_line"


def header_key(name: str) -> str:
    """Lowercase a column name and drop underscores, so that ``WTeamID`` matches ``w_team_id``."""
    return name.strip().replace("_", "").lower()


def load_league(
    spark: SparkSession,
    input_dir: str | None,
    seasons: Collection[int] | None = None,
    defaults: Mapping[str, object] | None = None,
) -> League:
    """Check that all five files exist, then parse each once into a typed, columnar table.

    Args:
        input_dir: The folder with the ``INPUT_FILES``. Each is a file or a folder of part files.
        seasons: The seasons to keep; ``None`` means all.
        defaults: Default values for columns that may be missing from the files.

    Raises:
        ValueError: ``input_dir`` is unset; a file has a missing column, a malformed record, a null
            key or an unclosed quote; or a team id is duplicated.
        FileNotFoundError: A file is missing; the error reports the first one.
    """
    if not input_dir:
        raise ValueError("The input folder is not set")
    for file_name in INPUT_FILES.values():
        if not files.exists(spark, files.join(input_dir, file_name)):
            raise FileNotFoundError(f"{input_dir} lacks the input file {file_name}")

    def load_table(name: str) -> tuple[str, DataFrame]:
        path = files.join(input_dir, INPUT_FILES[name])
        df = load_csv(
            spark, path, LEAGUE_TABLE_SCHEMAS[name], seasons, defaults, KEY_COLUMNS
        )
        if name == "teams":
            if duplicate := df.groupBy("team_id").count().filter("count > 1").first():
                raise ValueError(
                    f"{path} has the team {duplicate.team_id} more than once"
                )
        return name, df

    return League(dict(run_concurrently(spark, load_table, INPUT_FILES)).__getitem__)


def load_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    seasons: Collection[int] | None = None,
    defaults: Mapping[str, object] | None = None,
    key_cols: Collection[str] = (),
) -> DataFrame:
    """Parse CSV into a materialized DataFrame with the given schema, matching columns by header.

    Unknown columns are ignored, and empty fields become null. Files are read in splits, in a
    single pass unless a field contains a line break.

    Args:
        key_cols: Columns that must not be null.

    Raises:
        ValueError: A column is missing, a quote is unclosed, or a record has the wrong field count,
            an unparseable value or a null key.
    """
    headers = _read_headers(spark, path)
    field_types = {f"field_{index}": TEXT for index in range(len(headers))}
    columns = {}
    for field in schema:
        if header := _find_header(headers, field.name, path):
            field_types[source_col := f"field_{headers.index(header)}"] = field.dataType
            columns[field.name] = F.col(source_col)
        elif defaults and field.name in defaults:
            if (value := defaults[field.name]) is not None:
                log.warning(
                    "%s lacks the column %s; all rows get %s", path, field.name, value
                )
            columns[field.name] = F.lit(value).cast(field.dataType)
        else:
            raise ValueError(f"{path} lacks the column {field.name}")

    is_valid = F.isnull(CORRUPT_RECORD_COLUMN) & ~has_odd_quotes("value")
    for name in columns.keys() & set(key_cols):
        is_valid &= columns[name].isNotNull()
    season_filter = F.lit(True)
    if seasons is not None and "season" in columns:
        season_filter = columns["season"].isin(list(seasons))

    def parse_records(records: DataFrame) -> tuple[DataFrame, str | None, bool | None]:
        """Return the materialized rows, a corrupt record if any, and an unclosed-quote flag."""
        observation = Observation()
        unclosed_quote = F.bool_or(has_odd_quotes(CORRUPT_RECORD_COLUMN)).alias(
            "open_quote"
        )
        parsed = materialize(
            _with_parsed_fields(records, build_schema(**field_types))
            .withColumn(CORRUPT_RECORD_COLUMN, F.when(~is_valid, F.col("value")))
            .filter(
                F.when(F.isnull(CORRUPT_RECORD_COLUMN), season_filter).otherwise(
                    ~_is_header(headers)
                )
            )
            .select(
                *[column.alias(name) for name, column in columns.items()],
                CORRUPT_RECORD_COLUMN,
            )
            .observe(
                observation, F.min(CORRUPT_RECORD_COLUMN).alias("bad"), unclosed_quote
            ),
            options=COMPACT_PARQUET_OPTIONS,
        )
        return (
            parsed.drop(CORRUPT_RECORD_COLUMN),
            observation.get["bad"],
            observation.get["open_quote"],
        )

    df, corrupt_record, has_unclosed_quote = parse_records(read_lines(spark, path))
    if has_unclosed_quote:
        df, corrupt_record, _ = parse_records(read_records(spark, path))
    if corrupt_record is not None:
        reason = "does not fit its columns or has an empty key"
        raise ValueError(f"{path} has a line that {reason}: {corrupt_record}")
    return df


def write_csv(
    df: DataFrame, folder: str, name: str, *, gzip: bool = False
) -> DataFrame:
    """Write ``df`` to ``<folder>/<name>`` as CSV part files with headers, and read it back."""
    path = files.register_output_path(df.sparkSession, folder, name)
    df.write.options(**WRITE_OPTIONS, **(GZIP_OPTIONS if gzip else {})).csv(
        path, mode="overwrite"
    )
    return df.sparkSession.read.options(**READ_BACK_OPTIONS).csv(path, schema=df.schema)


def _read_headers(spark: SparkSession, path: str) -> list[str]:
    """Read the raw column names from the first non-empty line of the first file."""
    first_row = read_lines(spark, path).filter("value RLIKE '[^\\r]'").first()
    return (
        next(csv.reader([first_row.value.removeprefix("\ufeff")])) if first_row else []
    )


def _is_header(headers: list[str]) -> Column:
    """Return a predicate matching the header row, which is repeated in every part file."""
    normalized_line = F.translate("value", '"\ufeff', "")
    return normalized_line == ",".join(headers).replace('"', "")


def _with_parsed_fields(records: DataFrame, schema: StructType) -> DataFrame:
    """Parse non-empty records into typed fields, setting ``CORRUPT_RECORD_COLUMN`` on failure."""
    options = {**CSV_DIALECT, "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN}
    fields = F.from_csv(
        "value", f"{schema.toDDL()}, {CORRUPT_RECORD_COLUMN} string", options
    )
    trimmed = records.select(F.rtrim("value", F.lit("\r")).alias("value")).filter(
        "value <> ''"
    )
    # The generator blocks predicate pushdown, so each record is parsed only once.
    return trimmed.select("value", F.inline(F.array(fields)))


def _find_header(headers: list[str], column: str, path: str) -> str | None:
    for candidate in (column, HEADER_ALIASES.get(column, column)):
        matches = [
            header for header in headers if header_key(header) == header_key(candidate)
        ]
        if len(matches) > 1:
            raise ValueError(f"{path} has the column {column} more than once")
        if matches:
            return matches[0]
    return None
