"""Builders for small test leagues. All teams, games and text values are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from hoopframe.columns import BOX_STATS
from hoopframe.sources.schemas import ALL_TABLE_SCHEMAS, GAMES_SCHEMA

DEFAULT_STATS = dict(
    zip(BOX_STATS, (25, 60, 7, 20, 13, 20, 10, 24, 13, 12, 6, 3, 18), strict=True)
)
INT_MAX = 2**31 - 1
SKEWED_TEAM_ID = 7
EDGE_CASE_NAMES = [
    None,
    "",
    "  padded ",
    'a, "b"',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "É 学院 🏀",
]


def game(day: int, winner: int, loser: int, season: int = 2015, **changes) -> dict:
    """Build a 70-60 home win with default box stats, overriding any fields given in `changes`."""
    stats = {
        f"{side}_{stat}": value
        for side in "wl"
        for stat, value in DEFAULT_STATS.items()
    }
    teams = {"w_team_id": winner, "w_score": 70, "l_team_id": loser, "l_score": 60}
    return (
        {"season": season, "day_num": day, "w_loc": "H", "num_ot": 0}
        | teams
        | stats
        | changes
    )


def update(
    update_id: int, minute: int, corrected_game: dict, void: bool = False
) -> dict:
    issued_at = datetime(2020, 1, 1) + timedelta(minutes=minute)
    return {
        "update_id": update_id,
        "issued_at": issued_at,
        "is_void": void,
        **corrected_game,
    }


def make_arrow_table(table_name: str, rows: list) -> pa.Table:
    """Build an input table from dicts, or from tuples of values for its leading columns."""
    schema = to_arrow_schema(ALL_TABLE_SCHEMAS[table_name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_dataframe(spark: SparkSession, table_name: str, rows: list) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), ALL_TABLE_SCHEMAS[table_name]
    )


def write_league(output_dir: Path, **tables: list) -> str:
    """Write all tables as Parquet and return the directory. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in ALL_TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_edge_case_tables() -> dict[str, list]:
    """Build tables for four seasons with a skewed team, duplicates, nulls, extreme values and gaps."""
    rng = random.Random(5)
    team_ids = [-3, 0, SKEWED_TEAM_ID, *range(20, 33), 2**40, 2**62]
    seasons = (2014, 2015, 2016, 2018)
    games = [
        _make_edge_case_game(rng, team_ids, season, -8, 140)
        for season in seasons
        for _ in range(130)
    ]
    games += [
        game(3, 900, 901),
        game(4, 901, 900),
        game(9, 902, 902),
        game(140, 903, 20, 2011),
    ]
    games += [
        game(5, 904, 20, 2016, **dict.fromkeys(GAMES_SCHEMA.names[8:]), w_score=None)
    ]
    results = [
        _make_edge_case_game(rng, team_ids, season, 134, 154)
        for season in seasons[:3]
        for _ in range(14)
    ]

    seed_codes = [
        "W01",
        " w02 (rev 3)",
        "X16a",
        "X16b",
        "Y",
        "Z9",
        "Z" + "9" * 25,
        "W16",
        "Y٣",
        "W01",
    ]
    seeds = [
        (season, code, team_id, 1 + i % 2 * 2**35)
        for season in seasons
        for i, (code, team_id) in enumerate(
            zip(seed_codes, rng.sample(team_ids, len(seed_codes)))
        )
    ]
    seeds += [(2016, "Z04", 904, 1), (2016, "Z05", 999, 1), (2020, "W01", 20, 1)]
    rankings = [
        (season, day, system, team_id, rng.choice([None, 0, -1, *range(1, 15)]))
        for season in seasons[1:]
        for day in (14, 70, 133, 134)
        for system in ("SEL", "sel", "SEL ", "POM", "Éa")
        for team_id in team_ids
        if rng.random() < 0.8 and (season, day, system) != (2018, 133, "SEL")
    ]
    rankings += [(2015, 100, "ONE", team_id, 4) for team_id in team_ids]
    rankings += [(2015, 1, "BIG", 20, -INT_MAX), (2015, 2, "BIG", 20, INT_MAX)]

    updates = [update(1, 0, game(140, 20, 903, 2011), void=True)]
    for update_id in range(2, 60):
        target = rng.choice(
            games[130:170] + [_make_edge_case_game(rng, team_ids, 2019, 0, 9)] * 4
        )
        teams = rng.sample([target["w_team_id"], target["l_team_id"]], 2)
        corrected_game = game(
            target["day_num"], *teams, target["season"], w_score=rng.randint(61, 99)
        )
        updates.append(
            update(
                update_id, rng.randint(0, 3), corrected_game, void=rng.random() < 0.3
            )
        )

    tables = {
        "games": games,
        "tourney_results": results,
        "tourney_seeds": seeds,
        "rankings": rankings,
        "game_updates": updates,
    }
    for rows in tables.values():
        rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
    team_names = EDGE_CASE_NAMES + [f"Team {i}" for i in range(len(team_ids))]
    return {**tables, "teams": list(zip(team_ids[1:], team_names))}


def _make_edge_case_game(
    rng: random.Random, team_ids: list[int], season: int, first_day: int, last_day: int
) -> dict:
    loser = SKEWED_TEAM_ID if rng.random() < 1 / 3 else rng.choice(team_ids)
    row = game(
        rng.randrange(first_day, last_day + 1, 3), rng.choice(team_ids), loser, season
    )
    row["w_loc"] = rng.choice(["H", "H", "A", "A", "N", "h", " H", "", "X", None])
    stat_columns = ["w_score", "l_score", *GAMES_SCHEMA.names[8:]]
    for column in stat_columns:
        row[column] += rng.randint(-9, 9)
        if rng.random() < 0.02:
            row[column] = rng.choice([None, None, 0, -1])
    if rng.random() < 0.06:
        row |= dict.fromkeys(stat_columns[2:], rng.choice([0, None]))
    return row
