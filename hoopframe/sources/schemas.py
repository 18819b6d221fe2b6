"""Schemas for the input tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from hoopframe.columns import BOX_STATS, prefix_both_sides

INT = IntegerType()
LONG = LongType()
TEXT = StringType()


def build_schema(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


GAMES_SCHEMA = build_schema(
    season=INT,
    day_num=INT,
    w_team_id=LONG,
    w_score=INT,
    l_team_id=LONG,
    l_score=INT,
    w_loc=TEXT,
    num_ot=INT,
    **dict.fromkeys(prefix_both_sides(BOX_STATS, ("w", "l")), INT),
)
TEAMS_SCHEMA = build_schema(
    team_id=LONG, team_name=TEXT, first_season=INT, last_season=INT
)
RANKINGS_SCHEMA = build_schema(
    season=INT, ranking_day_num=INT, system_name=TEXT, team_id=LONG, ordinal_rank=INT
)
TOURNEY_SEEDS_SCHEMA = build_schema(
    season=INT, seed_code=TEXT, team_id=LONG, bracket_id=LONG
)
TOURNEY_DRAW_SCHEMA = build_schema(season=INT, bracket_id=LONG, slot=INT, team_id=LONG)
GAME_UPDATES_SCHEMA = build_schema(
    update_id=LONG,
    issued_at=TimestampNTZType(),
    is_void=BooleanType(),
    **{field.name: field.dataType for field in GAMES_SCHEMA},
)
GAME_FILES_SCHEMA = build_schema(file_id=LONG, file_name=TEXT, csv_text=TEXT)

LEAGUE_TABLE_SCHEMAS = {
    "games": GAMES_SCHEMA,
    "teams": TEAMS_SCHEMA,
    "rankings": RANKINGS_SCHEMA,
    "tourney_results": GAMES_SCHEMA,
    "tourney_seeds": TOURNEY_SEEDS_SCHEMA,
}
ALL_TABLE_SCHEMAS = {
    **LEAGUE_TABLE_SCHEMAS,
    "tourney_draw": TOURNEY_DRAW_SCHEMA,
    "game_updates": GAME_UPDATES_SCHEMA,
    "game_files": GAME_FILES_SCHEMA,
}
