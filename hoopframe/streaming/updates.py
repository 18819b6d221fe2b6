"""A streaming query over incoming corrections, late-arriving games and voided games."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hoopframe.operators.updates import apply_updates, current_games, latest_updates
from hoopframe.plans.intake import GAME_LEDGER_TABLE, open_ledger
from hoopframe.settings import DEFAULT_SETTINGS, Settings
from hoopframe.sources.league import filter_by_seasons
from hoopframe.streaming.feeds import Sink

UPDATES_TABLE = "applied_updates"


def apply_game_updates(
    updates: DataFrame,
    games: DataFrame,
    sink: Sink,
    settings: Settings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Write the base games to the sink once, then append each batch's updates to a change log."""
    open_ledger(games, sink.folder)
    change_log = sink.log(UPDATES_TABLE, latest_updates, updates.schema)
    return sink.for_each_batch(
        filter_by_seasons(updates, settings.seasons), UPDATES_TABLE, change_log.append
    )


def read_updated_games(sink: Sink) -> DataFrame:
    """Read the current non-voided games, each with the ID of its last applied update, if any."""
    updates = sink.log(UPDATES_TABLE, latest_updates).read()
    return current_games(apply_updates(sink.table(GAME_LEDGER_TABLE).read(), updates))
