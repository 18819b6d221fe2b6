"""Command-line interface: ``python -m hoopframe <command>``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from hoopframe.plans import (
    charts,
    dataset,
    forecasts,
    inspection,
    intake,
    rankings,
    ratings,
    runs,
    stages,
    teams,
    tournaments,
)
from hoopframe.plans.workflow import STAGES
from hoopframe.session import build_session
from hoopframe.settings import Settings
from hoopframe.sources import files
from hoopframe.sources.league import League, read_table
from hoopframe.sources.schemas import LEAGUE_TABLE_SCHEMAS
from hoopframe.sources.scratch import scratch_scope
from hoopframe.streaming import games as game_streams
from hoopframe.streaming.feeds import Sink, read_feed
from hoopframe.streaming.rankings import keep_ranking_snapshot
from hoopframe.streaming.updates import apply_game_updates

JOB_MODULES = (
    stages,
    dataset,
    runs,
    inspection,
    charts,
    intake,
    teams,
    rankings,
    tournaments,
    ratings,
    forecasts,
)

# Stream name -> (start function, streaming source table, optional static table).
STREAMS = {
    "game_metrics": (game_streams.append_game_metrics, "games", None),
    "season_averages": (game_streams.keep_season_averages, "games", None),
    "win_rates": (game_streams.keep_win_rates, "games", None),
    "weekly_scoring": (game_streams.keep_weekly_scoring, "games", None),
    "upset_alerts": (game_streams.append_upset_alerts, "games", "rankings"),
    "ranking_snapshot": (keep_ranking_snapshot, "rankings", None),
    "game_updates": (apply_game_updates, "game_updates", "games"),
}


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public job functions that accept ``data_dir``, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(job).parameters
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, job in get_jobs().items():
            print(f"{name:30}{job.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hoopframe").setLevel(logging.INFO)
    try:
        _execute(args)
    except (AnalysisException, FileExistsError, FileNotFoundError, ValueError) as error:
        raise SystemExit(f"hoopframe: {error}") from error


def _execute(args: argparse.Namespace) -> None:
    options = {field.name: getattr(args, field.name) for field in fields(Settings)}
    settings = Settings(**{**options, "seasons": args.seasons and tuple(args.seasons)})
    spark = build_session()
    with scratch_scope():
        args.action(spark, args, settings)


def _build(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    seasons = settings.seasons or dataset.DEFAULT_SEASONS
    dataset.dataset_from_files(
        spark, args.input, args.output, seasons, settings, args.format
    )


def _load(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    totals = intake.import_league(spark, args.input, args.data, settings.seasons)
    totals.show(sum(map(len, LEAGUE_TABLE_SCHEMAS.values())), truncate=False)


def _run(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    job = get_jobs()[args.job]
    options = {"settings": settings, "output_dir": args.output}
    kwargs = {
        name: options[name]
        for name in options.keys() & inspect.signature(job).parameters
    }
    result = job(spark, args.data, **kwargs)
    if args.output:
        path = files.register_output_path(
            spark, files.join(args.output, "results"), args.job
        )
        result.write.parquet(path, mode="overwrite")
    else:
        result.show()


def _resume(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    if args.input:
        runs.resume_from_files(spark, args.input, args.output, settings, args.format)
    else:
        run = runs.StagedRun(spark, args.output, args.format)
        run.resume(League.read(spark, args.data), settings)


def _rerun(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    if args.input:
        runs.rerun_from_files(
            spark, args.input, args.output, args.season, settings, args.format
        )
    else:
        run = runs.StagedRun(spark, args.output, args.format)
        run.rerun_season(
            League.read(spark, args.data), args.season, settings.cutoff_day, settings
        )


def _show(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    runs.StagedRun(spark, args.output, args.format).table(args.stage).read(
        settings.seasons
    ).show()


def _stream(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    start_query, source_table, static_table = STREAMS[args.stream]
    inputs = [read_feed(spark, args.inbox, source_table, args.files_per_batch)]
    if static_table:
        if not args.data:
            raise ValueError(
                f"{args.stream} needs --data, the folder with the table {static_table}"
            )
        inputs.append(read_table(spark, args.data, static_table))
    start_query(
        *inputs, Sink(spark, args.output, args.every), settings
    ).awaitTermination()


def _parser() -> argparse.ArgumentParser:
    settings_args = argparse.ArgumentParser(add_help=False)
    settings_args.add_argument(
        "--seasons", type=int, nargs="+", help="the seasons to process"
    )
    for field in fields(Settings):
        if field.name != "seasons":
            option = "--" + field.name.replace("_", "-")
            settings_args.add_argument(
                option,
                type=type(field.default),
                default=field.default,
                help="default: %(default)s",
            )
    csv_args = argparse.ArgumentParser(add_help=False)
    csv_args.add_argument("--input", required=True, help="the folder of CSV files")
    table_args = argparse.ArgumentParser(add_help=False)
    table_args.add_argument(
        "--data", required=True, help="the folder of Parquet tables"
    )
    source_args = argparse.ArgumentParser(add_help=False)
    source_group = source_args.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--input", help="the folder of CSV files")
    source_group.add_argument("--data", help="the folder of Parquet tables")
    stage_args = argparse.ArgumentParser(add_help=False)
    stage_args.add_argument(
        "--output", required=True, help="the folder of saved stages"
    )
    stage_args.add_argument(
        "--format", choices=["csv", "parquet"], default="csv", help="of the stages"
    )

    parser = argparse.ArgumentParser(prog="hoopframe")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    def add_command(
        name: str, action: Callable, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, parents=[*parents, settings_args]
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command(
        "build",
        _build,
        "go from the five CSV files to the final dataset",
        csv_args,
        stage_args,
    )
    add_command(
        "load",
        _load,
        "turn the five CSV files into Parquet tables",
        csv_args,
        table_args,
    )
    run_parser = add_command("run", _run, "run one job", table_args)
    run_parser.add_argument(
        "job", choices=get_jobs(), metavar="job", help="a name from 'list'"
    )
    run_parser.add_argument(
        "--output", help="where to write; without it, the first rows are printed"
    )
    add_command(
        "resume",
        _resume,
        "save the stages of all unfinished seasons",
        source_args,
        stage_args,
    )
    rerun_parser = add_command(
        "rerun",
        _rerun,
        "replace the saved stages of one season",
        source_args,
        stage_args,
    )
    rerun_parser.add_argument("season", type=int)
    show_parser = add_command(
        "show", _show, "print the first rows of a saved stage", stage_args
    )
    show_parser.add_argument("stage", choices=STAGES)
    stream_parser = add_command(
        "stream", _stream, "keep a table current as files arrive"
    )
    stream_parser.add_argument("stream", choices=STREAMS)
    stream_parser.add_argument(
        "--inbox", required=True, help="the folder in which Parquet files arrive"
    )
    stream_parser.add_argument(
        "--output", required=True, help="the folder for tables and checkpoints"
    )
    stream_parser.add_argument(
        "--data", help="the folder with the fixed table that some streams need"
    )
    stream_parser.add_argument(
        "--every", help="such as '1 minute'; without it, catch up and end"
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    return parser
