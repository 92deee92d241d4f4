"""Command-line interface with one subcommand per recurring job, for use with cron or any other scheduler."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from glovework.operators.joins import semi_join
from glovework.plans.files import queries as file_queries
from glovework.plans.football import details, fixtures, league, pages
from glovework.plans.football import queries as football_queries
from glovework.plans.hockey import export, snapshots
from glovework.plans.hockey import queries as hockey_queries
from glovework.plans.youth import exports, measurements
from glovework.plans.youth import queries as youth_queries
from glovework.runtime import build_session
from glovework.sinks.database import Connection, DatabaseTable
from glovework.sinks.warehouse import Warehouse
from glovework.sources.files import read_folder
from glovework.sources.tables import read_table, read_tables
from glovework.streaming import football, hockey, youth
from glovework.streaming import queries as stream_queries
from glovework.streaming.runner import catch_up

# Each streaming job and the landing folders it reads.
STREAMS = {
    "scores": (football.new_matches, ["fixture_extracts"]),
    "standings": (football.standings, ["fixture_extracts"]),
    "match-pages": (football.match_pages, ["football_pages"]),
    "shots-faced": (football.shots_with_keepers, ["shot_rows", "keeper_rows"]),
    "goalie-history": (hockey.goalie_snapshots, ["goalie_rows"]),
    "weekly-attendance": (youth.weekly_attendance, ["attendance_rows"]),
}


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the `queries` modules, keyed by name."""
    return {
        name: function
        for module in (
            football_queries,
            hockey_queries,
            youth_queries,
            file_queries,
            stream_queries,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("glovework").setLevel(logging.INFO)
    args.run(args)


def _league(args: Namespace) -> None:
    """Load all competitions from stored pages into the five football tables."""
    warehouse = _create_warehouse(args)
    inputs = read_tables(warehouse.spark, args.data, "football_pages", "competitions")
    site = pages.Site(origin=args.origin)
    is_international = (
        fixtures.is_in_competitions(args.international) if args.international else None
    )
    options = {
        "site": site,
        "international": is_international,
        "match_limit": args.match_limit,
    }
    league.load_leagues(
        *inputs, warehouse, args.archive, args.run_time or datetime.now(), **options
    ).show()


def _extracts(args: Namespace) -> None:
    """Load fixtures, teams and scores from stored fixture extracts."""
    warehouse = _create_warehouse(args)
    fixtures.load_extracts(
        read_table(warehouse.spark, args.data, "fixture_extracts"), warehouse
    )


def _backfill(args: Namespace) -> None:
    """Backfill keeper statistics and shots for every match that lacks them."""
    warehouse = _create_warehouse(args)
    inputs = read_tables(
        warehouse.spark, args.data, "fixture_extracts", "keeper_rows", "shot_rows"
    )
    details.backfill_details(*inputs, warehouse).groupBy("still_pending").count().show()


def _hockey(args: Namespace) -> None:
    """Save the fetched goalie pages as snapshots and rebuild the goalie history."""
    warehouse = _create_warehouse(args)
    if args.data:
        snapshots.run_daily(
            *read_tables(warehouse.spark, args.data, "hockey_pages", "drive_files"),
            warehouse,
        )
    else:
        snapshots.rebuild_history(
            _read_files(warehouse.spark, args, snapshots.SNAPSHOT_FOLDER), warehouse
        )


def _hockey_export(args: Namespace) -> None:
    """Save the fetched goalie pages and write each day's latest version as a dated Parquet file."""
    warehouse = _create_warehouse(args)
    snapshots.save_snapshots(
        read_table(warehouse.spark, args.data, "hockey_pages"), warehouse
    )
    print(f"{export.export_snapshots(warehouse, args.output).count()} files written")


def _youth(args: Namespace) -> None:
    """Refresh the keeper, training and attendance tables from the CSV exports."""
    warehouse = _create_warehouse(args)
    exports.load_exports(_read_files(warehouse.spark, args), warehouse).show()


def _measurements(args: Namespace) -> None:
    """Refresh the keepers' body measurements from the workbooks."""
    warehouse = _create_warehouse(args)
    measurements.load_workbooks(
        _read_files(warehouse.spark, args, measurements.MEASUREMENT_FOLDER), warehouse
    )


def _stream(args: Namespace) -> None:
    """Run a streaming job over the files that have landed since its last run."""
    warehouse = _create_warehouse(args)
    job, tables = STREAMS[args.job]
    if job is football.shots_with_keepers:
        if not args.data:
            raise SystemExit(f"{args.job} needs --data for the fixture extracts.")
        job = partial(
            job,
            hosts=football.get_home_teams(
                read_table(warehouse.spark, args.data, "fixture_extracts")
            ),
        )
    catch_up(job, tables, args.landing, args.checkpoint, warehouse)


def _publish(args: Namespace) -> None:
    """Copy a warehouse table into a relational database."""
    warehouse = _create_warehouse(args)
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    source_df = warehouse.read(args.table)
    target = DatabaseTable(
        warehouse.spark, Connection(args.url, properties), args.table
    )
    target.create_if_missing(source_df.schema)
    if args.restate:
        column, *values = args.restate
        scope_df = warehouse.spark.createDataFrame(values, "string").toDF(column)
        scope_df = scope_df.select(
            scope_df[column].cast(source_df.schema[column].dataType)
        )
        rows_written = target.replace_where(
            scope_df, semi_join(source_df, scope_df, [column])
        )
    else:
        rows_written = (
            target.insert_missing(source_df, args.key)
            if args.key
            else target.replace_all(source_df)
        )
    print(f"{rows_written} rows written")


def _folders(args: Namespace) -> None:
    """List a warehouse table's active data folders; any other subfolders are left over from overwrites."""
    print(*_create_warehouse(args).folders_in_use(args.table), sep="\n")


def _query(args: Namespace) -> None:
    """Run a named query, and show its first rows or write the full result."""
    result_df = get_named_queries()[args.name](build_session(), args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _list(_: Namespace) -> None:
    """List the named queries."""
    for name, query in get_named_queries().items():
        print(f"{name:32}{inspect.getdoc(query)}")


def _create_warehouse(args: Namespace) -> Warehouse:
    # A Hive metastore is required to persist table metadata between runs.
    spark = build_session(settings={"spark.sql.catalogImplementation": "hive"})
    return Warehouse(spark, args.database, args.location)


def _read_files(
    spark: SparkSession, args: Namespace, folder: str | None = None
) -> DataFrame:
    return (
        read_table(spark, args.data, "drive_files")
        if args.data
        else read_folder(spark, args.folder, folder=folder)
    )


def _build_parser() -> ArgumentParser:
    data_help = "folder that holds the input tables"
    table_args, file_args, warehouse_args = (
        ArgumentParser(add_help=False) for _ in range(3)
    )
    table_args.add_argument("--data", required=True, help=data_help)
    source = file_args.add_mutually_exclusive_group(required=True)
    source.add_argument("--data", help=data_help)
    source.add_argument(
        "--folder", help="folder of plain files, or a glob of such folders"
    )
    warehouse_args.add_argument(
        "--database", required=True, help="catalog database of the stored tables"
    )
    warehouse_args.add_argument(
        "--location", help="where to keep the database if it has to be created"
    )

    parser = ArgumentParser(
        prog="glovework", description="Load and analyse goalkeeping data with Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    load = add_command("league", _league, table_args, warehouse_args)
    load.add_argument(
        "--archive",
        required=True,
        help="folder under which each run archives its fixtures as CSV",
    )
    load.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="timestamp for new rows (default: now)",
    )
    load.add_argument(
        "--match-limit",
        type=int,
        help="most match pages to read per competition (default: all)",
    )
    load.add_argument(
        "--origin",
        default=pages.DEFAULT_SITE.origin,
        help="address of the site the pages came from",
    )
    load.add_argument(
        "--international",
        nargs="+",
        help="competitions whose team names end in a country code",
    )
    add_command("extracts", _extracts, table_args, warehouse_args)
    add_command("backfill", _backfill, table_args, warehouse_args)
    add_command("hockey", _hockey, file_args, warehouse_args)
    hockey_export = add_command(
        "hockey-export", _hockey_export, table_args, warehouse_args
    )
    hockey_export.add_argument(
        "--output", required=True, help="absolute path or URI for the drives' folders"
    )
    add_command("youth", _youth, file_args, warehouse_args)
    add_command("measurements", _measurements, file_args, warehouse_args)

    stream = add_command("stream", _stream, warehouse_args)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--landing",
        required=True,
        help="folder with one sub-folder of Parquet files per table",
    )
    stream.add_argument(
        "--checkpoint",
        required=True,
        help="shared folder in which this job keeps its progress",
    )
    stream.add_argument("--data", help=data_help)

    publish = add_command("publish", _publish, warehouse_args)
    publish.add_argument("table")
    publish.add_argument("--url", required=True, help="JDBC address")
    publish.add_argument(
        "--properties",
        type=Path,
        help="JSON file of JDBC properties, such as user and password",
    )
    mode = publish.add_mutually_exclusive_group()
    mode.add_argument(
        "--key",
        nargs="+",
        help="add only the keys the database lacks (default: replace all rows)",
    )
    mode.add_argument(
        "--restate",
        nargs="+",
        metavar=("COLUMN", "VALUE"),
        help="replace only these values' rows",
    )

    add_command("folders", _folders, warehouse_args).add_argument("table")
    query = add_command("query", _query, table_args)
    query.add_argument("name", choices=get_named_queries(), metavar="name")
    query.add_argument("--output", help="new folder for the result as Parquet")
    add_command("list", _list)
    return parser
