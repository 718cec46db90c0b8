"""The command line: load a warehouse, report on it, run a stream, or run any query on a data folder."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas
from tillhouse.bronze.csv_ingest import ingest_csv_lines
from tillhouse.plans.file_feed import load_till_files
from tillhouse.plans.inventory import compact_tables, table_sizes, list_unused_folders
from tillhouse.plans.load_merge import merge_loads
from tillhouse.plans.reports import REPORTS, run_report
from tillhouse.plans.scheduled_run import STAGES, ScheduledRun
from tillhouse.queries import all_queries
from tillhouse.session import build_session
from tillhouse.sources.database import DatabaseSource
from tillhouse.sources.parquet import ParquetSource
from tillhouse.sources.source import Source
from tillhouse.sources.till_csv import read_csv_files
from tillhouse.stamps import run_stamp
from tillhouse.storage.location import Location
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming import layers, totals, trips
from tillhouse.streaming.job import FILES_PER_BATCH, read_inbox

# Maps each streaming job name to its factory function and raw input tables.
STREAMS = {
    "bronze": (layers.bronze_ingest, ["transactions"]),
    "silver_transactions": (layers.silver_transactions, ["transactions"]),
    "silver_promotions": (layers.silver_promotions, ["promotions"]),
    "sales_fact": (layers.sales_fact, ["transactions"]),
    "daily_store_sales": (totals.daily_store_sales, ["transactions"]),
    "household_profiles": (totals.household_profiles, ["transactions"]),
    "promoted_sales": (totals.promoted_sales, ["transactions", "promotions"]),
    "quality_counts": (totals.quality_counts, ["transactions"]),
    "shopping_trips": (trips.shopping_trips, ["transactions"]),
}
_INBOX_SCHEMAS = {
    "transactions": schemas.RAW_TRANSACTIONS,
    "promotions": schemas.RAW_PROMOTIONS,
}


def _open_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse.open(
        spark, options.storage, options.silver_schema, options.gold_schema
    )


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def _open_source(spark: SparkSession, options: argparse.Namespace) -> Source:
    if options.database:
        return DatabaseSource(
            spark, **json.loads(Path(options.database).read_text(encoding="utf-8"))
        )
    return ParquetSource(spark, options.data)


def _run_load(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = _open_warehouse(spark, options)
    ScheduledRun(_open_source(spark, options), warehouse, options.lookback_days).run(
        options.stop_after
    )
    table_sizes(warehouse).show()


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    merge_loads(_open_source(spark, options), _open_warehouse(spark, options))


def _run_ingest_csv(spark: SparkSession, options: argparse.Namespace) -> None:
    lines = read_csv_files(spark, options.files)
    ingested = ingest_csv_lines(
        lines, _open_warehouse(spark, options), options.batch or run_stamp()
    )
    ingested.groupBy("status").count().show()


def _run_load_files(spark: SparkSession, options: argparse.Namespace) -> None:
    _output_result(
        load_till_files(
            read_csv_files(spark, options.files), _open_warehouse(spark, options)
        ),
        options,
    )


def _run_compact(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = _open_warehouse(spark, options)
    compact_tables(warehouse)
    for folder in list_unused_folders(warehouse):
        print(folder)


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    _output_result(run_report(options.name, _open_warehouse(spark, options)), options)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    _output_result(all_queries()[options.name](spark, options.data), options)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    job_factory, tables = STREAMS[options.name]
    warehouse = _open_warehouse(spark, options)
    inbox = Location(spark, options.inbox)
    streams = [
        read_inbox(inbox / table, _INBOX_SCHEMAS[table], options.files_per_batch)
        for table in tables
    ]
    extra_args = [warehouse] if job_factory is layers.sales_fact else []
    job = job_factory(*streams, warehouse.stream_home(options.name), *extra_args)
    if options.every:
        job.start(processingTime=options.every).awaitTermination()
    else:
        job.catch_up()


def _build_parser() -> argparse.ArgumentParser:
    storage = argparse.ArgumentParser(add_help=False)
    storage.add_argument(
        "--storage", required=True, help="root folder of the warehouse"
    )
    storage.add_argument(
        "--silver-schema", default="silver", help="catalog schema of the silver tables"
    )
    storage.add_argument(
        "--gold-schema", default="gold", help="catalog schema of the gold tables"
    )
    source = argparse.ArgumentParser(add_help=False)
    source_group = source.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data", help="folder with the source tables as Parquet")
    source_group.add_argument(
        "--database", help="JSON file with the arguments of DatabaseSource"
    )
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, a preview is shown",
    )

    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument("--master", help="Spark master, if not given to spark-submit")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the queries with their purposes")

    load = commands.add_parser(
        "load",
        parents=[storage, source],
        help="bring a warehouse up to date with its source",
    )
    load.add_argument(
        "--lookback-days",
        type=int,
        default=0,
        help="days before the mark to search for late lines",
    )
    load.add_argument(
        "--stop-after", choices=STAGES, default=STAGES[-1], help="last stage to run"
    )
    load.set_defaults(run=_run_load)

    merge = commands.add_parser(
        "merge",
        parents=[storage, source],
        help="merge new loads so that corrections win",
    )
    merge.set_defaults(run=_merge)

    ingest = commands.add_parser(
        "ingest-csv", parents=[storage], help="load CSV till files into bronze"
    )
    ingest.add_argument(
        "--files", required=True, help="folder or glob of the CSV files"
    )
    ingest.add_argument(
        "--batch",
        help="name of the batch, which is landed only once; by default the UTC time",
    )
    ingest.set_defaults(run=_run_ingest_csv)

    load_files = commands.add_parser(
        "load-files",
        parents=[storage, output],
        help="take CSV till files into the star",
    )
    load_files.add_argument(
        "--files", required=True, help="folder or glob of the CSV files"
    )
    load_files.set_defaults(run=_run_load_files)

    compact = commands.add_parser(
        "compact",
        parents=[storage],
        help="merge small files and list the unused folders",
    )
    compact.set_defaults(run=_run_compact)

    report = commands.add_parser(
        "report", parents=[storage, output], help="run a report on a loaded warehouse"
    )
    report.add_argument("name", choices=REPORTS, metavar="name")
    report.set_defaults(run=_report)

    query = commands.add_parser(
        "query", parents=[output], help="run a query straight on the source tables"
    )
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument(
        "--data", required=True, help="folder with the source tables as Parquet"
    )
    query.set_defaults(run=_run_query)

    stream = commands.add_parser(
        "stream", parents=[storage], help="keep a table current from arriving files"
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--inbox",
        required=True,
        help="folder with the subfolders transactions and promotions",
    )
    stream.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    stream.add_argument(
        "--every",
        help='interval such as "1 minute"; without it, the job catches up and stops',
    )
    stream.set_defaults(run=_stream)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name:30}{inspect.getdoc(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    options.run(build_session(options.master), options)
