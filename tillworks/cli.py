"""Ingest retail source files into a data lake, apply updates, and run jobs on the data.

The database connection is configured through the TILLWORKS_JDBC_URL, TILLWORKS_JDBC_USER and
TILLWORKS_JDBC_PASSWORD environment variables, so credentials never appear on the command line.
"""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillworks.catalog import JOBS
from tillworks.changes import incremental
from tillworks.entities import ENTITIES
from tillworks.plans import adhoc, bronze, controls, gold, refresh, silver, star
from tillworks.scratch import scratch_scope
from tillworks.session import build_session
from tillworks.sources import compaction
from tillworks.sources.database import URL_VARIABLE, Database
from tillworks.sources.dataset import SCHEMAS
from tillworks.sources.delimited import SourceFiles
from tillworks.sources.lake import Lake
from tillworks.sources.warehouse import Warehouse
from tillworks.streaming.live import STREAMS, build_landing_stream

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, job in JOBS.items():
            print(f"{name:36}{_docstring_summary(job)}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillworks").setLevel(logging.INFO)
    spark = build_session(args.master)
    with scratch_scope(spark):
        result_df = args.command(spark, args)
        if result_df is not None and args.output:
            result_df.write.parquet(args.output)
        elif result_df is not None:
            result_df.show(args.show, truncate=40)


def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the full batch pipeline: source files to bronze, silver, gold and the database."""
    warehouse = _warehouse(spark, args)
    refresh.run(_source(spark, args), warehouse, _policy(args))
    return controls.lake_figures(warehouse.lake).orderBy("layer", "table_name")


def _bronze(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the six source files into the bronze layer."""
    warehouse = _warehouse(spark, args)
    bronze.load(_source(spark, args), warehouse)
    return controls.bronze_figures(warehouse.lake).orderBy("table_name")


def _silver(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate the stored bronze tables and load them into the silver layer."""
    warehouse = _warehouse(spark, args)
    bronze_tables = bronze.stored(warehouse.lake)
    silver.load(bronze_tables, warehouse, policy=_policy(args))
    return controls.silver_figures(bronze_tables, warehouse.lake).orderBy("table_name")


def _gold(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the seven reports from the stored silver layer."""
    warehouse = _warehouse(spark, args)
    gold.load(warehouse)
    return controls.gold_figures(warehouse.lake).orderBy("table_name")


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Copy the stored silver and gold layers to the database."""
    database = Database.from_environment()
    if database is None:
        raise SystemExit(f"{URL_VARIABLE} is not set")
    refresh.publish(_lake(spark, args), database)


def _merge_orders(spark: SparkSession, args: Namespace) -> None:
    """Apply a batch of order changes to silver, the stored reports and the database."""
    updates_df = spark.read.schema(SCHEMAS["order_updates"]).parquet(args.feed)
    _merge(_lake(spark, args), order_updates=updates_df)


def _merge_customers(spark: SparkSession, args: Namespace) -> None:
    """Apply a batch of customer changes to silver, the stored reports and the database."""
    updates_df = spark.read.schema(SCHEMAS["customer_updates"]).parquet(args.feed)
    _merge(
        _lake(spark, args),
        customer_updates=silver.CleaningPolicy(redact=args.redact).redacted(updates_df),
    )


def _merge(lake: Lake, **feeds: DataFrame) -> None:
    existing_reports = [report for report in gold.REPORTS if lake.has(report.table)]
    incremental.refresh(
        Warehouse.configured(lake.spark, lake), wanted=existing_reports, **feeds
    )


def _star(spark: SparkSession, args: Namespace) -> None:
    """Build the star schema from the stored silver layer."""
    warehouse = _warehouse(spark, args)
    star.load(silver.stored(warehouse.lake), warehouse)


def _compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact the small files in a lake table."""
    return compaction.compact(_lake(spark, args), args.table, args.file_bytes)


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL query against the stored silver tables."""
    lake = _lake(spark, args)
    available_entities = [
        entity for entity in ENTITIES if lake.has(silver.table_name(entity))
    ]
    return adhoc.run_query(
        spark, silver.stored(lake), args.statement, available_entities
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming query on files arriving in a landing directory."""
    writer = build_landing_stream(args.name, args.landing, _lake(spark, args))
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    writer.trigger(**trigger).start().awaitTermination()


def _run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a registered job on a dataset directory."""
    job = JOBS[args.job]
    cli_options = {"lake": args.lake and _lake(spark, args), "as_of": args.as_of}
    job_kwargs = {name: value for name, value in cli_options.items() if value}
    unsupported = job_kwargs.keys() - inspect.signature(job).parameters.keys()
    if unsupported:
        raise SystemExit(f"{args.job} takes no --{min(unsupported).replace('_', '-')}")
    return job(spark, args.data, **job_kwargs)


def _source(spark: SparkSession, args: Namespace) -> SourceFiles:
    return SourceFiles(spark, args.source, args.layout, args.skip_headers)


def _policy(args: Namespace) -> silver.CleaningPolicy:
    return silver.CleaningPolicy(args.strict, args.redact, args.max_rejected)


def _lake(spark: SparkSession, args: Namespace) -> Lake:
    return Lake(spark, args.lake, args.format)


def _warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(_lake(spark, args), Database.from_environment(), args.run_id)


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> ArgumentParser:
    source, redact, policy, resume, feed = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    source.add_argument("--source", required=True, help="folder of the source files")
    source.add_argument(
        "--layout", default=SourceFiles.layout, help="path of a file in it"
    )
    source.add_argument(
        "--skip-headers", action="store_true", help="load no header lines"
    )
    redact.add_argument(
        "--redact", nargs="+", default=(), metavar="COLUMN", help="blank these out"
    )
    policy.add_argument(
        "--strict", action="store_true", help="drop flawed categories as well"
    )
    policy.add_argument(
        "--max-rejected", type=float, metavar="SHARE", help="refuse worse tables"
    )
    resume.add_argument(
        "--run-id", help="name of this load; a restart under it resumes"
    )
    feed.add_argument("--feed", required=True, help="the changes, as Parquet")

    parser = ArgumentParser(prog="tillworks", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        command: Command,
        *parents: ArgumentParser,
        requires_lake: bool = True,
    ) -> ArgumentParser:
        summary = _docstring_summary(command)
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--lake", required=requires_lake, help="root folder of the lake"
        )
        subparser.add_argument(
            "--format", default="parquet", help="format of the lake's tables"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print without --output"
        )
        return subparser

    add_command("refresh", _refresh, source, policy, redact, resume)
    add_command("bronze", _bronze, source, resume)
    add_command("silver", _silver, policy, redact, resume)
    add_command("gold", _gold, resume)
    add_command("publish", _publish)
    add_command("merge-orders", _merge_orders, feed)
    add_command("merge-customers", _merge_customers, feed, redact)
    add_command("star", _star, resume)
    add_command("sql", _sql).add_argument("statement")

    compact_parser = add_command("compact", _compact)
    compact_parser.add_argument("table", help="such as silver/orders")
    compact_parser.add_argument(
        "--file-bytes", type=int, default=compaction.TARGET_FILE_BYTES
    )

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--landing", required=True, help="folder in which files arrive"
    )
    stream_parser.add_argument(
        "--every", help="such as '1 minute'; without it, catch up and stop"
    )

    run_parser = add_command("run", _run, requires_lake=False)
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument("--data", required=True, help="dataset folder")
    run_parser.add_argument(
        "--as-of", type=date.fromisoformat, help="scoring or cutoff date"
    )

    subparsers.add_parser("list", help="List the jobs.").set_defaults(command=None)
    return parser
