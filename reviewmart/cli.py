"""Load product reviews into a star schema and report on their ratings."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from reviewmart.functions.dates import timestamp_literal
from reviewmart.jobs import curate, ingest, repair, reports, views
from reviewmart.jobs.csv_project import run_project
from reviewmart.jobs.full_refresh import full_refresh
from reviewmart.jobs.incremental import load_deliveries
from reviewmart.model import (
    FACTS,
    PRODUCTS,
    QUALITY_REPORT,
    RAW_PRODUCTS,
    RAW_REVIEWS,
    STORED_REJECTS,
)
from reviewmart.operators import quality
from reviewmart.operators.splitting import split_records
from reviewmart.plans.registry import discover_queries
from reviewmart.session import build_session
from reviewmart.sources.catalog import create_database, register_csv_table
from reviewmart.sources.csv_files import infer_csv, read_lines
from reviewmart.sources.inputs import read_both_feeds, read_stream
from reviewmart.sources.warehouse import Warehouse
from reviewmart.streaming import monitors, star

Command = Callable[[SparkSession, argparse.Namespace], None]

_FEEDS = {"reviews": ingest.REVIEWS, "products": ingest.PRODUCTS}
# Streaming jobs and their input tables. Feeds are streamed; the dimension is read once.
_STREAMS = {
    "stage": (star.stage_reviews, RAW_REVIEWS),
    "distinct": (star.distinct_reviews, RAW_REVIEWS),
    "facts": (star.upsert_facts, RAW_REVIEWS),
    "products": (star.product_versions, RAW_PRODUCTS),
    "metrics": (monitors.category_metrics, RAW_REVIEWS, PRODUCTS),
    "alerts": (monitors.low_rating_alerts, RAW_REVIEWS),
    "sessions": (monitors.reviewer_sessions, RAW_REVIEWS),
    "waiting": (monitors.reviews_awaiting_product, RAW_REVIEWS, RAW_PRODUCTS, PRODUCTS),
}


def _csv_project(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the end-to-end pipeline, from raw CSV files to exported monthly metrics."""
    run_project(
        spark, args.reviews, args.products, args.warehouse, args.load_time, args.records
    )
    _print_exports(Warehouse(spark, args.warehouse))


def _split(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split CSV files of any size into a table of numbered records."""
    _write_or_show(split_records(read_lines(spark, args.files)), args.output)


def _assemble(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reassemble files from a Parquet table of uploaded chunks."""
    ingest.assemble_uploads(spark.read.parquet(args.chunks), args.to)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean one feed's CSV files, then show the per-file ingest log and the output folders."""
    feed_spec = _FEEDS[args.feed]
    snapshot = ingest.ingest_folder(spark, feed_spec, args.files, args.warehouse)
    snapshot.read(feed_spec.log).show(truncate=40)
    print(*snapshot.folders(feed_spec.output))


def _rewrite(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite only the JSON-like fields of product CSV files."""
    ingest.rewrite_records(split_records(read_lines(spark, args.files)), args.to)


def _declare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register a catalog table over a folder of one feed's cleaned CSV files."""
    create_database(spark, args.database)
    print(
        register_csv_table(spark, args.database, _FEEDS[args.feed].output, args.files)
    )


def _views(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the star schema and its reports as catalog views that reflect later loads."""
    views.publish_views(Warehouse(spark, args.warehouse), args.database)


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Deduplicate facts, remove conflicting versions, close history gaps and add missing dates."""
    with Warehouse(spark, args.warehouse).load() as load:
        repair.repair_star(load)


def _reload(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repair and merge the rejected reviews in a data folder, then show counts by outcome."""
    with Warehouse(spark, args.warehouse).load() as load:
        load.require(FACTS)
        merged = repair.reload_rejects(
            load,
            read_feed(spark, args.data, STORED_REJECTS),
            timestamp_literal(args.load_time),
        )
    merged.groupBy("outcome").count().show()


def _full_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the star schema from the feeds in a data folder."""
    feeds = read_both_feeds(spark, args.data)
    snapshot = full_refresh(*feeds, args.warehouse, args.load_time, args.strict)
    print(f"published version {snapshot.version}")


def _adopt(spark: SparkSession, args: argparse.Namespace) -> None:
    """Initialize a warehouse from the existing star schema in a data folder, without copying it."""
    with Warehouse(spark, args.warehouse).load() as load:
        curate.adopt_existing_tables(load, args.data)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load pending deliveries from a data folder and show the latest load log entries."""
    log = load_deliveries(
        *read_both_feeds(spark, args.data), args.warehouse, args.at_a_time
    )
    log.orderBy("delivered_at", ascending=False).show()


def _check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check the feeds and the warehouse's star, and store and show the report."""
    warehouse = Warehouse(spark, args.warehouse)
    snapshot = warehouse.snapshot()
    feeds = read_both_feeds(spark, args.data)
    snapshot.require(FACTS, PRODUCTS)
    report = quality.check_feeds(*feeds, snapshot.read(FACTS), snapshot.read(PRODUCTS))
    warehouse.store(QUALITY_REPORT, report).show(truncate=False)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a warehouse's monthly metrics by category and by brand as CSV."""
    warehouse = Warehouse(spark, args.warehouse)
    with warehouse.load() as load:
        reports.publish_star_metrics(load)
    _print_exports(warehouse)


def _trend(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extract the rating time series for the top labels from exported metrics."""
    _write_or_show(
        reports.trend_from_export(spark, args.export, args.label, args.top), args.output
    )


def _profile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Profile CSV files with an unknown schema: columns, inferred types and completeness."""
    _write_or_show(quality.profile(infer_csv(spark, args.files)), args.output)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that updates a table as files arrive in a data folder."""
    job, *tables = _STREAMS[args.name]
    snapshot = Warehouse(spark, args.star or args.warehouse).snapshot()
    if PRODUCTS in tables and not snapshot.has(PRODUCTS):
        raise SystemExit(
            "this stream needs a product dimension; name its warehouse with --star"
        )
    inputs = (
        (
            snapshot.read(table)
            if table is PRODUCTS
            else read_stream(spark, args.data, table)
        )
        for table in tables
    )
    job(*inputs).start(Warehouse(spark, args.warehouse), args.every).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a data folder."""
    _write_or_show(discover_queries()[args.name](spark, args.data), args.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=40)


def _print_exports(warehouse: Warehouse) -> None:
    for label in reports.LABELS:
        print(label, *warehouse.snapshot().folders(reports.metrics_table(label)))


def _parser() -> argparse.ArgumentParser:
    options = {
        "--data": {
            "required": True,
            "help": "folder with the tables as <name>.parquet",
        },
        "--warehouse": {"required": True, "help": "root folder of the warehouse"},
        "--reviews": {"required": True, "help": "folder of review CSV files"},
        "--products": {"required": True, "help": "folder of product CSV files"},
        "--files": {"required": True, "help": "folder of CSV files"},
        "--feed": {"required": True, "choices": _FEEDS},
        "--chunks": {"required": True, "help": "Parquet table of uploaded chunks"},
        "--to": {"required": True, "help": "new folder for the files"},
        "--database": {"required": True, "help": "database in the session's catalog"},
        "--export": {"required": True, "help": "folder of exported metrics"},
        "--label": {"required": True, "choices": reports.LABELS},
        "--output": {
            "help": "new folder for the whole result as Parquet; else show a preview"
        },
        "--load-time": {
            "type": datetime.fromisoformat,
            "default": datetime.now(UTC),
            "help": "ISO time, in UTC unless it has an offset; default now",
        },
        "--records": {
            "action": "store_true",
            "help": "inputs are Parquet tables of CSV records",
        },
        "--strict": {
            "action": "store_true",
            "help": "fail instead of quarantining a row",
        },
        "--at-a-time": {
            "type": int,
            "default": 12,
            "help": "deliveries to publish together",
        },
        "--top": {"type": int, "default": 2, "help": "how many labels"},
        "--star": {
            "help": "warehouse that holds the product dimension, if it is another"
        },
        "--every": {
            "help": "keep running at this interval, e.g. '5 minutes'; else catch up"
        },
    }
    parser = argparse.ArgumentParser(prog="reviewmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *flags: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag in flags:
            subparser.add_argument(flag, **options[flag])
        return subparser

    path_flags = ("--data", "--warehouse")
    csv_path_flags = ("--reviews", "--products", "--warehouse")
    add_command(
        "csv-project", _csv_project, *csv_path_flags, "--load-time", "--records"
    )
    add_command("split", _split, "--files", "--output")
    add_command("assemble", _assemble, "--chunks", "--to")
    add_command("ingest", _ingest, "--feed", "--files", "--warehouse")
    add_command("rewrite", _rewrite, "--files", "--to")
    add_command("declare", _declare, "--feed", "--files", "--database")
    add_command("full-refresh", _full_refresh, *path_flags, "--load-time", "--strict")
    add_command("adopt", _adopt, *path_flags)
    add_command("load", _load, *path_flags, "--at-a-time")
    add_command("check", _check, *path_flags)
    add_command("repair", _repair, "--warehouse")
    add_command("reload", _reload, *path_flags, "--load-time")
    add_command("views", _views, "--warehouse", "--database")
    add_command("report", _report, "--warehouse")
    add_command("trend", _trend, "--export", "--label", "--top", "--output")
    add_command("profile", _profile, "--files", "--output")
    add_command("stream", _stream, *path_flags, "--star", "--every").add_argument(
        "name", choices=_STREAMS
    )
    query_parser = add_command("query", _query, "--data", "--output")
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    subparsers.add_parser("list", help="List the named queries.").set_defaults(run=None)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    if args.run is None:
        for name, query in sorted(discover_queries().items()):
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
    else:
        args.run(build_session(), args)
