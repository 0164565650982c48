"""Build a warehouse of business reviews, keep it current and report on it."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from reviewmart import catalog, schemas
from reviewmart.incremental.erasure import erase_users
from reviewmart.incremental.facts import merge_feed
from reviewmart.incremental.periods import backfill_reviews
from reviewmart.incremental.upkeep import compact_warehouse, list_obsolete_folders
from reviewmart.layers.mart import Mart
from reviewmart.plans.build import build_warehouse, publish_tables
from reviewmart.plans.publish import publish_catalog
from reviewmart.reports import model
from reviewmart.session import build_session
from reviewmart.settings import Settings
from reviewmart.sources.exports import stream_lines
from reviewmart.sources.landed import read_deletes
from reviewmart.sources.scratch import scratch_scope
from reviewmart.sources.warehouse import ROWS_PER_FILE, Warehouse
from reviewmart.streaming.loads import load_reviews
from reviewmart.streaming.replay import run_available_now

_FEEDS = {source.name: source for source in schemas.JSON_SOURCES}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("reviewmart").setLevel(logging.INFO)
    options = _build_parser().parse_args(arguments)
    if options.command is _list:
        _list(options)
        return
    with scratch_scope(build_session()):
        options.command(options)


def _build(options: argparse.Namespace) -> None:
    """Take export files through every layer, and print each table's row count."""
    counts = build_warehouse(
        build_session(),
        options.input_dir,
        options.warehouse,
        _build_settings(options),
        options.build_id,
    )
    for folder, count in counts.items():
        print(f"{folder:<40}{count:>15,}")


def _merge(options: argparse.Namespace) -> None:
    """Merge change feeds into every layer."""
    mart = Mart(options.feed_dir, Warehouse(build_session(), options.warehouse))
    for name in options.feeds:
        merge_feed(mart, _FEEDS[name], options.deletes)


def _backfill(options: argparse.Namespace) -> None:
    """Move the cutoff for reviews back, and load the missing months."""
    backfill_reviews(Mart.open(build_session(), options.warehouse), options.cutoff)


def _compact(options: argparse.Namespace) -> None:
    """Fold merges into the tables' files, and print the folders that can then be deleted."""
    warehouse = Warehouse(build_session(), options.warehouse)
    compact_warehouse(warehouse, options.rows_per_file)
    for folder in list_obsolete_folders(warehouse):
        print(folder)


def _erase(options: argparse.Namespace) -> None:
    """Erase the users that the delete feed names from every layer."""
    mart = Mart.open(build_session(), options.warehouse)
    erase_users(
        mart, read_deletes(mart.spark, options.feed_dir, schemas.USER).select("user_id")
    )


def _publish(options: argparse.Namespace) -> None:
    """Register the gold tables and the summary view in a database of the catalog."""
    publish_catalog(Warehouse(build_session(), options.warehouse), options.database)


def _stream(options: argparse.Namespace) -> None:
    """Load NDJSON review files into every layer as they arrive."""
    warehouse = Warehouse(build_session(), options.warehouse)
    writer = load_reviews(stream_lines(warehouse.spark, options.inbox), warehouse)
    progress = f"{warehouse.root}/progress/load_reviews"
    if options.once:
        run_available_now(writer, progress)
    else:
        writer.option("checkpointLocation", progress).start().awaitTermination()


def _measure(options: argparse.Namespace) -> None:
    """Evaluate dashboard measures for a grouping under slicers and cross-filters."""
    context = model.FilterContext(
        dict(options.slicer), dict(options.cross_filter), options.threshold
    )
    mart = Mart.open(build_session(), options.data_dir)
    _write_or_show(
        model.evaluate_measures(mart, options.measures, options.by, context), options
    )


def _sql(options: argparse.Namespace) -> None:
    """Run a Spark SQL query over the silver and gold tables."""
    mart = Mart.open(build_session(), options.data_dir)
    publish_tables(mart)
    _write_or_show(mart.spark.sql(options.query), options)


def _run(options: argparse.Namespace) -> None:
    """Run one job by name."""
    job = catalog.discover_jobs().get(options.job)
    if job is None:
        raise SystemExit(
            f"there is no job {options.job}; the command 'list' names them all"
        )
    accepted = inspect.signature(job).parameters
    if options.warehouse and "warehouse_dir" not in accepted:
        raise SystemExit(f"{options.job} takes no --warehouse")
    if _build_settings(options) != Settings() and "settings" not in accepted:
        raise SystemExit(f"{options.job} takes no load settings")
    offered = {"warehouse_dir": options.warehouse, "settings": _build_settings(options)}
    given = {name: value for name, value in offered.items() if name in accepted}
    _write_or_show(job(build_session(), options.data_dir, **given), options)


def _list(_options: argparse.Namespace) -> None:
    """Name all jobs and say what they do."""
    for name, job in catalog.discover_jobs().items():
        print(f"{name:<34}{inspect.getdoc(job).splitlines()[0]}")


def _build_settings(options: argparse.Namespace) -> Settings:
    fields = dict(options.field)
    paths = dict(options.path)
    return Settings(
        options.cutoff, options.snapshot_date, options.strict, fields, paths
    )


def _write_or_show(rows: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        rows.write.format(options.format).options(header=True, escape='"').save(
            options.output
        )
    else:
        rows.show(options.rows, truncate=False)


def _assignment(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _selection(text: str) -> tuple[str, list[str | None]]:
    name, values = _assignment(text)
    return name, [None if value == "null" else value for value in values.split(",")]


def _build_parser() -> argparse.ArgumentParser:
    loading, output = (argparse.ArgumentParser(add_help=False) for _ in range(2))
    loading.add_argument(
        "--cutoff", help="keep what is dated after this (default: as before)"
    )
    loading.add_argument(
        "--snapshot-date",
        type=date.fromisoformat,
        help="the create_date of the facts (default: today)",
    )
    loading.add_argument(
        "--strict", action="store_true", help="stop on bad lines and dates"
    )
    loading.add_argument(
        "--field",
        type=_assignment,
        action="append",
        default=[],
        metavar="COLUMN=FIELD",
        help="read a column from a JSON field of another name",
    )
    loading.add_argument(
        "--path",
        type=_assignment,
        action="append",
        default=[],
        metavar="SOURCE=PATH",
        help="read a source from this file, folder or pattern",
    )
    output.add_argument("--output", help="write the whole result to this new folder")
    output.add_argument(
        "--format", choices=("parquet", "csv", "json"), default="parquet"
    )
    output.add_argument(
        "--rows", type=int, default=20, help="rows to show without --output"
    )

    parser = argparse.ArgumentParser(prog="reviewmart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, positionals: Sequence[str], *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        purpose = command.__doc__
        subparser = commands.add_parser(
            name, help=purpose, description=purpose, parents=shared
        )
        subparser.set_defaults(command=command)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    build = add(_build, ["input_dir", "warehouse"], loading)
    build.add_argument(
        "--build-id", help="give the same id again to finish a build that stopped"
    )

    merge = add(_merge, ["feed_dir", "warehouse"])
    merge.add_argument("--feeds", nargs="+", choices=_FEEDS, default=list(_FEEDS))
    merge.add_argument(
        "--deletes", action="store_true", help="also apply the delete feed"
    )

    add(_backfill, ["warehouse", "cutoff"])
    compact = add(_compact, ["warehouse"])
    compact.add_argument("--rows-per-file", type=int, default=ROWS_PER_FILE)
    add(_erase, ["feed_dir", "warehouse"])
    add(_publish, ["warehouse", "database"])

    stream = add(_stream, ["inbox", "warehouse"])
    stream.add_argument(
        "--once", action="store_true", help="load what is there, then stop"
    )

    measure = add(_measure, ["data_dir"], output)
    measure.add_argument("measures", nargs="+", choices=model.MEASURES)
    measure.add_argument("--by", nargs="+", choices=model.ATTRIBUTES, default=[])
    for flag in ("--slicer", "--cross-filter"):
        measure.add_argument(
            flag,
            type=_selection,
            action="append",
            default=[],
            metavar="ATTRIBUTE=VALUE,...",
        )
    measure.add_argument("--threshold", type=int, nargs="+", default=[])

    add(_sql, ["data_dir", "query"], output)
    run = add(_run, ["job", "data_dir"], loading, output)
    run.add_argument(
        "--warehouse", help="where the job stores its tables (default: scratch space)"
    )
    add(_list, [])
    return parser
