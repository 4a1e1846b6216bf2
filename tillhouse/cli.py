"""The command line: one subcommand per job that a scheduler would run."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from tillhouse.named_queries import discover_queries
from tillhouse.plans import runs
from tillhouse.plans.audit import get_load_report
from tillhouse.plans.bronze import compact_bronze, load_bronze
from tillhouse.plans.imports import IMPORTS, try_import
from tillhouse.plans.options import LoadOptions
from tillhouse.plans.replay import COMMON_REPAIRS, replay_quarantine
from tillhouse.plans.silver import load_silver
from tillhouse.plans.staging import load_staging
from tillhouse.plans.warehouse import BRONZE, SILVER, Warehouse
from tillhouse.reports.facts import SilverFacts, StarFacts
from tillhouse.reports.pack import control_totals, save_reports
from tillhouse.session import build_session
from tillhouse.star.build import build_star
from tillhouse.star.stable import load_stable_star, refresh_stable_star
from tillhouse.star.stored import store_star, read_stored_star
from tillhouse.streaming.layers import csv_to_bronze

_MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    args.run(build_session(), args)


def build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Set up a warehouse, load a first delivery and publish the gold views."""
    runs.build_warehouse(
        spark,
        args.source,
        args.warehouse,
        args.root,
        args.reset,
        _build_load_options(args),
    )


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take a delivery through staging, bronze and silver."""
    runs.refresh_warehouse(_open(spark, args), args.source, _build_load_options(args))


def staging(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a delivery into staging alone."""
    load_staging(_open(spark, args), args.source, _build_load_options(args))


def bronze(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load bronze alone, from what staging holds."""
    load_bronze(_open(spark, args), _build_load_options(args))


def silver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load silver alone, from what bronze holds."""
    load_silver(_open(spark, args), options=_build_load_options(args))


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load numbered batches of text rows from Parquet, or resume doing so, and then silver."""
    runs.backfill(
        _open(spark, args), spark.read.parquet(args.batches), _build_load_options(args)
    )


def adopt(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append typed rows from Parquet to bronze or silver, unless one breaks a constraint."""
    result = try_import(_open(spark, args), args.layer, spark.read.parquet(args.rows))
    if result.status == "refused":
        raise SystemExit(str(result))


def replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repair the quarantined rows and load them into bronze."""
    replayed = replay_quarantine(
        _open(spark, args), dict(args.repair or COMMON_REPAIRS)
    )
    replayed.groupBy("outcome").count().show()


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fold the small files of bronze into large ones."""
    compact_bronze(_open(spark, args), args.target_mib * 2**20)


def stable(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the star whose keys survive reloads, from silver or from new bronze loads alone."""
    warehouse = _open(spark, args)
    if args.after_load is None:
        load_stable_star(warehouse, warehouse.table(SILVER).read())
    else:
        versions = warehouse.table(BRONZE).read().filter(f"load_no > {args.after_load}")
        refresh_stable_star(warehouse, versions)


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the files that arrive in a folder into bronze, and with --incremental into silver."""
    csv_to_bronze(
        _open(spark, args), args.source, _build_load_options(args), args.every
    ).awaitTermination()


def materialize(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the star as physical tables."""
    warehouse = _open(spark, args)
    store_star(warehouse, build_star(warehouse.table(SILVER).read(), args.line_grain))


def reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save all standard reports as gold tables."""
    warehouse = _open(spark, args)
    if args.from_stored_star:
        facts = StarFacts(read_stored_star(warehouse))
    else:
        facts = SilverFacts(warehouse.table(SILVER).read())
    control_totals(save_reports(warehouse, facts)).show(truncate=False)


def log(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the latest loads."""
    get_load_report(_open(spark, args)).show(_MAX_DISPLAY_ROWS, truncate=False)


def retired(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders that no table uses any more."""
    for path in _open(spark, args).retired_folders():
        print(path)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a folder of Parquet datasets."""
    result = discover_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _open(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.root)


def _build_load_options(args: argparse.Namespace) -> LoadOptions:
    return LoadOptions(
        **{field.name: getattr(args, field.name) for field in fields(LoadOptions)}
    )


def _build_parser() -> argparse.ArgumentParser:
    stored = argparse.ArgumentParser(add_help=False)
    stored.add_argument("warehouse", help="its name, which prefixes its namespaces")
    stored.add_argument(
        "--root", help="its folder; by default one in spark.sql.warehouse.dir"
    )

    loading = argparse.ArgumentParser(add_help=False, parents=[stored])
    loading.add_argument(
        "--line-end", help="what ends a line; by default CRLF, LF or CR"
    )
    loading.add_argument(
        "--strict", action="store_true", help="fail on an unconvertible value"
    )
    loading.add_argument(
        "--keep-reverts", action="store_true", help="load changes to old values"
    )
    loading.add_argument(
        "--ignore-case", action="store_true", help="compare text in any case"
    )
    loading.add_argument(
        "--incremental", action="store_true", help="merge changes into silver"
    )

    delivered = argparse.ArgumentParser(add_help=False, parents=[loading])
    delivered.add_argument("source", help="a CSV file, or a folder of them")

    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(run, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        command = commands.add_parser(run.__name__, help=run.__doc__, parents=parents)
        command.set_defaults(run=run)
        return command

    add(build, delivered).add_argument(
        "--reset", action="store_true", help="drop what is there"
    )
    add(refresh, delivered)
    add(staging, delivered)
    add(bronze, loading)
    add(silver, loading)
    add(backfill, loading).add_argument(
        "batches", help="batch_no and the order columns as text"
    )
    add(watch, delivered).add_argument(
        "--every", help="keep running, as often as '1 minute'"
    )
    adopting = add(adopt, stored)
    adopting.add_argument("layer", choices=list(IMPORTS))
    adopting.add_argument("rows", help="versions for bronze, or order lines for silver")
    add(replay, stored).add_argument(
        "--repair",
        nargs=2,
        action="append",
        metavar=("COLUMN", "SQL"),
        help="a column's new text",
    )
    add(compact, stored).add_argument(
        "--target-mib", type=int, default=128, help="the file size"
    )
    add(stable, stored).add_argument(
        "--after-load",
        type=int,
        help="the last bronze load_no that the star already reflects",
    )
    add(materialize, stored).add_argument(
        "--line-grain", action="store_true", help="keep exactly one fact row per line"
    )
    add(reports, stored).add_argument(
        "--from-stored-star",
        action="store_true",
        help="read the stored star, not silver",
    )
    add(log, stored)
    add(retired, stored)
    named = add(query)
    named.add_argument("name", choices=sorted(discover_queries()), metavar="name")
    named.add_argument("data_dir")
    named.add_argument("--output", help="a new folder for the whole result, as Parquet")
    return parser
