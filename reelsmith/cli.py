"""Command-line interface. Run with ``python -m reelsmith`` or through ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Sequence

from pyspark.sql import SparkSession

from reelsmith.operators.casting import UncastableValuesError
from reelsmith.plans.loading.load import run_etl, run_etl_from_files
from reelsmith.plans.loading.restart import run_resumable_load
from reelsmith.plans.review.report import write_review_report
from reelsmith.registry import all_queries
from reelsmith.session import build_session
from reelsmith.sources.jdbc import JdbcTarget
from reelsmith.sources.tables import CATALOG_COLUMNS, MAIN_SOURCES, read_tables
from reelsmith.sources.targets import FolderTarget, TableExistsError, Target

log = logging.getLogger("reelsmith")

# Database credentials come from the environment, to keep them out of process lists and shell histories.
_CREDENTIALS = {"user": "REELSMITH_DB_USER", "password": "REELSMITH_DB_PASSWORD"}


def create_target(spark: SparkSession, location: str) -> Target:
    """Return a JDBC target if ``location`` starts with ``jdbc:``, otherwise a folder target."""
    if not location.startswith("jdbc:"):
        return FolderTarget(spark, location)
    credentials = {
        key: os.environ[env_var]
        for key, env_var in _CREDENTIALS.items()
        if env_var in os.environ
    }
    return JdbcTarget(spark, location, credentials)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    sources = read_tables(spark, args.tables, *MAIN_SOURCES)
    target = create_target(spark, args.target)
    if args.resumable:
        n_steps = sum(1 for _ in run_resumable_load(*sources, target))
        log.info("the load is complete; this run took %d steps", n_steps)
    else:
        run_etl(*sources, target)


def _run_load_files(spark: SparkSession, args: argparse.Namespace) -> None:
    catalog_columns = None if args.by_header else CATALOG_COLUMNS
    run_etl_from_files(
        spark,
        args.infoboxes,
        args.catalog,
        args.ratings,
        create_target(spark, args.target),
        catalog_columns,
    )


def _run_review(spark: SparkSession, args: argparse.Namespace) -> None:
    write_review_report(
        *read_tables(spark, args.tables, *MAIN_SOURCES), args.report
    ).show(truncate=False)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    result_df = all_queries()[args.name](spark, args.tables)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelsmith", description="Clean, reconcile and load film data."
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not give one"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    tables_kwargs = {"help": "the folder of source tables in Parquet"}
    target_kwargs = {"help": "a folder, or a jdbc: address"}

    load_parser = subparsers.add_parser(
        "load", help="build the film table and load it with the ratings"
    )
    load_parser.add_argument("tables", **tables_kwargs)
    load_parser.add_argument("target", **target_kwargs)
    load_parser.add_argument(
        "--resumable",
        action="store_true",
        help="load in steps, and skip those already done",
    )
    load_parser.set_defaults(run=_load)

    load_files_parser = subparsers.add_parser(
        "load-files", help="the same load, from JSON and CSV files"
    )
    load_files_parser.add_argument(
        "infoboxes", help="a JSON file of infoboxes, or a folder of them"
    )
    load_files_parser.add_argument(
        "catalog", help="a catalog CSV file, or a folder of them"
    )
    load_files_parser.add_argument(
        "ratings", help="a ratings CSV file, or a folder of them"
    )
    load_files_parser.add_argument("target", **target_kwargs)
    load_files_parser.add_argument(
        "--by-header",
        action="store_true",
        help="for a catalog with further or reordered columns",
    )
    load_files_parser.set_defaults(run=_run_load_files)

    review_parser = subparsers.add_parser(
        "review", help="profile and compare the sources ahead of a load"
    )
    review_parser.add_argument("tables", **tables_kwargs)
    review_parser.add_argument("report", help="a new folder for the findings")
    review_parser.set_defaults(run=_run_review)

    query_parser = subparsers.add_parser("query", help="run one ready-made query")
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the command 'list'"
    )
    query_parser.add_argument("tables", **tables_kwargs)
    query_parser.add_argument(
        "--output",
        help="a new folder for the result; without it the first rows are shown",
    )
    query_parser.set_defaults(run=_run_query)

    subparsers.add_parser("list", help="name and describe the ready-made queries")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if a target table already exists or values cannot be cast."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(build_session(args.master), args)
    except (TableExistsError, UncastableValuesError) as error:
        log.error("refused: %s", error)
        return 1
    return 0
