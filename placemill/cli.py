"""Load and search a warehouse of places, or run any other job, from the command line."""

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from placemill.catalog import discover_jobs
from placemill.plans.search.answers import InvalidCriteria, answer_requests, search
from placemill.plans.search.legacy_answers import answer_legacy_requests, legacy_search
from placemill.plans.staging.audit import AuditLog
from placemill.plans.warehouse.key_checks import count_key_violations, build_log_tables
from placemill.plans.warehouse.migration import migrate
from placemill.plans.warehouse.store import open_warehouse, table_sizes
from placemill.plans.warehouse.updates import apply_changes
from placemill.schema import TABLE_SCHEMAS
from placemill.session import build_session
from placemill.sources.files import plain_name

_MAX_DISPLAY_ROWS = 30


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name:28}{inspect.getdoc(job)}")
        return 0
    try:
        return options.action(
            SparkSession.getActiveSession() or build_session(), options
        )
    except InvalidCriteria as error:
        print(f"invalid criteria: {error}", file=sys.stderr)
    except FileNotFoundError as error:
        print(error, file=sys.stderr)
    except FileExistsError as error:
        print(f"{error} exists already", file=sys.stderr)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS"):
            raise
        print(
            error.getCondition(),
            *error.getMessageParameters().values(),
            file=sys.stderr,
        )
    return 2


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="placemill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="List the jobs that 'run' knows.")

    def add_command(
        name: str, action, **positional_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for arg_name, help_text in positional_args.items():
            subparser.add_argument(arg_name, help=help_text)
        return subparser

    home_help = "the folder that holds the warehouse and its log"
    migrate_parser = add_command(
        "migrate", _migrate, delivery="a folder of CSV files", home=home_help
    )
    migrate_parser.add_argument(
        "--load-id", type=plain_name, help="give it again to resume a failed load"
    )
    add_command(
        "apply",
        _apply_changes,
        changes="Parquet with a delivery of changes",
        home=home_help,
    )
    add_command("check", _check_constraints, home=home_help)
    search_parser = add_command("search", _search, home=home_help)
    search_parser.add_argument(
        "criteria", nargs="?", help="a JSON object; without it, the default search"
    )
    search_parser.add_argument(
        "--geojson", help="a new file for the whole answer as a FeatureCollection"
    )
    batch_parser = add_command(
        "answer",
        _batch_search,
        home=home_help,
        requests="Parquet with request_id and criteria",
        output="a new folder for the answers",
    )
    for command_parser in (search_parser, batch_parser):
        command_parser.add_argument(
            "--legacy", action="store_true", help="search by the legacy rules"
        )
    run_parser = add_command("run", _run_job)
    run_parser.add_argument(
        "job", choices=discover_jobs(), metavar="job", help="see 'placemill jobs'"
    )
    run_parser.add_argument("tables", help="the folder of input tables")
    run_parser.add_argument(
        "--output", help="a new folder for the result and all that the job stores"
    )
    return parser


def _migrate(spark: SparkSession, options: argparse.Namespace) -> int:
    """Import a delivery, log its warnings and refresh the warehouse."""
    return _show_rows(
        table_sizes(migrate(spark, options.delivery, options.home, options.load_id))
    )


def _apply_changes(spark: SparkSession, options: argparse.Namespace) -> int:
    """Apply a batch of changes to the warehouse."""
    changes_df = spark.read.schema(TABLE_SCHEMAS["poi_changes"]).parquet(
        options.changes
    )
    apply_changes(changes_df, f"{options.home}/warehouse")
    return _show_rows(table_sizes(open_warehouse(spark, f"{options.home}/warehouse")))


def _check_constraints(spark: SparkSession, options: argparse.Namespace) -> int:
    """Check all primary and foreign keys, and exit with 1 if any is violated."""
    tables = open_warehouse(spark, f"{options.home}/warehouse")
    violations_df = count_key_violations(
        tables | build_log_tables(AuditLog(spark, f"{options.home}/log"))
    )
    violation_counts = dict(violations_df.collect())
    for name, count in violation_counts.items():
        print(f"{name:32}{count}")
    return int(any(violation_counts.values()))


def _search(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a single search."""
    search_args = spark, f"{options.home}/warehouse", options.criteria, options.geojson
    if options.legacy:
        response = legacy_search(*search_args)
        results_df = response.places
        if response.error_text:
            print(response.error_text, file=sys.stderr)
    else:
        results_df = search(*search_args)
    return _show_rows(
        results_df.select(
            "poi_id", "location_name", "category", "city", "latitude", "longitude"
        )
    )


def _batch_search(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a batch of search requests."""
    requests_df = spark.read.parquet(options.requests)
    search_fn = answer_legacy_requests if options.legacy else answer_requests
    responses_df = search_fn(requests_df, f"{options.home}/warehouse", options.output)
    return _show_rows(responses_df.groupBy("search_mode", "error_text").count())


def _run_job(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run one job on a folder of input tables."""
    job = discover_jobs()[options.job]
    accepts_output = "output" in inspect.signature(job).parameters
    result_df = job(
        spark, options.tables, **({"output": options.output} if accepts_output else {})
    )
    if options.output:
        result_df.write.parquet(f"{options.output}/result")
        return 0
    return _show_rows(result_df)


def _show_rows(df: DataFrame) -> int:
    df.show(_MAX_DISPLAY_ROWS, truncate=60)
    return 0
