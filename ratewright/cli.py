"""Command-line interface for running queries, and jobs on raw files, a CSV export, stored splits or Parquet tables."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions.draws import DEFAULT_SEED
from ratewright.operators.holdout import HOLDOUT_FRACTION
from ratewright.plans.drift import report_drift, store_profile
from ratewright.plans.intervals import predict_with_intervals
from ratewright.plans.model_refresh import refresh_and_score
from ratewright.plans.model_revision import revise_and_score
from ratewright.plans.neighbourhood import try_neighbourhoods
from ratewright.plans.point_in_time import store_training_table
from ratewright.plans.predictions import export_from_sets, train_and_export
from ratewright.plans.report import build_report, report_on_sets
from ratewright.plans.sets import load_splits, split_export, split_raw_files
from ratewright.plans.study import study_export, study_raw_files
from ratewright.plans.submission import prepare_submission
from ratewright.queries.index import all_queries
from ratewright.session import build_session
from ratewright.sources.csv_files import write_csv
from ratewright.sources.tables import read_tables
from ratewright.sources.text import read_lines
from ratewright.storage.parquet import write_table
from ratewright.storage.versions import VersionedDirectory

# Command name -> input type -> job.
JOBS = {
    "prepare": {"ratings": prepare_submission},
    "split": {"ratings": split_raw_files, "export": split_export},
    "predict": {"ratings": train_and_export, "sets": export_from_sets},
    "report": {"ratings": build_report, "sets": report_on_sets},
    "study": {"ratings": study_raw_files, "export": study_export},
}
# Commands that read Parquet tables: command name -> (job, input tables, output subdirectory).
TABLE_JOBS = {
    "point-in-time": (store_training_table, ("ratings", "movies"), ""),
    "neighbours": (try_neighbourhoods, ("ratings", "movies", "test_ratings"), ""),
    "intervals": (predict_with_intervals, ("ratings", "movies", "test_ratings"), ""),
    "profile": (store_profile, ("ratings", "movies"), "/profile"),
    "drift": (report_drift, ("rating_feed", "movies"), "/report"),
    "refresh": (
        refresh_and_score,
        ("ratings", "rating_feed", "movies", "test_ratings"),
        "/predictions",
    ),
    "revise": (
        revise_and_score,
        ("ratings", "rating_feed", "movies", "test_ratings"),
        "/predictions",
    ),
}
INPUT_DESCRIPTIONS = {
    "ratings": "text files of user_id::movie_id::rating::ts; needs --movies",
    "export": "CSV files of user_id, movie_id, rating, ts, title and genres",
    "sets": "folder in which split or prepare published the sets",
}
WRITERS = {"parquet": write_table, "csv": write_csv}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if "ratings" in arguments and bool(arguments.ratings) != bool(arguments.movies):
        parser.error("--ratings and --movies go together")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("ratewright").setLevel(logging.INFO)
    arguments.run(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ratewright", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    for name, jobs in JOBS.items():
        subparser = subparsers.add_parser(name, help=_get_doc_summary(jobs["ratings"]))
        input_group = subparser.add_mutually_exclusive_group(required=True)
        for input_type in jobs:
            input_group.add_argument(
                f"--{input_type}", help=INPUT_DESCRIPTIONS[input_type]
            )
        subparser.add_argument("--movies", help="text files of movie_id::title::genres")
        subparser.add_argument(
            "--out", required=True, help="folder in which to publish the outputs"
        )
        subparser.add_argument(
            "--fraction", type=float, default=HOLDOUT_FRACTION, help="share to hold out"
        )
        subparser.add_argument(
            "--seed", type=int, default=DEFAULT_SEED, help="seed of the holdout"
        )
        subparser.set_defaults(run=_run_job)

    for name, (job, tables, _) in TABLE_JOBS.items():
        subparser = subparsers.add_parser(name, help=_get_doc_summary(job))
        subparser.add_argument(
            "--data",
            required=True,
            help=f"folder with the Parquet tables {', '.join(tables)}",
        )
        subparser.add_argument(
            "--out", required=True, help="folder in which to publish the outputs"
        )
        subparser.set_defaults(run=_run_table_job)

    query_parser = subparsers.add_parser(
        "query", help="Run a query and show or store its result."
    )
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="see the list command"
    )
    query_parser.add_argument(
        "--data", required=True, help="folder with the Parquet tables"
    )
    query_parser.add_argument(
        "--out",
        help="new folder for the whole result; without it, the first rows are shown",
    )
    query_parser.add_argument("--format", choices=WRITERS, default="parquet")
    query_parser.set_defaults(run=_run_query)

    subparsers.add_parser("list", help="List the queries.").set_defaults(
        run=_list_queries
    )
    return parser


def _run_job(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    jobs = JOBS[arguments.command]
    (input_type,) = [
        input_type for input_type in jobs if getattr(arguments, input_type)
    ]
    if input_type == "sets":
        jobs[input_type](load_splits(spark, arguments.sets), arguments.out)
    else:
        jobs[input_type](
            *_read_text_inputs(spark, arguments),
            arguments.out,
            arguments.fraction,
            arguments.seed,
        )
    subdirs = (
        ["/sets", "/report", "/predictions"] if arguments.command == "study" else [""]
    )
    for subdir in subdirs:
        print(VersionedDirectory(spark, arguments.out + subdir).current())


def _run_table_job(arguments: argparse.Namespace) -> None:
    spark, (job, tables, subdir) = (
        build_session(arguments.master),
        TABLE_JOBS[arguments.command],
    )
    job(*read_tables(spark, arguments.data, *tables), arguments.out)
    print(VersionedDirectory(spark, arguments.out + subdir).current())


def _read_text_inputs(
    spark: SparkSession, arguments: argparse.Namespace
) -> list[DataFrame]:
    paths = (
        [arguments.ratings, arguments.movies]
        if arguments.ratings
        else [arguments.export]
    )
    return [read_lines(spark, path) for path in paths]


def _run_query(arguments: argparse.Namespace) -> None:
    result = all_queries()[arguments.name](
        build_session(arguments.master), arguments.data
    )
    if arguments.out:
        WRITERS[arguments.format](result, arguments.out)
    else:
        result.show(truncate=40)


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name:31}{_get_doc_summary(query)}")


def _get_doc_summary(func: object) -> str:
    return inspect.getdoc(func).splitlines()[0]
