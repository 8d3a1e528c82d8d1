"""Command-line interface with one subcommand per job, taking that job's paths and options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from matchframe.functions.outcomes import PointScheme
from matchframe.plans import (
    analysis,
    archive,
    encoding,
    features,
    ingest,
    stages,
    streams,
    training,
)
from matchframe.queries.catalog import all_queries
from matchframe.runtime import scratch_scope
from matchframe.session import get_spark
from matchframe.sources.tables import write_table
from matchframe.streaming.batches import TriggerConfig

BATCH_JOBS = {
    "load-files": (ingest.run_file_load, ["source", "output", "rejects", "--pattern"]),
    "salvage": (ingest.run_salvage, ["source", "output", "rejects", "--pattern"]),
    "clean-files": (
        ingest.run_file_cleaning,
        ["source", "output", "rejects", "--pattern", "--points"],
    ),
    "assemble": (ingest.run_assembly, ["source", "output", "rejects", "--points"]),
    "validate": (ingest.run_validation, ["source", "quarantine", "--date-pattern"]),
    "clean": (
        ingest.run_cleaning,
        [
            "source",
            "output",
            "--rejects",
            "--compat",
            "--points",
            "--date-pattern",
            "--single-line",
        ],
    ),
    "features": (
        features.run_features,
        ["source", "output", "--compat", "--points", "--date-pattern", "--gzip"],
    ),
    "analyze": (analysis.run_analysis, ["source", "output", "--model"]),
    "audit": (analysis.run_audit, ["source", "findings", "--points"]),
    "fit-encoder": (
        encoding.run_encoder_fit,
        ["source", "encoder", "--columns", "--last-season"],
    ),
    "encode": (
        encoding.run_encoding,
        ["source", "encoder", "output", "--first-season"],
    ),
    "train": (
        training.run_training,
        ["source", "output", "--exclude", "--compat", "--max-rows", "--probes"],
    ),
    "describe": (training.run_description, ["model"]),
    "run-all": (
        stages.run_all_stages,
        ["source", "folder", "--points", "--date-pattern"],
    ),
    "forecast": (
        training.run_fixture_forecast,
        ["fixtures", "matches", "model", "output", "--points"],
    ),
    "export": (archive.run_export, ["source", "output"]),
    "merge": (archive.run_merge, ["matches", "feed", "archive", "rejects", "--points"]),
    "recover": (
        archive.run_recovery,
        ["source", "archive", "rejects", "--date-pattern", "--points"],
    ),
    "repair": (archive.run_repair, ["source", "output", "changes", "--points"]),
    "refresh": (features.run_refresh, ["archive", "feed", "features"]),
}

STREAMING_JOBS = {
    "stream-files": (streams.follow_files, ["source", "folder", "--points"]),
    "stream-feed": (streams.follow_feed, ["feed", "folder", "--points"]),
    "stream-standings": (
        streams.follow_standings,
        ["feed", "matches", "folder", "--points"],
    ),
    "stream-form": (
        streams.follow_form,
        ["matches", "folder", "--points", "--team-buckets"],
    ),
    "stream-bets": (streams.follow_bets, ["forecasts", "feed", "folder"]),
    "stream-monitor": (streams.follow_models, ["forecasts", "folder"]),
    "stream-scores": (
        streams.follow_scores,
        ["features", "model", "folder", "--first-season"],
    ),
}


def _parse_point_scheme(text: str) -> PointScheme:
    return PointScheme(*map(int, text.split(",")))


_OPTIONS = {
    "--rejects": dict(
        help="set malformed rows aside here instead of stopping at the first"
    ),
    "--compat": dict(
        action="store_true",
        help="reproduce the values of older outputs, defects included",
    ),
    "--points": dict(dest="scheme", type=_parse_point_scheme, metavar="WIN,DRAW,LOSS"),
    "--date-pattern": dict(
        help="how dates are written, as a Spark datetime pattern such as dd.MM.yyyy"
    ),
    "--single-line": dict(
        dest="multiline", action="store_false", help="no field holds a line break"
    ),
    "--gzip": dict(
        action="store_true", help="compress the parts of the CSV that is written"
    ),
    "--pattern": dict(help="a glob pattern for the names of the files to load"),
    "--model": dict(help="a saved model whose features are to be shown"),
    "--exclude": dict(
        nargs="+", metavar="PREDICTOR", help="predictors to train without"
    ),
    "--max-rows": dict(
        type=int,
        help="the most labelled rows that each tree draws, and that vote as neighbours",
    ),
    "--probes": dict(
        type=int,
        help="look for neighbours only in so many cells, such as 16, and not exactly",
    ),
    "--team-buckets": dict(
        type=int,
        help="the buckets that a season's teams are stored in; keep it at every restart",
    ),
    "--first-season": dict(type=int, help="leave out the rows of earlier seasons"),
    "--last-season": dict(type=int, help="leave out the rows of later seasons"),
    "--columns": dict(
        nargs="+",
        metavar="COLUMN",
        help="the category columns, in the order of their indicators",
    ),
    "--every": dict(help="keep running, with a batch this often, such as '1 minute'"),
    "--files-per-batch": dict(type=int, help="the most new files to take in one batch"),
    "--output": dict(help="write the result as Parquet"),
}


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a named query on a directory containing the standard tables."""
    result_df = all_queries()[name](spark, data_dir)
    return write_table(result_df, output) if output else result_df


def _docstring_summary(function: Callable) -> str:
    return function.__doc__.partition("\n")[0].replace("``", "")


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser, taking each job's help text from its docstring and defaults from its signature."""
    parser = argparse.ArgumentParser(
        prog="matchframe", description="Football match analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_subcommand(
        name: str, job: Callable, arg_names: Sequence[str]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_docstring_summary(job),
            description=job.__doc__.replace("``", ""),
        )
        subparser.set_defaults(job=job)
        for arg_name in arg_names:
            action = subparser.add_argument(arg_name, **_OPTIONS.get(arg_name, {}))
            if action.option_strings and (
                parameter := inspect.signature(job).parameters.get(action.dest)
            ):
                action.default = parameter.default
        return subparser

    for name, (job, arg_names) in BATCH_JOBS.items():
        add_subcommand(name, job, arg_names)
    for name, (job, arg_names) in STREAMING_JOBS.items():
        add_subcommand(name, job, [*arg_names, "--every", "--files-per-batch"])
    query_parser = add_subcommand("query", run_query, ["--output"])
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}: {_docstring_summary(query)}" for name, query in all_queries().items()
    )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the job selected by the parsed ``args``, and return its main result."""
    options = dict(vars(args))
    if "every" in options:
        options["pace"] = TriggerConfig(
            options.pop("files_per_batch"), options.pop("every")
        )
    return options.pop("job")(spark, **options)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, show the first rows of its result and clean up its scratch data."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("matchframe").setLevel(logging.INFO)
    spark = get_spark()
    with scratch_scope(spark):
        run(spark, args).show()
