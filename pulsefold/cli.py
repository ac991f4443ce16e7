"""The command line: list or run the jobs, import or load text files, or score with a saved model."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pulsefold.plans import (
    curation,
    evaluation,
    exploration,
    imbalance,
    ingest,
    models,
    preparation,
    profiles,
    risk,
    similarity,
    studies,
    training,
    tuning,
)
from pulsefold.session import build_session
from pulsefold.sources.deliveries import read_delivery_folder
from pulsefold.sources.importing import IMPORTABLE_TABLES, import_table
from pulsefold.sources.outputs import publish
from pulsefold.sources.tables import read_table
from pulsefold.streaming import accuracy, deliveries, monitoring, scoring

_REPORTING_MODULES = (ingest, curation, profiles, exploration, evaluation)
_MODELLING_MODULES = (
    preparation,
    imbalance,
    similarity,
    models,
    tuning,
    training,
    studies,
    risk,
)
_STREAMING_MODULES = (deliveries, scoring, monitoring, accuracy)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions whose first parameters are ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: function
        for module in (*_REPORTING_MODULES, *_MODELLING_MODULES, *_STREAMING_MODULES)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = discover_jobs()[options.job]
    job = partial(
        job,
        **{
            name: json.loads(value)
            for name, value in (param.split("=", 1) for param in options.set)
        },
    )
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, options.input, options.output)
    return publish(job(spark, options.input), f"{options.output}/{options.job}")


def _import(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return import_table(spark, options.table, options.input, options.output)


def _load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    parser = ingest.PARSERS[options.format]
    entries = parser.entries(read_delivery_folder(spark, options.input))
    return ingest.load_entries(entries, parser.records, options.output)


def _score(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    visits = read_table(spark, options.input, "intake").distinct()
    return publish(
        training.score_visits(options.model, visits), f"{options.output}/scores"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pulsefold", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show every job and what it does")

    def add_command(
        name: str, action: Callable, summary: str, input_help: str, **input_kwargs
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--input", required=True, help=input_help, **input_kwargs
        )
        subparser.add_argument(
            "--output", required=True, help="folder for tables, reports and models"
        )
        subparser.add_argument(
            "--master", help="Spark master, if not run through spark-submit"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        subparser.set_defaults(action=action)
        return subparser

    run_parser = add_command("run", _run, "run one job", "folder that holds the tables")
    run_parser.add_argument(
        "job",
        choices=discover_jobs(),
        metavar="job",
        help="one of the names shown by 'list'",
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=JSON",
        help="a parameter of the job",
    )
    import_parser = add_command(
        "import",
        _import,
        "make a patient table from plain CSV files",
        "one path per site",
        nargs="+",
    )
    import_parser.add_argument("table", choices=IMPORTABLE_TABLES)
    load_parser = add_command(
        "load",
        _load,
        "load delivered text files",
        "folder with one site_id=<id> folder per site",
    )
    load_parser.add_argument("format", choices=ingest.PARSERS)
    score_parser = add_command(
        "score",
        _score,
        "score the intake table with a saved classifier",
        "folder that holds the tables",
    )
    score_parser.add_argument("model", help="folder of the saved classifier")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
    else:
        spark_conf = dict(setting.split("=", 1) for setting in options.conf)
        options.action(build_session(options.master, spark_conf), options).show(
            truncate=40
        )
