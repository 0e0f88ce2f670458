"""The command line: ``python -m homeledger <command>``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from homeledger.catalog import discover_reports
from homeledger.datasets import DATASETS, Dataset
from homeledger.errors import MissingColumnError
from homeledger.operators.flags import RULE_SETS
from homeledger.plans.audit import audit_landing_area
from homeledger.plans.end_to_end import STAGES, build_analysis_table, run_stages
from homeledger.plans.from_csv import clean_csv, enrich_csv, profile_csv
from homeledger.plans.ingest import ingest
from homeledger.plans.load_tables import load_tables
from homeledger.session import session_builder
from homeledger.sources.sinks import read_export, write_csv
from homeledger.workspace import scratch_tables

_DATASETS_BY_NAME = {dataset.name: dataset for dataset in DATASETS}

# How the value of a setting is read, by the type of its default.
_SETTING_PARSERS = {
    int: int,
    float: float,
    str: str,
    bool: lambda text: bool(["false", "true"].index(text.lower())),
    date: lambda text: date.fromisoformat(
        f"{text}-01" if len(text) == len("yyyy-MM") else text
    ),
}


def _dataset(args: argparse.Namespace) -> Dataset:
    return replace(
        _DATASETS_BY_NAME[args.dataset], date_layouts=tuple(args.date_layout)
    )


def _get_default_settings(function: Callable) -> dict:
    """The settings of a report that can be given as text, with their default values."""
    parameters = inspect.signature(function).parameters.values()
    return {
        p.name: p.default for p in parameters if type(p.default) in _SETTING_PARSERS
    }


def _settings(function: Callable, assignments: Sequence[str]) -> dict:
    settings = _get_default_settings(function)
    for name, _, text in (assignment.partition("=") for assignment in assignments):
        try:
            settings[name] = _SETTING_PARSERS[type(settings[name])](text)
        except (KeyError, ValueError) as error:
            known = _format_settings(_get_default_settings(function)) or "none"
            raise SystemExit(
                f"homeledger: cannot set {name}={text}; settings: {known}"
            ) from error
    return settings


def _format_settings(settings: dict) -> str:
    return " ".join(f"{name}={value}" for name, value in settings.items())


def _audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Check the headers, types and repeats of the CSV files in a landing area."""
    return audit_landing_area(spark, args.landing_dir, args.output_dir, args.snake_case)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Stack one folder of CSV extracts and export its residential records."""
    return ingest(spark, args.extract_dir, args.output_dir, args.snake_case)


def _profile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Profile a CSV file or export, and export its residential rows without sparse columns."""
    return profile_csv(spark, args.csv_path, args.output_dir, _dataset(args))


def _enrich(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Give each row of a CSV file or export the mortgage rate of its month."""
    return enrich_csv(
        spark, args.csv_path, args.rate_file, args.output_dir, _dataset(args)
    )


def _clean(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Type, prune and flag a CSV file or export."""
    return clean_csv(
        spark, args.csv_path, args.output_dir, _dataset(args), RULE_SETS[args.rules]
    )


def _build(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Turn one folder of CSV extracts into an enriched, pruned and flagged CSV export."""
    paths = (args.extract_dir, args.rate_file, args.output_dir)
    dataset = _dataset(args)
    flags = RULE_SETS[args.rules]
    return build_analysis_table(spark, *paths, dataset, flags, args.snake_case)


def _stages(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run and save every stage for both datasets, skipping the finished ones."""
    paths = (args.landing_dir, args.rate_file, args.output_dir)
    options = (
        args.stop_after,
        RULE_SETS[args.rules],
        args.snake_case,
        args.date_layout,
    )
    return run_stages(spark, *paths, *options)


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a landing area into the data folder that 'run' reads."""
    return load_tables(
        spark, args.landing_dir, args.rate_file, args.data_dir, args.snake_case
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a report, job or model on a data folder."""
    function = discover_reports()[args.name]
    if options := _settings(function, args.set):
        logging.getLogger("homeledger").info(
            "%s: %s", args.name, _format_settings(options)
        )
    if "output_dir" in inspect.signature(function).parameters:
        options["output_dir"] = args.output_dir
    result = function(spark, args.data_dir, **options)
    if args.output_dir is None:
        return result
    path = f"{args.output_dir}/{args.name}"
    write_csv(result, path)
    return read_export(spark, path, result.schema)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="homeledger")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="Show the names that 'run' accepts.")

    def command(
        action: Callable, *paths: str, show: int = 20
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__
        )
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--show", type=int, default=show, help="how many rows to print"
        )
        for path in paths:
            subparser.add_argument(path)
        if paths and "csv_path" not in paths:
            explanation = "read headers such as ClosePrice as close_price"
            subparser.add_argument(
                "--snake-case", action="store_true", help=explanation
            )
        return subparser

    command(_audit, "landing_dir", "output_dir")
    command(_ingest, "extract_dir", "output_dir", show=0)
    command(_load, "landing_dir", "rate_file", "data_dir")
    build = command(_build, "extract_dir", "rate_file", "output_dir", show=0)
    profile = command(_profile, "csv_path", "output_dir")
    enrich = command(_enrich, "csv_path", "rate_file", "output_dir", show=0)
    clean = command(_clean, "csv_path", "output_dir", show=0)
    stages = command(_stages, "landing_dir", "rate_file", "output_dir")
    stages.add_argument("--stop-after", choices=STAGES, default=STAGES[-1])
    for subparser in (build, profile, enrich, clean):
        subparser.add_argument("--dataset", choices=_DATASETS_BY_NAME, required=True)
    for subparser in (build, profile, enrich, clean, stages):
        explanation = "also read dates written like this, such as MM/dd/yyyy"
        subparser.add_argument(
            "--date-layout", action="append", default=[], help=explanation
        )
    for subparser in (build, clean, stages):
        subparser.add_argument("--rules", choices=RULE_SETS, default="regional")
    run = command(_run)
    run.add_argument("name", choices=discover_reports(), metavar="name")
    run.add_argument("data_dir")
    run.add_argument("--output-dir", help="where to save the result and any tables")
    explanation = "change a setting that 'list' shows, such as last_month=2026-09"
    run.add_argument(
        "--set", action="append", default=[], metavar="NAME=VALUE", help=explanation
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and print the first rows of its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, function in sorted(discover_reports().items()):
            print(f"{name:30} {inspect.getdoc(function).splitlines()[0]}")
            if defaults := _get_default_settings(function):
                print(f"{'':30} Settings: {_format_settings(defaults)}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("homeledger").setLevel(logging.INFO)
    spark = session_builder().getOrCreate()
    try:
        with scratch_tables(spark):
            result = args.action(spark, args)
            if args.show:
                result.show(args.show)
    except (MissingColumnError, FileNotFoundError, FileExistsError) as error:
        raise SystemExit(f"homeledger: {error}") from error
