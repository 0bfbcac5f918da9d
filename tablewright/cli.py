"""Command-line interface: ``python -m tablewright JOB --input ... --output ...``."""

import importlib
import inspect
import logging
import pkgutil
from argparse import ArgumentParser, Namespace, RawTextHelpFormatter
from collections.abc import Callable, Sequence
from functools import partial
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from tablewright import plans
from tablewright.learning.evaluation import (
    class_scores,
    confusion_matrix,
    validate_class_count,
)
from tablewright.learning.extra_trees import DEFAULT_SPLIT_ROWS
from tablewright.operators.normalization import Design
from tablewright.plans.campaigns import cleaning as campaign_cleaning
from tablewright.plans.campaigns import training as campaign_training
from tablewright.plans.forest import training as forest_training
from tablewright.plans.web.quotes import latest_quotes
from tablewright.plans.wine import design as wine_design
from tablewright.plans.wine import questions as wine_questions
from tablewright.plans.words.counting import run_word_count
from tablewright.session import get_session
from tablewright.sources.catalog import Database, run_sql, load_stored_tables
from tablewright.sources.files import write_parquet
from tablewright.sources.tables import load_table
from tablewright.streaming import jobs as streaming_jobs
from tablewright.streaming.feed import FORMAT_OPTIONS, Feed

STREAMING_JOBS = {
    "stream_word_count": streaming_jobs.maintain_word_counts,
    "stream_latest_quotes": streaming_jobs.maintain_quotes,
    "stream_prepare_campaigns": streaming_jobs.maintain_campaigns,
    "stream_normalize_purchases": streaming_jobs.maintain_sales,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tablewright").setLevel(logging.INFO)
    args.run(get_session(f"tablewright {args.job}"), args)


def discover_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all reports by name. Reports are the public functions in each ``plans.*.queries`` module."""
    reports = {}
    for subpackage in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"{plans.__name__}.{subpackage.name}.queries")
        functions = inspect.getmembers(module, inspect.isfunction)
        reports |= {
            name: f
            for name, f in functions
            if f.__module__ == module.__name__ and not name.startswith("_")
        }
    return reports


def build_parser() -> ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = ArgumentParser(
        prog="tablewright", description="Spark jobs for messy tables."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)

    def add_job(
        name: str, handler: Callable, summary: str, input_help: str, output_help: str
    ) -> ArgumentParser:
        job = subparsers.add_parser(
            name,
            help=summary,
            description=summary,
            formatter_class=RawTextHelpFormatter,
        )
        job.add_argument("--input", required=True, help=input_help)
        job.add_argument("--output", required=True, help=output_help)
        job.set_defaults(run=handler)
        return job

    table_help = "Parquet table"
    overwrite_help = "Parquet folder to replace"

    job = add_job(
        "report",
        _report,
        "Store the result of one report.",
        "folder of NAME.parquet tables",
        overwrite_help,
    )
    reports_help = "\n".join(
        f"{name}: {_get_docstring_summary(report)}{_format_parameter_help(report)}"
        for name, report in discover_reports().items()
    )
    job.add_argument(
        "name",
        choices=discover_reports(),
        metavar="NAME",
        help=reports_help.replace("%", "%%"),
    )
    job.add_argument(
        "--param",
        nargs="+",
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="see above",
    )

    add_job(
        "word_count",
        _word_count,
        "Count the words of text files.",
        "UTF-8 text files",
        overwrite_help,
    )
    add_job(
        "prepare_campaigns",
        _prepare,
        "Clean the campaign export.",
        "CSV files with a header",
        overwrite_help,
    )

    job = add_job(
        "train_campaign_classifier",
        _train,
        "Tune and save the funding model.",
        table_help,
        "model to replace",
    )
    job.add_argument(
        "--family", choices=campaign_training.MODEL_FAMILIES, default="logistic"
    )
    job.add_argument(
        "--predictions",
        help="Parquet folder for the prediction of every labelled campaign",
    )

    job = add_job(
        "score_open_campaigns",
        _score,
        "Score the undecided campaigns.",
        "prepared table",
        overwrite_help,
    )
    job.add_argument(
        "--model", required=True, help="folder that train_campaign_classifier wrote"
    )

    job = add_job(
        "forest_cover_submission",
        _submit,
        "Predict cover types.",
        "CSV training set",
        "CSV to replace",
    )
    job.add_argument(
        "--scoring", required=True, help="CSV scoring set, without the label column"
    )
    tuning_job = add_job(
        "tune_cover_model",
        _tune_cover,
        "Tune and save the cover type model.",
        table_help,
        "model to replace",
    )
    for training_job in (job, tuning_job):
        split_rows_help = (
            "most rows that choose the splits of one tree; all rows decide its leaves"
        )
        training_job.add_argument(
            "--split-rows", type=int, default=DEFAULT_SPLIT_ROWS, help=split_rows_help
        )

    job = add_job(
        "score_cover_plots",
        _score_cover,
        "Predict with the saved cover model.",
        table_help,
        "CSV to replace",
    )
    job.add_argument(
        "--model", required=True, help="folder that tune_cover_model wrote"
    )

    job = add_job(
        "evaluate",
        _evaluate,
        "Score predictions.",
        table_help,
        "folder for class_scores and confusion_matrix",
    )
    job.add_argument("--label", required=True, help="column of true classes")
    job.add_argument(
        "--prediction", default="prediction", help="column of predicted classes"
    )

    job = add_job(
        "quote_snapshot",
        _quotes,
        "Read the latest quotes.",
        "Parquet table of responses",
        overwrite_help,
    )
    job.add_argument("--companies", nargs="+", metavar="TICKER", help="default: all")

    for name, handler, summary in (
        (
            "normalize_wine_harvests",
            partial(_normalize, wine_design.PRODUCTION_DESIGN),
            "Split the wide production table.",
        ),
        (
            "normalize_wine_purchases",
            partial(_normalize, wine_design.SALES_DESIGN),
            "Split the wide purchase table.",
        ),
        (
            "design_third_normal_form",
            _design,
            "Derive and store a design for any wide table.",
        ),
    ):
        job = add_job(
            name,
            handler,
            summary,
            table_help,
            "folder that holds the database's tables",
        )
        job.add_argument("--database", default="wine", help="name in the catalog")

    job = add_job(
        "wine_database",
        _store_wines,
        "Store all seven wine tables.",
        "folder of wide tables",
        "database",
    )
    job.add_argument("--database", default="wine", help="name in the catalog")

    job = add_job(
        "wine_database_questions",
        _ask_wines,
        "Ask a stored wine database.",
        "database folder",
        overwrite_help,
    )
    job.add_argument(
        "--vintages", nargs="+", type=int, default=wine_questions.DEFAULT_VINTAGES
    )
    job.add_argument("--buyer", type=int, default=wine_questions.DEFAULT_BUYER_ID)
    job.add_argument("--crus", nargs="+", default=wine_questions.DEFAULT_CRUS)

    job = add_job(
        "sql",
        _sql,
        "Run SQL text over stored tables.",
        "folder that holds a database's tables",
        overwrite_help,
    )
    job.add_argument("text", help="query, with markers such as :buyer")
    job.add_argument(
        "--param", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )

    for name, maintain in STREAMING_JOBS.items():
        handler = partial(_stream, maintain)
        job = add_job(
            name,
            handler,
            _get_docstring_summary(maintain),
            "folder in which files arrive",
            "folder for tables and progress",
        )
        job.add_argument("--format", choices=FORMAT_OPTIONS, default=Feed.file_format)
        job.add_argument("--files-per-batch", type=int, default=Feed.files_per_batch)
        job.add_argument(
            "--buckets",
            type=int,
            default=Feed.table_buckets,
            help="of a keyed table; never change it",
        )
        job.add_argument(
            "--poll-seconds",
            type=int,
            help="keep running; default: stop when all files are read",
        )
    return parser


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].split(". ")[0].rstrip(".") + "."


def _get_parameter_types(report: Callable) -> dict[str, type]:
    """Return the annotated type of each report parameter after the Spark session and the data directory."""
    return {
        parameter.name: parameter.annotation
        for parameter in [*inspect.signature(report).parameters.values()][2:]
    }


def _format_parameter_help(report: Callable) -> str:
    return (
        f" Parameters: {', '.join(_get_parameter_types(report))}."
        if _get_parameter_types(report)
        else ""
    )


def _parse_parameter_value(
    report: Callable, name: str, raw_values: Sequence[str]
) -> object:
    if name not in _get_parameter_types(report):
        raise SystemExit(
            f"{report.__name__} has no parameter {name}.{_format_parameter_help(report)}"
        )
    parameter_type = _get_parameter_types(report)[name]
    convert = (*get_args(parameter_type), parameter_type)[0]
    if get_origin(parameter_type) is tuple:
        return tuple(map(convert, raw_values))
    if len(raw_values) != 1:
        raise SystemExit(f"{name} takes exactly one value.")
    return convert(raw_values[0])


def _report(spark: SparkSession, args: Namespace) -> None:
    report = discover_reports()[args.name]
    parameters = {
        name: _parse_parameter_value(report, name, raw_values)
        for name, *raw_values in args.param
    }
    write_parquet(report(spark, args.input, **parameters), args.output)


def _word_count(spark: SparkSession, args: Namespace) -> None:
    run_word_count(spark, args.input, args.output)


def _prepare(spark: SparkSession, args: Namespace) -> None:
    campaign_cleaning.run_preparation(spark, args.input, args.output)


def _train(spark: SparkSession, args: Namespace) -> None:
    predictions = campaign_training.run_training(
        spark, args.input, args.output, args.family
    )
    if args.predictions:
        write_parquet(predictions, args.predictions)


def _score(spark: SparkSession, args: Namespace) -> None:
    campaign_training.run_scoring(
        spark.read.parquet(args.input), args.model, args.output
    )


def _submit(spark: SparkSession, args: Namespace) -> None:
    forest_training.run_submission(
        spark, args.input, args.scoring, args.output, args.split_rows
    )


def _tune_cover(spark: SparkSession, args: Namespace) -> None:
    forest_training.run_tuning(
        spark.read.parquet(args.input), args.output, args.split_rows
    )


def _score_cover(spark: SparkSession, args: Namespace) -> None:
    forest_training.run_scoring(spark.read.parquet(args.input), args.model, args.output)


def _evaluate(spark: SparkSession, args: Namespace) -> None:
    predictions = spark.read.parquet(args.input).dropna(
        subset=[args.label, args.prediction]
    )
    validate_class_count(predictions, args.label, args.prediction)
    write_parquet(
        class_scores(predictions, args.label, args.prediction),
        f"{args.output}/class_scores",
    )
    write_parquet(
        confusion_matrix(predictions, args.label, args.prediction),
        f"{args.output}/confusion_matrix",
    )


def _quotes(spark: SparkSession, args: Namespace) -> None:
    write_parquet(
        latest_quotes(spark.read.parquet(args.input), args.companies), args.output
    )


def _normalize(design: Design, spark: SparkSession, args: Namespace) -> None:
    wine_design.normalize(
        spark.read.parquet(args.input),
        design,
        Database(spark, args.database, args.output),
    )


def _design(spark: SparkSession, args: Namespace) -> None:
    database = Database(spark, args.database, args.output)
    wine_design.design_and_store(
        spark.read.parquet(args.input), args.database, database
    ).show(truncate=False)


def _store_wines(spark: SparkSession, args: Namespace) -> None:
    wide_tables = (
        load_table(spark, args.input, name)
        for name in ("wine_harvests", "wine_purchases")
    )
    wine_design.store_database(
        *wide_tables, Database(spark, args.database, args.output)
    )


def _ask_wines(spark: SparkSession, args: Namespace) -> None:
    answers = wine_questions.answer_all_questions(
        load_stored_tables(spark, args.input), args.vintages, args.buyer, args.crus
    )
    write_parquet(answers, args.output)


def _sql(spark: SparkSession, args: Namespace) -> None:
    write_parquet(
        run_sql(
            spark, args.text, load_stored_tables(spark, args.input), dict(args.param)
        ),
        args.output,
    )


def _stream(
    maintain: Callable[[SparkSession, Feed], DataFrame],
    spark: SparkSession,
    args: Namespace,
) -> None:
    trigger_options = {
        "files_per_batch": args.files_per_batch,
        "poll_seconds": args.poll_seconds,
    }
    maintain(
        spark,
        Feed(
            args.input,
            args.output,
            file_format=args.format,
            table_buckets=args.buckets,
            **trigger_options,
        ),
    )
