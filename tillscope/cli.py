"""Run the shop's data jobs. Paths may be on any file system that Spark is configured for."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillscope.ml.table_encoder import MAX_CATEGORIES
from tillscope.plans.catalog import queries as catalog_queries
from tillscope.plans.catalog.importing import (
    IMAGE_BASE_URL,
    import_files,
    write_import_file,
)
from tillscope.plans.chat import queries as chat_queries
from tillscope.plans.orders import queries as order_queries
from tillscope.plans.orders.snapshot import PREDICTION_DAYS
from tillscope.plans.purchase import queries as purchase_queries
from tillscope.plans.purchase.backtest import NUM_SNAPSHOTS, run_backtest
from tillscope.plans.purchase.job import run_purchase_job, score_exports
from tillscope.plans.purchase.models import CANDIDATES_BY_MODE
from tillscope.plans.reviews import queries as review_queries
from tillscope.plans.sentiment import queries as sentiment_queries
from tillscope.plans.sentiment.job import (
    queue_review_file,
    run_closing_reports,
    run_sentiment_job,
)
from tillscope.session import build_local_session, build_session
from tillscope.sources.orders import EXPORT_PATTERN
from tillscope.sources.outputs import OutputFolder
from tillscope.streaming import queries as stream_queries

QUERY_MODULES = (
    order_queries,
    purchase_queries,
    review_queries,
    sentiment_queries,
    catalog_queries,
    chat_queries,
    stream_queries,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command, print its result and return the exit code."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    memory = options.pop("memory")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillscope").setLevel(logging.INFO)
    try:
        result = job(spark or _create_session(memory), **options)
    except (FileNotFoundError, ValueError) as error:
        print(f"tillscope: {error}", file=sys.stderr)
        return 1
    if isinstance(result, DataFrame):
        result.show(truncate=60)
    else:
        print(result)
    return 0


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the ``queries`` modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if getattr(function, "__module__", None) == module.__name__
        and not name.startswith("_")
    }


def run_query(
    spark: SparkSession, name: str, data_dir: str, output_dir: str
) -> DataFrame:
    """Run a query on a directory of Parquet tables and write its output to the ``result`` table."""
    query = discover_queries()[name]
    writes_files = "output_dir" in inspect.signature(query).parameters
    df = (
        query(spark, data_dir, output_dir=output_dir)
        if writes_files
        else query(spark, data_dir)
    )
    return OutputFolder(spark, output_dir).write_table("result", df)


def _create_session(memory: str) -> SparkSession:
    # spark-submit starts the JVM first and passes its gateway port through the environment.
    is_spark_submit = "PYSPARK_GATEWAY_PORT" in os.environ
    return build_session() if is_spark_submit else build_local_session(memory=memory)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillscope", description=__doc__)
    parser.add_argument(
        "--memory", default="8g", help="heap of a run without spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable, *path_flags: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(job),
            description=inspect.getdoc(job),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command_parser.set_defaults(job=job)
        for flag in path_flags:
            command_parser.add_argument(flag, required=True)
        return command_parser

    purchase_parser = add_command(
        "purchase-model", run_purchase_job, "--data-dir", "--output-dir"
    )
    purchase_parser.add_argument(
        "--mode",
        choices=list(CANDIDATES_BY_MODE),
        default="fast",
        help="size of the grids",
    )
    purchase_parser.add_argument("--prediction-days", type=int, default=PREDICTION_DAYS)
    purchase_parser.add_argument(
        "--strict-test", action="store_true", help="test on unseen people"
    )
    purchase_parser.add_argument(
        "--max-categories",
        type=int,
        default=MAX_CATEGORIES,
        help="stop if there are more",
    )
    backtest_parser = add_command(
        "backtest", run_backtest, "--data-dir", "--output-dir"
    )
    backtest_parser.add_argument("--prediction-days", type=int, default=PREDICTION_DAYS)
    backtest_parser.add_argument("--snapshots", type=int, default=NUM_SNAPSHOTS)
    score_parser = add_command(
        "score-customers", score_exports, "--data-dir", "--model-path", "--output-dir"
    )
    for subparser in (purchase_parser, score_parser):
        subparser.add_argument(
            "--file-pattern",
            default=EXPORT_PATTERN,
            help="file of each table (%(default)s)",
        )
        subparser.add_argument(
            "--multi-line", action="store_true", help="values may span lines"
        )

    review_training_parsers = (
        add_command(
            "sentiment-model", run_sentiment_job, "--input-path", "--output-dir"
        ),
        add_command(
            "review-reports", run_closing_reports, "--input-path", "--output-dir"
        ),
    )
    for subparser in review_training_parsers:
        subparser.add_argument(
            "--stop-list", help="a file of words to skip instead of the default ones"
        )
    for subparser in (
        *review_training_parsers,
        add_command(
            "triage", queue_review_file, "--input-path", "--model-path", "--output-dir"
        ),
    ):
        subparser.add_argument("--text-column", default="review")
        subparser.add_argument("--label-column", default="sentiment")

    shop_parser = add_command(
        "shop-load", import_files, "--product-file", "--category-file", "--output-dir"
    )
    import_parser = add_command(
        "import-file", write_import_file, "--source", "--destination"
    )
    for subparser in (shop_parser, import_parser):
        subparser.add_argument(
            "--base-url",
            default=os.environ.get("IMAGE_BASE_URL", IMAGE_BASE_URL),
            help="where the images are served; also taken from IMAGE_BASE_URL",
        )

    query_parser = add_command("query", run_query, "--data-dir", "--output-dir")
    queries = discover_queries()
    query_parser.add_argument("name", choices=list(queries), metavar="name")
    query_parser.epilog = "\n".join(
        f"{name}: {_get_docstring_summary(function)}"
        for name, function in queries.items()
    )
    return parser


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
