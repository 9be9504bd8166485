"""Command-line interface. Run with ``python -m vulncast <command>`` or through ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from vulncast.features.text_scores import OnnxSentiment
from vulncast.functions.tagging import Keywords
from vulncast.models.boosted import BoostingSettings
from vulncast.models.boosting import Booster
from vulncast.operators.dedup import deduplicate_records
from vulncast.plans import backtest, classify, collect, forecast, report
from vulncast.queries.catalog import QUERIES
from vulncast.rules.categories import CATEGORY_KEYWORDS
from vulncast.session import build_session
from vulncast.sources import schemas
from vulncast.sources.feeds import JSON_FEEDS
from vulncast.sources.tables import load_published_editions, read_table, overwrite_table
from vulncast.streaming.job import read_parquet_stream
from vulncast.streaming.records import ingest_pages


def run_collect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Collect the landed feeds into tables of records and advisories."""
    collect.collect_records(spark, args.input, args.output, args.keywords)
    collect.collect_advisories(spark, args.input, args.output)


def run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring the records table up to date from the pages that landed in INPUT/<table>/ since the last run."""
    pages = {
        feed.table: read_parquet_stream(
            spark, f"{args.input}/{feed.table}", schemas.PAGES
        )
        for feed in JSON_FEEDS
    }
    ingest_pages(pages, args.output, args.keywords).catch_up()


def run_forecast(spark: SparkSession, args: argparse.Namespace) -> None:
    """Collect, train and write each segment's top ten for the target years."""
    editions = load_published_editions(spark) if args.built_in_history else None
    options = (editions, args.sentiment_model, args.noise, args.keywords)
    result = forecast.forecast_from_feeds(
        spark, args.input, args.output, args.as_of, args.years, *options
    )
    overwrite_table(result, args.output, "forecast")


def run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Collect, train, forecast a near and a far year, and write the report's tables and documents."""
    editions = load_published_editions(spark) if args.built_in_history else None
    options = (editions, args.sentiment_model, args.keywords)
    report.report_from_feeds(
        spark, args.input, args.output, args.as_of, *args.years, *options
    )
    documents = report.write_documents(spark, args.output, *args.years)
    if args.show is not None:
        for document in documents.filter(F.col("segment_id") == args.show).take(1):
            print(document.markdown)


def run_backtest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train and forecast as at a past date, and compare the forecast with the lists published since."""
    records = read_table(spark, args.input, "vuln_records")
    history = collect.read_history(spark, args.input)
    backtest.backtest_forecast(records, history, args.as_of, args.output)


def run_train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train the per-record classifier on the archive's labels and save it in OUTPUT."""
    records = deduplicate_records(read_table(spark, args.input, "vuln_records"))
    stop_words = read_table(spark, args.input, "stop_words")
    settings = BoostingSettings(
        Booster(max_iterations=args.iterations),
        max_training_rows=args.max_training_rows,
    )
    classify.train_classifier(records, stop_words, args.output, settings)


def run_classify(spark: SparkSession, args: argparse.Namespace) -> None:
    """Classify every record of the archive with a saved model."""
    result = classify.classify_records(
        read_table(spark, args.input, "vuln_records"), args.model
    )
    overwrite_table(result, args.output, "classified")


def run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query; write its result to OUTPUT/NAME, or show the first rows."""
    result = QUERIES[args.name](spark, args.input)
    if args.output:
        overwrite_table(result, args.output, args.name)
    else:
        result.show(truncate=60)


def keyword_file(path: str) -> Keywords:
    """A JSON object of categories in order of precedence, each with a list of its keywords."""
    keywords = json.loads(Path(path).read_text(encoding="utf-8"))
    if not isinstance(keywords, dict) or not all(
        isinstance(words, list) for words in keywords.values()
    ):
        raise ValueError(f"{path} does not map categories to lists of keywords.")
    return keywords


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = argparse.ArgumentParser(
        prog="vulncast", description="Vulnerability analytics and risk forecasts."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--input", required=True, help="the folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=handler is not run_query, help="the folder to write to"
        )
        subparser.set_defaults(run=handler)
        return subparser

    def add_keywords_arg(subparser: argparse.ArgumentParser) -> argparse.ArgumentParser:
        subparser.add_argument(
            "--keywords",
            type=keyword_file,
            default=CATEGORY_KEYWORDS,
            help=keyword_file.__doc__,
        )
        return subparser

    def add_forecast_args(
        subparser: argparse.ArgumentParser, years_nargs: int | str
    ) -> argparse.ArgumentParser:
        subparser.add_argument(
            "--as-of",
            required=True,
            type=datetime.fromisoformat,
            help="such as 2025-03-01",
        )
        subparser.add_argument(
            "--years",
            required=True,
            type=int,
            nargs=years_nargs,
            help="the target years",
        )
        subparser.add_argument(
            "--built-in-history",
            action="store_true",
            help="use the public editions as segment 0",
        )
        subparser.add_argument(
            "--sentiment-model",
            type=OnnxSentiment,
            help="a folder with a pretrained ONNX model",
        )
        return add_keywords_arg(subparser)

    add_keywords_arg(add_command("collect", run_collect))
    add_keywords_arg(add_command("ingest", run_ingest))
    add_forecast_args(add_command("forecast", run_forecast), "+").add_argument(
        "--noise", action="store_true", help="add noise"
    )
    add_forecast_args(add_command("report", run_report), 2).add_argument(
        "--show", type=int, help="print this segment's report"
    )
    add_command("backtest", run_backtest).add_argument(
        "--as-of", required=True, type=datetime.fromisoformat
    )
    train_parser = add_command("train", run_train)
    train_parser.add_argument("--iterations", type=int, default=Booster.max_iterations)
    train_parser.add_argument(
        "--max-training-rows", type=int, default=BoostingSettings.max_training_rows
    )
    add_command("classify", run_classify).add_argument(
        "--model", required=True, help="the folder that train wrote"
    )
    add_command("query", run_query).add_argument(
        "name", choices=QUERIES, metavar="NAME"
    )
    commands.add_parser("list", help="List the ready-made queries.").set_defaults(
        run=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command, reusing the active Spark session if there is one."""
    args = build_parser().parse_args(argv)
    if args.run is None:
        for name, query in QUERIES.items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("vulncast").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)
