"""Run the word count or the forecast from a configuration file, or any job over an archive."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Sequence
from functools import partial
from itertools import islice
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallycast.config import ConfigError, ForecastConfig, WordCountConfig
from tallycast.models.network import ModelError
from tallycast.plans.catalog import PLANS
from tallycast.streaming.forecast import ForecastJob
from tallycast.streaming.job import running
from tallycast.streaming.word_count import WordCountJob

# A job builds the same plans for every micro-batch. These settings keep all their generated code
# in the codegen cache and avoid inspecting the Python stack for each column expression.
SPARK_SESSION_CONF = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_ROWS_PER_TABLE = 1000


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    try:
        options.action(options)
    except (ConfigError, ModelError) as error:
        print(f"tallycast: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallycast", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, action) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=action.__doc__)
        subparser.set_defaults(action=action)
        return subparser

    live_parsers = (
        add_command("word-count", _run_word_count),
        add_command("forecast", _forecast),
    )
    for live_parser in live_parsers:
        live_parser.add_argument(
            "--config", required=True, type=Path, help="a TOML or JSON file"
        )
        live_parser.add_argument(
            "--timeout", type=float, help="stop after this many seconds"
        )
    add_command("list", _list_plans)
    run_parser = add_command("run", _run_plan)
    run_parser.add_argument(
        "name", choices=PLANS, metavar="name", help="a name that 'list' shows"
    )
    run_parser.add_argument(
        "--data", required=True, help="the folder of archived tables"
    )
    run_parser.add_argument("--out", help="where to store the job's tables")
    for command in (*live_parsers, run_parser):
        command.add_argument(
            "--limit", type=int, help="print at most so many rows of each result"
        )
    return parser


def _run_word_count(options: argparse.Namespace) -> None:
    """count the words of a live queue"""
    config = WordCountConfig.parse(_read_config(options.config))
    job = WordCountJob(
        _get_spark_session(config.app_name, options.master),
        config,
        preview=lambda df: _print_rows(
            df.orderBy("batch_start", "place"), options.limit
        ),
    )
    with job.live() as (_, query):
        query.awaitTermination(options.timeout)


def _forecast(options: argparse.Namespace) -> None:
    """forecast traffic from one live topic to another"""
    config = ForecastConfig.parse(_read_config(options.config))
    report = partial(_print_rows, limit=options.limit)
    job = ForecastJob(
        _get_spark_session(config.app_name, options.master), config, report=report
    )
    with running(job.start_live()) as query:
        query.awaitTermination(options.timeout)


def _list_plans(_: argparse.Namespace) -> None:
    """list the jobs that run over an archive"""
    for name, plan in PLANS.items():
        print(f"{name}: {plan.__doc__.splitlines()[0]}")


def _run_plan(options: argparse.Namespace) -> None:
    """run a job over an archive"""
    spark = _get_spark_session(options.name, options.master)
    plan = PLANS[options.name]
    if "out_dir" in inspect.signature(plan).parameters:
        _print_rows(plan(spark, options.data, out_dir=options.out), options.limit)
    elif options.out:
        plan(spark, options.data).write.parquet(options.out)
    else:
        _print_rows(plan(spark, options.data), options.limit)


def _read_config(config_file: Path) -> str:
    if not config_file.is_file():
        raise ConfigError(f"there is no configuration file at {config_file}")
    return config_file.read_text(encoding="utf-8")


def _get_spark_session(app_name: str, master: str | None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name).config(map=SPARK_SESSION_CONF)
    return (builder.master(master) if master else builder).getOrCreate()


def _print_rows(rows: DataFrame, limit: int | None) -> None:
    """Print all rows, or the first ``limit``, fetching one partition at a time."""
    row_iterator = (rows if limit is None else rows.limit(limit)).toLocalIterator()
    while page := list(islice(row_iterator, _ROWS_PER_TABLE)):
        lines = [rows.columns, *([str(value) for value in row] for row in page)]
        widths = [min(max(3, *map(len, column)), 100) for column in zip(*lines)]
        for line in lines:
            print("", *map(str.rjust, line, widths), "", sep="|")
