"""Segment a marketplace's customers: train monthly, score daily, and report on the results."""

import json
import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal, InvalidOperation
from pathlib import Path

from shopstrata import catalog
from shopstrata.errors import RunError, ShopstrataError
from shopstrata.plans.jobs import Locations, Target, run_scoring, run_training
from shopstrata.plans.run import Run
from shopstrata.session import build_session
from shopstrata.settings import DEFAULTS, KMeansSettings, Settings
from shopstrata.sources.csv_files import write_csv
from shopstrata.sources.database import Database
from shopstrata.sources.schemas import SCHEMAS
from shopstrata.sources.scratch import scratch_scope
from shopstrata.sources.tables import read_exports, write_tables
from shopstrata.streaming.launch import STREAMS, start_stream


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shopstrata").setLevel(logging.INFO)
    try:
        options.command(options)
    except ShopstrataError as error:
        cause = f"\ncaused by: {error.__cause__}" if error.__cause__ else ""
        print(f"{parser.prog}: {error}{cause}", file=sys.stderr)
        return 1
    return 0


def _run_train_command(options: Namespace) -> None:
    settings = _settings(options)
    spark = build_session("shopstrata-training")
    _print_summary(
        run_training(spark, _build_locations(options), settings, options.run_id)
    )


def _run_score_command(options: Namespace) -> None:
    settings = _settings(options)
    target = _build_target(options)
    spark = build_session("shopstrata-scoring")
    _print_summary(
        run_scoring(spark, _build_locations(options), target, settings, options.run_id)
    )


def _run_ingest_command(options: Namespace) -> None:
    spark = build_session("shopstrata-ingest")
    tables = read_exports(
        spark, options.exports, dict(options.file), options.single_line
    )
    write_tables(spark, tables, options.tables)


def _run_query_command(options: Namespace) -> None:
    settings = _settings(options)
    spark = build_session("shopstrata-queries")
    with scratch_scope(spark):
        for name in options.names:
            result_df = catalog.run_query(
                spark, name, options.tables, settings, options.model, options.mart
            )
            if options.output is None:
                print(f"{name}: {catalog.get_query_description(name)}")
                result_df.show(options.rows, truncate=False)
            elif options.csv:
                write_csv(result_df, f"{options.output}/{name}.csv")
            else:
                result_df.write.parquet(
                    f"{options.output}/{name}.parquet", mode="overwrite"
                )


def _run_stream_command(options: Namespace) -> None:
    spark = build_session(f"shopstrata-{options.name}")
    paths = options.tables, options.arrivals, options.folder
    job = start_stream(spark, options.name, *paths, options.interval)
    job.wait().result().show(truncate=False)


def _run_list_command(_: Namespace) -> None:
    width = max(map(len, catalog.QUERIES))
    print(
        "\n".join(
            f"{name:{width}}  {catalog.get_query_description(name)}"
            for name in catalog.QUERIES
        )
    )


def _print_summary(run: Run) -> None:
    reports = {name: stage.report for name, stage in run.stages.items()}
    print(
        json.dumps(
            {"folder": run.path, "attempt": run.attempt, "stages": reports}, indent=2
        )
    )


def _build_locations(options: Namespace) -> Locations:
    paths = options.exports, options.stages, options.model
    return Locations(*paths, dict(options.file), options.single_line)


def _settings(options: Namespace) -> Settings:
    try:
        return Settings(
            window_start=options.window_start,
            window_end=options.window_end,
            fill_milestones=not options.no_fill,
            spend_cap=options.spend_cap,
            strict=options.strict,
            refit_scaling=options.refit_scaling,
            kmeans=KMeansSettings(options.clusters, options.starts, seed=options.seed),
        )
    except ValueError as error:
        raise RunError("the settings are not valid") from error


def _build_target(options: Namespace) -> Target | None:
    if options.database is None:
        return None
    try:
        database = Database(**json.loads(options.database.read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise RunError(f"{options.database} does not describe a database") from error
    return Target(database, options.sales_table, options.customer_table)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("shopstrata", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    export_parser = _build_export_options_parser()
    rule_parser = _build_rule_options_parser()
    job_parents = [export_parser, _build_run_options_parser(), rule_parser]

    train = subparsers.add_parser(
        "train", parents=job_parents, help="fit and save the model"
    )
    train.set_defaults(command=_run_train_command)

    score = subparsers.add_parser(
        "score", parents=job_parents, help="label and publish"
    )
    score.set_defaults(command=_run_score_command)
    add = score.add_argument
    add(
        "--database",
        type=Path,
        help="JSON file with the JDBC url and connection properties",
    )
    add("--sales-table", default=Target.sales_table, help="default: %(default)s")
    add("--customer-table", default=Target.customer_table, help="default: %(default)s")

    ingest = subparsers.add_parser(
        "ingest", parents=[export_parser], help="store the exports as Parquet"
    )
    ingest.set_defaults(command=_run_ingest_command)
    ingest.add_argument(
        "--tables", required=True, help="folder whose tables are replaced"
    )

    query = subparsers.add_parser(
        "query", parents=[rule_parser], help="run steps or reports"
    )
    query.set_defaults(command=_run_query_command)
    add = query.add_argument
    add(
        "names",
        nargs="+",
        choices=catalog.QUERIES,
        metavar="NAME",
        help="see the list command",
    )
    add("--tables", required=True, help="folder with one <table>.parquet per export")
    add("--model", help="model folder; without one, the starter model is used")
    add("--output", help="folder in which each result replaces <name>.parquet")
    add("--mart", help="folder in which build_sales_mart replaces its five tables")
    add("--csv", action="store_true", help="write <name>.csv instead")
    add("--rows", type=int, default=20, help="rows to show if there is no --output")

    stream = subparsers.add_parser("stream", help="run or resume a streaming job")
    stream.set_defaults(command=_run_stream_command)
    add = stream.add_argument
    add("name", choices=STREAMS)
    add(
        "--tables",
        required=True,
        help="folder with the static tables as <table>.parquet",
    )
    add(
        "--arrivals",
        required=True,
        help="folder in whose <table> folders Parquet files arrive",
    )
    add("--folder", required=True, help="folder for the job's checkpoints and results")
    add(
        "--interval",
        help="time between batches, such as '5 minutes'; default: catch up and end",
    )

    subparsers.add_parser("list", help="list the steps and reports").set_defaults(
        command=_run_list_command
    )
    return parser


def _build_export_options_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    add = parser.add_argument_group("input").add_argument
    add("--exports", required=True, help="folder with the eight CSV exports")
    add(
        "--file",
        type=_parse_file_mapping,
        action="append",
        default=[],
        metavar="TABLE=NAME",
        help="name of an export that is not called <table>.csv; may be repeated",
    )
    add(
        "--single-line",
        nargs="+",
        choices=SCHEMAS,
        default=[],
        metavar="TABLE",
        help="exports with no line break inside a value; their files are split among tasks",
    )
    return parser


def _build_run_options_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    add = parser.add_argument_group("run").add_argument
    add("--stages", required=True, help="folder that receives each run's tables")
    add("--model", required=True, help="model folder")
    add("--run-id", help="a repeated id resumes its run; default: this month or day")
    return parser


def _build_rule_options_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    rules = parser.add_argument_group("business rules")
    for flag, arg_type, default, help_text in (
        (
            "--window-start",
            datetime.fromisoformat,
            DEFAULTS.window_start,
            "earliest purchase",
        ),
        (
            "--window-end",
            datetime.fromisoformat,
            DEFAULTS.window_end,
            "latest purchase",
        ),
        (
            "--spend-cap",
            _parse_amount,
            DEFAULTS.spend_cap,
            "greatest spend that is scored",
        ),
        ("--clusters", int, DEFAULTS.kmeans.clusters, "number of clusters"),
        ("--starts", int, DEFAULTS.kmeans.starts, "random starts of a fit"),
        ("--seed", int, DEFAULTS.kmeans.seed, "seed of the starts"),
    ):
        rules.add_argument(
            flag,
            type=arg_type,
            default=default,
            help=f"{help_text}; default: {default}",
        )
    rules.add_argument(
        "--no-fill", action="store_true", help="drop sales that lack a milestone"
    )
    rules.add_argument(
        "--strict", action="store_true", help="fail on invalid times and zero spend"
    )
    rules.add_argument(
        "--refit-scaling",
        action="store_true",
        help="scale on today's customers, not as trained",
    )
    return parser


def _parse_file_mapping(text: str) -> tuple[str, str]:
    table, _, filename = text.partition("=")
    if table not in SCHEMAS or not filename:
        raise ArgumentTypeError(
            f"expected TABLE=NAME with one of the tables {', '.join(SCHEMAS)}"
        )
    return table, filename


def _parse_amount(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation as error:
        raise ArgumentTypeError(f"{text!r} is not an amount") from error
