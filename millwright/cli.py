"""Command-line interface. Each subcommand passes its arguments to one library job."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from millwright.jobs import sql_files
from millwright.jobs.backfill import backfill
from millwright.jobs.importing import import_batch, import_raw_lines
from millwright.jobs.publish import publish_fact, read_source_batch
from millwright.jobs.refresh import Warehouse
from millwright.plans.cleaning import clean_events, clean_operators
from millwright.plans.plant import Delivery, Plant
from millwright.quality.release import release_checks
from millwright.reports import REPORTS, requires_output_folder
from millwright.session import build_session
from millwright.sources.csv_files import read_csv, stream_csv
from millwright.sources.schemas import FEED_SCHEMAS
from millwright.sources.scratch import materialize
from millwright.sources.sinks import save_as_parquet
from millwright.sources.storage import STREAM_BATCH_BYTES
from millwright.streaming.alerts import WindowAlertStream
from millwright.streaming.incidents import IncidentStream
from millwright.streaming.kpis import KpiStream
from millwright.streaming.readings import (
    CleanReadingsStream,
    FactStream,
    HourlyOutputStream,
)

Command = Callable[[SparkSession, Namespace], int | None]

# Stream name -> (job class, streaming feeds, static feeds read once at startup).
_STREAM_CONFIGS = {
    "readings": (CleanReadingsStream, ["readings"], []),
    "fact": (FactStream, ["readings"], ["events", "roster"]),
    "hourly-output": (HourlyOutputStream, ["readings"], []),
    "incidents": (IncidentStream, ["readings"], []),
    "kpis": (KpiStream, ["events"], []),
    "alerts": (WindowAlertStream, ["readings", "events"], []),
}
_CLEANERS = {"events": clean_events, "roster": clean_operators}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code. An active session is reused and left running."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    if (active_session := SparkSession.getActiveSession()) is not None:
        return arguments.command(active_session, arguments) or 0
    with build_session() as spark:
        return arguments.command(spark, arguments) or 0


def _run_publish(spark: SparkSession, arguments: Namespace) -> None:
    """Build the fact table from CSV exports and write it as Parquet and as CSV."""
    result = publish_fact(
        _read_batch_from_args(spark, arguments),
        arguments.out,
        arguments.csv_files,
        arguments.csv_compression,
    )
    for dataset, row_count in result.row_counts.items():
        print(f"{dataset}: {row_count} rows")


def _run_sql(spark: SparkSession, arguments: Namespace) -> None:
    """Run a SQL file against a CSV source. Defaults to the maintenance KPI query."""
    sql_file = arguments.sql_file or sql_files.KPI_FILE
    options = dict(arguments.csv_option)
    result_df = sql_files.run_sql_file(
        spark, arguments.csv, sql_file, arguments.view, **options
    )
    _output_result(result_df, arguments)


def _run_kpis(spark: SparkSession, arguments: Namespace) -> None:
    """Compute the maintenance KPIs from a catalog table."""
    _output_result(sql_files.compute_table_kpis(spark, arguments.table), arguments)


def _run_load(spark: SparkSession, arguments: Namespace) -> None:
    """Run a full load of the warehouse from a complete source batch."""
    Warehouse(spark, arguments.warehouse).load(_read_batch_from_args(spark, arguments))


def _run_refresh(spark: SparkSession, arguments: Namespace) -> None:
    """Apply a batch of late-arriving rows and corrections to the warehouse."""
    Warehouse(spark, arguments.warehouse).refresh(
        _read_batch_from_args(spark, arguments)
    )


def _run_preview(spark: SparkSession, arguments: Namespace) -> None:
    """List the fact rows that a refresh would insert or update."""
    _output_result(
        Warehouse(spark, arguments.warehouse).preview(
            _read_batch_from_args(spark, arguments)
        ),
        arguments,
    )


def _run_backfill(spark: SparkSession, arguments: Namespace) -> None:
    """Backfill the pending daily partitions of a fact table."""
    date_range = (arguments.first_day, arguments.last_day)
    built_days = backfill(
        _read_batch_from_args(spark, arguments),
        arguments.out,
        *date_range,
        rebuild=arguments.rebuild,
    )
    print(f"days built: {len(built_days)}")


def _run_verify(spark: SparkSession, arguments: Namespace) -> int:
    """Run data quality checks on a stored fact table. Exit with code 1 if any row fails."""
    checks = release_checks(spark.read.parquet(arguments.table)).collect()
    for check in checks:
        print(
            f"{check.check_name}: {check.failed_rows} of {check.checked_rows} rows fail"
        )
    return int(any(check.failed_rows for check in checks))


def _run_follow(spark: SparkSession, arguments: Namespace) -> None:
    """Run a streaming job that updates a table as CSV files arrive."""
    job_cls, streaming_feeds, static_feeds = _STREAM_CONFIGS[arguments.stream]
    paths = vars(arguments)
    options = dict(arguments.csv_option)
    static_dfs = [
        materialize(
            _CLEANERS[feed](read_csv(spark, paths[feed], FEED_SCHEMAS[feed], **options))
        )
        for feed in static_feeds
    ]
    streams = [
        stream_csv(
            spark, paths[feed], FEED_SCHEMAS[feed], arguments.batch_bytes, **options
        )
        for feed in streaming_feeds
    ]
    job_cls(spark, arguments.out, *static_dfs).start(
        *streams, every=arguments.every
    ).awaitTermination()


def _run_import(spark: SparkSession, arguments: Namespace) -> None:
    """Import CSV exports into the Parquet tables used by reports."""
    plant = Plant(spark, arguments.out)
    import_batch(plant, _read_batch_from_args(spark, arguments), arguments.next)
    import_raw_lines(plant, arguments.readings, arguments.events, arguments.roster)


def _run_report(spark: SparkSession, arguments: Namespace) -> None:
    """Run a built-in report on a folder of Parquet tables."""
    report = REPORTS[arguments.name]
    if arguments.keep is not None and not requires_output_folder(report):
        raise SystemExit(
            f"{arguments.name} has no table or model to keep; use --save for its rows"
        )
    options = {} if arguments.keep is None else {"out": arguments.keep}
    _output_result(report(spark, arguments.folder, **options), arguments)


def _read_batch_from_args(spark: SparkSession, arguments: Namespace) -> Delivery:
    return read_source_batch(
        spark,
        arguments.readings,
        arguments.events,
        arguments.roster,
        strict_header=arguments.strict_header,
        multi_line=arguments.multi_line,
        **dict(arguments.csv_option),
    )


def _output_result(df: DataFrame, arguments: Namespace) -> None:
    if arguments.save is not None:
        df = save_as_parquet(df, arguments.save)
    df.show(arguments.show, truncate=False)


def _build_parser() -> ArgumentParser:
    source_args, out_args, warehouse_args, result_args = (
        ArgumentParser(add_help=False) for _ in range(4)
    )
    _add_source_arguments(source_args, FEED_SCHEMAS)
    source_args.add_argument(
        "--strict-header", action="store_true", help="fail on a wrong header"
    )
    source_args.add_argument(
        "--multi-line", action="store_true", help="allow line breaks in quotes"
    )
    out_args.add_argument(
        "--out", required=True, metavar="FOLDER", help="where the output goes"
    )
    warehouse_args.add_argument(
        "warehouse", help="folder of the fact table and its dimensions"
    )
    result_args.add_argument(
        "--save", metavar="FOLDER", help="write all result rows there as Parquet"
    )
    result_args.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )

    parser = ArgumentParser(prog="millwright", description="Factory data on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        summary = command.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        return subparser

    publish_parser = add_command("publish", _run_publish, source_args, out_args)
    publish_parser.add_argument(
        "--csv-files", type=int, default=1, help="most CSV files; 0 for no limit"
    )
    publish_parser.add_argument(
        "--csv-compression",
        choices=["none", "gzip"],
        help="default: gzip if --csv-files is 0",
    )

    sql_parser = add_command("sql", _run_sql, result_args)
    sql_parser.add_argument("csv", help="headed CSV file, folder or wildcard")
    sql_parser.add_argument("sql_file", nargs="?", help="UTF-8 file with one statement")
    _add_csv_options(sql_parser)
    sql_parser.add_argument(
        "--view", default=sql_files.EVENTS_VIEW, help="the source's name in SQL"
    )

    add_command("kpis", _run_kpis, result_args).add_argument(
        "table", help="SQL name of the raw events"
    )
    add_command("load", _run_load, warehouse_args, source_args)
    add_command("preview", _run_preview, warehouse_args, source_args, result_args)
    add_command("refresh", _run_refresh, warehouse_args, source_args)

    backfill_parser = add_command("backfill", _run_backfill, source_args, out_args)
    backfill_parser.add_argument(
        "--first-day", type=date.fromisoformat, default=date.min
    )
    backfill_parser.add_argument(
        "--last-day", type=date.fromisoformat, default=date.max
    )
    backfill_parser.add_argument(
        "--rebuild", action="store_true", help="build finished days again"
    )

    add_command("verify", _run_verify).add_argument(
        "table", help="Parquet folder of a fact table"
    )

    stream_subparsers = add_command("follow", _run_follow).add_subparsers(
        dest="stream", required=True
    )
    for name, (job_cls, streaming_feeds, static_feeds) in _STREAM_CONFIGS.items():
        stream_parser = stream_subparsers.add_parser(
            name, parents=[out_args], help=job_cls.__doc__.splitlines()[0]
        )
        _add_source_arguments(stream_parser, [*streaming_feeds, *static_feeds])
        stream_parser.add_argument(
            "--every", help="such as '5 minutes'; without it, stop when caught up"
        )
        stream_parser.add_argument(
            "--batch-bytes", type=int, default=STREAM_BATCH_BYTES
        )

    import_parser = add_command("import", _run_import, source_args, out_args)
    import_parser.add_argument(
        "--next", action="store_true", help="store as the next delivery"
    )

    report_parser = add_command("report", _run_report, result_args)
    report_parser.add_argument(
        "name", choices=REPORTS, metavar="name", help="one of those listed below"
    )
    report_parser.add_argument(
        "folder", help="folder of Parquet tables, as written by import"
    )
    report_parser.add_argument(
        "--keep", metavar="FOLDER", help="for the table or model that it builds"
    )
    report_parser.formatter_class = RawDescriptionHelpFormatter
    report_parser.epilog = "\n".join(
        f"{name:28}{report.__doc__}" for name, report in REPORTS.items()
    )
    return parser


def _add_source_arguments(parser: ArgumentParser, feeds: Sequence[str]) -> None:
    for feed in feeds:
        parser.add_argument(
            f"--{feed}", required=True, metavar="PATH", help="CSV files to read"
        )
    _add_csv_options(parser)


def _add_csv_options(parser: ArgumentParser) -> None:
    def parse_option(text: str) -> tuple[str, str]:
        name, value = text.split("=", 1)
        return name, value

    parser.add_argument(
        "--csv-option",
        type=parse_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of Spark's CSV reader, such as sep or escape; may be repeated",
    )
