"""Command-line interface. Each command's options are generated from its job's signature."""

import argparse
import dataclasses
import inspect
import logging
import types
import typing
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stopline.jobs import dashboard, detector, incremental, ingest, refresh, reports
from stopline.plans import named_queries
from stopline.session import build_session
from stopline.streaming.bursts import BurstAlerts
from stopline.streaming.counts import DashboardCounts, HourlyCounts
from stopline.streaming.detection import StreamingFindings
from stopline.streaming.hotspots import DailyHotspots
from stopline.streaming.ingest import CsvIngestStream, FeedDeduplicator
from stopline.streaming.live import StreamingTable


def run_query(
    spark: SparkSession, name: str, data_dir: str, output_path: str | None = None
) -> DataFrame | None:
    """Run a named query on a directory of tables; show the result or write it to a new path."""
    queries = named_queries()
    if name not in queries:
        raise SystemExit(f"no query named {name}; there are:\n{list_queries()}")
    result = queries[name](spark, data_dir)
    return result if output_path is None else result.write.parquet(output_path)


def list_queries() -> str:
    """List the named queries and what each returns."""
    return "\n".join(
        f"{name:32}{_get_docstring_summary(query)}"
        for name, query in named_queries().items()
    )


COMMANDS: dict[str, Callable] = {
    "query": run_query,
    "list-queries": list_queries,
    "full-refresh": refresh.full_refresh,
    "ingest-csv": ingest.ingest_csv,
    "validate-csv": ingest.validate_csv,
    "clean-feed": ingest.clean_feed,
    "feed-quality": ingest.report_feed_quality,
    "core-reports": reports.publish_core_reports,
    "hotspot-reports": reports.publish_hotspot_reports,
    "count-cube": reports.publish_count_cube,
    "chart-records": dashboard.chart_records,
    "chart-cube": dashboard.chart_cube,
    "map-layers": dashboard.publish_map,
    "export-csv": dashboard.export_csv,
    "export-json": dashboard.export_json,
    "merge-daily-counts": incremental.merge_daily_counts,
    "upsert-records": incremental.upsert_records,
    "backfill-dates": incremental.backfill_dates,
    "process-uploads": detector.process_uploads,
    "decode-uploads": detector.decode_uploads,
    "import-pictures": detector.import_pictures,
    "detect-objects": detector.detect_objects,
    "detect-violations": detector.detect_violations,
    "append-detected": detector.append_detected,
    "inspect-store": detector.inspect_store,
    "compact-store": detector.compact_store,
    "reprocess-findings": detector.reprocess_findings,
    "write-evidence": detector.write_evidence,
    "stream-csv": CsvIngestStream,
    "stream-first-copies": FeedDeduplicator,
    "stream-hourly-counts": HourlyCounts,
    "stream-dashboard-counts": DashboardCounts,
    "stream-hotspots": DailyHotspots,
    "stream-bursts": BurstAlerts,
    "stream-findings": StreamingFindings,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show a sample of its result."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    command = COMMANDS[options["command"]]
    if command is list_queries:
        print(list_queries())
        return
    spark = build_session(dict(options["conf"]))
    result = command(spark, **_build_command_kwargs(command, options))
    if isinstance(result, StreamingTable):
        interval = options["every"]
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        result.start(**trigger).awaitTermination()
    else:
        _show_result(result)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "stopline", description="Road-violation analytics on Spark."
    )
    parser.add_argument(
        "--conf",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="for Spark",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, help=_get_docstring_summary(command), description=description
        )
        _add_command_options(subparser, command)
        if inspect.isclass(command):
            subparser.add_argument(
                "--every", help='keep running, like "5 minutes"; default: catch up'
            )
    return parser


def _add_command_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    for parameter in _get_cli_parameters(command):
        param_type = parameter.annotation
        if isinstance(param_type, types.UnionType):
            param_type = typing.get_args(param_type)[0]
        if dataclasses.is_dataclass(param_type):
            _add_command_options(parser, param_type)
            continue
        is_list = typing.get_origin(param_type) is Sequence
        required = parameter.default is parameter.empty
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=(
                str
                if is_list
                else date.fromisoformat if param_type is date else param_type
            ),
            nargs="*" if is_list else None,
            required=required,
            default=None if required else parameter.default,
            help=None if required else "default: %(default)s",
        )


def _build_command_kwargs(command: Callable, options: dict) -> dict:
    """Map parsed options to kwargs, building dataclass parameters from one option per field."""
    kwargs = {}
    for parameter in _get_cli_parameters(command):
        param_type = parameter.annotation
        if dataclasses.is_dataclass(param_type):
            kwargs[parameter.name] = param_type(
                **_build_command_kwargs(param_type, options)
            )
        else:
            kwargs[parameter.name] = options[parameter.name]
    return kwargs


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _get_cli_parameters(command: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(command).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.annotation is not SparkSession
    ]


def _show_result(result: object) -> None:
    if isinstance(result, DataFrame):
        result.show(truncate=40)
    elif isinstance(result, dict):
        for name, table in result.items():
            print(name)
            _show_result(table)
    elif result is not None:
        print(result)
