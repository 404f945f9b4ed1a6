"""Command-line interface: ``python -m wattloom <command> ...``. The master and settings come from the Spark config."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wattloom.jobs import (
    changes,
    databases,
    experiments,
    exports,
    forecasting,
    ingest,
    reads,
    stores,
    study,
)
from wattloom.plans.catalog import PLANS
from wattloom.sources.databases import DocumentDatabase, RelationalDatabase
from wattloom.sources.tables import publish_tables, read_table
from wattloom.streaming import feeds, records
from wattloom.streaming.deliveries import read_deliveries

# Maps each stream name to its start function and input tables.
STREAMS = {
    "hourly-load": (feeds.start_hourly_load, ["energy_feed"]),
    "weather-intake": (feeds.start_weather_intake, ["weather_feed"]),
    "load-with-weather": (
        feeds.start_load_with_weather,
        ["energy_feed", "weather_feed"],
    ),
    "latest-record": (records.start_latest_record, ["energy_demand"]),
    "record-requests": (records.start_record_requests, ["record_requests"]),
    "next-hour-forecast": (records.start_next_hour_forecast, ["energy_demand"]),
}


def _run_query(
    spark: SparkSession, plan: str, source: str, output: str | None = None
) -> DataFrame:
    """Run a predefined query, and publish its result if an output folder is given."""
    result_df = PLANS[plan](spark, source)
    return publish_tables({plan: result_df}, output)[plan] if output else result_df


def _forecast(spark: SparkSession, source: str, model: str, output: str) -> DataFrame:
    """Publish the next-hour forecast for each zone using a saved model."""
    return publish_tables(
        {"forecasts": forecasting.forecast_next_hour(spark, source, model)}, output
    )["forecasts"]


def _forecast_with_lstm(
    spark: SparkSession, source: str, model: str, output: str
) -> DataFrame:
    """Publish the next-hour forecast for each zone from the raw feeds using a saved LSTM model."""
    return publish_tables(
        {"forecasts": forecasting.forecast_with_lstm(spark, source, model)}, output
    )["forecasts"]


def _publish(spark: SparkSession, source: str, output: str, settings: str) -> DataFrame:
    """Publish to the databases configured under ``relational`` and ``documents`` in a JSON settings file."""
    config = json.loads(Path(settings).read_text(encoding="utf-8"))
    database_classes = {"relational": RelationalDatabase, "documents": DocumentDatabase}
    targets = {
        name: database_classes[name](**options) for name, options in config.items()
    }
    return databases.publish_to_databases(spark, source, output, **targets)


def _run_stream(
    spark: SparkSession,
    stream: str,
    source: str,
    output: str,
    using: str | None = None,
    every: str | None = None,
) -> None:
    """Stream files as they arrive in ``<source>/<table>``. ``--using`` specifies the initial store or the model."""
    start_stream, tables = STREAMS[stream]
    inputs = [read_deliveries(spark, f"{source}/{table}", table) for table in tables]
    if stream in ("record-requests", "next-hour-forecast"):
        if using is None:
            raise SystemExit(f"The stream {stream} needs --using.")
        inputs.append(
            read_table(spark, using, "energy_demand")
            if stream == "record-requests"
            else using
        )
    start_stream(*inputs, output, every).awaitTermination()


COMMANDS: dict[str, Callable[..., DataFrame | None]] = {
    "import": ingest.import_deliveries,
    "ingest-energy": ingest.ingest_energy_csv,
    "ingest-weather": ingest.ingest_weather_csv,
    "ingest-history": ingest.ingest_history,
    "sort-series": ingest.sort_series,
    "load-relational": stores.load_relational_store,
    "load-documents": stores.load_document_store,
    "refresh": stores.refresh_stores_and_reports,
    "upsert": changes.upsert_feed,
    "apply-record-requests": changes.apply_record_requests,
    "apply-document-requests": changes.apply_document_requests,
    "read": reads.read_zone,
    "serve-reads": reads.serve_reads,
    "export-csv": exports.export_bulk_csv,
    "export-json": exports.export_documents_json,
    "publish": _publish,
    "analysis-frame": study.build_analysis_frame,
    "study": study.study_demand,
    "experiment": experiments.run_model,
    "zone-models": experiments.fit_zone_models,
    "compare": experiments.compare_models,
    "train": forecasting.train_forecaster,
    "forecast": _forecast,
    "forecast-responses": forecasting.forecast_from_responses,
    "monitor": forecasting.monitor_accuracy,
    "train-lstm": forecasting.train_lstm,
    "forecast-lstm": _forecast_with_lstm,
    "stream": _run_stream,
    "query": _run_query,
}

# argparse options for arguments that are not plain strings.
_ARGUMENTS = {
    "plan": {"choices": PLANS, "metavar": "plan", "help": ", ".join(PLANS)},
    "stream": {"choices": STREAMS},
    "models": {"choices": experiments.MODELS, "nargs": "+"},
    "grid": {"type": json.loads, "help": "JSON: the values to try for each parameter"},
    "source_headers": {
        "type": json.loads,
        "help": "JSON: the header of each generation source",
    },
    "cities": {
        "type": json.loads,
        "help": "JSON: the latitude and longitude of each city",
    },
    "zone_id": {
        "type": int,
        "help": "the zone to read, or that of files which have no such column",
    },
    "multi_line": {
        "action": argparse.BooleanOptionalAction,
        "help": "whether quoted text may hold line breaks",
    },
    "store": {"choices": ["records", "documents"]},
    "route": {"choices": ["record", "latest", "range", "list"]},
    "page_limit": {"type": int},
    "page_skip": {"type": int},
}


def _build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Required parameters are positional; the rest are options."""
    parser = argparse.ArgumentParser(prog="wattloom")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            options = _ARGUMENTS.get(parameter.name, {})
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **options)
            else:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    default=parameter.default,
                    **options,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(_build_parser().parse_args(argv))
    command = args.pop("command")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("wattloom").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"wattloom {command}").getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    result_df = COMMANDS[command](spark, **args)
    if result_df is not None:
        result_df.show(truncate=40)
