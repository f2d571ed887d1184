"""Run Loadstone's jobs from a shell or a scheduler."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loadstone.plans.basics import rows, storage, values
from loadstone.plans.documents import publishing, synthetic
from loadstone.plans.documents import queries as document_queries
from loadstone.plans.documents.collections import COLLECTIONS
from loadstone.plans.documents.refresh import export, refresh
from loadstone.plans.files import event_export, nutrition, pets, sensor_uploads
from loadstone.plans.files import queries as file_queries
from loadstone.plans.files.flat_output import write_flattened
from loadstone.plans.models import queries as model_queries
from loadstone.plans.sensors import cleaning, loading
from loadstone.plans.sensors import queries as sensor_queries
from loadstone.plans.shop import queries as shop_queries
from loadstone.plans.support import queries as support_queries
from loadstone.session import build_session
from loadstone.sources.documents import DocumentStore, FileStore, MongoStore
from loadstone.sources.jdbc import Database
from loadstone.sources.raw_files import read_lines, read_whole_files
from loadstone.sources.warehouse import Warehouse
from loadstone.streaming import queries as streaming_queries
from loadstone.streaming.events import ErrorBursts, EventLogs, HourlyEvents
from loadstone.streaming.job import Inbox
from loadstone.streaming.marts import SupportBoard, UserActivity
from loadstone.streaming.readings import ExtremeDays, ReadingAlerts, RoomTemperature
from loadstone.streaming.ticket_context import TicketContext

QUERY_MODULES = (
    file_queries,
    sensor_queries,
    document_queries,
    shop_queries,
    support_queries,
    model_queries,
    streaming_queries,
    storage,
    rows,
    values,
)
STREAM_JOBS = (
    ExtremeDays,
    RoomTemperature,
    ReadingAlerts,
    EventLogs,
    HourlyEvents,
    ErrorBursts,
    UserActivity,
    SupportBoard,
    TicketContext,
)


def flatten_nutrition(spark: SparkSession, files: str, output: str) -> None:
    """Flatten nutrition XML files into a CSV of foods."""
    write_flattened(nutrition.flatten_files(read_whole_files(spark, files)), output)


def flatten_pets(spark: SparkSession, files: str, output: str) -> None:
    """Flatten JSON files into a CSV of pets."""
    write_flattened(pets.flatten_files(read_whole_files(spark, files)), output)


def ingest_uploads(spark: SparkSession, files: str, warehouse: str) -> None:
    """Ingest sensor CSV uploads into the warehouse, quarantining invalid lines."""
    sensor_uploads.ingest(read_whole_files(spark, files), _warehouse(spark, warehouse))


def ingest_events(spark: SparkSession, files: str, warehouse: str) -> None:
    """Ingest a JSON Lines event export, quarantining invalid lines."""
    event_export.ingest(read_lines(spark, files), _warehouse(spark, warehouse))


def clean_readings(spark: SparkSession, csv: str, output: str) -> None:
    """Filter a sensor export to indoor readings, trim outliers and add dates."""
    cleaning.write_cleaned_csv(
        cleaning.read_sensor_csv(spark, csv), output, parse_once=True
    )
    cleaning.write_rejected_lines(spark, csv, output)


def extreme_days(
    spark: SparkSession, csv: str, output: str, days: int = cleaning.RANKED_DAYS
) -> None:
    """Rank the hottest and coldest days in a sensor export by indoor temperature."""
    cleaning.write_extreme_days(
        cleaning.read_sensor_csv(spark, csv), output, days
    ).show(2 * days)
    cleaning.write_rejected_lines(spark, csv, output)


def load_full(spark: SparkSession, cleaned: str, target: str) -> None:
    """Reload all readings into a warehouse directory or a jdbc: URL."""
    readings = cleaning.read_cleaned_csv(spark, cleaned)
    if target.startswith("jdbc:"):
        Database(spark, target).table(loading.READINGS).replace(readings)
    else:
        loading.load_full(readings, _warehouse(spark, target))


def load_incremental(
    spark: SparkSession, cleaned: str, target: str, days: int = loading.RELOAD_DAYS
) -> None:
    """Reload the trailing days of readings into a warehouse directory or a jdbc: URL."""
    readings = cleaning.read_cleaned_csv(spark, cleaned)
    if target.startswith("jdbc:"):
        loading.load_trailing_days_to_database(readings, Database(spark, target), days)
    else:
        loading.load_trailing_days(readings, _warehouse(spark, target), days)


def backfill(
    spark: SparkSession, cleaned: str, warehouse: str, first: date, last: date
) -> None:
    """Backfill readings for a date range."""
    readings = cleaning.read_cleaned_csv(spark, cleaned)
    loading.backfill(readings, _warehouse(spark, warehouse), first, last)


def merge_readings(spark: SparkSession, cleaned: str, warehouse: str) -> None:
    """Upsert cleaned readings by id."""
    loading.merge(
        cleaning.read_cleaned_csv(spark, cleaned), _warehouse(spark, warehouse)
    )


def generate(spark: SparkSession, store: str, scale: int = 1, seed: int = 0) -> None:
    """Write five synthetic collections to a directory or a mongodb: URI."""
    publishing.publish(
        synthetic.generate_collections(spark, scale, seed), _store(spark, store)
    )


def refresh_warehouse(
    spark: SparkSession,
    store: str,
    warehouse: str,
    store_format: str = "json",
    collections: str = "",
    allow_empty: bool = False,
) -> None:
    """Replicate the five collections from a directory or a mongodb: URI and rebuild both marts.

    Override collection names with a mapping such as 'session_docs=Visits,event_docs=Log'.
    """
    overrides = dict(pair.split("=", 1) for pair in collections.split(",") if pair)
    if unknown := overrides.keys() - {collection.name for collection in COLLECTIONS}:
        raise ValueError(f"no such collections: {sorted(unknown)}")
    doc_store = _store(spark, store, store_format, **overrides)
    refresh(doc_store, _warehouse(spark, warehouse), allow_empty=allow_empty).show(
        truncate=False
    )


def export_warehouse(spark: SparkSession, warehouse: str, jdbc_url: str) -> None:
    """Export the replicated tables and marts to a relational database."""
    export(_warehouse(spark, warehouse), Database(spark, jdbc_url))


def stream(
    spark: SparkSession,
    job: str,
    inbox: str,
    warehouse: str,
    every: str = "",
    batch_bytes: int = 0,
) -> None:
    """Run a streaming job on a trigger interval (e.g. '1 minute'), or until its inbox is drained."""
    target = _warehouse(spark, warehouse)
    stream_job = _argument_choices()["job"][job](
        Inbox(spark, inbox, batch_bytes=batch_bytes), target
    )
    if isinstance(stream_job, ReadingAlerts):
        stream_job.learn_ranges(loading.get_or_create_readings_table(target).read())
    stream_job.start(every).awaitTermination()
    stream_job.result().show(truncate=False)


def query(spark: SparkSession, name: str, data_dir: str, output: str = "") -> None:
    """Query a directory of Parquet datasets and show the result or write it to a new directory."""
    result = _argument_choices()["name"][name](spark, data_dir)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)


COMMANDS = (
    flatten_nutrition,
    flatten_pets,
    ingest_uploads,
    ingest_events,
    clean_readings,
    extreme_days,
    load_full,
    load_incremental,
    backfill,
    merge_readings,
    generate,
    refresh_warehouse,
    export_warehouse,
    stream,
    query,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected command."""
    args = vars(_parser().parse_args(argv))
    command = args.pop("command")
    spark_conf = dict(setting.split("=", 1) for setting in args.pop("conf"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("loadstone").setLevel(logging.INFO)
    command(build_session(f"loadstone {command.__name__}", spark_conf), **args)


def _parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function in ``COMMANDS``.

    Required parameters become positional arguments; parameters with defaults become options.
    """
    parser = argparse.ArgumentParser(prog="loadstone", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    choices = _argument_choices()
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            arg_type = (
                date.fromisoformat
                if parameter.annotation is date
                else parameter.annotation
            )
            if parameter.default is parameter.empty:
                allowed = choices.get(parameter.name)
                subparser.add_argument(parameter.name, type=arg_type, choices=allowed)
            else:
                flag = f"--{parameter.name.replace('_', '-')}"
                kwargs = (
                    {"action": "store_true"} if arg_type is bool else {"type": arg_type}
                )
                subparser.add_argument(flag, default=parameter.default, **kwargs)
    return parser


def _argument_choices() -> dict[str, dict[str, Callable]]:
    """Map the valid values of the ``job`` and ``name`` arguments to their callables."""
    queries = {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, _is_query)
    }
    return {"job": {job.name: job for job in STREAM_JOBS}, "name": queries}


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    required = [
        name for name, p in signature.parameters.items() if p.default is p.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation is DataFrame
    )


def _store(
    spark: SparkSession, location: str, file_format: str = "json", **collections: str
) -> DocumentStore:
    if location.startswith(("mongodb://", "mongodb+srv://")):
        return MongoStore(spark, location, collections)
    return FileStore(
        spark, location, file_format, numbered=None, collections=collections
    )


def _warehouse(spark: SparkSession, location: str) -> Warehouse:
    return Warehouse(spark, location, spark.conf.get("spark.loadstone.database", None))
