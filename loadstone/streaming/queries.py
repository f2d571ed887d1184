"""Run the streaming jobs by replaying a data directory through a temporary landing zone.

Each query stops after every delivery and restarts from its checkpoint, as it would under a
scheduler.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index

from loadstone.operators.splitting import split_by_hash, split_by_range
from loadstone.plans.documents.collections import EVENTS, SESSIONS, TICKETS
from loadstone.session import run_concurrently, create_scratch_dir
from loadstone.sources.datasets import read_dataset
from loadstone.sources.folders import Folder
from loadstone.sources.warehouse import Warehouse
from loadstone.streaming.events import ErrorBursts, EventLogs, HourlyEvents
from loadstone.streaming.job import Inbox, StreamJob
from loadstone.streaming.marts import SupportBoard, UserActivity
from loadstone.streaming.readings import (
    READINGS,
    ExtremeDays,
    ReadingAlerts,
    RoomTemperature,
)
from loadstone.streaming.ticket_context import TicketContext


def stream_extreme_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the hottest and coldest days incrementally as readings arrive."""
    return _replay(ExtremeDays(*_create_scratch_storage(spark)), data_dir, READINGS)


def stream_room_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute indoor and outdoor temperature statistics per room over sliding 24-hour windows."""
    return _replay(RoomTemperature(*_create_scratch_storage(spark)), data_dir, READINGS)


def stream_reading_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate alerts for streamed readings outside their room's historical range."""
    job = ReadingAlerts(*_create_scratch_storage(spark))
    job.learn_ranges(read_dataset(spark, data_dir, "stored_readings"))
    return _replay(job, data_dir, READINGS)


def stream_event_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the event stream into the flattened event table."""
    return _replay(EventLogs(*_create_scratch_storage(spark)), data_dir, EVENTS.name)


def stream_hourly_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late events per hour and type, using a three-day lateness threshold."""
    return _replay(HourlyEvents(*_create_scratch_storage(spark)), data_dir, EVENTS.name)


def stream_error_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize streamed errors into bursts per page."""
    return _replay(ErrorBursts(*_create_scratch_storage(spark)), data_dir, EVENTS.name)


def stream_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user activity mart incrementally from the session stream."""
    return _replay(
        UserActivity(*_create_scratch_storage(spark)), data_dir, SESSIONS.name
    )


def stream_support_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the support mart incrementally from each streamed ticket's latest state."""
    return _replay(
        SupportBoard(*_create_scratch_storage(spark)), data_dir, TICKETS.name
    )


def stream_ticket_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each streamed ticket with its user's session activity in the preceding hour."""
    return _replay(
        TicketContext(*_create_scratch_storage(spark)),
        data_dir,
        TICKETS.name,
        SESSIONS.name,
    )


def _create_scratch_storage(spark: SparkSession) -> tuple[Inbox, Warehouse]:
    return Inbox(spark, create_scratch_dir(spark)), Warehouse.scratch(spark)


def _replay(job: StreamJob, data_dir: str, *datasets: str) -> DataFrame:
    landing_zone, spark = job.inbox, job.inbox.spark

    def stage_batches(dataset: str) -> list[Folder]:
        batches = _split_into_batches(read_dataset(spark, data_dir, dataset))
        return run_concurrently(
            spark, [partial(landing_zone.pack, batch_df) for batch_df in batches]
        )

    for staging_dirs in zip(
        *run_concurrently(
            spark, [partial(stage_batches, dataset) for dataset in datasets]
        )
    ):
        for dataset, staging_dir in zip(datasets, staging_dirs):
            landing_zone.release(dataset, staging_dir)
        job.catch_up()
    return job.result()


def _split_into_batches(rows: DataFrame) -> list[DataFrame]:
    """Split documents by arrival order, and unordered readings into whole days by date hash."""
    if "doc_seq" in rows.columns:
        return split_by_range(rows, "doc_seq")
    return split_by_hash(rows, substring_index("noted_date", " ", 1))
