"""Streaming jobs recover from mid-batch failures and retain quarantined rows."""

import pytest
from pyspark.errors import StreamingQueryException

from loadstone.operators.splitting import split_by_hash, split_by_range
from loadstone.plans.documents import sql as documents_sql
from loadstone.plans.sensors import sql as sensors_sql
from loadstone.sources.datasets import read_dataset
from loadstone.streaming import job as stream_job
from loadstone.streaming import sql
from loadstone.streaming.events import ErrorBursts, EventLogs, HourlyEvents
from loadstone.streaming.job import Inbox
from loadstone.streaming.marts import SupportBoard, UserActivity
from loadstone.streaming.readings import ExtremeDays, ReadingAlerts, RoomTemperature
from loadstone.streaming.ticket_context import TicketContext
from tests.support import (
    assert_matches_sql,
    assert_rows,
    frame,
    reopen_warehouse,
    stop_at,
)


def in_order(rows):
    return split_by_range(rows, "doc_seq")


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("job", "dataset", "split", "statement"),
    [
        (ExtremeDays, "sensor_readings", split_by_hash, sensors_sql.EXTREME_DAYS),
        (
            RoomTemperature,
            "sensor_readings",
            split_by_hash,
            sql.ROOM_TEMPERATURE_WINDOWS,
        ),
        (ReadingAlerts, "sensor_readings", split_by_hash, sql.READING_ALERTS),
        (EventLogs, "event_docs", in_order, documents_sql.EVENT_LOGS),
        (HourlyEvents, "event_docs", in_order, sql.HOURLY_EVENTS),
        (ErrorBursts, "event_docs", split_by_hash, sql.ERROR_BURSTS),
        (UserActivity, "session_docs", in_order, documents_sql.USER_ACTIVITY),
        (SupportBoard, "ticket_docs", split_by_hash, sql.SUPPORT_BOARD),
        (TicketContext, "session_docs", in_order, sql.TICKET_CONTEXT),
        (TicketContext, "ticket_docs", in_order, sql.TICKET_CONTEXT),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_written_but_uncommitted_batch_is_counted_exactly_once(
    spark, odd_dir, inbox, warehouse, monkeypatch, job, dataset, split, statement
):
    monkeypatch.setattr(stream_job, "BATCHES_PER_COMPACTION", 3)
    if job is ReadingAlerts:
        job(inbox, warehouse).learn_ranges(
            read_dataset(spark, odd_dir, "stored_readings")
        )
    if job is TicketContext:
        (other_dataset,) = {"session_docs", "ticket_docs"} - {dataset}
        inbox.deliver(other_dataset, read_dataset(spark, odd_dir, other_dataset))

    first_df, second_df, third_df = split(read_dataset(spark, odd_dir, dataset))
    inbox.deliver(dataset, first_df)
    job(inbox, warehouse).catch_up()
    inbox.deliver(dataset, second_df)
    with stop_at(job, "apply"), pytest.raises(StreamingQueryException, match="Stopped"):
        job(inbox, warehouse).catch_up()
    inbox.deliver(dataset, third_df)
    restarted_job = job(inbox, reopen_warehouse(warehouse))
    restarted_job.catch_up()
    assert_matches_sql(restarted_job.result(), odd_dir, statement)


def test_late_undated_and_null_key_events_are_quarantined(spark, inbox, warehouse):
    batches = [
        [(1, "a", "2024-01-10T00:00:00Z"), (2, "b", "2024-01-06T23:59:59Z")],
        [
            (3, None, "2024-01-07T00:00:00Z"),
            (4, "c", "2024-01-06T00:00:00Z"),
            (5, "d", "soon"),
        ],
    ]
    hourly_job = HourlyEvents(inbox, warehouse)
    logs_job = EventLogs(inbox, warehouse)
    for batch in batches:
        inbox.deliver("event_docs", frame(spark, "event_docs", batch))
        hourly_job.catch_up()
    logs_job.catch_up()
    quarantined_df = hourly_job.stragglers.read().select("doc_seq", "reason")
    assert_rows(quarantined_df, [(2, "late"), (4, "late"), (5, "undated")])
    assert_rows(logs_job.unkeyed.read().select("doc_seq"), [(3,)])


def test_late_error_merges_two_bursts_in_running_stream(spark, inbox, warehouse):
    job = ErrorBursts(inbox, warehouse)
    query = job.start(every="100 milliseconds")

    def process_errors_at(*minutes):
        errors = [
            (n, None, f"2024-01-01T10:{n}:00Z", "error", {"page": "/"}) for n in minutes
        ]
        inbox.deliver("event_docs", frame(spark, "event_docs", errors))
        query.processAllAvailable()
        return job.result().select("errors")

    try:
        assert_rows(process_errors_at(10, 30, 31), [(1,), (2,)])
        assert_rows(process_errors_at(20), [(4,)])
    finally:
        query.stop()


def test_backlog_is_split_into_batches_only_for_order_independent_jobs(
    spark, tmp_path, warehouse
):
    landing_zone = Inbox(spark, str(tmp_path), batch_bytes=1)
    for reading_id in "ab":
        readings_df = frame(
            spark, "sensor_readings", [(reading_id, "Hall", None, 20, "In")]
        )
        landing_zone.deliver("sensor_readings", readings_df.coalesce(1))
    job = ReadingAlerts(landing_zone, warehouse)
    job.catch_up()
    assert (job.result().count(), job.batch_tables()[0].next_batch_id()) == (2, 2)
    with pytest.raises(ValueError, match="whole deliveries"):
        EventLogs(landing_zone, warehouse)
