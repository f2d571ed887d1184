"""Streaming jobs that process incoming event documents."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, greatest, lit, when

from loadstone.functions.columns import evaluate_once
from loadstone.functions.times import hour_start, interval, parse_iso_time, time_literal
from loadstone.operators.intervals import sessionize_intervals
from loadstone.operators.reshape import union_by_name
from loadstone.operators.running import max_before, with_running_aggregates
from loadstone.plans.documents.collections import EVENTS
from loadstone.plans.documents.replication import EVENT_LOGS
from loadstone.session import materialize, materialize_with_metrics, run_concurrently
from loadstone.sources.batches import TOMBSTONE_COLUMN, BatchTable, UpsertTable
from loadstone.sources.datasets import SCHEMAS
from loadstone.sources.warehouse import TableSpec, Warehouse
from loadstone.streaming.job import Inbox, StreamJob

LATENESS_LIMIT = timedelta(hours=72)
BURST_GAP = timedelta(minutes=10)

LIVE_EVENTS = replace(EVENT_LOGS.table, name="live_event_logs")
HOURLY_COUNTS = TableSpec(
    "hourly_events",
    "hour_start timestamp_ntz, event_type string, on_time bigint, late bigint, "
    "newest timestamp_ntz",
)
LATE_EVENTS = TableSpec(
    "hourly_events_stragglers", f"{SCHEMAS[EVENTS.name]}, reason string"
)
BURSTS = TableSpec(
    "error_bursts",
    "page string, first_error timestamp_ntz, last_error timestamp_ntz, errors bigint, "
    "server_errors bigint",
)


class EventLogs(StreamJob):
    """Maintain the flattened, deduplicated event table. Batches must be in ``doc_seq`` order.

    Duplicates can arrive arbitrarily late, so each batch is checked against the stored keys.
    ``dropDuplicates`` would hold every key in state and keep an arbitrary duplicate within a batch.
    """

    name = "event_logs"
    needs_arrival_order = True

    def __init__(self, landing_zone: Inbox, warehouse: Warehouse) -> None:
        super().__init__(landing_zone, warehouse)
        self._events = BatchTable(warehouse, LIVE_EVENTS)
        self.unkeyed = BatchTable(warehouse, EVENTS.unkeyed_table(LIVE_EVENTS.name))

    def stream(self) -> DataFrame:
        return self.inbox.stream(EVENTS.name)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            batch_df.sparkSession,
            [
                lambda: self._events.write_new(
                    batch_id, EVENT_LOGS.first_rows(batch_df), EVENTS.key
                ),
                lambda: self.unkeyed.write(batch_id, EVENTS.unkeyed(batch_df)),
            ],
        )

    def result(self) -> DataFrame:
        return self._events.read()

    def batch_tables(self) -> list[BatchTable]:
        return [self._events, self.unkeyed]


class HourlyEvents(StreamJob):
    """Count on-time and late events per hour and type. Batches must be in ``doc_seq`` order.

    An event is late if it is over 72 hours behind the maximum event time seen before it. A
    watermark would advance only per batch and drop late events. This job counts them and writes
    them to a side table, along with events that have no valid timestamp.
    """

    name = "hourly_events"
    needs_arrival_order = True
    _KEYS = ("hour_start", "event_type")

    def __init__(self, landing_zone: Inbox, warehouse: Warehouse) -> None:
        super().__init__(landing_zone, warehouse)
        self._counts = UpsertTable(warehouse, HOURLY_COUNTS, self._KEYS)
        self.stragglers = BatchTable(warehouse, LATE_EVENTS)

    def stream(self) -> DataFrame:
        return self.inbox.stream(EVENTS.name).withColumn(
            "time", parse_iso_time("timestamp")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        classified_df = self._with_reason(
            batch_df.select("doc_seq", "event_type", "time"), batch_id
        )
        reasons_df = classified_df.dropna(subset="reason").select("doc_seq", "reason")
        run_concurrently(
            batch_df.sparkSession,
            [
                lambda: self._counts.write(
                    batch_id, self._updated_counts(classified_df, batch_id)
                ),
                lambda: self.stragglers.write(
                    batch_id, batch_df.join(reasons_df, "doc_seq")
                ),
            ],
        )

    def result(self) -> DataFrame:
        return self._counts.read().drop("newest")

    def batch_tables(self) -> list[BatchTable]:
        return [self._counts, self.stragglers]

    def _with_reason(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        previous_max = (
            self._counts.history(batch_id)
            .agg(F.max("newest").cast("string"))
            .first()[0]
        )
        max_event_time = greatest("newest_in_batch", time_literal(previous_max))
        reason = when(col("time").isNull(), "undated").when(
            col("time") < max_event_time - interval(LATENESS_LIMIT), "late"
        )
        running_max_df = with_running_aggregates(
            batch_df, [], ["doc_seq"], newest_in_batch=max_before("time")
        )
        return running_max_df.withColumn("reason", reason)

    def _updated_counts(self, classified_df: DataFrame, batch_id: int) -> DataFrame:
        def aggregate_counts(counts_df: DataFrame) -> DataFrame:
            sums = (F.sum(name).alias(name) for name in ("on_time", "late"))
            return counts_df.groupBy(*self._KEYS).agg(
                *sums, F.max("newest").alias("newest")
            )

        increments_df = classified_df.dropna(subset="time").select(
            hour_start("time").alias("hour_start"),
            "event_type",
            col("reason").isNull().cast("int").alias("on_time"),
            col("reason").isNotNull().cast("int").alias("late"),
            col("time").alias("newest"),
        )
        batch_counts_df = materialize(aggregate_counts(increments_df))
        existing_df = self._counts.lookup(
            batch_counts_df.select(*self._KEYS), before=batch_id
        )
        return aggregate_counts(batch_counts_df.unionByName(existing_df))


class ErrorBursts(StreamJob):
    """Sessionize each page's errors into bursts separated by gaps of over ten minutes.

    Batches may arrive in any order, so a late error can extend or merge bursts of any age. A
    session window cannot do that without a watermark, so new errors are merged with the stored
    bursts instead.
    """

    name = "error_bursts"

    def __init__(self, landing_zone: Inbox, warehouse: Warehouse) -> None:
        super().__init__(landing_zone, warehouse)
        self._bursts = UpsertTable(warehouse, BURSTS, ["page", "first_error"])

    def stream(self) -> DataFrame:
        return (
            self.inbox.stream(EVENTS.name)
            .where(col("event_type") == "error")
            .withColumn("time", evaluate_once(parse_iso_time("timestamp")))
            .select("doc_seq", "details.page", "details.code", "time")
            .dropna(subset=["page", "time"])
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_errors_df, metrics = materialize_with_metrics(
            batch_df.select(
                "page",
                "doc_seq",
                col("time").alias("first_error"),
                col("time").alias("last_error"),
                lit(1).alias("errors"),
                when(col("code") >= 500, 1).otherwise(0).alias("server_errors"),
            ),
            earliest=F.min("first_error").cast("string"),
        )
        is_merge_candidate = col("last_error") >= time_literal(
            metrics["earliest"]
        ) - interval(BURST_GAP)
        intervals_df = union_by_name(
            [
                new_errors_df,
                self._bursts.lookup(
                    new_errors_df.select("page"), batch_id, is_merge_candidate
                ),
            ]
        )
        sessionized_df = materialize(
            sessionize_intervals(
                intervals_df,
                ["page"],
                "first_error",
                "last_error",
                BURST_GAP,
                ["doc_seq"],
            )
        )
        is_existing = col("doc_seq").isNull()
        upserts_df = (
            sessionized_df.groupBy("page", col("chain_start").alias("first_error"))
            .agg(
                F.max("last_error").alias("last_error"),
                F.sum("errors").alias("errors"),
                F.sum("server_errors").alias("server_errors"),
                bool_or(~is_existing).alias("grew"),
            )
            .where("grew")
        )
        superseded_df = sessionized_df.where(
            is_existing & (col("first_error") > col("chain_start"))
        )
        tombstones_df = superseded_df.select(
            "page", "first_error", "last_error", lit(True).alias(TOMBSTONE_COLUMN)
        )
        self._bursts.write(batch_id, union_by_name([upserts_df, tombstones_df]))

    def result(self) -> DataFrame:
        return self._bursts.read()

    def batch_tables(self) -> list[BatchTable]:
        return [self._bursts]
