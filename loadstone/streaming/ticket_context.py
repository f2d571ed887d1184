"""Join the ticket and session streams, allowing unbounded lag on either side."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit

from loadstone.functions.times import HOUR, hour_start, interval
from loadstone.operators.filters import prefilter_by_ranges
from loadstone.operators.joins import lookup_join, trailing_counts
from loadstone.operators.reshape import union_by_name
from loadstone.plans.documents.collections import SESSIONS, TICKETS
from loadstone.plans.shop.pages import has_checkout_page
from loadstone.session import materialize, run_concurrently
from loadstone.sources.batches import BatchTable, UpsertTable
from loadstone.sources.warehouse import TableSpec, Warehouse
from loadstone.streaming.job import Inbox, StreamJob

SEEN_TICKETS = TableSpec(
    "ticket_context_tickets",
    "ticket_id string, user_id string, at timestamp_ntz, hour timestamp_ntz",
)
SEEN_SESSIONS = TableSpec(
    "ticket_context_sessions",
    "session_id string, user_id string, at timestamp_ntz, hour timestamp_ntz, checkout boolean",
)
CONTEXT = TableSpec(
    "ticket_context",
    "ticket_id string, user_id string, created_at timestamp_ntz, recent_sessions bigint, "
    "checkout_sessions bigint, latest_start timestamp_ntz",
)


class TicketContext(StreamJob):
    """Count the sessions each ticket's user started in the hour up to the ticket's creation.

    Each stream arrives in its own ``doc_seq`` order. An outer stream-stream join requires a
    watermark and would drop late matches, so both sides are stored. Each batch recomputes the
    counts for new tickets and for existing tickets that its sessions may affect.
    """

    name = "ticket_context"
    needs_arrival_order = True

    def __init__(self, landing_zone: Inbox, warehouse: Warehouse) -> None:
        super().__init__(landing_zone, warehouse)
        self._tickets = BatchTable(warehouse, SEEN_TICKETS)
        self._sessions = BatchTable(warehouse, SEEN_SESSIONS)
        self._context = UpsertTable(warehouse, CONTEXT, [TICKETS.key])

    def stream(self) -> DataFrame:
        tickets = TICKETS.versions(self.inbox.stream(TICKETS.name)).select(
            "doc_seq", TICKETS.key, "user_id", col("created_at").alias("at")
        )
        sessions = SESSIONS.versions(self.inbox.stream(SESSIONS.name)).select(
            "doc_seq",
            SESSIONS.key,
            "user_id",
            col("start_time").alias("at"),
            has_checkout_page().alias("checkout"),
        )
        return union_by_name([tickets, sessions]).withColumn("hour", hour_start("at"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        tickets = TICKETS.keep_first(batch_df.where(col(TICKETS.key).isNotNull()))
        sessions = SESSIONS.keep_first(batch_df.where(col(SESSIONS.key).isNotNull()))
        run_concurrently(
            batch_df.sparkSession,
            [
                lambda: self._tickets.write_new(batch_id, tickets, TICKETS.key),
                lambda: self._sessions.write_new(batch_id, sessions, SESSIONS.key),
            ],
        )
        existing_tickets = self._tickets.read(before=batch_id)
        affected_tickets = _filter_by_user_hour(
            existing_tickets, self._sessions.read_batch(batch_id), interval(HOUR)
        )
        tickets_to_update = materialize(
            self._tickets.read_batch(batch_id).unionByName(affected_tickets)
        )
        count_conditions = {
            "recent_sessions": lit(True),
            "checkout_sessions": col("checkout"),
        }
        candidate_sessions = _filter_by_user_hour(
            self._sessions.read(), tickets_to_update, -interval(HOUR)
        )
        session_counts = trailing_counts(
            tickets_to_update,
            candidate_sessions,
            ["user_id"],
            "at",
            HOUR,
            count_conditions,
        )
        column_renames = {"at": "created_at", "latest": "latest_start"}
        self._context.write(batch_id, session_counts.withColumnsRenamed(column_renames))

    def result(self) -> DataFrame:
        return self._context.read()

    def batch_tables(self) -> list[BatchTable]:
        return [self._tickets, self._sessions, self._context]


def _filter_by_user_hour(
    df: DataFrame, other_df: DataFrame, offset: Column
) -> DataFrame:
    """Semi-join on user and hour, matching the hour in ``other_df`` or that hour plus ``offset``."""
    hours = explode(array("hour", col("hour") + offset))
    join_keys = other_df.dropna(subset="hour").select("user_id", hours.alias("hour"))
    prefiltered_df = prefilter_by_ranges(df, join_keys, "hour")
    return lookup_join(
        prefiltered_df, join_keys.distinct(), ["user_id", "hour"], "left_semi"
    )
