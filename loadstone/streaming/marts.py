"""Streaming jobs that update the data marts incrementally."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from loadstone.plans.documents.collections import SESSIONS, TICKETS
from loadstone.plans.documents.incremental import LatestTicketsTable
from loadstone.plans.documents.marts import (
    to_session_totals,
    support_efficiency_from_counts,
    aggregate_totals_by_device,
    user_activity_from_totals,
)
from loadstone.plans.documents.replication import USER_SESSIONS
from loadstone.session import materialize, run_concurrently
from loadstone.sources.batches import TOMBSTONE_COLUMN, BatchTable, UpsertTable
from loadstone.sources.warehouse import TableSpec, Warehouse
from loadstone.streaming.job import Inbox, StreamJob

SEEN_SESSIONS = TableSpec("live_user_activity_sessions", "session_id string")
DEVICE_TOTALS = TableSpec(
    "live_user_activity_totals",
    "user_id string, device string, sessions bigint, timed_sessions bigint, "
    "minutes decimal(28,2), pages bigint, first_session timestamp_ntz, last_session timestamp_ntz",
)
LIVE_USER_ACTIVITY = TableSpec(
    "live_user_activity",
    "user_id string, total_sessions bigint, total_session_duration_min decimal(18,2), "
    "avg_session_duration_min decimal(18,2), total_pages_visited bigint, "
    "first_session timestamp_ntz, last_session timestamp_ntz, most_common_device string",
)
TICKET_COUNTS = TableSpec(
    "support_board_counts",
    "status string, issue_type string, resolution_time_hours double, tickets bigint",
)
SUPPORT_BOARD = TableSpec(
    "support_board",
    "status string, issue_type string, ticket_count bigint, "
    "avg_resolution_time_hours decimal(18,2), min_resolution_time_hours decimal(18,2), "
    "max_resolution_time_hours decimal(18,2), open_tickets_count bigint",
)


class UserActivity(StreamJob):
    """Maintain the user activity mart from session batches arriving in ``doc_seq`` order.

    New sessions are merged into the stored totals per user and device, and only the affected
    users' mart rows are upserted.
    """

    name = "user_activity"
    needs_arrival_order = True

    def __init__(self, landing_zone: Inbox, warehouse: Warehouse) -> None:
        super().__init__(landing_zone, warehouse)
        self._seen = BatchTable(warehouse, SEEN_SESSIONS)
        self._totals = UpsertTable(warehouse, DEVICE_TOTALS, ["user_id", "device"])
        self._mart = UpsertTable(warehouse, LIVE_USER_ACTIVITY, ["user_id"])

    def stream(self) -> DataFrame:
        return self.inbox.stream(SESSIONS.name)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_sessions = USER_SESSIONS.first_rows(batch_df).drop(
            "pages_visited_list", "actions_list"
        )
        new_sessions = materialize(
            self._seen.unseen(batch_sessions, SESSIONS.key, before=batch_id)
        )
        stored_totals = self._totals.lookup(
            new_sessions.select("user_id"), before=batch_id
        )
        totals = materialize(
            aggregate_totals_by_device(
                to_session_totals(new_sessions).unionByName(stored_totals)
            )
        )
        run_concurrently(
            batch_df.sparkSession,
            [
                lambda: self._seen.write(batch_id, new_sessions),
                lambda: self._totals.write(batch_id, totals),
                lambda: self._mart.write(batch_id, user_activity_from_totals(totals)),
            ],
        )

    def result(self) -> DataFrame:
        return self._mart.read()

    def batch_tables(self) -> list[BatchTable]:
        return [self._seen, self._totals, self._mart]


class SupportBoard(StreamJob):
    """Maintain the support mart from each ticket's latest state, regardless of batch order.

    A min aggregate does not support retraction, so the job counts tickets per status, issue type
    and resolution time. An update decrements the ticket's old group and increments its new one,
    and the mart is derived from those counts.
    """

    name = "support_board"
    _KEYS = ("status", "issue_type", "resolution_time_hours")

    def __init__(self, landing_zone: Inbox, warehouse: Warehouse) -> None:
        super().__init__(landing_zone, warehouse)
        self._tickets = LatestTicketsTable(warehouse, "support_board_tickets")
        self._counts = UpsertTable(warehouse, TICKET_COUNTS, self._KEYS)
        self._board = warehouse.table(SUPPORT_BOARD)

    def stream(self) -> DataFrame:
        return self.inbox.stream(TICKETS.name)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        changes = self._tickets.upsert(batch_df, batch_id).changes
        retractions = changes.dropna(subset="previous").select("previous.*")
        deltas = changes.select(*self._KEYS, lit(1).alias("tickets")).union(
            retractions.select(*self._KEYS, lit(-1))
        )
        counts = (
            deltas.unionByName(
                self._counts.lookup(deltas.select(*self._KEYS), before=batch_id)
            )
            .groupBy(*self._KEYS)
            .agg(F.sum("tickets").alias("tickets"))
        )
        self._counts.write(
            batch_id, counts.withColumn(TOMBSTONE_COLUMN, col("tickets") == 0)
        )
        self._board.replace(support_efficiency_from_counts(self._counts.read()))

    def result(self) -> DataFrame:
        return self._board.read()

    def batch_tables(self) -> list[BatchTable]:
        return [self._tickets.table, self._counts]
