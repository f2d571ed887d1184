"""Replicate nested documents into flat tables with one row per key."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size
from pyspark.sql.types import StructType

from loadstone.functions.lists import join_entries, join_entries_or_empty
from loadstone.functions.numbers import nan_to_null, round_half_even, sum_or_zero
from loadstone.functions.times import HOUR, MINUTE, elapsed
from loadstone.operators.reshape import conform_to_schema, flatten_struct
from loadstone.plans.documents.collections import (
    EVENTS,
    RECOMMENDATIONS,
    REVIEWS,
    SESSIONS,
    TICKETS,
    Collection,
)
from loadstone.session import run_concurrently
from loadstone.sources.warehouse import TableSpec, Warehouse

log = logging.getLogger(__name__)


class EmptySourceError(ValueError):
    """Raised when an empty collection would overwrite a non-empty table."""


@dataclass(frozen=True)
class ReplicationReport:
    """Counts of loaded rows, null keys and unparseable timestamps for one replication run."""

    table_name: str
    rows_loaded: int
    null_keys: int
    unreadable_times: int


@dataclass(frozen=True)
class Replica:
    """A source collection, its flat target table, and the ``flatten`` transform between them."""

    collection: Collection
    table: TableSpec
    flatten: Callable[[DataFrame], DataFrame]

    def flat_versions(self, documents: DataFrame) -> DataFrame:
        """Flatten keyed documents to the table schema plus ``doc_seq`` and ``unreadable_times``."""
        schema = StructType.fromDDL(
            f"{self.table.columns}, doc_seq bigint, unreadable_times int"
        )
        return conform_to_schema(
            self.flatten(self.collection.versions(documents)), schema
        )

    def first_rows(self, documents: DataFrame) -> DataFrame:
        """Return the first :meth:`flat_versions` row per key, without shuffling nested fields."""
        return self.collection.keep_first(self.flat_versions(documents))

    def replicate(
        self, documents: DataFrame, warehouse: Warehouse, allow_empty: bool = False
    ) -> ReplicationReport:
        """Overwrite the target table and write documents with a null key to ``<table>_unkeyed``.

        An empty collection usually indicates a wrong source name, so truncating a non-empty table
        requires ``allow_empty``.
        """
        check_empty = not allow_empty and warehouse.holds(self.table.name)
        table = warehouse.table(self.table)
        if check_empty and documents.isEmpty() and not table.read().isEmpty():
            raise EmptySourceError(
                f"{self.collection.name} is empty; {self.table.name} is left alone"
            )
        unkeyed_table = warehouse.table(self.collection.unkeyed_table(self.table.name))
        invalid_time_count = sum_or_zero("unreadable_times")
        load_metrics, unkeyed_metrics = run_concurrently(
            warehouse.spark,
            [
                lambda: table.replace(
                    self.first_rows(documents), unreadable=invalid_time_count
                ),
                lambda: unkeyed_table.replace(self.collection.unkeyed(documents)),
            ],
        )
        report = ReplicationReport(
            self.table.name,
            load_metrics["rows"],
            unkeyed_metrics["rows"],
            load_metrics["unreadable"],
        )
        log.info("replicated %s: %s", self.collection.name, report)
        return report


def _flatten_sessions(sessions: DataFrame) -> DataFrame:
    return sessions.withColumns(
        {
            "session_duration_minutes": round_half_even(
                elapsed("start_time", "end_time", MINUTE)
            ),
            "pages_visited_count": array_size("pages_visited"),
            "pages_visited_list": join_entries("pages_visited"),
            "actions_list": join_entries("actions"),
        }
    )


def _flatten_events(events: DataFrame) -> DataFrame:
    return (
        flatten_struct(events, "details")
        .withColumnRenamed("code", "error_code")
        .withColumn("amount", nan_to_null("amount"))
    )


def _flatten_tickets(tickets: DataFrame) -> DataFrame:
    """Add message count and resolution time, measured to the last update even for open tickets."""
    return tickets.withColumns(
        {
            "message_count": array_size("messages"),
            "resolution_time_hours": round_half_even(
                elapsed("created_at", "updated_at", HOUR)
            ),
        }
    )


def _flatten_recommendations(recommendations: DataFrame) -> DataFrame:
    return recommendations.withColumns(
        {
            "recommended_count": array_size("recommended_products"),
            "recommended_products_list": join_entries("recommended_products"),
        }
    )


def _flatten_reviews(reviews: DataFrame) -> DataFrame:
    return reviews.withColumn("flags_list", join_entries_or_empty("flags"))


USER_SESSIONS = Replica(
    SESSIONS,
    TableSpec(
        "user_sessions",
        "session_id string, user_id string, start_time timestamp_ntz, end_time timestamp_ntz, "
        "session_duration_minutes double, pages_visited_count int, pages_visited_list string, "
        "device string, actions_list string",
        key=SESSIONS.key,
    ),
    _flatten_sessions,
)
EVENT_LOGS = Replica(
    EVENTS,
    TableSpec(
        "event_logs",
        "event_id string, timestamp timestamp_ntz, event_type string, page string, "
        "element string, product_id string, amount double, query string, error_code int",
        key=EVENTS.key,
    ),
    _flatten_events,
)
SUPPORT_TICKETS = Replica(
    TICKETS,
    TableSpec(
        "support_tickets",
        "ticket_id string, user_id string, status string, issue_type string, message_count int, "
        "created_at timestamp_ntz, updated_at timestamp_ntz, resolution_time_hours double",
        key=TICKETS.key,
    ),
    _flatten_tickets,
)
USER_RECOMMENDATIONS = Replica(
    RECOMMENDATIONS,
    TableSpec(
        "user_recommendations",
        "user_id string, recommended_count int, recommended_products_list string, "
        "last_updated timestamp_ntz",
        key=RECOMMENDATIONS.key,
    ),
    _flatten_recommendations,
)
MODERATION_QUEUE = Replica(
    REVIEWS,
    TableSpec(
        "moderation_queue",
        "review_id string, user_id string, product_id string, review_text string, rating int, "
        "moderation_status string, flags_list string, submitted_at timestamp_ntz",
        key=REVIEWS.key,
    ),
    _flatten_reviews,
)

REPLICAS = (
    USER_SESSIONS,
    EVENT_LOGS,
    SUPPORT_TICKETS,
    USER_RECOMMENDATIONS,
    MODERATION_QUEUE,
)
