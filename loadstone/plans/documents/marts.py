"""The user activity and support efficiency marts, built from the replicated tables.

Both are computed as roll-ups of partial aggregates, so that the streaming jobs can maintain the
same marts from per-batch aggregates.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, lit, when

from loadstone.functions.numbers import exact_mean, sum_or_zero, to_hundredths
from loadstone.operators.ranking import most_frequent
from loadstone.plans.documents.replication import (
    SUPPORT_TICKETS,
    USER_SESSIONS,
    Replica,
)
from loadstone.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Mart:
    """A data mart defined by a replicated source table, an aggregation and a sort order."""

    name: str
    source: Replica
    aggregate: Callable[[DataFrame], DataFrame]
    order: Callable[[], list[Column]]

    def rebuild(self, warehouse: Warehouse) -> None:
        """Fully rebuild the mart. On failure, the previous version stays readable."""
        warehouse.rebuild(
            self.name, self.aggregate(warehouse.table(self.source.table).read())
        )

    def read_sorted(self, warehouse: Warehouse) -> DataFrame:
        """Read and sort the mart, since the stored files do not preserve row order."""
        return warehouse.read(self.name).orderBy(*self.order())


def to_session_totals(sessions: DataFrame) -> DataFrame:
    """Convert each ``user_sessions`` row to a single-session partial aggregate."""
    minutes = col("session_duration_minutes")
    return sessions.select(
        "user_id",
        "device",
        lit(1).alias("sessions"),
        minutes.isNotNull().cast("int").alias("timed_sessions"),
        to_hundredths(minutes).alias("minutes"),
        col("pages_visited_count").alias("pages"),
        col("start_time").alias("first_session"),
        col("start_time").alias("last_session"),
    )


def aggregate_totals_by_device(totals: DataFrame) -> DataFrame:
    """Aggregate session totals by user and device, keeping the same columns."""
    return totals.groupBy("user_id", "device").agg(
        *(
            F.sum(name).alias(name)
            for name in ("sessions", "timed_sessions", "minutes", "pages")
        ),
        F.min("first_session").alias("first_session"),
        F.max("last_session").alias("last_session"),
    )


def user_activity_from_totals(totals: DataFrame) -> DataFrame:
    """Roll up session totals to one mart row per user, including a null ``user_id``."""
    return (
        aggregate_totals_by_device(totals)
        .groupBy("user_id")
        .agg(
            F.sum("sessions").alias("total_sessions"),
            F.sum("minutes").cast("decimal(18,2)").alias("total_session_duration_min"),
            exact_mean(F.sum("minutes"), F.sum("timed_sessions")).alias(
                "avg_session_duration_min"
            ),
            F.sum("pages").alias("total_pages_visited"),
            F.min("first_session").alias("first_session"),
            F.max("last_session").alias("last_session"),
            most_frequent("device", "sessions").alias("most_common_device"),
        )
    )


def user_activity(sessions: DataFrame) -> DataFrame:
    """Compute each user's session count, duration, page views, first/last start and top device."""
    return user_activity_from_totals(to_session_totals(sessions))


def support_efficiency_from_counts(counts: DataFrame) -> DataFrame:
    """Build the support mart from ``tickets`` counts by status, issue type and resolution time."""
    hours = to_hundredths("resolution_time_hours")
    ticket_count = col("tickets")
    non_null_count = when(col("resolution_time_hours").isNotNull(), ticket_count)
    return counts.groupBy("status", "issue_type").agg(
        F.sum(ticket_count).alias("ticket_count"),
        exact_mean(F.sum(hours * ticket_count), F.sum(non_null_count)).alias(
            "avg_resolution_time_hours"
        ),
        F.min(hours).alias("min_resolution_time_hours"),
        F.max(hours).alias("max_resolution_time_hours"),
        sum_or_zero(when(col("status") == "open", ticket_count)).alias(
            "open_tickets_count"
        ),
    )


def support_efficiency(tickets: DataFrame) -> DataFrame:
    """Aggregate total and open ticket counts and hours to last update by status and issue type."""
    return support_efficiency_from_counts(tickets.withColumn("tickets", lit(1)))


USER_ACTIVITY = Mart(
    "dm_user_activity",
    USER_SESSIONS,
    user_activity,
    order=lambda: [desc("total_sessions"), asc_nulls_last("user_id")],
)
SUPPORT_EFFICIENCY = Mart(
    "dm_support_efficiency",
    SUPPORT_TICKETS,
    support_efficiency,
    order=lambda: [asc_nulls_last("status"), asc_nulls_last("issue_type")],
)

MARTS = (USER_ACTIVITY, SUPPORT_EFFICIENCY)
