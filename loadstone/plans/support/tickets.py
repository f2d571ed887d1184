"""Support ticket reports built from the raw ticket documents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_prepend,
    array_size,
    arrays_zip,
    col,
    count,
    count_if,
    create_map,
    explode,
    greatest,
    lit,
    posexplode,
    struct,
    transform,
    when,
    zip_with,
)

from loadstone.functions.lists import last_entry
from loadstone.functions.times import (
    MINUTE,
    elapsed_time,
    elapsed,
    parse_iso_time,
    week_start,
)
from loadstone.operators.dedup import keep_first
from loadstone.operators.joins import asof_join
from loadstone.operators.ordered import AddRunning, apply_in_key_order
from loadstone.operators.percentiles import group_percentiles
from loadstone.operators.running import max_before, min_after, sum_before
from loadstone.plans.documents.collections import SESSIONS, TICKETS
from loadstone.session import materialize
from loadstone.sources.warehouse import TableSpec

MESSAGES = TableSpec(
    "ticket_messages",
    "ticket_id string, message_no int, sender string, message string, sent_at timestamp_ntz, "
    "wait_seconds double",
)


def is_finished() -> Column:
    """Return whether a ticket is resolved or closed."""
    return col("status").isin("resolved", "closed")


def build_status_history(documents: DataFrame) -> DataFrame:
    """Build an SCD Type 2 ticket history, merging consecutive versions with the same status.

    Versions, including late-arriving ones, are ordered by update time. Returning to an earlier
    status starts a new validity period. Periods have no overlaps or gaps.
    """
    keys = ["ticket_id"]
    order_cols = ["updated_at", "doc_seq"]
    versions = (
        TICKETS.versions(documents)
        .select(*keys, *order_cols, "status")
        .dropna(subset=order_cols)
    )
    status_changed = col("previous").isNull() | ~col("previous.status").eqNullSafe(
        col("status")
    )

    def build_periods(df: DataFrame, add: AddRunning) -> DataFrame:
        changes = add(df, previous=max_before(struct(*order_cols, "status"))).where(
            status_changed
        )
        return add(
            changes, earlier=sum_before(lit(1)), valid_to=min_after("updated_at")
        )

    return apply_in_key_order(versions, keys, order_cols, build_periods).select(
        "ticket_id",
        (col("earlier") + 1).cast("int").alias("version"),
        "status",
        col("updated_at").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def messages(documents: DataFrame) -> DataFrame:
    """Explode each ticket's latest thread into messages, with the time since the previous one."""
    # Prepend created_at so that times[i] is the timestamp preceding message i.
    timestamps = array_prepend(
        transform("messages.timestamp", parse_iso_time), col("created_at")
    )
    entries = arrays_zip(
        col("messages").alias("entry"),
        F.slice("times", 1, array_size("messages")).alias("waiting_since"),
        F.slice("times", 2, array_size("messages")).alias("sent_at"),
    )
    return (
        TICKETS.keep_latest(TICKETS.versions(documents))
        .withColumn("times", timestamps)
        .select("ticket_id", posexplode(entries).alias("place", "turn"))
        .select(
            "ticket_id",
            (col("place") + 1).alias("message_no"),
            "turn.entry.sender",
            "turn.entry.message",
            "turn.sent_at",
            elapsed("turn.waiting_since", "turn.sent_at").alias("wait_seconds"),
        )
    )


def compute_response_times(documents: DataFrame) -> DataFrame:
    """Aggregate first response times by week and issue type, using each ticket's latest version."""
    reply_times = zip_with(
        "messages.sender",
        "messages.timestamp",
        lambda sender, timestamp: when(sender == "support", parse_iso_time(timestamp)),
    )
    first_reply_at = array_min(
        F.filter(reply_times, lambda ts: ts >= col("created_at"))
    )
    versions = TICKETS.versions(documents).withColumn(
        "wait", elapsed("created_at", first_reply_at, MINUTE)
    )
    # Use a struct as the join key so that null issue types still match.
    group_key = struct(week_start("created_at").alias("week_start"), "issue_type")
    response_times = materialize(
        TICKETS.keep_latest(versions)
        .where(col("created_at").isNotNull())
        .select(group_key.alias("group"), "wait")
    )
    counts = response_times.groupBy("group").agg(
        count("*").alias("tickets"),
        count("wait").alias("answered"),
        count_if(col("wait") <= 60).alias("within_hour"),
    )
    quantiles = {"median_minutes": 0.5, "p95_minutes": 0.95}
    percentiles = group_percentiles(response_times, ["group"], "wait", quantiles)
    return counts.join(percentiles, "group", "left").select(
        "group.*", "tickets", "answered", "within_hour", *quantiles
    )


def compute_daily_backlog(documents: DataFrame) -> DataFrame:
    """Count opened, finished and backlog tickets by issue type and day, using latest versions."""
    finished_at = when(is_finished(), greatest("created_at", "updated_at"))
    milestones = create_map(lit("opened"), "created_at", lit("finished"), finished_at)
    cumulative_window = Window.partitionBy("issue_type").orderBy("date")
    return (
        TICKETS.keep_latest(TICKETS.versions(documents))
        .where(col("created_at").isNotNull())
        .select("issue_type", explode(milestones).alias("milestone", "time"))
        .where(col("time").isNotNull())
        .groupBy("issue_type", elapsed_time("time").alias("date"))
        .agg(
            count_if(col("milestone") == "opened").alias("opened"),
            count_if(col("milestone") == "finished").alias("finished"),
        )
        .withColumn(
            "backlog", F.sum(col("opened") - col("finished")).over(cumulative_window)
        )
    )


def with_last_session(documents: DataFrame, session_documents: DataFrame) -> DataFrame:
    """Join each ticket to its user's most recently started session as of creation time, if any."""
    created_at = col("created_at").alias("at")
    tickets = TICKETS.first(documents).select("ticket_id", "user_id", created_at)
    sessions = SESSIONS.keep_first(
        SESSIONS.versions(session_documents).withColumn(
            "last_page", last_entry("pages_visited")
        )
    ).select(
        "user_id", col("start_time").alias("at"), "session_id", "device", "last_page"
    )
    deduplicated_sessions = keep_first(sessions, ["user_id", "at"], ["session_id"])
    return asof_join(tickets, deduplicated_sessions, ["user_id"], "at").select(
        "ticket_id",
        "user_id",
        col("at").alias("created_at"),
        "match.session_id",
        "match.device",
        "match.last_page",
        elapsed("match.at", "at", MINUTE).alias("minutes_before"),
    )
