"""Audience metrics: active users, retention, concurrency, visits and reach."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    date_add,
    datediff,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    unix_date,
    when,
    xxhash64,
)

from loadstone.functions.lists import distinct_entries
from loadstone.functions.times import elapsed_time, week_start
from loadstone.operators.intervals import sessionize_intervals
from loadstone.operators.running import sum_before, with_running_aggregates

VISIT_GAP = timedelta(minutes=30)

# 2**14 registers: at most 16 KiB per sketch, with a standard error under 1%.
HLL_LG_CONFIG_K = 14


def filter_valid_sessions(sessions_df: DataFrame) -> DataFrame:
    """Keep the sessions with a non-null ``user_id`` and ``start_time``."""
    return sessions_df.where(col("user_id").isNotNull() & col("start_time").isNotNull())


def count_active_users(sessions_df: DataFrame) -> DataFrame:
    """Return exact daily, new and trailing seven-day active user counts for days with sessions.

    Each active day is exploded to cover itself and the next six days, stopping before the user's
    next active day. Each user then appears at most once per day, so no distinct count is needed.
    """
    user_window = Window.partitionBy("user_id").orderBy("day")
    covered_days = least(datediff(lead("day").over(user_window), "day"), lit(7))
    is_active_day = col("later") == 0
    return (
        filter_valid_sessions(sessions_df)
        .groupBy("user_id", elapsed_time("start_time").alias("day"))
        .count()
        .withColumns(
            {"is_new": lag("day").over(user_window).isNull(), "covered": covered_days}
        )
        .withColumn("later", explode(sequence(lit(0), col("covered") - 1)))
        .groupBy(date_add("day", "later").alias("date"))
        .agg(
            F.sum(when(is_active_day, col("count"))).alias("sessions"),
            count_if(is_active_day).alias("daily_users"),
            count_if(is_active_day & col("is_new")).alias("new_users"),
            count("*").alias("weekly_users"),
        )
        .where(col("daily_users") > 0)
    )


def compute_weekly_retention(sessions_df: DataFrame) -> DataFrame:
    """Compute weekly retention rates, with cohorts defined by each user's first active week."""
    week_offset = (datediff("week", "cohort_week") / 7).cast("int")
    return (
        filter_valid_sessions(sessions_df)
        .select("user_id", week_start("start_time").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", week_offset.alias("weeks_later"))
        .agg(count("*").alias("active_users"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def compute_peak_concurrency(sessions_df: DataFrame) -> DataFrame:
    """Compute peak concurrency and when it is first reached, for each day on which sessions start.

    Uses a sweep line with +1 at each session's start and -1 at its end. A zero delta is added at
    midnight, since sessions carried over from earlier days may put the peak there.
    """
    midnight = elapsed_time("start_time").cast("timestamp_ntz")
    delta_map = create_map(lit(1), "start_time", lit(-1), "end_time", lit(0), midnight)
    deltas_df = (
        sessions_df.where(col("end_time") > col("start_time"))
        .select(explode(delta_map).alias("change", "moment"))
        .groupBy("moment")
        .agg(
            F.sum("change").alias("change"),
            count_if(col("change") > 0).alias("started"),
        )
    )
    open_sessions = col("open_before") + col("change")
    return (
        with_running_aggregates(
            deltas_df, [], ["moment"], open_before=sum_before("change")
        )
        .groupBy(elapsed_time("moment").alias("date"))
        .agg(
            F.sum("started").alias("started"),
            F.max(open_sessions).alias("peak_sessions"),
            F.min(struct(-open_sessions, "moment"))["moment"].alias("peak_at"),
        )
        .where(col("started") > 0)
    )


def visits(sessions_df: DataFrame, max_gap: timedelta = VISIT_GAP) -> DataFrame:
    """Merge each user's sessions into visits if they overlap or are within ``max_gap``.

    ``active_seconds`` counts overlapping time once and excludes the gaps between sessions.
    """
    valid_df = sessions_df.where(
        col("user_id").isNotNull() & (col("end_time") >= col("start_time"))
    ).select("user_id", "start_time", "end_time", "device", "doc_seq")
    sessionized_df = sessionize_intervals(
        valid_df, ["user_id"], "start_time", "end_time", max_gap, ["doc_seq"]
    )
    incremental_duration = greatest("end_time", "reached") - greatest(
        "start_time", "reached"
    )
    return sessionized_df.groupBy(
        "user_id", col("chain_start").alias("visit_start")
    ).agg(
        F.max("end_time").alias("visit_end"),
        count("*").alias("sessions"),
        count_distinct("device").alias("devices"),
        F.sum(incremental_duration)
        .cast("decimal(18,6)")
        .cast("double")
        .alias("active_seconds"),
    )


def build_weekly_visitor_sketches(sessions_df: DataFrame) -> DataFrame:
    """Return the session count and a HyperLogLog ``sketch`` of visitors per page and week."""
    # Hash user IDs first because the sketch would skip an empty string.
    sketch = hll_sketch_agg(xxhash64("user_id"), HLL_LG_CONFIG_K)
    return (
        filter_valid_sessions(sessions_df)
        .withColumn("week_start", week_start("start_time"))
        .withColumn("page", explode(distinct_entries("pages_visited")))
        .groupBy("page", "week_start")
        .agg(count("*").alias("sessions"), sketch.alias("sketch"))
    )


def estimate_four_week_visitors(sketches_df: DataFrame) -> DataFrame:
    """Estimate weekly and trailing four-week unique visitors per page from the sketches."""
    window = (
        Window.partitionBy("page").orderBy(unix_date("week_start")).rangeBetween(-21, 0)
    )
    return sketches_df.select(
        "page",
        "week_start",
        "sessions",
        hll_sketch_estimate("sketch").alias("week_visitors"),
        hll_sketch_estimate(hll_union_agg("sketch").over(window)).alias(
            "four_week_visitors"
        ),
    )


def estimate_visitors_between(
    sketches_df: DataFrame, first_week: date, last_week: date
) -> DataFrame:
    """Estimate unique visitors per page over an inclusive range of weeks, given as Mondays."""
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    in_range_df = sketches_df.where(col("week_start").between(first_week, last_week))
    return in_range_df.groupBy("page").agg(estimate.alias("visitors"))
