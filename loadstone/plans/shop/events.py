"""Reports on the event log: sales, searches, errors and late-arriving events.

``events_df`` holds flattened rows with the schema of the ``event_logs`` table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    greatest,
    grouping,
    lit,
    make_dt_interval,
    map_from_arrays,
    percentile_approx,
    sequence,
    try_divide,
    when,
)

from loadstone.functions.columns import evaluate_once
from loadstone.functions.numbers import is_finite, sum_or_zero, to_hundredths
from loadstone.functions.text import normalize
from loadstone.functions.times import (
    elapsed_time,
    hour_start,
    parse_iso_time,
    week_start,
)
from loadstone.operators.percentiles import trim_outliers
from loadstone.operators.ranking import most_frequent, top_k
from loadstone.operators.running import max_before, with_running_aggregates
from loadstone.plans.sensors.loading import RELOAD_DAYS
from loadstone.session import materialize, materialize_with_metrics

BASELINE_HOURS = 24
SPIKE_FACTOR = 3
SPIKE_MIN_ERRORS = 5

# The quantile sketch's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def is_event_type(event_type: str) -> Column:
    """Return whether an event's type matches ``event_type`` exactly."""
    return col("event_type") == event_type


def is_server_error() -> Column:
    """Return whether an event is an error with a status code of 500 or above."""
    return is_event_type("error") & (col("error_code") >= 500)


def total_revenue() -> Column:
    """Sum a group's purchase amounts exactly, each at cent precision; 0 if there are none."""
    amount = when(is_event_type("purchase"), to_hundredths("amount", precision=38))
    return sum_or_zero(amount).alias("revenue")


def aggregate_daily_events(events_df: DataFrame) -> DataFrame:
    """Aggregate events, distinct pages, revenue and server errors by day and event type.

    Each day also gets a total row, flagged by ``is_total``.
    """
    per_page_df = events_df.groupBy(
        elapsed_time("timestamp").alias("date"), "event_type", "page"
    ).agg(
        count("*").alias("events"),
        total_revenue(),
        count_if(is_server_error()).alias("server_errors"),
    )
    return per_page_df.groupingSets(
        [["date", "event_type"], ["date"]], "date", "event_type"
    ).agg(
        (grouping("event_type") == 1).alias("is_total"),
        F.sum("events").alias("events"),
        count_distinct("page").alias("pages"),
        F.sum("revenue").alias("revenue"),
        F.sum("server_errors").alias("server_errors"),
    )


def rank_products_by_week(events_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each week's ``top_n`` products by revenue, with their share of weekly revenue."""
    sales_df = materialize(
        events_df.where(is_event_type("purchase"))
        .dropna(subset=["timestamp", "product_id"])
        .groupBy(week_start("timestamp").alias("week_start"), "product_id")
        .agg(count("*").alias("purchases"), total_revenue())
    )
    totals_df = sales_df.groupBy("week_start").agg(
        F.sum("revenue").cast("double").alias("total")
    )
    share = try_divide(col("revenue").cast("double"), "total")
    return (
        top_k(sales_df, [desc("revenue"), "product_id"], top_n, per=["week_start"])
        .join(totals_df, "week_start")
        .select(
            "week_start",
            "rank",
            "product_id",
            "purchases",
            "revenue",
            share.alias("share"),
        )
    )


def trim_purchase_amounts(events_df: DataFrame) -> DataFrame:
    """Keep the purchases between the exact 5th and 95th percentiles of all purchase amounts."""
    purchases_df = _filter_valid_purchases(events_df).select(
        "event_id", "product_id", "amount"
    )
    return trim_outliers(materialize(purchases_df), "amount")


def estimate_amount_percentiles(
    events_df: DataFrame, percentiles: Sequence[int] = (5, 50, 95)
) -> DataFrame:
    """Estimate weekly purchase amount percentiles with a mergeable sketch (rank error <= 0.01%)."""
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx("amount", fractions, QUANTILE_ACCURACY)
    percentile_map = map_from_arrays(lit(list(percentiles)), "estimates")
    return (
        _filter_valid_purchases(events_df)
        .where(col("timestamp").isNotNull())
        .groupBy(week_start("timestamp").alias("week_start"))
        .agg(count("*").alias("purchases"), estimates.alias("estimates"))
        .select(
            "week_start", "purchases", explode(percentile_map).alias("pct", "estimate")
        )
        .select("week_start", "pct", "purchases", "estimate")
    )


def find_frequent_searches(
    events_df: DataFrame, inverse_support: int = 200
) -> DataFrame:
    """Find the search terms that account for at least ``1 / inverse_support`` of all searches.

    Case and surrounding whitespace are ignored. A Misra-Gries summary with ``2 * inverse_support``
    counters finds every such term regardless of cardinality. A second pass computes exact counts
    for only those candidates.
    """
    terms_df, metrics = materialize_with_metrics(
        events_df.where(is_event_type("search"))
        .select(evaluate_once(normalize("query")).alias("term"))
        .where(col("term") != "")
    )
    candidates = terms_df.freqItems(
        ["term"], support=1 / (2 * inverse_support)
    ).first()[0]
    return (
        terms_df.where(col("term").isin(candidates))
        .groupBy("term")
        .agg(count("*").alias("searches"))
        .withColumn("total_searches", lit(metrics["rows"]).cast("bigint"))
        .where(col("searches") * inverse_support >= col("total_searches"))
    )


def detect_error_spikes(events_df: DataFrame) -> DataFrame:
    """Count errors per hour and flag spikes above three times the previous 24 hours' mean."""
    error_code = when(is_event_type("error"), col("error_code"))
    hourly_df = (
        events_df.where(col("timestamp").isNotNull())
        .groupBy(hour_start("timestamp").alias("hour"), error_code.alias("code"))
        .agg(
            count("*").alias("events"), count_if(is_event_type("error")).alias("errors")
        )
        .groupBy("hour")
        .agg(
            F.sum("events").alias("events"),
            F.sum("errors").alias("errors"),
            most_frequent("code", "errors").alias("top_code"),
        )
    )

    def current_hour_value(column: str) -> Column:
        return F.max(when(col("later") == 0, col(column)))

    baseline_errors = sum_or_zero(when(col("later") > 0, col("errors")))
    is_spike = (current_hour_value("errors") >= SPIKE_MIN_ERRORS) & (
        current_hour_value("errors") * BASELINE_HOURS > baseline_errors * SPIKE_FACTOR
    )
    # Explode each hour into the later hours whose baseline includes it, to avoid a global sort.
    return (
        hourly_df.withColumn("later", explode(sequence(lit(0), lit(BASELINE_HOURS))))
        .groupBy((col("hour") + make_dt_interval(hours="later")).alias("hour_start"))
        .agg(
            current_hour_value("events").alias("events"),
            current_hour_value("errors").alias("errors"),
            baseline_errors.alias("previous_errors"),
            is_spike.alias("is_spike"),
            current_hour_value("top_code").alias("top_code"),
        )
        .where(col("events").isNotNull())
    )


def compute_lateness_distribution(
    documents_df: DataFrame, reload_days: int = RELOAD_DAYS
) -> DataFrame:
    """Count raw event documents by days late, relative to the latest event date seen so far.

    ``covered_share`` is the fraction that a trailing reload of that many days would capture.
    """
    dated_df = documents_df.select(
        "doc_seq", evaluate_once(elapsed_time(parse_iso_time("timestamp"))).alias("day")
    )
    arrivals_df = with_running_aggregates(
        dated_df.dropna(), [], ["doc_seq"], newest=max_before("day")
    )
    days_late = datediff(greatest("newest", "day"), "day")
    counts_df = arrivals_df.groupBy(days_late.alias("days_late")).agg(
        count("*").alias("documents")
    )
    # These two unpartitioned windows are cheap: there is only one row per days_late value.
    cumulative_count = F.sum("documents").over(Window.orderBy("days_late"))
    return counts_df.withColumns(
        {
            "covered_share": cumulative_count
            / F.sum("documents").over(Window.partitionBy()),
            "missed": col("days_late") > reload_days,
        }
    )


def _filter_valid_purchases(events_df: DataFrame) -> DataFrame:
    return events_df.where(is_event_type("purchase") & is_finite("amount"))
