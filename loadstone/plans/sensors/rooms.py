"""Per-room temperature reports.

Readings can be heavily skewed toward one room. Each report therefore pre-aggregates by day, hour
or whole degree, so that its window functions run over aggregates instead of a room's raw rows.
"""

from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    explode,
    lead,
    least,
    lit,
    make_dt_interval,
    map_from_entries,
    regr_intercept,
    regr_r2,
    regr_slope,
    sequence,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from loadstone.functions.columns import evaluate_once
from loadstone.functions.numbers import round_half_even, sum_or_zero
from loadstone.functions.text import matches_label
from loadstone.functions.times import (
    HOUR,
    MINUTE,
    elapsed_time,
    elapsed,
    hour_start,
    parse_day_first_time,
    time_literal,
)
from loadstone.operators.joins import lookup_join
from loadstone.operators.percentiles import TRIM_FRACTIONS, group_percentiles
from loadstone.plans.sensors.cleaning import RANKED_DAYS, filter_indoor, rank_days
from loadstone.session import materialize, materialize_with_metrics

OUTAGE_THRESHOLD = timedelta(hours=24)
MAX_FORWARD_FILL_HOURS = 6
MIN_DAYS_FOR_FIT = 3


def aggregate_daily_totals(cleaned_df: DataFrame) -> DataFrame:
    """Return the reading count and the sum, min and max temperature per room and date."""
    daily_df = cleaned_df.groupBy("room_id", "date").agg(
        F.count("*").alias("readings"),
        F.sum("temp").alias("total"),
        F.min("temp").alias("min_temp"),
        F.max("temp").alias("max_temp"),
    )
    return daily_df.where(col("room_id").isNotNull() & col("date").isNotNull())


def compute_daily_temperature(cleaned_df: DataFrame) -> DataFrame:
    """Compute daily statistics per room and a rolling mean of readings over seven calendar days."""
    week_window = (
        Window.partitionBy("room_id").orderBy(unix_date("date")).rangeBetween(-6, 0)
    )
    return aggregate_daily_totals(cleaned_df).select(
        "room_id",
        "date",
        "readings",
        "min_temp",
        "max_temp",
        _rounded_mean().alias("avg_temp"),
        F.sum("readings").over(week_window).alias("week_readings"),
        (F.sum("total").over(week_window) / F.sum("readings").over(week_window)).alias(
            "week_avg_temp"
        ),
    )


def rank_extreme_days_per_room(
    cleaned_df: DataFrame, days: int = RANKED_DAYS
) -> DataFrame:
    """Rank the hottest and coldest days for each room."""
    daily_df = aggregate_daily_totals(cleaned_df).withColumn(
        "avg_temp", _rounded_mean()
    )
    return rank_days(daily_df, days, per=["room_id"])


def trim_outliers_per_room(readings_df: DataFrame) -> DataFrame:
    """Keep the indoor readings between their room's 5th and 95th percentiles.

    Global bounds would drop warm or cold rooms entirely. Readings with a null ``room_id`` are
    treated as one group.
    """
    # Wrap the join key in a struct to make the join null-safe.
    indoor_df = (
        filter_indoor(readings_df).drop("out_in").withColumn("room", struct("room_id"))
    )
    bounds_df = materialize(
        group_percentiles(indoor_df, ["room"], "temp", TRIM_FRACTIONS, few_values=True)
    )
    counts_df = bounds_df.select("room", col("value_count").alias("count"))
    return (
        lookup_join(
            indoor_df.dropna(subset="temp"), bounds_df, ["room"], counts=counts_df
        )
        .where(col("temp").between(col("p5"), col("p95")))
        .select("id", "room_id", "noted_date", "temp", "p5", "p95")
    )


def get_readings_with_location(readings_df: DataFrame) -> DataFrame:
    """Return untrimmed readings with a non-null room, temp, ``time`` and ``place`` (in or out)."""
    location = when(matches_label("out_in", "in"), "in").when(
        matches_label("out_in", "out"), "out"
    )
    return (
        readings_df.where(col("room_id").isNotNull() & col("temp").isNotNull())
        .withColumn("place", evaluate_once(location))
        .withColumn("time", evaluate_once(parse_day_first_time("noted_date")))
        .select("room_id", "place", "time", "temp")
        .dropna()
    )


def compute_indoor_outdoor_gap(readings_df: DataFrame) -> DataFrame:
    """Compute each room's daily indoor and outdoor medians and their difference.

    Medians are robust to sensor faults, so outliers are not trimmed.
    """
    group_keys = ["room_id", "date", "place"]
    located_df = get_readings_with_location(readings_df).withColumn(
        "date", elapsed_time("time")
    )
    medians_df = group_percentiles(
        located_df, group_keys, "temp", {"median": 0.5}, few_values=True
    )

    def value_for_location(location: str, column: str) -> Column:
        return when(col("place") == location, col(column))

    return (
        medians_df.groupBy("room_id", "date")
        .agg(
            sum_or_zero(value_for_location("in", "value_count")).alias(
                "indoor_readings"
            ),
            sum_or_zero(value_for_location("out", "value_count")).alias(
                "outdoor_readings"
            ),
            F.max(value_for_location("in", "median")).alias("indoor_median"),
            F.max(value_for_location("out", "median")).alias("outdoor_median"),
        )
        .withColumn("gap", col("indoor_median") - col("outdoor_median"))
    )


def fit_weather_response(gaps_df: DataFrame) -> DataFrame:
    """Fit a linear regression of the indoor median on the outdoor median for each room.

    A steep slope indicates poor insulation.
    """
    y_col, x_col = "indoor_median", "outdoor_median"
    can_fit = (F.count("*") >= MIN_DAYS_FOR_FIT) & (F.min(x_col) < F.max(x_col))
    indoor_varies = F.min(y_col) < F.max(y_col)
    return (
        gaps_df.where(col("gap").isNotNull())
        .groupBy("room_id")
        .agg(
            F.count("*").alias("days"),
            when(can_fit, regr_slope(y_col, x_col)).alias("slope"),
            when(can_fit, regr_intercept(y_col, x_col)).alias("intercept"),
            when(can_fit & indoor_varies, regr_r2(y_col, x_col)).alias("r_squared"),
        )
    )


def detect_outages(readings_df: DataFrame) -> DataFrame:
    """Find periods of more than 24 hours in which a room has no readings.

    An outage still ongoing at the latest timestamp across all rooms has a null ``silent_until``.
    Gaps this long always cross midnight, so only each day's first and last timestamps are needed.
    """
    reading_time = parse_day_first_time("noted_date")
    daily_df, metrics = materialize_with_metrics(
        readings_df.where(col("room_id").isNotNull())
        .select("room_id", reading_time.alias("time"))
        .groupBy("room_id", elapsed_time("time").alias("date"))
        .agg(F.min("time").alias("first"), F.max("time").alias("last")),
        latest=F.max("last").cast("string"),
    )
    resumed_at = lead("first").over(Window.partitionBy("room_id").orderBy("date"))
    outage_end = coalesce("silent_until", time_literal(metrics["latest"]))
    return (
        daily_df.where(col("date").isNotNull())
        .select(
            "room_id",
            col("last").alias("silent_from"),
            resumed_at.alias("silent_until"),
        )
        .withColumn(
            "minutes", elapsed("silent_from", outage_end, MINUTE).cast("bigint")
        )
        .where(col("minutes") > OUTAGE_THRESHOLD // MINUTE)
    )


def resample_hourly(
    cleaned_df: DataFrame, max_fill_hours: int = MAX_FORWARD_FILL_HOURS
) -> DataFrame:
    """Resample to hourly means per room, forward-filling up to ``max_fill_hours`` of each gap."""
    hourly_df = (
        cleaned_df.groupBy("room_id", hour_start("noted_date").alias("hour"))
        .agg(F.count("*").alias("readings"), avg("temp").alias("mean_temp"))
        .dropna(subset=["room_id", "hour"])
    )
    next_hour = lead("hour").over(Window.partitionBy("room_id").orderBy("hour"))
    missing_hours = zeroifnull(elapsed("hour", next_hour, HOUR).cast("int") - 1)
    return (
        hourly_df.withColumn("bridged", least(missing_hours, lit(max_fill_hours)))
        .withColumn("age_hours", explode(sequence(lit(0), "bridged")))
        .select(
            "room_id",
            (col("hour") + make_dt_interval(hours="age_hours")).alias("hour_start"),
            when(col("age_hours") == 0, col("readings")).otherwise(0).alias("readings"),
            "mean_temp",
            "age_hours",
        )
    )


def compute_normal_ranges(readings_df: DataFrame, num_stddevs: int = 3) -> DataFrame:
    """Compute each room's indoor temperature range by sigma clipping until no outliers remain.

    An outlier lies more than ``num_stddevs`` standard deviations from the mean. Each room is
    aggregated to a per-degree histogram and the clipping iterates over that, so the readings
    are shuffled once regardless of the number of iterations.
    """
    result_schema = (
        "kept bigint, rounds int, min_temp int, max_temp int, mean_temp double"
    )

    def sigma_clip(counts: dict[int, int]) -> dict[str, float]:
        iterations = 0
        while True:
            n = sum(counts.values())
            total = sum(temp * count for temp, count in counts.items())
            sum_squares = sum(temp * temp * count for temp, count in counts.items())
            # Both sides are scaled by n squared, so that the comparison is exact in integers.
            threshold = num_stddevs**2 * (n * sum_squares - total**2)
            inliers = {
                temp: counts[temp]
                for temp in counts
                if (n * temp - total) ** 2 <= threshold
            }
            if len(inliers) == len(counts):
                bounds = {"min_temp": min(counts), "max_temp": max(counts)}
                return {
                    "kept": n,
                    "rounds": iterations,
                    **bounds,
                    "mean_temp": total / n,
                }
            counts, iterations = inliers, iterations + 1

    @arrow_udf(result_schema)
    def sigma_clip_udf(histograms: pa.Array) -> pa.Array:
        return pa.array([sigma_clip(dict(counts)) for counts in histograms.to_pylist()])

    histogram = map_from_entries(collect_list(struct("temp", "count")))
    return (
        filter_indoor(readings_df)
        .where(col("room_id").isNotNull() & col("temp").isNotNull())
        .groupBy("room_id", "temp")
        .count()
        .groupBy("room_id")
        .agg(
            F.sum("count").alias("readings"), sigma_clip_udf(histogram).alias("normal")
        )
        .select("room_id", "readings", "normal.*")
    )


def _rounded_mean() -> Column:
    return round_half_even(col("total") / col("readings"))
