"""Forecast each room's mean indoor temperature one day ahead.

A single linear model for all rooms estimates mean reversion from the previous day's value towards
the room's recent and long-run means, so a room needs no training data of its own.
"""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, col, count, count_if, sqrt, unix_date

from loadstone.plans.models.training import fit_and_save, report_metrics
from loadstone.plans.sensors.rooms import aggregate_daily_totals
from loadstone.session import materialize_with_metrics
from loadstone.sources.warehouse import Warehouse

MODEL_NAME = "room_forecast"

RECENT_DAYS = 3


def build_lag_features(readings: DataFrame) -> DataFrame:
    """Build lag features per room and day, using earlier days only.

    Days with no readings on the previous day are dropped.
    """
    room_window = Window.partitionBy("room_id").orderBy(unix_date("date"))

    def trailing_mean(start_offset: int) -> Column:
        return avg("actual_temp").over(room_window.rangeBetween(start_offset, -1))

    previous_temp = trailing_mean(-1)
    return (
        aggregate_daily_totals(readings)
        .withColumn("actual_temp", col("total") / col("readings"))
        .select(
            "room_id",
            "date",
            previous_temp.alias("previous_temp"),
            "actual_temp",
            (trailing_mean(-RECENT_DAYS) - previous_temp).alias("to_recent"),
            (trailing_mean(Window.unboundedPreceding) - previous_temp).alias(
                "to_usual"
            ),
        )
        .where(col("previous_temp").isNotNull())
    )


def train_and_forecast(
    readings: DataFrame, warehouse: Warehouse, split_date: date
) -> DataFrame:
    """Train on days before the split date and predict ``forecast_temp`` for the remaining days."""
    is_train = col("date") < split_date
    days, counts = materialize_with_metrics(
        build_lag_features(readings), train=count_if(is_train)
    )
    test = days.where(~is_train)
    if counts["train"]:
        temp_change = col("actual_temp") - col("previous_temp")
        assembler = VectorAssembler(
            inputCols=["to_recent", "to_usual"], outputCol="features"
        )
        pipeline = Pipeline(stages=[assembler, LinearRegression(regParam=1e-3)])
        train = days.where(is_train).withColumn("label", temp_change)
        test = forecast(test, fit_and_save(pipeline, train, warehouse, MODEL_NAME))
    else:
        test = test.withColumn("forecast_temp", col("previous_temp"))
    forecasts = warehouse.rebuild(MODEL_NAME, test.drop("to_recent", "to_usual")).read()

    def compute_rmse(prediction_column: str) -> Column:
        return sqrt(avg((col(prediction_column) - col("actual_temp")) ** 2))

    metrics = forecasts.agg(
        count("*").alias("test_rows"),
        compute_rmse("forecast_temp").alias("rmse"),
        compute_rmse("previous_temp").alias("rmse_of_previous_day"),
    )
    report_metrics(warehouse, MODEL_NAME, metrics)
    return forecasts


def forecast(days: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``forecast_temp`` to rows from :func:`build_lag_features`."""
    forecast_temp = col("previous_temp") + col("prediction")
    return model.transform(days).select(
        *days.columns, forecast_temp.alias("forecast_temp")
    )
