"""Predict a ticket's resolution time from features available at creation.

Resolution hours are long-tailed, so a ridge regression is fitted to the log-transformed target. Its
predictions are close to the median, which keeps the absolute error low.
"""

import sys
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    avg,
    col,
    concat,
    count,
    count_if,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    when,
)

from loadstone.functions.times import HOUR, elapsed
from loadstone.operators.percentiles import percentile_bounds
from loadstone.plans.models.ticket_routing import tokenize_first_message
from loadstone.plans.models.training import (
    category_token,
    fit_and_save,
    build_hashing_tf,
    in_split,
    report_metrics,
    assign_split,
)
from loadstone.plans.support.tickets import is_finished
from loadstone.session import materialize_with_metrics
from loadstone.sources.warehouse import Warehouse

MODEL_NAME = "resolution_hours"

# The L2 penalty on the summed loss, and the issue type's term frequency relative to a word. Together
# they let the type set the baseline, while a word must occur in many tickets to affect a prediction.
L2_PENALTY = 100.0
ISSUE_TYPE_WEIGHT = 8


def train_and_predict(
    tickets: DataFrame, warehouse: Warehouse, split_date: date
) -> DataFrame:
    """Train on finished tickets created before the split and add ``predicted_hours`` to all tickets."""
    hours = elapsed("created_at", "updated_at", HOUR)
    actual_hours = when(is_finished() & (hours >= 0), hours)
    examples, counts = materialize_with_metrics(
        with_tokens(tickets).select(
            "ticket_id",
            assign_split(actual_hours, "created_at", split_date).alias("split"),
            actual_hours.alias("actual_hours"),
            "tokens",
        ),
        train=count_if(in_split("train")),
    )
    train = examples.where(in_split("train")).withColumn("label", log1p("actual_hours"))
    if counts["train"]:
        model = fit_and_save(
            _build_pipeline(counts["train"]), train, warehouse, MODEL_NAME
        )
        scored = predict_hours(examples, model)
    else:
        scored = examples.withColumn("predicted_hours", lit(None).cast("double"))
    predictions = warehouse.rebuild(MODEL_NAME, scored.drop("tokens")).read()

    median = lit(percentile_bounds(train, "actual_hours", 0.5, 0.5).low)
    metrics = predictions.where(in_split("test")).agg(
        count("*").alias("test_rows"),
        avg(F.abs(col("actual_hours") - col("predicted_hours"))).alias("mean_error"),
        avg(F.abs(col("actual_hours") - median)).alias("mean_error_of_median"),
    )
    report_metrics(warehouse, MODEL_NAME, metrics)
    return predictions


def with_tokens(tickets: DataFrame) -> DataFrame:
    """Add ``tokens``: a ticket's issue type, weekday and the words of its first message."""
    issue = array_repeat(category_token("issue", "issue_type"), ISSUE_TYPE_WEIGHT)
    weekday = array(category_token("weekday", F.weekday("created_at")))
    return tickets.withColumn(
        "tokens", concat(issue, weekday, array_distinct(tokenize_first_message()))
    )


def predict_hours(tokenized: DataFrame, model: PipelineModel) -> DataFrame:
    """Add finite, non-negative ``predicted_hours`` to rows from :func:`with_tokens`."""
    hours = least(greatest(expm1("prediction"), lit(0.0)), lit(sys.float_info.max))
    return model.transform(tokenized).select(
        *tokenized.columns, hours.alias("predicted_hours")
    )


def _build_pipeline(train_count: int) -> Pipeline:
    ridge = LinearRegression(
        regParam=L2_PENALTY / train_count, standardization=False, maxIter=25
    )
    return Pipeline(stages=[build_hashing_tf(binary=False), ridge])
