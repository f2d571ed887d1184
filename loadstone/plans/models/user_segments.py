"""Behavioural user segmentation using k-means on four session features."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    col,
    count,
    lit,
    log1p,
    zeroifnull,
)

from loadstone.functions.times import MINUTE, elapsed
from loadstone.plans.models.training import fit_and_save
from loadstone.plans.shop.pages import has_checkout_page
from loadstone.session import materialize_with_metrics
from loadstone.sources.warehouse import Warehouse

MODEL_NAME = "user_segments"

FEATURE_COLUMNS = ["sessions", "mean_minutes", "mean_pages", "checkout_share"]


def build_user_profiles(sessions: DataFrame) -> DataFrame:
    """Compute ``FEATURE_COLUMNS`` per user from sessions with a non-negative duration."""
    return (
        sessions.where(
            col("user_id").isNotNull() & (col("end_time") >= col("start_time"))
        )
        .groupBy("user_id")
        .agg(
            count("*").alias("sessions"),
            avg(elapsed("start_time", "end_time", MINUTE)).alias("mean_minutes"),
            avg(zeroifnull(array_size("pages_visited"))).alias("mean_pages"),
            avg(has_checkout_page().cast("int")).alias("checkout_share"),
        )
    )


def train_and_segment(
    sessions: DataFrame, warehouse: Warehouse, num_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Train a model and assign each user a ``segment``. The saved model holds the scaler and
    centroids; ``user_segments_centres`` holds each segment's size and mean scaled features.
    """
    has_variation = F.min(array(*FEATURE_COLUMNS)) != F.max(array(*FEATURE_COLUMNS))
    profiles, metrics = materialize_with_metrics(
        build_user_profiles(sessions), differ=has_variation
    )
    if not metrics["differ"]:
        return warehouse.rebuild(
            MODEL_NAME, profiles.withColumn("segment", lit(0))
        ).read()

    stages = [
        StandardScaler(inputCol="measures", outputCol="features", withMean=True),
        KMeans(
            k=num_segments, seed=seed, predictionCol="segment", maxIter=100, tol=5e-3
        ),
    ]
    model = fit_and_save(
        Pipeline(stages=stages), _with_log_features(profiles), warehouse, MODEL_NAME
    )
    features = vector_to_array(col("features"))
    means = (avg(features[i]).alias(name) for i, name in enumerate(FEATURE_COLUMNS))
    predictions = model.transform(_with_log_features(profiles))
    warehouse.rebuild(
        f"{MODEL_NAME}_centres",
        predictions.groupBy("segment").agg(count("*").alias("users"), *means),
    )
    return warehouse.rebuild(MODEL_NAME, assign_segments(profiles, model)).read()


def assign_segments(profiles: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the nearest ``segment`` to rows from :func:`build_user_profiles`."""
    return model.transform(_with_log_features(profiles)).select(
        *profiles.columns, "segment"
    )


def _with_log_features(profiles: DataFrame) -> DataFrame:
    """Add the feature vector, log-scaling usage so a few heavy users don't get their own segments."""
    *usage_cols, ratio_col = FEATURE_COLUMNS
    return profiles.withColumn(
        "measures", array_to_vector(array(*map(log1p, usage_cols), ratio_col))
    )
