"""Shared helpers for model jobs: time-based splits, model persistence and metrics reporting."""

import logging
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, isnull, lit, when

from loadstone.functions.columns import ColumnOrName
from loadstone.functions.text import text_or_empty
from loadstone.functions.times import elapsed_time
from loadstone.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

NUM_HASH_FEATURES = 2**16


def assign_split(
    label: ColumnOrName, timestamp: ColumnOrName, split_date: date
) -> Column:
    """Assign ``train`` before the split date and ``test`` on or after it.

    Rows with a null label or timestamp are ``unlabelled``.
    """
    return (
        when(isnull(label) | isnull(timestamp), "unlabelled")
        .when(elapsed_time(timestamp) < split_date, "train")
        .otherwise("test")
    )


def in_split(name: str) -> Column:
    """Return a predicate that matches rows in the given ``split``."""
    return col("split") == name


def category_token(name: str, value: ColumnOrName) -> Column:
    """Encode a category as a ``name=value`` token that cannot collide with a word token."""
    return concat(lit(f"{name}="), text_or_empty(value))


def build_hashing_tf(binary: bool = True) -> HashingTF:
    """Build a stage that hashes ``tokens`` into fixed-size ``features``, for any vocabulary."""
    return HashingTF(
        inputCol="tokens",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=binary,
    )


def fit_and_save(
    pipeline: Pipeline, train_df: DataFrame, warehouse: Warehouse, name: str
) -> PipelineModel:
    """Fit a pipeline and save the model for :func:`load_model`, overwriting any existing one."""
    model = pipeline.fit(train_df)
    model.write().overwrite().save(_model_path(warehouse, name))
    return model


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the latest model saved by the named job."""
    return PipelineModel.load(_model_path(warehouse, name))


def report_metrics(warehouse: Warehouse, name: str, metrics: DataFrame) -> None:
    """Save and log a single row of evaluation metrics for the test period."""
    table = warehouse.rebuild(f"{name}_quality", metrics)
    log.info("quality of %s: %s", name, table.read().first().asDict())


def _model_path(warehouse: Warehouse, name: str) -> str:
    return warehouse.path(f"models/{name}")
