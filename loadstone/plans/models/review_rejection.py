"""Predict whether moderators will reject a review, using logistic regression on hashed tokens."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    lit,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from loadstone.functions.text import words
from loadstone.operators.running import sum_before, with_running_aggregates
from loadstone.plans.models.training import (
    category_token,
    fit_and_save,
    build_hashing_tf,
    in_split,
    load_model,
    report_metrics,
    assign_split,
)
from loadstone.session import materialize_with_metrics
from loadstone.sources.warehouse import Warehouse

MODEL_NAME = "review_rejection"

# The L2 penalty applies to the summed loss, so its effect shrinks as the training set grows.
REGULARIZATION_STRENGTH = 3.0


def train_and_score(
    reviews: DataFrame, warehouse: Warehouse, split_date: date
) -> DataFrame:
    """Train on moderated reviews submitted before the split and score all, including pending ones."""
    status = col("moderation_status")
    is_rejected = when(status.isin("rejected", "approved"), status == "rejected")
    examples, counts = materialize_with_metrics(
        with_tokens(reviews).select(
            "review_id",
            assign_split(is_rejected, "submitted_at", split_date).alias("split"),
            is_rejected.alias("rejected"),
            "tokens",
        ),
        train=count_if(in_split("train")),
    )
    if counts["train"]:
        train = examples.where(in_split("train")).withColumn(
            "label", col("rejected").cast("int")
        )
        fit_and_save(_build_pipeline(counts["train"]), train, warehouse, MODEL_NAME)
        # Reload the model: a freshly fitted classifier references the session, which cannot be
        # serialized to the executors.
        scored = score(examples, load_model(warehouse, MODEL_NAME))
    else:
        scored = examples.withColumn("score", lit(0.5))
    scores = warehouse.rebuild(MODEL_NAME, scored.drop("tokens")).read()
    report_metrics(
        warehouse, MODEL_NAME, area_under_roc(scores.where(in_split("test")))
    )
    return scores


def with_tokens(reviews: DataFrame) -> DataFrame:
    """Add ``tokens``, the model's only input: a review's words, rating and flags."""
    flags = transform(
        coalesce("flags", array()), lambda flag: category_token("flag", flag)
    )
    rating = array(category_token("rating", "rating"))
    return reviews.withColumn("tokens", concat(words("review_text"), rating, flags))


def score(tokenized: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the rejection probability as ``score`` to rows from :func:`with_tokens`."""
    probability = vector_to_array(col("probability"))[1]
    return model.transform(tokenized).select(
        *tokenized.columns, probability.alias("score")
    )


def area_under_roc(scores: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC, with rejected as the positive class and ties counted as half."""
    class_counts = scores.groupBy("score").agg(
        count_if("rejected").alias("bad"), count_if(~col("rejected")).alias("good")
    )
    concordant_pairs = col("bad") * (col("good_below") + col("good") / 2)
    return with_running_aggregates(
        class_counts, [], ["score"], good_below=sum_before("good")
    ).agg(
        zeroifnull(F.sum("bad") + F.sum("good")).alias("test_rows"),
        try_divide(
            F.sum(concordant_pairs), F.sum("bad").cast("double") * F.sum("good")
        ).alias("auc"),
    )


def _build_pipeline(train_count: int) -> Pipeline:
    classifier = LogisticRegression(
        family="binomial",
        regParam=REGULARIZATION_STRENGTH / train_count,
        standardization=False,
        maxIter=25,
    )
    return Pipeline(stages=[build_hashing_tf(), classifier])
