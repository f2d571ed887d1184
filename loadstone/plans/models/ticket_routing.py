"""Predict a ticket's issue type from the text of its first message.

The model is complement naive Bayes, which is fitted in one pass and is robust to class imbalance.
It is stored as a table of weights per word and type, and scoring is a join, so neither the
vocabulary nor the set of type labels has to fit on one machine.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    get,
    isnull,
    lit,
    log,
    log1p,
)

from loadstone.functions.numbers import sum_or_zero
from loadstone.functions.text import words
from loadstone.operators.joins import lookup_join
from loadstone.operators.ranking import top_k
from loadstone.operators.reshape import union_by_name
from loadstone.plans.models.training import in_split, report_metrics, assign_split
from loadstone.session import materialize, materialize_with_metrics
from loadstone.sources.warehouse import Warehouse

MODEL_NAME = "ticket_routing"
MODEL_TABLE = f"{MODEL_NAME}_model"


def tokenize_first_message() -> Column:
    """Split a ticket's first message into words."""
    return words(get("messages.message", 0))


def train_and_route(
    tickets: DataFrame, warehouse: Warehouse, split_date: date
) -> DataFrame:
    """Train on tickets created before the split date and add ``predicted_type`` to all tickets."""
    examples = materialize(
        tickets.select(
            "ticket_id",
            assign_split("issue_type", "created_at", split_date).alias("split"),
            "issue_type",
            tokenize_first_message().alias("tokens"),
        )
    )
    model = warehouse.rebuild(
        MODEL_TABLE, _fit(examples.where(in_split("train")))
    ).read()
    routed = route(examples, model)
    predictions = warehouse.rebuild(MODEL_NAME, routed.drop("tokens")).read()
    is_correct = (col("predicted_type") == col("issue_type")).cast("int")
    metrics = count("*").alias("test_rows"), avg(is_correct).alias("accuracy")
    report_metrics(
        warehouse, MODEL_NAME, predictions.where(in_split("test")).agg(*metrics)
    )
    return predictions


def route(tokenized: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_type`` to tickets with ``tokens`` from :func:`tokenize_first_message`.

    Only types that share a word with the ticket are candidates. A ticket with no in-vocabulary
    words falls back to the most frequent type.
    """
    candidates = (
        lookup_join(
            tokenized.select("ticket_id", _explode_distinct_tokens()), model, ["word"]
        )
        .groupBy("ticket_id", "type", "per_word")
        .agg(F.sum("weight").alias("weight"), count("*").alias("shared"))
    )
    max_shared_words = F.max("shared").over(Window.partitionBy("ticket_id"))
    scored = candidates.withColumn(
        "score", col("weight") + col("per_word") * max_shared_words
    )
    top_candidates = top_k(scored, [desc("score"), "type"], 1, per=["ticket_id"])
    most_frequent_type = model.where(isnull("word")).agg(F.max("type")).first()[0]
    predicted_type = coalesce("type", lit(most_frequent_type)).alias("predicted_type")
    routed = tokenized.join(
        top_candidates.select("ticket_id", "type"), "ticket_id", "left"
    )
    return routed.select(*tokenized.columns, predicted_type)


def _fit(train: DataFrame) -> DataFrame:
    """Compute a ``weight`` per ``word`` and ``type``, plus a null-word row for the most frequent type.

    A word's weight for a type is higher the less often it occurs in other types. ``per_word`` is a
    per-word penalty based on the type's share of all training tokens.
    """
    occurrences = train.select(
        col("issue_type").alias("type"), _explode_distinct_tokens()
    )
    counts, metrics = materialize_with_metrics(
        occurrences.groupBy("word", "type").count(), total=sum_or_zero("count")
    )
    counts_with_totals = counts
    for key in ("word", "type"):
        totals = counts.groupBy(key).agg(F.sum("count").alias(f"of_{key}"))
        counts_with_totals = lookup_join(counts_with_totals, totals, [key])
    weight = log((col("of_word") + 1) / (col("of_word") - col("count") + 1))
    weights = counts_with_totals.select(
        "word",
        "type",
        # Decimal sums are order-independent, so identical texts get identical scores.
        weight.cast("decimal(12,9)").alias("weight"),
        log1p(-col("of_type") / (metrics["total"] + 1)).alias("per_word"),
    )
    most_frequent_type = (
        train.groupBy("issue_type")
        .count()
        .orderBy(desc("count"), "issue_type")
        .limit(1)
    )
    return union_by_name(
        [weights, most_frequent_type.select(col("issue_type").alias("type"))]
    )


def _explode_distinct_tokens() -> Column:
    return explode(array_distinct("tokens")).alias("word")
