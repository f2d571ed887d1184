"""Find recurring themes in customer complaints and track their weekly trends.

Themes are the topics of a latent Dirichlet allocation (LDA) model trained with full-batch updates.
All words are hashed into the features, and common words are down-weighted only when selecting topic
keywords. This supports any language without a stop word list, and still detects an incident that
accounts for most complaints.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_position,
    avg,
    broadcast,
    col,
    collect_list,
    concat_ws,
    count_if,
    desc,
    explode,
    lit,
    log,
    nullifzero,
    size,
    sort_array,
    struct,
    when,
)

from loadstone.functions.text import words
from loadstone.functions.times import week_start
from loadstone.operators.ranking import top_k
from loadstone.plans.models.topics import ShortTextLDA
from loadstone.plans.models.training import fit_and_save, build_hashing_tf
from loadstone.session import (
    ensure_min_parallelism,
    materialize,
    materialize_with_metrics,
)
from loadstone.sources.warehouse import Warehouse

MODEL_NAME = "complaint_themes"

KEYWORDS_PER_TOPIC = 6
MAX_ITERATIONS = 20
# Most hash buckets are empty, so a stronger prior on them would outweigh the observed words.
WEAK_PRIOR = 1e-3


def extract_complaints(tickets: DataFrame, reviews: DataFrame) -> DataFrame:
    """Tokenize the user's messages in each ticket and the text of each review rated 1 or 2."""
    user_messages = F.filter("messages", lambda entry: entry["sender"] == "user")[
        "message"
    ]
    ticket_complaints = tickets.select(
        lit("ticket"),
        "ticket_id",
        week_start("created_at"),
        words(concat_ws(" ", user_messages)),
    )
    review_complaints = reviews.where(col("rating").between(1, 2)).select(
        lit("review"), "review_id", week_start("submitted_at"), words("review_text")
    )
    return ticket_complaints.union(review_complaints).toDF(
        "source", "source_id", "week_start", "tokens"
    )


def train_and_assign(
    complaints: DataFrame, warehouse: Warehouse, themes: int = 12, seed: int = 0
) -> DataFrame:
    """Fit a topic model on rows from :func:`extract_complaints` and store each row's dominant topic."""
    complaints, counts = materialize_with_metrics(
        ensure_min_parallelism(complaints), worded=count_if(size("tokens") > 0)
    )
    if counts["worded"]:
        model = fit_and_save(
            _build_pipeline(themes, seed), complaints, warehouse, MODEL_NAME
        )
        assignments = materialize(assign_topics(complaints, model))
    else:
        assignments = complaints.withColumn("theme", lit(None).cast("int"))
    with_keywords = assignments.join(
        broadcast(key_words(assignments, counts["rows"])), "theme", "left"
    )
    return warehouse.rebuild(MODEL_NAME, with_keywords.drop("tokens")).read()


def assign_topics(complaints: DataFrame, model: PipelineModel) -> DataFrame:
    """Add each complaint's dominant topic as ``theme``, or null if it has no tokens."""
    max_weight = nullifzero(array_max("weights"))
    return (
        model.transform(complaints)
        .withColumn("weights", vector_to_array(col("topicDistribution")))
        .select(
            *complaints.columns,
            array_position("weights", max_weight).cast("int").alias("theme")
        )
    )


def key_words(assignments: DataFrame, complaint_count: int) -> DataFrame:
    """Return one row per topic with its top ``key_words`` by TF-IDF."""
    occurrences = assignments.select(
        "theme", explode(array_distinct("tokens")).alias("word")
    )
    counts = occurrences.dropna().groupBy("theme", "word").count()
    idf = log((complaint_count + 1) / F.sum("count").over(Window.partitionBy("word")))
    weighted = counts.withColumn("weight", col("count") * idf)
    top_words = top_k(
        weighted, [desc("weight"), "word"], KEYWORDS_PER_TOPIC, per=["theme"]
    )
    sorted_words = sort_array(collect_list(struct("rank", "word")))["word"]
    return top_words.groupBy("theme").agg(
        array_join(sorted_words, ", ").alias("key_words")
    )


def aggregate_by_week(assignments: DataFrame) -> DataFrame:
    """Count complaints per week and topic, with their ``share`` of the weekly total and its ``lift``
    over the topic's mean share in prior weeks."""
    total = col("tickets") + col("reviews")
    prior_weeks_window = (
        Window.partitionBy("theme")
        .orderBy("week_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    dated_share = when(col("week_start").isNotNull(), col("share"))
    return (
        assignments.groupBy("week_start", "theme", "key_words")
        .agg(
            count_if(col("source") == "ticket").alias("tickets"),
            count_if(col("source") == "review").alias("reviews"),
        )
        .withColumn(
            "share", total / F.sum(total).over(Window.partitionBy("week_start"))
        )
        .withColumn("lift", col("share") / avg(dated_share).over(prior_weeks_window))
    )


def _build_pipeline(themes: int, seed: int) -> Pipeline:
    lda = ShortTextLDA(
        k=themes,
        seed=seed,
        maxIter=MAX_ITERATIONS,
        subsamplingRate=1.0,
        docConcentration=[1.0],
        optimizeDocConcentration=False,
        topicConcentration=WEAK_PRIOR,
        learningOffset=WEAK_PRIOR,
    )
    return Pipeline(stages=[build_hashing_tf(), lda])
