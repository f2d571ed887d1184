"""Review moderation reports. ``reviews`` must be deduplicated to the first document per review."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode_outer, try_divide, when

from loadstone.functions.lists import distinct_entries
from loadstone.functions.numbers import exact_mean
from loadstone.operators.sampling import stratified_sample


def valid_rating() -> Column:
    """Return the rating if it is between 1 and 5 inclusive, otherwise null."""
    return when(col("rating").between(1, 5), col("rating"))


def mean_rating() -> Column:
    """Return the exact mean of a group's valid ratings, rounded to two decimal places."""
    return exact_mean(F.sum(valid_rating()), count(valid_rating())).alias("avg_rating")


def aggregate_outcomes_by_flag(reviews: DataFrame) -> DataFrame:
    """Count pending, approved and rejected reviews per flag. Unflagged reviews have a null flag."""
    status = col("moderation_status")
    approved = count_if(status == "approved")
    rejected = count_if(status == "rejected")
    return (
        reviews.withColumn("flag", explode_outer(distinct_entries("flags")))
        .groupBy("flag")
        .agg(
            count("*").alias("reviews"),
            count_if(status == "pending").alias("pending"),
            approved.alias("approved"),
            rejected.alias("rejected"),
            try_divide(rejected, approved + rejected).alias("rejection_rate"),
            mean_rating(),
            F.min(when(status == "pending", col("submitted_at"))).alias(
                "oldest_pending"
            ),
        )
    )


def sample_for_audit(reviews: DataFrame, seed: int, one_in_n: int = 20) -> DataFrame:
    """Deterministically sample one in ``one_in_n`` reviews, stratified by status and rating."""
    strata_cols = ["moderation_status", "rating"]
    candidates = reviews.select(*strata_cols, "review_id")
    sampled = stratified_sample(candidates, strata_cols, "review_id", one_in_n, seed)
    return sampled.select(*strata_cols, "draw_no", "stratum_size", "review_id")
