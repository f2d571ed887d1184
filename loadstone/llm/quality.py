"""Document quality filter that applies two fixed base rules, then rules learned from labels."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    greatest,
    isnull,
    lit,
    struct,
    when,
)

from loadstone.functions.columns import evaluate_once
from loadstone.llm.decision_lists import Examples, Rule, first_match, learn_rules
from loadstone.llm.text_statistics import text_statistics
from loadstone.operators.sampling import bounded_sample
from loadstone.session import materialize_as_table

log = logging.getLogger(__name__)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Features available to the learned rules, as (numerator, denominator) pairs of statistics.
_RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "stops_per_word": ("n_stops", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 50_000
) -> list[Rule]:
    """Fit a decision list that rejects documents similar to those labelled ``quality`` 0.

    Training uses a hash-based sample of at most ``max_labelled`` labelled documents, excluding
    those that fail the base rules. Labels with a null ID or value are ignored. Multiple labels for
    one document are resolved by majority vote, with ties treated as good. Returns an empty list
    unless both classes are present.
    """
    votes = labels.select("doc_id", "quality").dropna().groupBy("doc_id")
    sampled_labels = bounded_sample(
        votes.agg((avg("quality") < 0.5).alias("bad")), max_labelled
    )
    labelled = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    features = (value.alias(name) for name, value in _features().items())
    examples, _ = materialize_as_table(
        _compute_statistics(labelled, "bad")
        .where(~_fails_base_rules())
        .select("bad", *features)
    )
    # Duplicate document IDs can fan out the join, so apply the sample limit again.
    sample = bounded_sample(examples, max_labelled).toArrow()
    rules = learn_rules(
        Examples(
            {name: sample[name].to_numpy() for name in _RATIOS},
            sample["bad"].to_numpy(),
        )
    )
    log.info(
        "rules from %d labelled documents: %s", len(sample), "; ".join(map(str, rules))
    )
    return rules


def quality_report(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``doc_id``, text statistics and the filter result for each input row.

    ``base_failed`` flags texts with fewer than 50 words (including null and empty texts) or with
    more than half of their words in repeated trigrams. For all other texts, ``rule`` is the first
    learned rule that rejects the text. ``kept`` is true when neither applies. Rows are evaluated
    independently, so IDs may be null or duplicated. Other columns are ignored.
    """
    return _apply_quality_rules(_compute_statistics(docs, "doc_id"), rules)


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that :func:`quality_report` marks as ``kept``, preserving all columns."""
    report = _apply_quality_rules(
        _compute_statistics(docs, struct("*").alias("row")), rules
    )
    return report.where("kept").select("row.*")


def _compute_statistics(docs: DataFrame, passthrough_col: Column | str) -> DataFrame:
    stats = docs.select(
        passthrough_col, evaluate_once(text_statistics("text")).alias("statistics")
    )
    return stats.select(stats.columns[0], "statistics.*")


def _apply_quality_rules(stats: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    return (
        stats.withColumn("base_failed", _fails_base_rules())
        .withColumn("rule", when(~col("base_failed"), first_match(rules, _features())))
        .withColumn("kept", ~col("base_failed") & isnull("rule"))
    )


def _fails_base_rules() -> Column:
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return (col("n_words") < MIN_WORDS) | is_repetitive


def _features() -> dict[str, Column]:
    return {
        name: col(numer) / greatest(denom, lit(1))
        for name, (numer, denom) in _RATIOS.items()
    }
