"""URL filtering with allow/block rules, falling back to boosted trees on lexical features.

Features, rules and trees are all Spark SQL expressions.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    count_if,
    floor,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    log2,
    pmod,
    regexp_count,
    regexp_extract,
    replace,
    split,
    struct,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from loadstone.functions.text import text_or_empty
from loadstone.llm.boosted_trees import fit_probability
from loadstone.operators.joins import lookup_join
from loadstone.operators.sampling import bounded_sample
from loadstone.session import materialize_as_table

NUM_FOLDS = 5
# Pseudo-count for smoothing each suffix's block rate toward a prior of 0.5.
PRIOR_URLS = 10

# Suffix types used for target encoding: the URL component and the regex that extracts the suffix.
_SUFFIXES = {
    "top_level": ("host", r"\.[^.]*+\z"),
    "domain": ("host", r"(?<![^.])[^.]*+\.[^.]*+\z"),
    "extension": ("path", r"\.[^./]*+\z"),
}


class UrlRule(NamedTuple):
    """An ``allow`` or ``block`` rule for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


class UrlModel(NamedTuple):
    """A label count table for each suffix type, and the boosted-tree scoring expression."""

    suffix_counts: dict[str, DataFrame]
    block_probability: Column


def label_by_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return the ``url`` and a ``blocked`` label for each page that matches a rule."""
    verdicts = _parse_urls(pages).select(
        "url", _longest_matching_rule(rules)["verdict"].alias("verdict")
    )
    return verdicts.dropna().select("url", (col("verdict") == "block").alias("blocked"))


def train_url_model(labelled_df: DataFrame, max_labelled: int = 50_000) -> UrlModel:
    """Train a model on rows of ``url`` and ``blocked``, ignoring rows with a null label.

    Suffix statistics use all labelled rows. The trees are fitted on a hash-based sample of at most
    ``max_labelled`` rows, using out-of-fold statistics for each URL. With no labelled rows, the
    model allows everything.
    """
    fold = pmod(xxhash64("url"), lit(NUM_FOLDS)).cast("int")
    examples = _parse_urls(
        labelled_df.where(isnotnull("blocked")), "blocked"
    ).withColumn("fold", fold)
    suffix_counts = {
        suffix_type: _label_counts(examples, suffix_type) for suffix_type in _SUFFIXES
    }
    sample, _ = materialize_as_table(bounded_sample(examples, max_labelled))
    features = _with_features(sample, suffix_counts, col("fold"))
    feature_cols = [name for name in features.columns if name not in sample.columns]
    return UrlModel(suffix_counts, fit_probability(features, feature_cols, "blocked"))


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and a score for each input row.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lower-cased. The path follows it up to a ``?`` or ``#``. Both are empty if the URL is null or
    has no ``://``. The longest matching rule applies, and ``block`` takes precedence on ties. If
    ``rule`` is null, the URL is blocked when ``block_probability`` exceeds 0.5. IDs and URLs may be
    null, duplicated or of any length. Other columns are ignored.
    """
    features = _with_features(
        _parse_urls(pages, "page_id"), model.suffix_counts, lit(NUM_FOLDS)
    )
    scored = features.withColumns(
        {
            "match": _longest_matching_rule(rules),
            "block_probability": model.block_probability,
        }
    )
    prediction = when(col("block_probability") > 0.5, "block").otherwise("allow")
    verdict = coalesce("match.verdict", prediction).alias("verdict")
    return scored.select(
        "page_id", "host", "path", "match.rule", verdict, "block_probability"
    )


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Return a URL's numeric lexical features by name. All are 0 for an empty URL."""
    query = regexp_extract(url, r"\A[^?#]*+\?([^#]*+)", 1)

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def digit_ratio(text: Column) -> Column:
        return count_matches(text, "[0-9]") / greatest(length(text), lit(1))

    return {
        "url_length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "host_depth": count_matches(host, "[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "hyphens": count_matches(host, "-"),
        "digit_ratio": digit_ratio(url),
        "host_digit_ratio": digit_ratio(host),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": count_matches(query, "[^&]+"),
        "query_length": length(query),
    }


def _parse_urls(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    url = text_or_empty("url")
    host, path = (
        regexp_extract(url, "://([^/?#]*+)([^?#]*+)", group) for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return df.select(
        *passthrough_cols, url.alias("url"), host.alias("host"), path.alias("path")
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return a struct of the longest matching ``rule`` and its ``verdict``, or null if none."""
    match = when(lit(False), lit(None).cast("struct<rule: string, verdict: string>"))
    for rule in sorted(
        rules, key=lambda rule: (len(str(rule)), rule.verdict), reverse=True
    ):
        if rule.verdict not in ("allow", "block"):
            raise ValueError(f"a rule must allow or block, got {rule!r}")
        host_matches = concat(lit("."), "host").endswith(f".{rule.host}")
        result = struct(
            lit(str(rule)).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        match = match.when(host_matches & col("path").startswith(rule.path), result)
    return match


def _entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy of ``text``, in bits."""

    def add_entropy_term(acc: Column, char: Column) -> Column:
        probability = 1 - length(replace(text, char)) / length(text)
        return acc - probability * log2(probability)

    return aggregate(
        array_remove(array_distinct(split(text, "")), ""), lit(0.0), add_entropy_term
    )


def _suffix(suffix_type: str) -> Column:
    component, pattern = _SUFFIXES[suffix_type]
    return regexp_extract(component, pattern, 0).alias("suffix")


def _label_counts(examples: DataFrame, suffix_type: str) -> DataFrame:
    """Count labelled and blocked URLs per ``suffix``: out-of-fold for each fold, then in total."""
    fold_filters = [col("fold") != fold for fold in range(NUM_FOLDS + 1)]
    counts = examples.groupBy(_suffix(suffix_type)).agg(
        array(*map(count_if, fold_filters)).alias("n_labelled"),
        array(*(count_if(cond & col("blocked")) for cond in fold_filters)).alias(
            "n_blocked"
        ),
    )
    return materialize_as_table(counts)[0]


def _with_features(
    urls: DataFrame, suffix_counts: dict[str, DataFrame], holdout_fold: Column
) -> DataFrame:
    n_labelled, n_blocked = (
        zeroifnull(get(c, holdout_fold)) for c in ("n_labelled", "n_blocked")
    )
    for suffix_type, counts in suffix_counts.items():
        joined = lookup_join(
            urls.select("*", _suffix(suffix_type)), counts, ["suffix"], "left"
        )
        urls = joined.select(
            *urls.columns,
            ((n_blocked + PRIOR_URLS / 2) / (n_labelled + PRIOR_URLS)).alias(
                f"{suffix_type}_block_rate"
            ),
            floor(log2(n_labelled + 1)).alias(f"{suffix_type}_frequency"),
        )
    return urls.withColumns(lexical_features(*map(col, ("url", "host", "path"))))
