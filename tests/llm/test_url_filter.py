"""Tests for URL rules against SQL, and boosted trees against Spark ML and held-out URLs. All URLs are synthetic."""

import math
import random

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import lit

from loadstone.llm import queries, url_filter
from loadstone.llm.boosted_trees import margin
from loadstone.llm.sql import URL_RULE_MATCHES
from loadstone.llm.url_filter import UrlRule
from tests.llm.corpus import (
    assert_no_udfs,
    run_corpus_sql,
    with_conflicting_columns,
    write_corpus_dir,
)
from tests.support import assert_rows, frame, sample_dir, read_stored_rows

LABELLED_SCHEMA = "page_id bigint, url string, blocked boolean"
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://example.net",
    "http://example.net?/en/",
    "HTTP://WWW.Example.NET/en/a#b?c",
    "http://example.net/EN/",
    "http://badexample.net/en/",
    "http://example.net:80/en/",
    "http://É.org/fr/\nx://y.net/",
    "http://internet/",
    "http://" + "a." * 20_000 + "org/fr/" + "é.9" * 50_000,
]


def test_rules_match_sql_and_determine_verdict(spark, tmp_path):
    pages = read_stored_rows(sample_dir("sf0.01"), "pages") + [
        (None, url) for url in EDGE_CASE_URLS * 2
    ]
    data_dir = write_corpus_dir(tmp_path, pages=pages)
    result_df = queries.url_verdicts(spark, data_dir)
    assert_rows(
        result_df.drop("verdict", "block_probability"),
        run_corpus_sql(data_dir, URL_RULE_MATCHES),
    )
    rule_verdicts = [(str(rule), rule.verdict) for rule in queries.URL_RULES]
    model_verdicts = [(None, "allow"), (None, "block")]
    assert (
        set(rule_verdicts)
        < set(result_df.select("rule", "verdict").collect())
        <= {*rule_verdicts, *model_verdicts}
    )
    assert_no_udfs(result_df)


def test_model_generalizes_to_held_out_urls(spark, as_if_large):
    rng = random.Random(1)

    def make_url(is_spam):
        def draw_spam_signal():
            return rng.random() < (0.85 if is_spam else 0.1)

        domain = "".join(
            rng.choices("abcdefgh0123456789" if draw_spam_signal() else "aeilnst", k=10)
        )
        tld = rng.choice(["invalid", "test"] if draw_spam_signal() else ["example"])
        query = (
            "?" + "&".join(f"p{n}=1" for n in range(rng.randint(2, 5)))
            if draw_spam_signal()
            else ""
        )
        path = "x/" * rng.randint(0, 3) + ("a.exe" if draw_spam_signal() else "a.htm")
        return f"http://{domain}.{tld}/{path}{query}"

    rows = [
        (page_id, make_url(page_id % 3 == 0), page_id % 3 == 0)
        for page_id in range(2400)
    ]
    train_df = with_conflicting_columns(
        frame(spark, LABELLED_SCHEMA, [*rows[600:], (None, None, None)])
    )
    model = url_filter.train_url_model(train_df, max_labelled=1500)
    holdout_df = with_conflicting_columns(frame(spark, LABELLED_SCHEMA, rows[:600]))
    predictions_df = url_filter.classify_urls(holdout_df, [], model)
    assert (
        predictions_df.where("(verdict = 'block') = (page_id % 3 = 0)").count()
        > 0.93 * 600
    )


def test_compiled_trees_match_fitted_model(spark):
    rng = random.Random(2)
    rows = [
        (a := rng.random(), b := rng.randint(0, 5), float(a * b > 1))
        for _ in range(300)
    ]
    input_df = frame(spark, "a double, b int, label double", rows)
    features_df = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(
        input_df
    )
    model = GBTClassifier(maxIter=3, maxDepth=3).fit(features_df)
    scored_df = model.transform(features_df).withColumn(
        "margin", margin(spark, model, ["a", "b"])
    )
    assert all(
        math.isclose(row.margin, row.rawPrediction[1]) for row in scored_df.collect()
    )


def test_lexical_features(spark):
    url_parts = map(lit, ("x://a-1.b/c/d?e=1&f#g&h", "aa11", "/c/d"))
    features = (
        spark.range(1).withColumns(url_filter.lexical_features(*url_parts)).first()
    )
    assert (features.url_length, features.path_depth, features.parameters) == (23, 2, 2)
    assert (features.host_entropy, features.host_digit_ratio) == (1, 0.5)


@pytest.mark.parametrize(
    "labels, verdict", [([], "allow"), ([(1, "u", True)], "block")]
)
def test_model_is_constant_without_both_classes_and_block_rule_wins_ties(
    spark, labels, verdict
):
    model = url_filter.train_url_model(frame(spark, LABELLED_SCHEMA, labels))
    rules = [UrlRule("allow", "a.test"), UrlRule("block", "test", "/b/")]
    pages_df = frame(spark, LABELLED_SCHEMA, [(1, "x://a.test/b/"), (2, None)])
    predictions_df = url_filter.classify_urls(pages_df, rules, model)
    assert_rows(
        predictions_df.select("rule", "verdict"),
        [("test/b/", "block"), (None, verdict)],
    )
    assert url_filter.classify_urls(pages_df.limit(0), rules, model).collect() == []
