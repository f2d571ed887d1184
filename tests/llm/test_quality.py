"""Tests for text statistics against reference SQL, and for learned rules against held-out labels."""

import random

import numpy as np
import pytest

from loadstone.llm import quality, queries
from loadstone.llm.decision_lists import Examples, Rule, Threshold, learn_rules
from loadstone.llm.sql import BASE_QUALITY
from loadstone.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_extra_columns_preserved,
    run_corpus_sql,
    make_documents_df,
    random_text,
    write_corpus_dir,
)
from tests.support import assert_rows, sample_dir


def assert_base_matches_sql(spark, data_dir):
    report_df = queries.document_quality(spark, data_dir)
    assert_rows(report_df.drop("kept", "rule"), run_corpus_sql(data_dir, BASE_QUALITY))
    assert report_df.where("base_failed AND kept").isEmpty()


def test_statistics_match_sql_on_sample(spark):
    assert_base_matches_sql(spark, sample_dir("sf0.01"))


def test_statistics_match_sql_on_edge_cases(spark, tmp_path):
    distinct_words = [f"w{i}" for i in range(50)]
    texts = [
        "a b",
        "c a b",
        "c",
        "a a a",
        "a a a a",
        "x\n\nx\n \n \nx \nx\r\nx",
        "#*$%&|<>!",
    ]
    texts += [
        " ".join(distinct_words[:49]),
        " ".join(distinct_words),
        random_text(random.Random(1), 400_000),
    ]
    texts += [" ".join(distinct_words + ["z"] * repeats) for repeats in (50, 51)]
    docs = [*enumerate(texts), *EDGE_CASE_DOCS]
    labels = [(None, 0, 0), (8, None, None), (9, 1, 0), (9, 0, 0), (404, 0, 0)]
    assert_base_matches_sql(
        spark, write_corpus_dir(tmp_path, documents=docs, labels=labels)
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert queries.document_quality(spark, write_corpus_dir(tmp_path)).collect() == []


@pytest.mark.parametrize("max_labelled", [600, 50_000])
def test_rules_generalize_to_held_out_documents(spark, max_labelled):
    docs_df, labels_df = (
        read_table(spark, sample_dir("sf0.1"), table)
        for table in ("documents", "labels")
    )
    rules = quality.learn_quality_rules(
        docs_df, labels_df.where("doc_id % 2 = 0"), max_labelled
    )
    holdout_df = labels_df.where("doc_id % 2 = 1")
    report_df = quality.quality_report(docs_df.join(holdout_df, "doc_id"), rules).join(
        holdout_df, "doc_id"
    )
    rows = report_df.where("NOT base_failed").collect()
    keep_rates = {
        label: np.mean([row.kept for row in rows if row.quality == label])
        for label in (0, 1)
    }
    assert 0 < len(rules) < 10 and keep_rates[1] > 0.98 and keep_rates[0] < 0.1


def test_sequential_covering_learns_conjunctions_and_ignores_noise():
    rng = np.random.default_rng(1)

    def make_examples(noise):
        features = {name: rng.random(4000) for name in "abcd"}
        true_labels = ((features["a"] > 0.7) & (features["b"] <= 0.4)) | (
            features["c"] > 0.9
        )
        return Examples(features, true_labels ^ (rng.random(4000) < noise))

    rules = learn_rules(make_examples(noise=0.03))
    holdout = make_examples(noise=0)
    predicted = np.any([rule.holds(holdout.features) for rule in rules], axis=0)
    assert len(rules) <= 5 and np.mean(predicted == holdout.positive) > 0.98
    assert learn_rules(Examples(holdout.features, rng.random(4000) < 0.1)) == []
    assert learn_rules(Examples({"tied": np.ones(9)}, np.arange(9) < 4)) == []


def test_reports_first_matching_rule_and_drops_rejected_rows(spark):
    text = random_text(random.Random(2), 80)
    docs = [
        (1, text),
        (1, text),
        (2, text.upper()),
        (None, text.upper().replace(" ", "### ")),
    ]
    rules = [
        Rule([Threshold(name, True, 0.25)])
        for name in ("symbol_share", "capital_share")
    ]
    input_df = make_documents_df(spark, [*docs, *EDGE_CASE_DOCS])
    matched_df = (
        quality.quality_report(input_df, rules)
        .select("doc_id", "rule")
        .where("rule IS NOT NULL")
    )
    assert_rows(
        matched_df, [(2, "capital_share > 0.25"), (None, "symbol_share > 0.25")]
    )
    filtered_df = quality.drop_low_quality(input_df, rules)
    assert_rows(filtered_df.select("doc_id", "text"), docs[:2])
    assert_extra_columns_preserved(filtered_df)
