"""Integration tests for the corpus pipeline, using documents with one injected defect each."""

import random

import pytest
from pyspark.sql.functions import create_map, lit

import corpus_pipeline
from loadstone.llm.tables import SCHEMAS, read_table
from loadstone.session import materialize_as_table
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    replace_random_words,
    random_text,
    with_conflicting_columns,
    write_corpus_dir,
)
from tests.support import assert_rows, frame


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    rng = random.Random(1)
    clean_texts = [random_text(rng, 200) for _ in range(30)]
    low_quality_texts = [random_text(rng, 80).replace(" ", "### ") for _ in range(15)]
    benchmark_text = random_text(rng, 30)
    docs = [
        *enumerate(clean_texts),
        *enumerate(low_quality_texts, 100),
        (0, clean_texts[0]),
        *EDGE_CASE_DOCS,
    ]
    docs += [(200, clean_texts[1]), (201, replace_random_words(rng, clean_texts[2], 1))]
    docs += [
        (300, f"{random_text(rng, 5000)}\n{clean_texts[3]}"),
        (301, clean_texts[4][:600]),
    ]
    docs += [(400, f"{random_text(rng, 100)} {benchmark_text}")]
    labels = [(doc_id, 1) for doc_id in range(20)] + [
        (doc_id, 0) for doc_id in range(100, 112)
    ]
    data_dir = tmp_path_factory.mktemp("planted")
    return (
        write_corpus_dir(
            data_dir, documents=docs, labels=labels, benchmark=[(1, benchmark_text)]
        ),
        clean_texts,
    )


def test_each_stage_removes_only_its_target_defect(spark, planted):
    data_dir, clean_texts = planted
    docs_df = input_df = with_conflicting_columns(
        read_table(spark, data_dir, "documents")
    )
    extra_ids_by_stage = [
        [0, 200, 201, 300, 301, 400],
        [300, 301, 400],
        [300, 400],
        [300],
    ]
    for (_, stage), extra_ids in zip(corpus_pipeline.STAGES, extra_ids_by_stage):
        docs_df, _ = materialize_as_table(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        assert sorted(row.doc_id for row in docs_df.collect()) == sorted(
            [*range(30), *extra_ids]
        )
    *unchanged_rows, trimmed_row = docs_df.orderBy("doc_id").collect()
    assert [row.text for row in unchanged_rows] == clean_texts
    assert trimmed_row.text.endswith("\n") and trimmed_row.n_chars == len(
        trimmed_row.text
    )


def test_run_packs_retained_documents(spark, planted):
    pieces = corpus_pipeline.run(spark, planted[0]).collect()
    assert {row.doc_id for row in pieces} == {*range(30), 300}
    assert all(
        len(row.ids) == 4 * row.length <= 4 * (2048 - row.offset) for row in pieces
    )


def test_empty_input_writes_empty_sequences_table(spark, tmp_path):
    corpus_pipeline.main([write_corpus_dir(tmp_path), f"{tmp_path}/sequences"])
    sequences_df = spark.read.parquet(f"{tmp_path}/sequences")
    assert (sequences_df.columns, sequences_df.collect()) == (
        ["sequence_id", "ids", "pieces"],
        [],
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", []),
        ("near_duplicates", [0, 3, 5, 7, 8]),
        ("repeated_passages", [2, 3, 5, 6, 7, 8]),
        ("decontamination", range(9)),
        ("packing", range(9)),
    ],
)
def test_each_stage_handles_edge_cases_in_isolation(spark, planted, name, kept):
    input_df = with_conflicting_columns(
        frame(spark, SCHEMAS["documents"], EDGE_CASE_DOCS)
    )
    input_df = input_df.withColumn("meta", create_map(lit("id"), "doc_id"))
    result_df = dict(corpus_pipeline.STAGES)[name](spark, input_df, planted[0])
    assert_rows(
        result_df.select("doc_id"), [EDGE_CASE_DOCS[index][:1] for index in kept]
    )
