"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from unittest import mock

import pyarrow as pa
import pytest

from loadstone.llm import chosen_path, exact_links, near_duplicates, queries
from loadstone.llm.chosen_path import Search
from loadstone.llm.shingles import jaccard_matrix
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_extra_columns_preserved,
    make_documents_df,
    replace_random_words,
    random_text,
)
from tests.support import assert_rows, frame, sample_dir, read_stored_rows


def shingles(text):
    words = (text or "").lower().encode().split()
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def brute_force_clusters(docs):
    """Yield (doc ID, minimum ID in its cluster, cluster size, neighbor count) for each document."""
    shingle_sets = [shingles(text) for _, text in docs]
    adjacency = [
        {j for j, b in enumerate(shingle_sets) if 5 * len(a & b) >= 4 * len(a | b)}
        for a in shingle_sets
    ]
    for (doc_id, _), neighbors in zip(docs, adjacency):
        members = set(neighbors)
        while frontier := set().union(*(adjacency[j] for j in members)) - members:
            members |= frontier
        ids = [docs[j][0] for j in members if docs[j][0] is not None]
        yield doc_id, min(ids, default=None), len(members), len(neighbors) - 1


def make_clustered_docs():
    rng = random.Random(3)
    template = random_text(rng, 100)
    footer = random_text(rng, 40)
    long_text = random_text(rng, 20_000)
    texts = [template] * 30 + [
        replace_random_words(rng, template, rng.randint(1, 3)) for _ in range(60)
    ]
    texts += [f"{random_text(rng, 60)} {footer}" for _ in range(50)]
    texts += [replace_random_words(rng, text, 1) for text in texts[-5:]]
    chain = random_text(rng, 150)
    texts += [chain := replace_random_words(rng, chain, 2) for _ in range(12)]
    # Sharing 40 of 50 shingles is exactly at the similarity threshold; 39 is just below it.
    words = random_text(rng, 54).split()
    texts += [" ".join(words), " ".join(words[:44]), " ".join(words[11:])]
    texts += [
        long_text,
        replace_random_words(rng, long_text, 9),
        template.upper().replace(" ", "\n "),
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), (None, template), *EDGE_CASE_DOCS]


def test_clusters_and_link_counts_match_brute_force(spark):
    docs = make_clustered_docs()
    assert_rows(
        near_duplicates.similarity_classes(make_documents_df(spark, docs)),
        brute_force_clusters(docs),
    )


def test_bucket_splitting_dense_buckets_and_tiling_preserve_results(spark, as_if_large):
    docs = make_clustered_docs()
    with (
        mock.patch.multiple(chosen_path, SMALL_BUCKET=12, SIGNATURES_PER_SHARD=200),
        mock.patch.object(exact_links, "CHUNK_TEXTS", 16),
    ):
        assert_rows(
            near_duplicates.similarity_classes(make_documents_df(spark, docs)),
            brute_force_clusters(docs),
        )


def test_large_near_duplicate_group_skips_pairwise_comparison(spark):
    rng = random.Random(6)
    template = random_text(rng, 200)
    rows = [(0, node, 2, replace_random_words(rng, template, 1)) for node in range(400)]
    candidates_df = frame(
        spark, "group bigint, node bigint, copies bigint, text string", rows
    )
    with mock.patch.object(exact_links, "CHUNK_TEXTS", 16):
        links_df = exact_links.verify_candidates(candidates_df, 0.8, 5)
    # Tiled pairwise comparison would emit one row per tile for each text.
    assert_rows(links_df, [(node, 0, 798) for node in range(400)])


def test_finds_pairs_at_similarity_threshold(spark):
    rng = random.Random(4)
    originals = [random_text(rng, 54) for _ in range(1000)]
    docs = enumerate(originals + [" ".join(text.split()[:44]) for text in originals])
    clusters_df = near_duplicates.similarity_classes(make_documents_df(spark, docs))
    assert clusters_df.where("n_links = 1 AND class_id = doc_id % 1000").count() >= 1998


def test_deduplication_keeps_one_row_per_cluster(spark):
    rng = random.Random(5)
    text = random_text(rng, 200)
    other_text = random_text(rng, 200)
    docs = [
        (7, text),
        (3, replace_random_words(rng, text, 1)),
        (None, text),
        (3, other_text),
        *EDGE_CASE_DOCS,
    ]
    result_df = near_duplicates.drop_near_duplicates(make_documents_df(spark, docs))
    expected = [docs[1], docs[3], *(EDGE_CASE_DOCS[index] for index in (0, 3, 5, 7, 8))]
    assert_rows(result_df.select("doc_id", "text"), expected)
    assert_extra_columns_preserved(result_df)


def test_empty_input_returns_no_rows(spark):
    assert (
        near_duplicates.similarity_classes(make_documents_df(spark, [])).collect() == []
    )


def test_similarities_are_exact():
    texts = [text or "" for _, text in make_clustered_docs()]
    shingle_sets = list(map(shingles, texts))
    expected = [[len(a & b) / len(a | b) for b in shingle_sets] for a in shingle_sets]
    assert jaccard_matrix(pa.array(texts), 5).tolist() == expected


def test_higher_recall_requires_more_runs():
    low_recall = Search.for_recall(0.8, 0.9)
    high_recall = Search.for_recall(0.8, 0.9999)
    assert (
        low_recall.runs < high_recall.runs
        and low_recall.min_agreement > high_recall.min_agreement
    )
    assert Search.for_recall(1, 0.9999).runs == 1
    with pytest.raises(ValueError):
        Search.for_recall(0.8, 1)


def test_query_matches_brute_force(spark):
    data_dir = sample_dir("sf0.001")
    docs = [
        (row["doc_id"], row["text"]) for row in read_stored_rows(data_dir, "documents")
    ]
    assert_rows(
        queries.near_duplicate_classes(spark, data_dir), brute_force_clusters(docs)
    )
