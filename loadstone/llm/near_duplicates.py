"""Near-duplicate detection and removal using a Jaccard self-join on word shingles.

Exact duplicates are collapsed first. The chosen-path search then clusters the distinct texts into
candidate groups, and each group is verified exactly against the full texts. No step materializes
all pairs in a group.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    isnull,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from loadstone.functions.text import text_or_empty
from loadstone.llm.chosen_path import Search, find_candidate_edges
from loadstone.llm.exact_links import verify_candidates
from loadstone.llm.identity import text_digest
from loadstone.llm.shingles import minhash_signature
from loadstone.operators.dedup import keep_first
from loadstone.operators.graphs import component_labels
from loadstone.operators.joins import lookup_join
from loadstone.session import materialize_as_table

SHINGLE_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.9999


def similarity_classes(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    recall: float = RECALL,
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``n_links`` for each input row.

    Two rows are linked if their shingle sets have a Jaccard similarity of at least ``threshold``.
    Each link is verified on 64-bit hashes of all shingles and is found with probability at least
    ``recall``. A class is a connected component, identified by its minimum ``doc_id``.
    ``n_links`` counts a row's neighbors, including exact duplicates.

    Text is lowercased and split on ASCII whitespace. A text shorter than one shingle is treated as
    a single shingle, so null, empty and blank texts form one class. Rows with null or duplicate IDs
    are counted individually, and a class with only null IDs has a null ``class_id``. Other columns
    are ignored.
    """
    classes = _SimilarityClasses(docs, threshold, shingle_words, recall)
    return classes.of(docs.select("doc_id", text_digest())).select(
        "doc_id",
        coalesce("leader.doc_id", "doc_id").alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
        zeroifnull("n_links").alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    recall: float = RECALL,
) -> DataFrame:
    """Keep the lowest-ID row in each of the :func:`similarity_classes`, preserving all columns."""
    classes = _SimilarityClasses(docs, threshold, shingle_words, recall)
    classified = classes.of(
        docs.select("doc_id", text_digest(), struct("*").alias("row"))
    )
    singletons = classified.where(isnull("leader"))
    leader_copies = classified.where(col("digest") == col("leader.digest"))
    leaders = keep_first(leader_copies, ["digest"], [asc_nulls_last("doc_id")])
    return singletons.union(leaders).select("row.*")


class _SimilarityClasses:
    """Similarity classes of a corpus, materialized only for texts with exact or near duplicates."""

    def __init__(
        self, docs: DataFrame, threshold: float, shingle_words: int, recall: float
    ) -> None:
        search = Search.for_recall(threshold, recall)
        texts = _distinct_texts(docs, shingle_words)
        self._counts = texts.select("digest", col("copies").alias("count"))
        candidate_edges = find_candidate_edges(
            texts.select("node", "tokens", "sketch"), search
        )
        groups = component_labels(candidate_edges).toDF("node", "group")
        grouped = texts.select("node", "digest", "copies").join(groups, "node")
        full_texts = docs.select(
            text_digest(), make_valid_utf8(text_or_empty("text")).alias("text")
        )
        candidate_copies = lookup_join(
            full_texts, grouped, ["digest"], counts=self._counts
        )
        candidates = keep_first(candidate_copies, ["node"], ["group"]).drop("digest")
        verified, _ = materialize_as_table(
            verify_candidates(candidates, threshold, shingle_words)
        )
        self._members = _class_members(texts, verified)

    def of(self, df: DataFrame) -> DataFrame:
        """Join ``leader``, ``class_size`` and ``n_links`` on ``digest``; null for singletons."""
        return lookup_join(df, self._members, ["digest"], "left", self._counts)


def _distinct_texts(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Materialize one row per distinct text, with a ``node`` ID and its MinHash signature."""
    signatures = docs.select(
        "doc_id",
        text_digest(),
        minhash_signature("text", shingle_words).alias("signature"),
    )
    distinct = signatures.groupBy("digest", "signature.tokens", "signature.sketch").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies")
    )
    return materialize_as_table(
        distinct.withColumn("node", monotonically_increasing_id())
    )[0]


def _class_members(texts: DataFrame, verified: DataFrame) -> DataFrame:
    linked_nodes = verified.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    forest_edges = verified.select(
        col("node").alias("source"), col("least").alias("target")
    )
    linked_nodes = linked_nodes.join(component_labels(forest_edges), "node")
    members, _ = materialize_as_table(
        texts.join(linked_nodes, "node", "left")
        .select(
            "digest",
            "doc_id",
            "copies",
            coalesce("label", "node").alias("component"),
            (zeroifnull("n_links") + col("copies") - 1).alias("n_links"),
        )
        .where(col("n_links") > 0)
    )
    leader = F.min(struct(isnull("doc_id").alias("unnamed"), "doc_id", "digest"))
    classes = members.groupBy("component").agg(
        leader.alias("leader"), F.sum("copies").alias("class_size")
    )
    return lookup_join(members, classes, ["component"]).select(
        "digest", "leader", "class_size", "n_links"
    )
