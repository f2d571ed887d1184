"""Latent Dirichlet allocation (LDA) for large collections of short documents.

Spark ML's online optimizer runs inference one document at a time, so overhead dominates when
documents have only a few words. Here each task vectorizes inference over thousands of documents,
and Spark aggregates the sufficient statistics by word. The updates and random sampling match
Spark ML's, so the same seed produces the same topics.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.ml.clustering import LDA, LDAModel, LocalLDAModel
from pyspark.mllib.common import callJavaFunc
from pyspark.mllib.linalg import DenseMatrix, DenseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unwrap_udt

from loadstone.session import cached

WORDS_PER_BLOCK = 2**16
TOLERANCE = 1e-3
GAMMA_SHAPE = 100.0

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ShortTextLDA(LDA):
    """Online ``LDA`` for sparse features, with full-batch updates and a fixed prior.

    As in ``LDA``, each update uses a sample of roughly the corpus size, drawn with replacement.
    """

    def _fit(self, dataset: DataFrame) -> LDAModel:
        if self.getOptimizer() != "online" or self.getSubsamplingRate() != 1:
            raise ValueError("use the online optimizer with a subsamplingRate of 1")
        if self.getOptimizeDocConcentration():
            raise ValueError("turn optimizeDocConcentration off")
        spark = dataset.sparkSession
        vectors = dataset.select(unwrap_udt(self.getFeaturesCol()).alias("vector"))
        # With maxIter=0 the fit only reads the vocabulary size, so one row is enough.
        initial_model = LDA._fit(self.copy({self.maxIter: 0}), dataset.limit(1))
        topics = initial_model.topicsMatrix().toArray()
        prior = initial_model.estimatedDocConcentration().toArray()
        rng = spark._jvm.java.util.Random(self.getSeed())
        # Skip the first seed, which was already used to initialize the topics.
        rng.nextLong()
        num_updates = 0
        with cached(vectors.select("vector.indices", "vector.values")) as documents:
            num_partitions = documents.rdd.getNumPartitions()
            for _ in range(self.getMaxIter()):
                sample = documents.sample(
                    withReplacement=True, fraction=1.0, seed=rng.nextLong()
                )
                initial_mixtures = _init_topic_mixtures(
                    spark, rng.nextLong(), num_partitions, self.getK()
                )
                word_counts = _compute_expected_word_counts(
                    sample, topics, prior, initial_mixtures
                )
                # A sample of empty documents leaves the topics unchanged but counts as an update.
                if word_counts.any() or not sample.isEmpty():
                    num_updates += 1
                if word_counts.any():
                    rate = (
                        self.getLearningOffset() + num_updates
                    ) ** -self.getLearningDecay()
                    topics = (1 - rate) * topics + rate * (
                        word_counts + self.getTopicConcentration()
                    )
        return self._model_of(spark, topics, prior)

    def _model_of(
        self, spark: SparkSession, topics: np.ndarray, prior: np.ndarray
    ) -> LDAModel:
        """Wrap the topics in a native Spark ML model that supports save, load and transform."""
        package = spark._jvm.org.apache.spark
        matrix = DenseMatrix(*topics.shape, topics.ravel("F"))
        args = matrix, DenseVector(prior), self.getTopicConcentration(), GAMMA_SHAPE
        mllib_model = callJavaFunc(
            spark.sparkContext, package.mllib.clustering.LocalLDAModel, *args
        )
        java_model = package.ml.clustering.LocalLDAModel(
            self.uid, len(topics), mllib_model, spark._jsparkSession
        )
        return self._copyValues(LocalLDAModel(java_model))


def _compute_expected_word_counts(
    documents: DataFrame,
    topics: np.ndarray,
    prior: np.ndarray,
    initial_mixtures: np.ndarray,
) -> np.ndarray:
    """Compute the expected count of each word per topic across all documents (the E-step)."""
    topic_cols = [f"topic_{i}" for i in range(len(prior))]
    weights = np.ascontiguousarray(
        _exp_digamma(topics) / _exp_digamma(topics.sum(axis=0))
    )
    weights_bc = documents.sparkSession.sparkContext.broadcast(weights)

    def compute_partition_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        initial_mixture = initial_mixtures[TaskContext.get().partitionId()]
        totals = np.zeros(weights_bc.value.T.shape)
        for batch in batches:
            for word_ids, counts in _blocks(batch):
                word_weights = weights_bc.value[word_ids]
                topic_weights = _exp_digamma(
                    _infer_topic_mixtures(word_weights, counts, prior, initial_mixture)
                )
                normalized = _normalize_counts(word_weights, counts, topic_weights)
                for total, topic_weight in zip(totals, topic_weights.T):
                    np.add.at(
                        total,
                        word_ids.ravel(),
                        (normalized * topic_weight[:, None]).ravel(),
                    )
        seen_word_ids = np.flatnonzero(totals.any(axis=0))
        yield pa.record_batch(
            [seen_word_ids, *totals[:, seen_word_ids]], ["word", *topic_cols]
        )

    schema = ", ".join(["word long", *(f"{name} double" for name in topic_cols)])
    try:
        word_totals = (
            documents.mapInArrow(compute_partition_stats, schema)
            .groupBy("word")
            .sum(*topic_cols)
            .toArrow()
        )
    finally:
        weights_bc.destroy()
    stats = np.zeros_like(weights)
    stats[word_totals["word"].to_numpy()] = np.column_stack(word_totals.columns[1:])
    return stats * weights


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word ids and zero-padded counts, one row per document, bucketed by document length."""
    word_ids, counts = (column.flatten().to_numpy() for column in batch.columns)
    lengths = batch["indices"].value_lengths().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    length_buckets = np.frexp(lengths)[1]
    for bucket in np.unique(length_buckets[lengths > 0]):
        bucket_rows = np.flatnonzero(length_buckets == bucket)
        positions = np.arange(lengths[bucket_rows].max())
        rows_per_block = max(1, WORDS_PER_BLOCK // len(positions))
        for rows in np.split(
            bucket_rows, range(rows_per_block, len(bucket_rows), rows_per_block)
        ):
            is_word = positions < lengths[rows, None]
            flat_indices = offsets[rows, None] + positions * is_word
            yield word_ids[flat_indices], counts[flat_indices] * is_word


def _infer_topic_mixtures(
    word_weights: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    initial_mixture: np.ndarray,
) -> np.ndarray:
    """Update each document's topic mixture until its mean change is within ``TOLERANCE``."""
    mixtures = np.tile(initial_mixture, (len(counts), 1))
    result, rows, active = (
        mixtures.copy(),
        np.arange(len(mixtures)),
        np.ones(len(mixtures), bool),
    )
    while len(rows):
        previous = mixtures
        topic_weights = _exp_digamma(mixtures)
        mixtures = (
            topic_weights
            * (
                _normalize_counts(word_weights, counts, topic_weights)[:, None]
                @ word_weights
            )[:, 0]
            + prior
        )
        changed = np.einsum("ij->i", np.abs(mixtures - previous)) > TOLERANCE * len(
            prior
        )
        converged = np.flatnonzero(active & ~changed)
        result[rows[converged]], active[converged] = mixtures[converged], False
        # Dropping converged documents copies the block, so wait until enough have converged.
        if np.count_nonzero(active) <= 0.75 * len(rows):
            rows, mixtures, word_weights, counts, active = (
                array[active]
                for array in (rows, mixtures, word_weights, counts, active)
            )
    return result


def _normalize_counts(
    word_weights: np.ndarray, counts: np.ndarray, topic_weights: np.ndarray
) -> np.ndarray:
    """Divide each word's count by its total weight under the document's ``topic_weights``."""
    return counts / ((word_weights @ topic_weights[:, :, None])[:, :, 0] + 1e-100)


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate ``exp(digamma(x))`` to nine digits.

    Evaluates the asymptotic series at ``x + 6``, then shifts back with the digamma recurrence.
    """
    pair_product, y = x * (x + 5), x + 5.5
    correction = (-2 * x - 5) * (
        1 / pair_product + 1 / (pair_product + 4) + 1 / (pair_product + 6)
    )
    z = 1 / (y * y)
    series = 1 + z * (
        1 / 24 + z * (-37 / 5760 + z * (10313 / 2903040 - 5509121 / 1393459200 * z))
    )
    return y * series * np.exp(correction)


def _init_topic_mixtures(
    spark: SparkSession, seed: int, num_partitions: int, num_topics: int
) -> np.ndarray:
    """Sample a near-uniform initial topic mixture per partition, shared by its documents."""
    distributions = spark._jvm.breeze.stats.distributions
    mixtures = []
    mersenne_twister = spark._jvm.org.apache.commons.math3.random.MersenneTwister
    rand_basis = distributions.RandBasis
    gamma = distributions.Gamma
    for partition_id in range(num_partitions):
        draw = gamma(
            GAMMA_SHAPE,
            1 / GAMMA_SHAPE,
            rand_basis(mersenne_twister(seed + partition_id)),
        ).draw
        mixtures.append([draw() for _ in range(num_topics)])
    return np.array(mixtures)
