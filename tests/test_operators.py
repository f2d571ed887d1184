"""Test that operators match brute-force results when groups span multiple partitions."""

import random
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, create_map, lit, spark_partition_id
from pyspark.sql.types import StructType

from loadstone.operators import joins, percentiles
from loadstone.operators.checks import PrimaryKeyViolation, primary_key_audit
from loadstone.operators.intervals import sessionize_intervals
from loadstone.operators.joins import (
    asof_join,
    lookup_join,
    salted_join,
    trailing_counts,
)
from loadstone.operators.percentiles import Bounds, group_percentiles, percentile_bounds
from loadstone.operators.reshape import conform_to_schema, flatten_struct
from loadstone.operators.running import (
    BUCKET_COLUMN,
    group_sum,
    max_before,
    min_after,
    assign_range_buckets,
    sum_before,
    with_running_aggregates,
)
from loadstone.operators.sampling import bounded_sample, stratified_sample
from loadstone.operators.splitting import split_by_hash, split_by_range
from tests.support import assert_rows, frame

pytestmark = pytest.mark.usefixtures("as_if_large")

SKEWED_KEYS = ["hot"] * 6 + [None] * 3 + ["a", "b", "z"]


def timestamp_at_minute(minute: int) -> datetime:
    return datetime(2024, 1, 1) + timedelta(minutes=minute)


def max_partition_share(df, partition_col):
    counts = [row["count"] for row in df.groupBy(partition_col).count().collect()]
    return max(counts) / sum(counts)


def test_running_aggregates_span_range_buckets(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(SKEWED_KEYS), ts, rng.choice([None, *range(-5, 9)]))
        for ts in range(300)
    ]
    expected = []
    for key, ts, value in rows:
        group = [(t, v) for k, t, v in rows if k == key and v is not None]
        preceding = [v for t, v in group if t < ts]
        following = [v for t, v in group if t > ts]
        extrema = max(preceding, default=None), min(following, default=None)
        expected.append(
            (key, ts, value, sum(preceding), *extrema, sum(v for _, v in group))
        )
    result_df = with_running_aggregates(
        frame(spark, "key string, at int, value int", rows),
        ["key"],
        ["at"],
        so_far=sum_before("value"),
        record=max_before("value"),
        to_come=min_after("value"),
        total=group_sum("value"),
    )
    assert_rows(result_df, expected)


def test_assign_range_buckets_splits_hot_key_evenly(spark):
    hot_key_df = spark.range(8000).withColumn("key", lit("hot"))
    assert (
        max_partition_share(
            assign_range_buckets(hot_key_df, ["key"], ["id"]), BUCKET_COLUMN
        )
        < 0.25
    )


@pytest.mark.parametrize("few_values", [False, True])
def test_group_percentiles_match_numpy(spark, few_values):
    rng = random.Random(2)
    rows = [
        (rng.choice(SKEWED_KEYS), rng.choice([1.5, rng.gauss(0, 9)]))
        for _ in range(400)
    ]
    rows.append(("single", 7.0))
    invalid_rows = [
        ("hot", None),
        ("hot", float("nan")),
        ("only ignored", float("inf")),
    ]
    quantiles = {"least": 0.0, "p5": 0.05, "median": 0.5, "most": 1.0}
    groups = {key: [value for k, value in rows if k == key] for key, _ in rows}
    df = frame(spark, "key string, value double", rows + invalid_rows)
    assert_rows(
        group_percentiles(df, ["key"], "value", quantiles, few_values=few_values),
        [
            (key, len(group), *np.quantile(group, list(quantiles.values())).tolist())
            for key, group in groups.items()
        ],
    )


@pytest.mark.parametrize("small_histogram", [2, 100])
def test_percentile_bounds_are_independent_of_histogram_size(
    spark, monkeypatch, small_histogram
):
    monkeypatch.setattr(percentiles, "SMALL_HISTOGRAM", small_histogram)
    df = frame(
        spark, "value int, copies bigint", [(1, 1), (2, 9), (3, 1), (10, 1), (None, 50)]
    )
    assert percentile_bounds(df, "value") == pytest.approx((1.15, 8.95))
    assert percentile_bounds(df, "value", weight="copies") == pytest.approx(
        (1.55, 6.15)
    )
    assert percentile_bounds(df.where("value IS NULL"), "value") == Bounds(None, None)
    with pytest.raises(ValueError, match="between 0 and 1"):
        percentile_bounds(df, "value", 5, 95)


def test_integer_percentile_bound_has_no_rounding_error(spark):
    df = frame(spark, "value int, copies bigint", [(25, 206), (30, 11)])
    assert percentile_bounds(df, "value", weight="copies").high == 26
    assert (
        group_percentiles(df, [], "value", {"p95": 0.95}, weight="copies").first().p95
        == 26
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    keys = (SKEWED_KEYS + ["unmatched"] * 4) * 9
    df = frame(spark, "key string, n int", [(key, n % 7) for n, key in enumerate(keys)])
    lookup_df = frame(
        spark, "key string, m int", [("hot", 1), ("hot", 2), ("a", 3), (None, 4)]
    )
    assert_rows(
        salted_join(df, lookup_df, ["key"], how),
        df.join(lookup_df, "key", how).collect(),
    )


def test_salted_join_distributes_duplicate_rows_across_partitions(spark):
    duplicates_df = spark.range(8000, numPartitions=40).select(
        (col("id") * 0).alias("key")
    )
    duplicates_df = duplicates_df.withColumns(
        {"a.b": lit(1), "tags": create_map("key", "key")}
    )
    joined_df = salted_join(duplicates_df, spark.range(3).toDF("key"), ["key"])
    assert max_partition_share(joined_df, spark_partition_id()) < 0.35


@pytest.mark.parametrize(
    ("limit", "join"), [(10**6, "BroadcastHashJoin"), (10**3, "SortMerge")]
)
def test_lookup_broadcast_threshold_accounts_for_nested_values(
    spark, monkeypatch, limit, join
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    lookup_df = frame(spark, "id bigint, words array<string>", [(1, ["x" * 500] * 3)])
    joined_df = lookup_join(spark.range(3), lookup_df, ["id"])
    assert_rows(joined_df, lookup_df.collect())
    assert join in joined_df._jdf.queryExecution().executedPlan().toString()


def test_salted_join_salts_all_hot_keys(spark):
    df = spark.range(60_000).select((col("id") % 1500).alias("key"), "id")
    joined_df = salted_join(df, spark.range(1500).toDF("key"), ["key"])
    partition_counts_df = (
        joined_df.select("key", spark_partition_id()).distinct().groupBy("key").count()
    )
    assert partition_counts_df.where("count > 1").count() == 1500


def test_bounded_sample_has_exact_size_and_is_independent_of_partitioning(spark):
    first, second = (
        bounded_sample(spark.range(0, 9000, 1, n), 50).collect() for n in (1, 7)
    )
    assert first == second and len(first) == 50
    assert bounded_sample(spark.range(30), 50).count() == 30


def test_asof_join_and_trailing_counts_match_range_join(spark):
    rng = random.Random(3)
    timestamps = [None, *(timestamp_at_minute(10 * step) for step in range(40))]
    probes = [(rng.choice(SKEWED_KEYS), rng.choice(timestamps), n) for n in range(120)]
    history = [(rng.choice(SKEWED_KEYS), rng.choice(timestamps)) for _ in range(60)]
    expected_matches, expected_counts = [], []
    for key, ts, n in probes:
        preceding = [t for k, t in history if key and ts and t and k == key and t <= ts]
        in_window = [t for t in preceding if ts - t <= timedelta(minutes=30)]
        expected_matches.append((key, ts, n, max(preceding, default=None)))
        expected_counts.append(
            (key, ts, n, len(in_window), max(in_window, default=None))
        )

    probe_df = frame(spark, "key string, at timestamp_ntz, n int", probes)
    history_df = frame(spark, "key string, at timestamp_ntz", history)
    matched_df = asof_join(probe_df, history_df.distinct(), ["key"], "at")
    assert_rows(matched_df.withColumn("match", col("match.at")), expected_matches)
    conditions = {"recent": lit(True)}
    assert_rows(
        trailing_counts(
            probe_df, history_df, ["key"], "at", timedelta(minutes=30), conditions
        ),
        expected_counts,
    )


def test_sessionize_intervals_merges_nested_intervals(spark):
    spans = [(0, 1000), *((start, start + 1) for start in range(50, 1000, 50))]
    spans += [(1005, 1006), (1012, 1012)]
    rows = [
        ("k", timestamp_at_minute(start), timestamp_at_minute(end))
        for start, end in spans
    ]
    intervals_df = frame(
        spark, "key string, start timestamp_ntz, end timestamp_ntz", rows
    )
    sessions_df = sessionize_intervals(
        intervals_df, ["key"], "start", "end", timedelta(minutes=5)
    )
    assert_rows(
        sessions_df.groupBy("chain_start").count(),
        [(timestamp_at_minute(0), 21), (timestamp_at_minute(1012), 1)],
    )


def test_stratified_samples_are_exact_deterministic_and_unbiased(spark):
    stratum_sizes = {None: 1, "a": 20, "b": 21, "hot": 4000}
    rows = [
        (key, f"{key}{n:04}")
        for key, size in stratum_sizes.items()
        for n in range(size)
    ]
    df = frame(spark, "stratum string, id string", rows)

    def collect_sample(source_df, seed):
        sampled_rows = stratified_sample(
            source_df, ["stratum"], "id", 20, seed
        ).collect()
        return sorted(map(tuple, sampled_rows), key=str)

    sample = collect_sample(df, seed=7)
    assert Counter((key, size) for key, _, size, _ in sample) == {
        (None, 1): 1,
        ("a", 20): 1,
        ("b", 21): 2,
        ("hot", 4000): 200,
    }
    assert sorted(rank for key, *_, rank in sample if key == "hot") == list(
        range(1, 201)
    )
    assert 70 < sum("hot" <= row_id < "hot2000" for _, row_id, *_ in sample) < 130
    assert (
        collect_sample(df.repartition(5), seed=7)
        == sample
        != collect_sample(df, seed=8)
    )


def test_primary_keys_must_be_non_null_and_unique(spark):
    def audit_keys(keys):
        with primary_key_audit(
            frame(spark, "id string", zip(keys)), "id"
        ) as audited_df:
            return audited_df.collect()

    assert len(audit_keys(["a", "a ", "A", ""])) == 4
    for keys in (["a", None], ["a", "b", "a"]):
        with pytest.raises(PrimaryKeyViolation):
            audit_keys(keys)


def test_reshape_flattens_nested_fields_and_adds_missing_columns(spark):
    source_schema = "id int, details struct<page: string, client: struct<build: int>>"
    nested_df = frame(
        spark, source_schema, [(1, {"page": "/", "client": {"build": 9}}), (2, None)]
    )
    target_schema = StructType.fromDDL("client_build string, absent date, id bigint")
    flattened_df = conform_to_schema(
        flatten_struct(nested_df, "details"), target_schema
    )
    assert_rows(flattened_df, [("9", None, 1), (None, None, 2)])


def test_splits_contain_each_row_exactly_once(spark):
    df = spark.range(100).select((col("id") + 2**62).alias("id"))
    ids_by_split = [
        sorted(row.id for row in part.collect()) for part in split_by_range(df, "id", 4)
    ]
    assert sum(ids_by_split, []) == list(range(2**62, 2**62 + 100))
    assert sum(part.count() for part in split_by_hash(df)) == 100
