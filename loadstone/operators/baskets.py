"""Exact item co-occurrence counts for baskets of any length, avoiding pair explosion in long ones.

Enumerating pairs is quadratic in basket length, so one crawler session can cost more than all real
sessions combined. Only short baskets are expanded into all pairs, which bounds the work per entry.
Long baskets are still counted exactly, in two ways:

* A candidate pair that also co-occurs in a short basket is looked up in the long baskets of its
  less frequent item.
* For pairs that co-occur only in long baskets, items with identical sets of long baskets form an
  equivalence class, so a few representatives per class suffice. For links, two items must also
  co-occur in one of the smallest baskets of both, as in a prefix-filtered set similarity join.
  For top partners, a few likely candidates give a lower bound, and a bitmap of each item's baskets
  is used to prune the pairs that cannot reach it.

Column conventions: ``baskets`` is the number of baskets containing an item, of which ``long`` are
long. A pair co-occurs in ``short`` short baskets and ``shared`` long ones; ``together`` is the sum.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bit_xor,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    shiftright,
    size,
    sort_array,
    when,
    xxhash64,
    zeroifnull,
)

from loadstone.functions.lists import distinct_entries
from loadstone.functions.numbers import sum_or_zero
from loadstone.operators.joins import salted_join
from loadstone.operators.ranking import top_k
from loadstone.operators.reshape import union_by_name
from loadstone.operators.running import sum_before, with_running_aggregates
from loadstone.session import (
    materialize,
    materialize_as_table,
    materialize_with_metrics,
    run_concurrently,
)

SHORT_BASKET_THRESHOLD = 32
# Up to this many long-basket pairs, counting them all is faster than pruning.
FEW_MEETINGS = 10_000_000

_SMALL_INPUT_ROWS = 500_000
_BITMAP_COLUMNS = [f"bits_{word}" for word in range(8)]
_PAIR_COLUMNS = ["item", "other"]


class Baskets:
    """Co-occurrence statistics over ``rows``, treating each row's ``items`` array as a set."""

    def __init__(
        self, rows: DataFrame, items: Column, short_basket: int = SHORT_BASKET_THRESHOLD
    ) -> None:
        length = size("items").cast("long")
        is_long = length > short_basket
        # Deduplicate identical baskets, keeping their count as a weight.
        baskets, metrics = materialize_with_metrics(
            rows.groupBy(sort_array(distinct_entries(items)).alias("items")).agg(
                count("*").alias("weight")
            ),
            meetings=sum_or_zero(when(is_long, length * length)),
        )
        self._meeting_count = metrics["meetings"]
        item_counts = (
            baskets.withColumn("is_long", is_long)
            .select(explode("items").alias("item"), "weight", "is_long")
            .groupBy("item")
            .agg(
                F.sum("weight").alias("baskets"),
                sum_or_zero(when(col("is_long"), col("weight"))).alias("long"),
            )
        )
        memberships = (
            baskets.where(is_long)
            .withColumn("basket", monotonically_increasing_id())
            .withColumn("size", size("items"))
            .select("basket", "size", "weight", explode("items").alias("item"))
        )
        dfs = (item_counts, memberships, _count_pairs(baskets.where(~is_long)))
        materialized = run_concurrently(
            rows.sparkSession, [partial(materialize_as_table, df) for df in dfs]
        )
        self._sizes, _ = materialized[0]
        self._long_members, self._member_count = materialized[1]
        self._short_pairs, self._pair_count = materialized[2]

    def items(self) -> DataFrame:
        """Return each ``item`` with the number of ``baskets`` that contain it."""
        return self._sizes.select("item", "baskets")

    def top_partners(self, k: int) -> DataFrame:
        """Return each item's top ``k`` partners by ``together``, breaking ties by lowest ``other``.

        ``similarity`` is the Jaccard index: baskets with both items divided by baskets with either.
        """
        short_pairs = _symmetrize_pairs(self._short_pairs)
        top_short = materialize(
            top_k(short_pairs, [desc("short"), "other"], k, per=["item"])
        )
        # The k-th highest short-basket count is a lower bound for entering an item's top k.
        kth_counts = top_short.where(col("rank") == k).select(
            "item", col("short").alias("floor")
        )
        lower_bounds, _ = materialize_as_table(
            self._sizes.where(col("long") > 0)
            .join(kth_counts, "item", "left")
            .fillna({"floor": 0})
        )

        short_candidates = salted_join(
            short_pairs, lower_bounds, ["item"], at_most=2 * self._pair_count
        ).where(col("short") + col("long") >= col("floor"))
        # Keep the k + 1 lowest items per class: any later item is outranked by k of them.
        representatives = self._delegates(["item"], k + 1)
        long_pairs = self._meet_contenders(
            lower_bounds.where(col("long") >= col("floor")), representatives, k
        )
        top_long = top_k(long_pairs, [desc("shared"), "other"], k, per=["item"])
        pair_counts = self._count_exactly(
            union_by_name([top_short, short_candidates, top_long])
        )
        top_pairs = top_k(pair_counts, [desc("together"), "other"], k, per=["item"])
        return top_pairs.select(
            "item", "rank", "other", "together", _jaccard().alias("similarity")
        )

    def spanning_links(self, min_support: int, min_percent: int) -> DataFrame:
        """Return a subset of ``(item, other)`` links that preserves the connected components.

        Two items are linked if at least ``min_support`` baskets contain both, and their Jaccard
        similarity is at least ``min_percent`` percent.
        """

        def meets_thresholds(support: Column, union_count: Column) -> Column:
            return (support >= min_support) & (
                support * 100 >= union_count * min_percent
            )

        eligible_items = self._sizes.where(
            meets_thresholds(col("long"), col("baskets"))
        )
        # Represent each class by its item with the fewest baskets. If long baskets alone link two
        # items, they also link each to the other's representative, and those two to each other.
        representatives = self._delegates(["baskets", "item"], 1).join(
            eligible_items, "item", "left_semi"
        )
        enriched_pairs = salted_join(
            self._short_pairs, self._sizes, ["item"], at_most=self._pair_count
        )
        short_candidates = enriched_pairs.where(
            meets_thresholds(col("short") + col("long"), col("baskets"))
        )
        long_candidates = self._meet_in_prefixes(
            eligible_items, representatives, meets_thresholds
        )
        pair_counts = self._count_exactly(
            union_by_name([short_candidates, long_candidates])
        )
        return pair_counts.where(
            meets_thresholds(col("together"), _union_count())
        ).select(*_PAIR_COLUMNS)

    def _delegates(self, order: list[str], limit: int) -> DataFrame:
        """Return the first ``limit`` items of each equivalence class (identical long baskets)."""
        # Use a 128-bit fingerprint because the set of baskets may be too large to collect.
        hashes = (bit_xor(xxhash64(lit(seed), "basket")) for seed in (1, 2))
        fingerprints = self._long_members.groupBy("item").agg(
            array(*hashes).alias("class")
        )
        return top_k(
            fingerprints.join(self._sizes, "item"), order, limit, per=["class"]
        )

    def _meet_contenders(
        self, items: DataFrame, representatives: DataFrame, k: int
    ) -> DataFrame:
        """Count long baskets ``shared`` by ``items`` and their top-k candidate representatives."""
        if self._meeting_count > FEW_MEETINGS:
            cooccurrences = self._promising_meetings(items, representatives, k)
        else:
            partners = self._long_memberships(representatives).withColumnRenamed(
                "item", "other"
            )
            cooccurrences = self._meet(
                self._long_memberships(items), partners.select("basket", "other")
            )
        return cooccurrences.groupBy(*_PAIR_COLUMNS).agg(
            F.sum("weight").alias("shared")
        )

    def _promising_meetings(
        self, items: DataFrame, representatives: DataFrame, k: int
    ) -> DataFrame:
        """Return one row per long basket of each pair that could reach both ``floor`` and ``bar``.

        Each bit that differs between two bitmaps implies a basket containing only one of the items,
        so the Hamming distance gives an upper bound on their overlap.
        """
        bitmaps = self._bitmaps()
        pruning_cols = ["long", *_BITMAP_COLUMNS]
        query_items = items.join(bitmaps, "item").join(
            self._bars(items, k), "item", "left"
        )
        candidates = representatives.join(bitmaps, "item").select("item", *pruning_cols)
        partners = self._long_memberships(candidates).select(
            "basket",
            col("item").alias("other"),
            *(col(c).alias(f"other_{c}") for c in pruning_cols),
        )
        cooccurrences = self._meet(self._long_memberships(query_items), partners)

        hamming_distance = sum(
            bit_count(col(c).bitwiseXOR(col(f"other_{c}"))) for c in _BITMAP_COLUMNS
        )
        upper_bound = least(
            "long",
            "other_long",
            shiftright(col("long") + col("other_long") - hamming_distance, 1),
        )
        tie_penalty = (col("other") > col("bar_holder")).cast("int")
        return cooccurrences.where(
            upper_bound >= greatest("floor", col("bar") + tie_penalty)
        )

    def _bars(self, items: DataFrame, k: int) -> DataFrame:
        """Compute a lower bound (``bar``) on each item's k-th highest long-basket overlap.

        Only each basket's most frequent items and its lowest items, which win ties, are evaluated.
        ``bar_holder`` is the k-th ranked partner. Items with fewer than ``k`` partners are omitted.
        """
        memberships = self._long_memberships(self._sizes.select("item", "long"))
        most_frequent = top_k(
            memberships, [desc("long"), "item"], 2 * k, per=["basket"]
        )
        lowest_items = top_k(self._long_members, ["item"], k + 1, per=["basket"])
        candidates = union_by_name([most_frequent, lowest_items]).select(
            "basket", col("item").alias("other")
        )
        cooccurrences = self._meet(
            self._long_memberships(items.select("item")), candidates.distinct()
        )
        partial_counts = cooccurrences.groupBy(*_PAIR_COLUMNS).agg(
            F.sum("weight").alias("bar")
        )
        top_pairs = top_k(partial_counts, [desc("bar"), "other"], k, per=["item"])
        lower_bounds = top_pairs.where(col("rank") == k).withColumnRenamed(
            "other", "bar_holder"
        )
        return materialize_as_table(lower_bounds.drop("rank"))[0]

    def _bitmaps(self) -> DataFrame:
        """Build ``_BITMAP_COLUMNS`` per item by hashing each of its long baskets to one bit."""
        word_index = pmod(F.hash("basket"), lit(len(_BITMAP_COLUMNS)))
        bit_mask = expr("shiftleft(1L, int(pmod(xxhash64(basket), 64)))")
        words = (
            bit_or(when(word_index == i, bit_mask).otherwise(0)).alias(name)
            for i, name in enumerate(_BITMAP_COLUMNS)
        )
        return self._long_members.groupBy("item").agg(*words)

    def _meet_in_prefixes(
        self,
        items: DataFrame,
        representatives: DataFrame,
        meets_thresholds: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Find the item-representative pairs that long baskets alone might link.

        Uses prefix filtering, with each item's baskets sorted by ascending size. A pair's overlap
        is at most either item's remaining weight (``left``) from their first common basket onward.
        Baskets where that is too low for a link are skipped, which mainly prunes the largest ones.
        """
        memberships = self._long_memberships(items)
        cumulative = with_running_aggregates(
            memberships, ["item"], ["size", "basket"], passed=sum_before("weight")
        )
        remaining = col("long") - col("passed")
        prefixes = cumulative.where(meets_thresholds(remaining, col("baskets"))).select(
            "basket", "item", "baskets", remaining.alias("left")
        )
        partners = prefixes.join(representatives, "item", "left_semi").select(
            prefixes.columns
        )
        cooccurrences = self._meet(
            prefixes, partners.toDF("basket", "other", "other_baskets", "other_left")
        )
        upper_bounds = cooccurrences.withColumn("together", least("left", "other_left"))
        is_candidate = meets_thresholds(col("together"), _union_count())
        return upper_bounds.where(is_candidate).select(
            *_PAIR_COLUMNS, lit(None).cast("long").alias("shared")
        )

    def _meet(self, memberships: DataFrame, partners: DataFrame) -> DataFrame:
        """Join items on ``basket``, excluding self-pairs.

        Spark may broadcast either side, so both are repartitioned for the fan-out.
        """
        return salted_join(
            _repartition_for_fan_out(memberships, self._member_count, "item"),
            _repartition_for_fan_out(partners, self._member_count, "other"),
            ["basket"],
            at_most=self._member_count,
        ).where(col("item") != col("other"))

    def _long_memberships(self, items: DataFrame) -> DataFrame:
        """Join ``items`` to the long baskets containing them, one row per item and basket."""
        return salted_join(
            self._long_members, items, ["item"], at_most=self._member_count
        )

    def _count_exactly(self, candidates: DataFrame) -> DataFrame:
        """Compute each candidate pair's exact ``together`` count and both items' basket counts."""
        pairs, n_pairs = materialize_as_table(
            candidates.groupBy(*_PAIR_COLUMNS).agg(
                *(F.max(c).alias(c) for c in ("short", "shared"))
            )
        )
        partner_counts = self._sizes.toDF("other", "other_baskets", "other_long")
        enriched_pairs = salted_join(pairs, self._sizes, ["item"], at_most=n_pairs)
        enriched_pairs = salted_join(
            enriched_pairs, partner_counts, ["other"], at_most=n_pairs
        )

        item_is_rarer = col("long") <= col("other_long")
        needs_lookup = col("shared").isNull() & (least("long", "other_long") > 0)
        probes = enriched_pairs.where(needs_lookup).select(
            *_PAIR_COLUMNS,
            when(item_is_rarer, col("item")).otherwise(col("other")).alias("rarer"),
            when(item_is_rarer, col("other")).otherwise(col("item")).alias("commoner"),
        )
        rare_members = self._long_members.withColumnRenamed("item", "rarer")
        frequent_members = self._long_members.withColumnRenamed("item", "commoner")
        overlap_counts = (
            salted_join(
                _repartition_for_fan_out(probes, n_pairs, *_PAIR_COLUMNS),
                rare_members,
                ["rarer"],
                at_most=n_pairs,
            )
            .join(frequent_members, ["basket", "commoner"], "left_semi")
            .groupBy(*_PAIR_COLUMNS)
            .agg(F.sum("weight").alias("probed"))
        )
        support = zeroifnull("short") + zeroifnull(coalesce("shared", "probed"))
        return enriched_pairs.join(overlap_counts, _PAIR_COLUMNS, "left").withColumn(
            "together", support
        )


def _count_pairs(short_baskets: DataFrame) -> DataFrame:
    """Sum the weights of each pair with ``item < other``, using map-side partial aggregation."""
    later_items = F.slice("items", col("place") + 2, size("items"))
    return (
        short_baskets.select(
            "items", "weight", posexplode("items").alias("place", "item")
        )
        .select("item", explode(later_items).alias("other"), "weight")
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("weight").alias("short"))
    )


def _repartition_for_fan_out(rows: DataFrame, at_most: int, *by: str) -> DataFrame:
    """Repartition a small input across all cores so a fan-out join does not run in a single task.

    Uses range partitioning because a hash repartition matching the previous join's is optimized away.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartitionByRange(parallelism, *by)
        if at_most <= _SMALL_INPUT_ROWS
        else rows
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.union(pairs.select("other", "item", "short"))


def _union_count() -> Column:
    return col("baskets") + col("other_baskets") - col("together")


def _jaccard() -> Column:
    return col("together") / _union_count()
