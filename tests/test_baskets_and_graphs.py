"""Test co-occurrence and graph algorithms against brute-force and linear algebra solutions."""

import random
from collections import Counter, defaultdict
from itertools import pairwise, permutations
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import array, col, explode

from loadstone.operators import graphs
from loadstone.operators.baskets import Baskets
from loadstone.plans.shop import queries
from loadstone.plans.sql_fragments import FIRST_SESSIONS
from tests.support import assert_rows, frame, run_sql


def random_baskets(seed: int) -> list[list[str]]:
    """Generate short baskets of common items and long baskets that also contain rare items."""
    rng = random.Random(seed)
    items = [f"i{i:02}" for i in range(70)]
    rng.shuffle(items)
    short_baskets = [rng.sample(items[:30], rng.randint(1, 4)) for _ in range(150)]
    long_baskets = [rng.sample(items[20:], rng.randint(5, 30)) for _ in range(7)]
    return short_baskets + long_baskets + long_baskets[:2] + short_baskets[:9] * 3


def count_pairs(baskets: list[list[str]]) -> dict[tuple[str, str], tuple[int, int]]:
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    return {
        (a, b): (n, item_counts[a] + item_counts[b] - n)
        for (a, b), n in pair_counts.items()
    }


def expected_top_neighbours(baskets: list[list[str]], k: int) -> list[tuple]:
    neighbours = defaultdict(list)
    for (item, other), (pair_count, union_count) in count_pairs(baskets).items():
        neighbours[item].append((-pair_count, other, union_count))
    return [
        (item, rank, other, -negated_count, -negated_count / union_count)
        for item, candidates in neighbours.items()
        for rank, (negated_count, other, union_count) in enumerate(
            sorted(candidates)[:k], 1
        )
    ]


def expected_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def make_baskets(spark, baskets, **options) -> Baskets:
    return Baskets(
        frame(spark, "items array<string>", zip(baskets)), col("items"), **options
    )


def count_transitions(
    data_dir: str, until: str | None = None
) -> tuple[list, np.ndarray, np.ndarray]:
    """Return the pages, their transition count matrix and their view counts."""
    rows = run_sql(data_dir, f"SELECT pages_visited FROM {FIRST_SESSIONS}")
    paths = [[page for page in pages or [] if page is not None] for (pages,) in rows]
    paths = [path[: path.index(until) + 1] if until in path else path for path in paths]
    views = Counter(page for path in paths for page in path)
    page_index = {page: index for index, page in enumerate(views)}
    transitions = np.zeros((len(views), len(views)))
    for source, target in (
        transition for path in paths for transition in pairwise(path)
    ):
        transitions[page_index[source], page_index[target]] += 1
    return list(views), transitions, np.array(list(views.values()))


@pytest.mark.parametrize("seed", [1, 2])
def test_top_partners_does_not_truncate_long_baskets(spark, seed):
    baskets = random_baskets(seed)
    result_df = make_baskets(spark, baskets, short_basket=4).top_partners(3)
    assert_rows(result_df, expected_top_neighbours(baskets, 3))


def test_pair_pruning_accounts_for_duplicate_and_short_baskets(spark, as_if_large):
    baskets = random_baskets(3)
    result_df = make_baskets(spark, baskets, short_basket=4).top_partners(3)
    assert_rows(result_df, expected_top_neighbours(baskets, 3))


@mock.patch("loadstone.operators.baskets.FEW_MEETINGS", 0)
@pytest.mark.parametrize("catalogue", [300, 3000])
def test_top_partners_prunes_most_pairs_from_unrelated_crawlers(spark, catalogue):
    rng = random.Random(catalogue)
    crawls = [
        [f"i{n:04}" for n in rng.sample(range(catalogue), 150)] for _ in range(16)
    ]
    baskets = make_baskets(spark, crawls)
    get_candidate_pairs = baskets._promising_meetings
    with mock.patch.object(
        baskets, "_promising_meetings", wraps=get_candidate_pairs
    ) as spy:
        assert_rows(baskets.top_partners(3), expected_top_neighbours(crawls, 3))
    assert get_candidate_pairs(*spy.call_args.args).count() < 16 * 150 * 149 / 4


@pytest.mark.parametrize(("seed", "percent"), [(1, 15), (2, 40), (3, 70)])
def test_spanning_links_preserves_connected_components(spark, seed, percent):
    baskets = random_baskets(seed)
    items = {item for basket in baskets for item in basket}
    all_edges = {
        pair
        for pair, (pair_count, union_count) in count_pairs(baskets).items()
        if pair_count >= 3 and pair_count * 100 >= union_count * percent
    }
    edges = (
        make_baskets(spark, baskets, short_basket=4)
        .spanning_links(3, percent)
        .collect()
    )
    assert set(map(tuple, edges)) <= all_edges
    assert expected_components(items, edges) == expected_components(items, all_edges)


def test_crawler_baskets_avoid_quadratic_pair_generation(spark):
    catalogue = [f"i{i:05}" for i in range(20_000)]
    baskets = make_baskets(spark, [catalogue, catalogue[1:], catalogue[:-1]])
    assert baskets.spanning_links(3, 15).count() < len(catalogue)
    top_df = baskets.top_partners(2).where(col("item") == "i12345")
    assert_rows(
        top_df.select("rank", "other", "together"), [(1, "i00001", 3), (2, "i00002", 3)]
    )


def test_spanning_links_prunes_most_pairs_from_unrelated_crawlers(spark):
    rng = random.Random(4)
    items = [f"i{i:03}" for i in range(900)]
    crawls = [rng.sample(items, rng.randint(40, 160)) for _ in range(16)]
    pairs = count_pairs(crawls)
    all_edges = {
        pair for pair, (n, union) in pairs.items() if n >= 3 and n * 100 >= union * 15
    }
    baskets = make_baskets(spark, crawls)
    with mock.patch.object(
        baskets, "_count_exactly", wraps=baskets._count_exactly
    ) as spy:
        edges = baskets.spanning_links(3, 15).collect()
    assert all_edges and expected_components(items, edges) == expected_components(
        items, all_edges
    )
    item_counts = Counter(item for crawl in crawls for item in crawl)
    cooccurrences = sum(
        n for pair, (n, _) in pairs.items() if min(map(item_counts.get, pair)) >= 3
    )
    assert spy.call_args.args[0].count() < cooccurrences / 3


def test_connected_components_of_long_chain_star_and_isolated_node(spark, as_if_large):
    chain = [(f"c{i:03}", f"c{i + 1:03}") for i in range(120)]
    star = [("s99", f"s{i:02}") for i in range(40)]
    edges = [*chain, *star, ("loner", "loner")]
    nodes = {node for edge in edges for node in edge}
    result_df = graphs.connected_components(
        frame(spark, "node string", zip(nodes)),
        frame(spark, "source string, target string", edges),
    )
    components = expected_components(nodes, edges)
    assert_rows(
        result_df,
        [
            (node, min(members), len(members))
            for members in components
            for node in members
        ],
    )


def test_hitting_probability_handles_long_paths_and_high_probability_self_loops(spark):
    path = [(f"p{step}", f"p{step + 1}", 0.5) for step in range(15)]
    loop_edges = [
        ("loop", "loop", 0.999),
        ("loop", "p15", 0.0005),
        ("stuck", "stuck", 0.9),
    ]
    edges_df = frame(
        spark, "source string, target string, share double", path + loop_edges
    )
    nodes_df = edges_df.select(
        explode(array("source", "target")).alias("node")
    ).distinct()
    expected = {f"p{step}": 0.5 ** (15 - step) for step in range(16)} | {
        "loop": 0.5,
        "stuck": 0,
    }
    probabilities = dict(
        graphs.hitting_probability(nodes_df, edges_df, "p15").collect()
    )
    assert probabilities == pytest.approx(expected, rel=0.01, abs=0)


def test_hitting_probability_converges_on_cycle_with_low_exit_probability(spark):
    cycle = [("a", "b", 1.0), ("b", "c", 1.0), ("c", "a", 0.98), ("c", "goal", 0.01)]
    edges_df = frame(spark, "source string, target string, share double", cycle)
    result_df = graphs.hitting_probability(
        edges_df.select(col("target").alias("node")), edges_df, "goal"
    )
    expected = {"a": 0.5, "b": 0.5, "c": 0.5, "goal": 1}
    assert dict(result_df.collect()) == pytest.approx(expected, rel=0.01)


def test_page_rank_matches_exact_solution_within_tolerance(spark, data_dir):
    pages, transitions, _ = count_transitions(data_dir)
    transition_probs = transitions / np.maximum(
        transitions.sum(axis=1, keepdims=True), 1
    )
    scores = np.linalg.solve(
        np.eye(len(pages)) - 0.85 * transition_probs.T, np.ones(len(pages))
    )
    result_df = queries.page_rank(spark, data_dir)
    assert result_df.dtypes == [("page", "string"), ("score", "double")]
    expected = dict(zip(pages, scores / scores.sum()))
    assert dict(result_df.collect()) == pytest.approx(expected, rel=0.001, abs=0)


def test_order_probability_matches_exact_solution_within_tolerance(spark, data_dir):
    pages, transitions, views = count_transitions(data_dir, until="/order_confirm")
    is_target = [float(page == "/order_confirm") for page in pages]
    probabilities = np.linalg.solve(
        np.eye(len(pages)) - transitions / views.reshape(-1, 1), is_target
    ).round(12)
    rows = queries.order_chance_by_page(spark, data_dir).collect()
    assert {row.page: row.views for row in rows} == dict(zip(pages, views))
    expected = pytest.approx(dict(zip(pages, probabilities)), rel=0.01, abs=0)
    assert {row.page: row.chance for row in rows} == expected
