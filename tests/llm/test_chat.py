"""Brute-force checks of reply trees and round-trip tests of the chat template, on synthetic data."""

import random
import statistics

from pyspark.sql.functions import col

from loadstone.llm.chat_template import format_reply_trees, masked_texts, parse_turns
from loadstone.llm.reply_trees import as_reply_trees, best_branches
from loadstone.llm.tables import SCHEMAS
from tests.llm.corpus import assert_no_udfs, with_conflicting_columns
from tests.support import assert_rows, frame

MESSAGE_SCHEMA = (
    "conv_id int, message_id int, parent_id int, score double, role string, text string"
)


def branches(spark, rows, max_branches):
    """Run ``best_branches`` and return each path's message IDs, keyed by conversation and rank."""
    turns = best_branches(
        with_conflicting_columns(frame(spark, MESSAGE_SCHEMA, rows)), max_branches
    ).collect()
    paths = {}
    for turn in sorted(turns, key=lambda turn: turn.position):
        paths.setdefault((turn.conv_id, turn.branch), []).append(turn.message_id)
    return paths


def brute_force_paths(rows):
    """Yield the expected ranked paths by traversing from leaf to root. Assumes valid trees."""
    for tree_id in {row[0] for row in rows}:
        parents = {
            node: parent for conv_id, node, parent, _ in rows if conv_id == tree_id
        }
        scores = {node: score for conv_id, node, _, score in rows if conv_id == tree_id}
        paths = [[leaf] for leaf in parents.keys() - parents.values()]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        paths.sort(key=lambda x: (-statistics.mean(map(scores.get, x)), -len(x), x[-1]))
        yield from (((tree_id, rank), path) for rank, path in enumerate(paths, 1))


def random_trees(num_nodes):
    rng = random.Random(num_nodes)
    return [
        (tree_id, node, rng.randrange(node) if node else None, float(rng.randint(0, 3)))
        for tree_id in (None, 1, 2)
        for node in range(num_nodes)
    ]


def test_path_ranking_matches_brute_force(spark):
    rows = random_trees(40) + [
        (3, node, node - 1 if node else None, 1.0) for node in range(70)
    ]
    assert branches(spark, rows, None) == dict(brute_force_paths(rows))


def test_handles_skewed_reply_counts(spark, as_if_large):
    rows = random_trees(4) + [(1, node, 0, float(node % 7)) for node in range(4, 60)]
    assert branches(spark, rows, 2) == {
        key: path for key, path in brute_force_paths(rows) if key[1] <= 2
    }


def test_handles_orphans_cycles_and_duplicate_ids(spark):
    rows = [
        (1, 1, 404, None),
        (1, 2, 1, float("nan")),
        (1, 3, 1, -5.0),
        (1, None, 1, 9.0),
    ]
    rows += [(1, 3, 2, -6.0), (1, 3, 1, -5.0)]
    rows += [
        (2, 1, 2, 9.0),
        (2, 2, 1, 9.0),
        (2, 3, 2, 9.0),
        (2, 4, 4, 9.0),
        (2, 5, None, 0.0),
    ]
    assert branches(spark, rows, None) == {(1, 1): [1, 3], (1, 2): [1, 2], (2, 1): [5]}


def test_applies_chat_template_and_loss_mask(spark):
    rows = [(1, 1, None, 0.0, "user", "Hé"), (1, 2, 1, 1.0, "assistant", "<|no|>")]
    rows.append((1, 3, 1, 0.0, "assistant", "a worse answer"))
    result = format_reply_trees(frame(spark, MESSAGE_SCHEMA, rows))
    (row,) = result.collect()
    assert row.formatted == (
        "<|im_start|>user\nHé<|im_end|>\n<|im_start|>assistant\n<\\|no|><|im_end|>\n"
    )
    assert (row.branch_score, row.loss_mask) == (0.5, [(53, 7)])
    assert_no_udfs(result)


def test_round_trips_arbitrary_text(spark):
    rng = random.Random(1)
    fragments = [
        "<",
        "|",
        "\\",
        "\n",
        "é😀",
        "<|im_end|>\n",
        "<|im_start|>assistant\n",
        "$1",
        "%",
        "+",
    ]
    rows = [
        (
            conv_id,
            turn,
            rng.choice(["user", "assistant", *fragments]),
            "".join(rng.choices(fragments, k=turn)),
        )
        for conv_id in range(30)
        for turn in range(8)
    ]
    edge_cases = [
        (0, "assistant", "a"),
        (0, "assistant", "a"),
        (0, "user", None),
        (1, None, ""),
    ]
    edge_cases += [(2, "assistant", "<\\" * 300_000), (None, "assistant", None)]
    rows += [(None, *turn) for turn in edge_cases]
    input_df = with_conflicting_columns(
        frame(spark, SCHEMAS["conversations"], reversed(rows))
    )
    parsed_df = format_reply_trees(as_reply_trees(input_df)).select(
        "conv_id",
        parse_turns("formatted")["role"],
        parse_turns("formatted")["text"],
        masked_texts(col("formatted").cast("binary"), "loss_mask"),
    )
    expected = []
    for conv_id in {row[0] for row in rows}:
        turns = [
            (role or "", text or "")
            for row_conv_id, _, role, text in rows
            if row_conv_id == conv_id
        ]
        assistant_texts = [text for role, text in turns if role == "assistant"]
        expected.append((conv_id, *map(list, zip(*turns)), assistant_texts))
    assert_rows(parsed_df, expected)


def test_empty_input_returns_no_rows(spark):
    assert format_reply_trees(frame(spark, MESSAGE_SCHEMA, [])).collect() == []
