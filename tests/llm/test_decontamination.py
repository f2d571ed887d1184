"""Test benchmark decontamination against reference SQL that joins on every n-gram window."""

import random
from unittest import mock

import pytest

from loadstone.llm import decontamination, queries
from loadstone.llm.sql import BENCHMARK_CONTAMINATION
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_extra_columns_preserved,
    assert_no_udfs,
    run_corpus_sql,
    make_documents_df,
    random_text,
    with_conflicting_columns,
    write_corpus_dir,
)
from tests.support import assert_rows, frame, sample_dir

ITEM = " ".join(f"w{number}" for number in range(20))


@pytest.fixture
def odd_corpus(tmp_path):
    rng, words = random.Random(1), ITEM.split()
    items = [(10, ITEM), (9, f"{ITEM} more"), (9, ITEM), (None, "Same, ROW!")]
    items += [(3, "grüße\u00a0aus"), (7, "köln 😀 οδυσσευς")]
    items += [(4, None), (5, " ?! "), (6, "la " * 14), (8, "an id at all")]
    texts = [
        ITEM.upper().replace(" ", " -\n"),
        " ".join(words[:12]),
        " ".join(reversed(words)),
        f"{' '.join(words[:13])} gap {' '.join(words[7:])}",
        f"{random_text(rng, 30_000)} {ITEM}",
        "la " * 40,
    ]
    return write_corpus_dir(
        tmp_path, documents=[*enumerate(texts), *EDGE_CASE_DOCS], benchmark=items
    )


def assert_matches_sql(spark, data_dir):
    result = queries.benchmark_contamination(spark, data_dir)
    assert_rows(result, run_corpus_sql(data_dir, BENCHMARK_CONTAMINATION))
    return result


def test_matches_sql_on_sample_data(spark):
    result = assert_matches_sql(spark, sample_dir("sf0.01"))
    assert result.where("contaminated").count()
    assert_no_udfs(result)


def test_handles_short_items_casing_word_order_and_edge_cases(spark, odd_corpus):
    result = assert_matches_sql(spark, odd_corpus).where("doc_id < 9000")
    assert_rows(result.select("doc_id", "n_hit"), enumerate([20, 0, 0, 26, 20, 40]))


def test_word_tokenization_matches_sql_across_character_classes(spark, tmp_path):
    code_points = [*range(0x100), 0x212A, 0xFFFF, 0x10000, 0x10FFFF]
    docs = [
        *((code_point, f"a{chr(code_point)}b") for code_point in code_points),
        (-1, "é😀x" * 100_000),
    ]
    items = [(1, "a b"), (2, "akb"), (3, "aéb")]
    assert_matches_sql(
        spark, write_corpus_dir(tmp_path, documents=docs, benchmark=items)
    )


def test_multi_block_benchmark_matches_sql(spark, as_if_large, odd_corpus):
    with mock.patch.object(decontamination, "BLOCK_BYTES", 1000):
        assert_matches_sql(spark, odd_corpus)


@pytest.mark.parametrize(
    "tables", [{"documents": EDGE_CASE_DOCS}, {"benchmark": [(1, ITEM)]}]
)
def test_handles_empty_documents_or_benchmark(spark, tmp_path, tables):
    assert_matches_sql(spark, write_corpus_dir(tmp_path, **tables))


def test_contamination_threshold_is_five_percent_of_words(spark):
    docs = [(1, ITEM + " x" * 380), (1, ITEM + " x" * 381), (None, ITEM), (2, None)]
    benchmark = with_conflicting_columns(
        frame(spark, "item_id int, text string", [(1, ITEM)])
    )
    result = decontamination.drop_contaminated(
        make_documents_df(spark, docs), benchmark
    )
    assert_rows(result.select("doc_id", "text"), [docs[1], docs[3]])
    assert_extra_columns_preserved(result)


def brute_force_contamination(text, items, window_words, min_percent):
    """Return the matched word count and item IDs by checking every window at every position."""
    words = (text or "").split()
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = (item or "").split()
        window_size = min(window_words or len(item), len(item))
        shingle_size = min(window_size, decontamination.SHINGLE_WORDS)
        shingles = list(zip(*(words[offset:] for offset in range(shingle_size))))
        for window in zip(*(item[offset:] for offset in range(window_size))):
            window_shingles = set(
                zip(*(window[offset:] for offset in range(shingle_size)))
            )
            for start in range(max(len(words) - window_size, 0) + 1):
                span = range(
                    start, min(start + window_size - shingle_size + 1, len(shingles))
                )
                positions = [pos for pos in span if shingles[pos] in window_shingles]
                if 100 * len({shingles[pos] for pos in positions}) >= min_percent * len(
                    window_shingles
                ):
                    matched_positions.update(
                        range(positions[0], positions[-1] + shingle_size)
                    )
                    matched_ids.add(str(item_id))
    return len(matched_positions), sorted(matched_ids)


def make_contaminated_corpus(seed):
    """Generate small-vocabulary benchmark items and documents that quote them with random edits."""
    rng = random.Random(seed)

    def random_words(count):
        return rng.choices("abcdefghijkl", k=count)

    def perturb_and_pad(words):
        words = list(words)
        for _ in range(rng.randint(0, 3)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = random_words(rng.randint(0, 2))
        return (
            random_words(rng.choice([0, 5, 90]))
            + words
            + random_words(rng.choice([0, 40]))
        )

    items = [random_words(rng.randint(8, 45)) for _ in range(8)] + [["la"] * 20]
    texts = [" ".join(perturb_and_pad(rng.choice(items))) for _ in range(70)]
    texts += [
        " ".join(texts[:20]),
        *texts[:3],
        " ".join(items[0][:-1]),
        "a b",
        "la",
        "",
        None,
    ]
    items = [*map(" ".join, items), "a b", "la", "", None]
    return list(enumerate(texts)), list(enumerate(items))


@pytest.mark.parametrize(
    ("window_words", "min_percent"), [(None, 80), (None, 100), (13, 50)]
)
def test_edited_passages_match_brute_force(spark, window_words, min_percent):
    docs, items = make_contaminated_corpus(min_percent)
    benchmark = with_conflicting_columns(
        frame(spark, "item_id int, text string", items)
    )
    report = decontamination.contamination_report(
        make_documents_df(spark, docs), benchmark, window_words, min_percent
    )
    assert {row.doc_id: (row.n_hit, row["items"]) for row in report.collect()} == {
        doc_id: brute_force_contamination(text, items, window_words, min_percent)
        for doc_id, text in docs
    }


def test_only_fuzzy_matching_detects_item_with_changed_word(spark):
    rows = [(1, ITEM.replace("w10", "changed")), (2, " ".join(reversed(ITEM.split())))]
    docs = make_documents_df(spark, rows)
    benchmark = frame(spark, "item_id int, text string", [(1, ITEM)])
    assert decontamination.drop_contaminated(docs, benchmark).count() == 2
    clean_docs = decontamination.drop_contaminated(
        docs, benchmark, window_words=None, min_percent=80
    )
    assert_rows(clean_docs.select("doc_id", "text"), rows[1:])
    assert_extra_columns_preserved(clean_docs)
    assert (
        decontamination.drop_contaminated(docs, benchmark.limit(0), None, 80).count()
        == 2
    )
    assert decontamination.drop_contaminated(
        docs.limit(0), benchmark, None, 80
    ).isEmpty()


@pytest.mark.parametrize(
    "option", [{"window_words": 0}, {"min_percent": 0}, {"min_percent": 101}]
)
def test_rejects_invalid_options(spark, option):
    benchmark = frame(spark, "item_id int, text string", [(1, ITEM)])
    with pytest.raises(ValueError):
        decontamination.contamination_report(
            make_documents_df(spark, []), benchmark, **option
        )
