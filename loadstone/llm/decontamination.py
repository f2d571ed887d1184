"""Benchmark decontamination using a prefix-filtered set join, entirely in Spark SQL.

Each window of a benchmark item is a set of word shingles. A passage missing at most k of them must
contain one of the k + 1 rarest in the corpus, so documents are joined on that prefix only.

* For an exact match, k is 0. The position of that shingle determines where the window would start.
  If the window fits within the text, the words at that position are compared.
* For a fuzzy match, the text must be long enough for the required number of shingles, and that
  many must fall within one window length. The distinct matching shingles are then counted.

Hashes only generate candidates, so neither mode is approximate. The corpus is never shuffled, apart
from the words around fuzzy match candidates. Benchmark windows are broadcast in blocks of measured
size, and each block costs two corpus scans: one to count its shingles and one to join.
"""

import functools
import math
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_sort,
    asc_nulls_first,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from loadstone.functions.columns import evaluate_once
from loadstone.functions.numbers import sum_or_zero
from loadstone.functions.text import text_or_empty
from loadstone.llm.identity import text_digest
from loadstone.operators.joins import lookup_join, estimate_row_bytes
from loadstone.session import materialize_as_table, materialize_with_metrics

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
MIN_HIT_PERCENT = 5
BLOCK_BYTES = 128 * 2**20

_PREFIX_SHINGLE_BYTES = 32
# Sequences of ASCII letters, digits and non-ASCII characters. A negated class is much slower.
_WORD = r"[0-9A-Za-z\x80-\x{10FFFF}]+"


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int | None = WINDOW_WORDS,
    min_percent: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``items`` and ``contaminated`` per input row.

    Words are sequences of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter
    and has at least one word. ``n_hit`` counts the words covered by any window match, and ``items``
    lists the matched item ids as sorted distinct strings, with ``''`` for a null id. A document is
    contaminated if matches cover at least one word and at least 5% of its words.

    With ``window_words=None``, each whole item is one window. Setting ``min_percent`` enables fuzzy
    matching: a passage no longer than the window matches if it contains that percentage of the
    window's distinct shingles, in any order. The match spans the first to the last such shingle.

    Null and empty texts have no words. The result depends only on the text, so document ids may be
    null or duplicated. Other columns are ignored.
    """
    n_words = regexp_count(text_or_empty("text"), lit(_WORD))
    word_counts = docs.select("doc_id", text_digest(), n_words.alias("n_words"))
    hits = _find_benchmark_hits(docs, benchmark, window_words, min_percent).drop(
        "n_words"
    )
    report = lookup_join(word_counts, hits, ["digest"], "left").select(
        "doc_id",
        col("n_words").cast("long"),
        zeroifnull("n_hit").cast("long").alias("n_hit"),
        coalesce("items", array()).alias("items"),
    )
    return report.withColumn("contaminated", _is_contaminated())


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int | None = WINDOW_WORDS,
    min_percent: int | None = None,
) -> DataFrame:
    """Drop the rows that :func:`contamination_report` flags, leaving all columns unchanged."""
    contaminated = _find_benchmark_hits(
        docs, benchmark, window_words, min_percent
    ).where(_is_contaminated())
    keyed = docs.select(text_digest(), struct("*").alias("row"))
    return lookup_join(
        keyed, contaminated.select("digest"), ["digest"], "left_anti"
    ).select("row.*")


def _find_benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int | None,
    min_percent: int | None,
) -> DataFrame:
    """Return ``digest``, ``n_words``, ``n_hit`` and ``items`` for each distinct matching text."""
    windows = _with_prefix_length(_windows(benchmark, window_words), min_percent)
    row_bytes = estimate_row_bytes(windows) + _PREFIX_SHINGLE_BYTES * col(
        "prefix_length"
    )
    windows, metrics = materialize_with_metrics(
        windows.withColumn("bytes", row_bytes),
        bytes=sum_or_zero("bytes"),
        widths=collect_set("width"),
    )
    num_blocks = max(math.ceil(metrics["bytes"] / BLOCK_BYTES), 1)
    shingles = _corpus_shingles(docs, sorted(metrics["widths"]) or [SHINGLE_WORDS])
    block_id = pmod(xxhash64("window"), lit(num_blocks))
    find_matches = _find_exact_matches if min_percent is None else _find_fuzzy_matches
    block_matches = (
        materialize_as_table(find_matches(shingles, windows.where(block_id == block)))[
            0
        ]
        for block in range(num_blocks)
    )
    hit_positions = flatten(
        transform(
            collect_set("span"), lambda span: sequence(span["first"], span["last"])
        )
    )
    return (
        functools.reduce(DataFrame.union, block_matches)
        .groupBy("digest", "n_words")
        .agg(
            size(array_distinct(hit_positions)).alias("n_hit"),
            array_sort(array_distinct(flatten(collect_set("items")))).alias("items"),
        )
    )


def _windows(benchmark: DataFrame, window_words: int | None) -> DataFrame:
    """Return each distinct ``window`` with an id, its ``items`` and its shingle ``width``."""
    if window_words is not None and window_words < 1:
        raise ValueError(f"a window needs at least one word, got {window_words}")
    items = benchmark.select(
        text_or_empty("item_id").alias("item"), evaluate_once(_words()).alias("words")
    )
    length = size("words") if window_words is None else lit(window_words)
    return (
        items.where(size("words") > 0)
        .select("item", explode(_runs("words", length)).alias("window"))
        .groupBy("window")
        .agg(collect_set("item").alias("items"))
        .withColumn("width", least(size("window"), lit(SHINGLE_WORDS)))
        .withColumn("window_no", monotonically_increasing_id())
    )


def _with_prefix_length(windows: DataFrame, min_percent: int | None) -> DataFrame:
    """Add ``prefix_length`` and, for fuzzy matching, the minimum shingle overlap ``needed``."""
    if min_percent is None:
        return windows.withColumn("prefix_length", lit(1))
    if not 0 < min_percent <= 100:
        raise ValueError(
            f"min_percent must be above 0 and at most 100, got {min_percent}"
        )
    n_shingles = size(array_distinct(_shingle_strings("window"))).cast("long")
    needed = ceil(n_shingles * min_percent / 100).cast("int")
    return windows.withColumns(
        {"needed": needed, "prefix_length": n_shingles - needed + 1}
    )


def _corpus_shingles(docs: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Explode texts into one ``shingle`` per width and position (``place``), keeping ``words``.

    The exploded rows exist only within a task, where they share the same array of words.
    """
    tokenized = docs.select(text_digest(), evaluate_once(_words()).alias("words"))
    exploded = tokenized.withColumn("place", explode(sequence(lit(0), size("words"))))
    shingles = [_hash_shingle(col("words"), col("place"), width) for width in widths]
    shingle_expr = shingles[0] if len(shingles) == 1 else explode(array(*shingles))
    return exploded.withColumn("shingle", shingle_expr)


def _select_prefix_shingles(shingles: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the rarest ``shingle`` values per ``window_no``, each with its first ``offset``.

    Shingles absent from the corpus count toward the prefix length but need no lookup.
    """
    offsets = windows.withColumn(
        "offset", explode(sequence(lit(0), size("window") - col("width")))
    )
    window_shingles = offsets.withColumn(
        "shingle", _hash_shingle(col("window"), col("offset"))
    )
    shingle_keys = broadcast(window_shingles.select("shingle").distinct())
    # Materialize first so that no broadcast has to wait for a corpus scan.
    counts, _ = materialize_as_table(
        shingles.join(shingle_keys, "shingle", "left_semi").groupBy("shingle").count()
    )
    by_frequency = Window.partitionBy("window_no").orderBy(
        asc_nulls_first("count"), "shingle"
    )
    return (
        window_shingles.groupBy("window_no", "prefix_length", "shingle")
        .agg(F.min("offset").alias("offset"))
        .join(broadcast(counts), "shingle", "left")
        .withColumn("rank", row_number().over(by_frequency))
        .where((col("rank") <= col("prefix_length")) & isnotnull("count"))
        .select("window_no", "shingle", "offset")
    )


def _find_exact_matches(shingles: DataFrame, windows: DataFrame) -> DataFrame:
    """Return ``digest``, ``n_words``, the word ``span`` and ``items`` per exact window match."""
    first = col("place") - col("offset")
    length = size("window")
    in_bounds = (first >= 0) & (first + length <= size("words"))
    candidate_words = when(
        in_bounds, F.slice("words", greatest(first, lit(0)) + 1, length)
    )
    prefixes = _select_prefix_shingles(shingles, windows).join(windows, "window_no")
    return (
        shingles.join(broadcast(prefixes), "shingle")
        .where(candidate_words == col("window"))
        .select("digest", size("words").alias("n_words"), _span(first, length), "items")
    )


def _find_fuzzy_matches(shingles: DataFrame, windows: DataFrame) -> DataFrame:
    """Like :func:`_find_exact_matches`, but require only ``needed`` of a window's shingles."""
    start, needed = col("start"), col("needed")
    max_pos = start + size("window") - col("width")
    positions = transform(
        "nearby", lambda x, pos: when(array_contains("members", x), pos)
    )
    last_match = array_max(F.filter("matches", lambda pos: pos <= max_pos))
    candidate_shingles = F.slice("nearby", start + 1, max_pos - start + 1)
    span = _span(col("base") + start, last_match - start + col("width"))
    return (
        _extract_match_contexts(shingles, windows)
        .join(broadcast(windows), "window_no")
        .withColumn("members", evaluate_once(_shingle_strings("window")))
        .withColumn("nearby", evaluate_once(_shingle_strings("words")))
        .where(size(array_intersect("nearby", "members")) >= needed)
        .withColumn("matches", evaluate_once(array_compact(positions)))
        .select("*", posexplode("matches").alias("match_no", "start"))
        .where(get("matches", col("match_no") + needed - 1) <= max_pos)
        .where(size(array_intersect(candidate_shingles, "members")) >= needed)
        .select("digest", "n_words", span, "items")
    )


def _extract_match_contexts(shingles: DataFrame, windows: DataFrame) -> DataFrame:
    """Slice ``words`` from ``base`` to cover every window-sized span around a prefix shingle.

    Slices are aligned to multiples of the window length, so nearby matches and duplicate texts
    produce identical rows, which are deduplicated before verification.
    """
    length = size("window")
    base = greatest(col("place") - col("place") % length - length, lit(0))
    return (
        shingles.join(broadcast(_select_prefix_shingles(shingles, windows)), "shingle")
        .join(broadcast(windows), "window_no")
        .where(size("words") - col("width") + 1 >= col("needed"))
        .select(
            "digest",
            size("words").alias("n_words"),
            "window_no",
            base.alias("base"),
            F.slice("words", base + 1, 3 * length).alias("words"),
        )
        .distinct()
    )


def _span(first: Column, length: Column) -> Column:
    return struct(first.alias("first"), (first + length - 1).alias("last")).alias(
        "span"
    )


def _runs(words_col: str, length: Column) -> Column:
    """Return all n-grams of ``length`` words. A shorter input yields one n-gram of all its words."""
    starts = sequence(lit(1), greatest(size(words_col) - length + 1, lit(1)))
    return transform(starts, lambda first: F.slice(words_col, first, length))


def _shingle_strings(words_col: str) -> Column:
    return transform(
        _runs(words_col, col("width")), lambda ngram: array_join(ngram, " ")
    )


def _hash_shingle(words: Column, first: Column, width: int = SHINGLE_WORDS) -> Column:
    """Hash ``width`` words. Positions past the end are skipped, producing a shorter shingle."""
    return xxhash64(*(get(words, first + offset) for offset in range(width)))


def _words() -> Column:
    lowered = translate(
        text_or_empty("text"), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowered, lit(_WORD), 0)


def _is_contaminated() -> Column:
    n_hit = col("n_hit").cast("long")
    n_words = col("n_words").cast("long")
    return (n_hit > 0) & (100 * n_hit >= MIN_HIT_PERCENT * n_words)
