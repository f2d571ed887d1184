"""Extract the main text of a web page by scoring its DOM tree.

Each paragraph is scored by length and comma count, and the score propagates to its ancestors,
decaying with each level. A container's score is then discounted by its link density. The
highest-scoring container and its high-scoring siblings make up the article.

Only HTML parsing runs in Python. Scoring uses Spark expressions over each page's outline, so pages
are never shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    flatten,
    floor,
    get,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    sort_array,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from loadstone.functions.columns import evaluate_once
from loadstone.llm.html_outline import parse_outline

CHARS_PER_POINT = 100
MAX_LENGTH_POINTS = 3
ARTICLE_POINTS = 25
SIBLING_SCORE_RATIO = 0.2
SIBLING_CHARS = 80
SIBLING_LINK_DENSITY = 0.25
MENU_LINK_DENSITY = 0.8

_ARTICLE_TAGS = ("article", "main")
# The comma in Latin, Arabic and East Asian scripts.
_COMMA = "[,\u060c\u3001\uff0c]"


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` extracted from ``html`` for each row.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and comments are
    removed. Character references are decoded, whitespace within a block is collapsed, and blocks
    are joined with newlines in document order. A ``<br>`` ends a block. Elements marked as main
    content are included even inside a form or a layout wrapper, unless they are hidden.

    Null or empty pages, and pages without prose, yield ``''``. Markup may be malformed, truncated
    or of any length. Score ties resolve to the first container. IDs and URLs pass through
    unchanged, even if null or duplicated. Other columns are ignored.
    """
    # Evaluate each step once per page, not once per element of the arrays that reference it.
    return (
        pages.select(
            "page_id", "url", evaluate_once(parse_outline("html")).alias("outline")
        )
        .select("page_id", "url", "outline.*")
        .withColumn("scored", evaluate_once(transform("containers", _with_score)))
        .withColumn("best", evaluate_once(_best_container(col("scored"))))
        .withColumn("article", evaluate_once(_expand_to_ancestor(col("best"))))
        .select(
            "page_id", "url", _join_block_text(_content_block_indices()).alias("text")
        )
    )


def _with_score(container: Column) -> Column:
    """Add a ``score`` field to the container struct."""

    def accumulate_block(acc: Column, block: Column) -> Column:
        char_count = length(block["text"])
        points = (
            regexp_count(block["text"], lit(_COMMA))
            + least(floor(char_count / CHARS_PER_POINT), lit(MAX_LENGTH_POINTS))
            + 1
        )
        distance = block["depth"] - container["depth"]
        weighted_points = points / when(distance < 2, distance + 1).otherwise(
            3 * distance
        )
        return array(
            acc[0] + weighted_points, acc[1] + block["link_chars"], acc[2] + char_count
        )

    tag_bonus = when(container["tag"].isin(*_ARTICLE_TAGS), ARTICLE_POINTS).otherwise(
        0.0
    )
    score = aggregate(
        _container_blocks(container),
        array(tag_bonus, lit(0.0), lit(0.0)),
        accumulate_block,
        lambda acc: zeroifnull(acc[0] * (1 - try_divide(acc[1], acc[2]))),
    )
    return container.withField("score", score)


def _best_container(containers: Column) -> Column:
    scores = containers["score"]
    return get(containers, array_position(scores, array_max(scores)).cast("int") - 1)


def _expand_to_ancestor(best: Column) -> Column:
    """Return the outermost ancestor that is an ``<article>`` or a pure wrapper, else ``best``."""

    def is_article_or_wrapper(container: Column) -> Column:
        encloses = (container["first"] <= best["first"]) & (
            container["end"] >= best["end"]
        )
        is_wrapper = (container["first"] == best["first"]) & (
            container["end"] == best["end"]
        )
        return is_wrapper | (encloses & (container["tag"] == "article"))

    return F.filter("scored", is_article_or_wrapper)[0]


def _content_block_indices() -> Column:
    """The places of the blocks in the article, its good siblings and the prose between them."""
    article = col("article")
    # Siblings are only considered when the markup does not explicitly tag the article.
    is_inferred = ~article["tag"].isin(*_ARTICLE_TAGS)

    def is_content_sibling(container: Column) -> Column:
        return (
            (container["parent"] == article["parent"])
            & (container["first"] < container["end"])
            & (container["score"] >= SIBLING_SCORE_RATIO * article["score"])
            & (is_inferred | (container["number"] == article["number"]))
        )

    def index_if_prose(block: Column, index: Column) -> Column:
        is_paragraph = (length(block["text"]) > SIBLING_CHARS) | block["text"].endswith(
            "."
        )
        is_prose = (is_paragraph | block["is_heading"]) & ~_exceeds_link_density(
            block, SIBLING_LINK_DENSITY
        )
        return when(
            is_inferred & (block["container"] == article["parent"]) & is_prose, index
        )

    siblings = F.filter("scored", is_content_sibling)
    indices = flatten(transform(siblings, lambda x: sequence(x["first"], x["end"] - 1)))
    return sort_array(
        concat(indices, array_compact(transform("blocks", index_if_prose)))
    )


def _join_block_text(indices: Column) -> Column:
    """Join the text of the given blocks, skipping menus (consecutive or nested link blocks)."""

    def is_link_block(index: Column) -> Column:
        return coalesce(
            _exceeds_link_density(get("blocks", index), MENU_LINK_DENSITY), lit(False)
        )

    def text_unless_menu(index: Column) -> Column:
        block = get("blocks", index)
        is_nested = block["container"] > col("best.number")
        is_menu = is_link_block(index) & (
            is_nested | is_link_block(index - 1) | is_link_block(index + 1)
        )
        return when(~is_menu, block["text"])

    return array_join(transform(indices, text_unless_menu), "\n")


def _exceeds_link_density(block: Column, threshold: float) -> Column:
    return block["link_chars"] > threshold * length(block["text"])


def _container_blocks(container: Column) -> Column:
    return F.slice(
        "blocks", container["first"] + 1, container["end"] - container["first"]
    )
