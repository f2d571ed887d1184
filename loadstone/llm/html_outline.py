"""Parse HTML into an outline of text blocks and the tree of containers that enclose them."""

import functools
import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from loadstone.functions.columns import ColumnOrName
from loadstone.llm.tasks import map_texts

# Deeper nesting is flattened, as in browsers. No text is lost.
MAX_DEPTH = 512

OUTLINE_SCHEMA = (
    "blocks array<struct<"
    "text: string, link_chars: int, is_heading: boolean, container: int, depth: int>>, "
    "containers array<struct<"
    "number: int, tag: string, parent: int, depth: int, first: int, end: int>>"
)

# HTML tags grouped by their role in the outline.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = (
    set("address caption dd dt figcaption li p pre summary".split()) | _HEADING_TAGS
)
_CONTAINER_TAGS = set("article body center div main section table td th tr".split())
_LIST_TAGS = set("blockquote details dl figure ol ul".split())
_BOILERPLATE_TAGS = set("aside dialog fieldset footer form header menu nav".split())
_NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_BLOCK_TAGS = (
    _PARAGRAPH_TAGS | _CONTAINER_TAGS | _LIST_TAGS | _BOILERPLATE_TAGS | {"hr"}
)
# Elements with optional end tags, mapped to the open elements they implicitly close.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related share sidebar social sponsor "
    "sponsored subscribe".split()
)


def parse_outline(html: ColumnOrName) -> Column:
    """Parse a page into an ``OUTLINE_SCHEMA`` struct, excluding scripts, styles and boilerplate.

    Blocks are in document order, with entities decoded and whitespace collapsed. Each references
    its innermost container. Container 0 is the page root, and each container spans the blocks from
    ``first`` (inclusive) to ``end`` (exclusive).
    """
    arrow_type = to_arrow_type(DataType.fromDDL(OUTLINE_SCHEMA))

    def parse_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [_OutlineParser().read(page) for page in pages.to_pylist()], arrow_type
        )

    return map_texts(html, parse_batch, OUTLINE_SCHEMA)


class _OpenElement(NamedTuple):
    tag: str
    container: dict
    unseen: bool = False
    surrounding: bool = False


class _OutlineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        root = {"number": 0, "tag": "", "parent": -1, "depth": 0, "first": 0, "end": 0}
        self._blocks, self._containers = [], [root]
        self._open = [_OpenElement("", root)]
        self._open_tags = Counter()
        self._parts, self._link_parts = [], []

    def read(self, html: str) -> tuple[list[tuple], list[dict]]:
        self.feed(html)
        self.close()
        self._end_block()
        while self._open:
            self._pop()
        return self._blocks, self._containers

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or tag == "br":
            self._end_block()
        if tag in _BLOCK_TAGS or tag == "a":
            self.handle_endtag("a" if tag == "a" else "p")
        while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._pop()
        if tag in _VOID_TAGS:
            return
        _, container, hidden, boilerplate = self._open[-1]
        attr_map = dict(attrs)
        hidden = hidden or tag in _NON_TEXT_TAGS or "hidden" in attr_map
        # Ancestors of the main content, such as a page-wide form, are layout, not boilerplate.
        is_main = tag == "main" or attr_map.get("role") == "main"
        boilerplate = not is_main and (
            boilerplate or self._is_surrounding(tag, attr_map)
        )
        if (
            tag in _CONTAINER_TAGS
            and not (hidden or boilerplate)
            and container["depth"] < MAX_DEPTH
        ):
            container = {
                "number": len(self._containers),
                "tag": tag,
                "parent": container["number"],
                "depth": container["depth"] + 1,
                "first": len(self._blocks),
            }
            self._containers.append(container)
        self._open.append(_OpenElement(tag, container, hidden, boilerplate))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not (self._open[-1].unseen or self._open[-1].surrounding):
            self._parts.append(data)
            if self._open_tags["a"]:
                self._link_parts.append(data)

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Parse ``<![...]>`` as browsers do. Some Python versions raise on an unknown keyword."""
        return self.parse_bogus_comment(start, report)

    def _is_surrounding(self, tag: str, attrs: dict[str, str | None]) -> bool:
        # Keep a header inside an article, since it contains the title.
        allowed = "header" if self._open_tags["article"] else ""
        if tag in _BOILERPLATE_TAGS and tag != allowed:
            return True
        if not attrs or tag in ("html", "body"):
            return False
        names = " ".join(attrs.get(name) or "" for name in ("class", "id", "role"))
        return bool(_find_boilerplate_keywords(names) - {allowed})

    def _pop(self) -> str:
        if self._open[-1].tag in _BLOCK_TAGS:
            self._end_block()
        tag, container, *_ = self._open.pop()
        self._open_tags[tag] -= 1
        container["end"] = len(self._blocks)
        return tag

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            tag, container, *_ = self._open[-1]
            link_chars = len(" ".join("".join(self._link_parts).split()))
            location = container["number"], container["depth"]
            self._blocks.append((text, link_chars, tag in _HEADING_TAGS, *location))
        self._parts, self._link_parts = [], []


@functools.lru_cache(maxsize=4096)
def _find_boilerplate_keywords(names: str) -> frozenset[str]:
    """Find boilerplate keywords, ignoring names such as ``has-sidebar`` or ``category-social``."""
    filtered_names = re.sub(r"\b(?:has|with|no|tag|category)-\S*", "", names)
    words = re.findall("[A-Z]?[a-z]+|[A-Z]+", filtered_names)
    return frozenset(_BOILERPLATE_KEYWORDS.intersection(map(str.lower, words)))
