"""Extract flat records from whole XML files.

Both functions accept the same paths. :func:`xml_fields` runs in the JVM and suits simple field
extraction. However, Spark's parser stops at the end of the root element and cannot distinguish an
element's leading text from later text. For jobs that need this, or strict per-file validation,
:func:`xml_records` runs Python's C parser in an Arrow UDF. Neither fetches external entities.
"""

import re
from collections.abc import Collection, Mapping
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    from_xml,
    get,
    regexp_replace,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from loadstone.functions.columns import ColumnOrName
from loadstone.functions.text import WHITE_SPACE, strip, text_or_empty

_TEXT = "_VALUE"
_CORRUPT = "#corrupt"


def xml_fields(body: ColumnOrName, tag: str, paths: Mapping[str, str]) -> Column:
    """Parse the root's ``tag`` children into an array with ``from_xml``; null if parsing fails.

    Each child is a struct as in :func:`xml_records`, using each element's first text node.
    """
    field_paths = {name: _path_segments(path) for name, path in paths.items()}
    schema = _element_type([[tag, *p] for p in field_paths.values()]).add(
        _CORRUPT, StringType()
    )
    tags = {
        tag,
        *(
            name
            for path in paths.values()
            for name in path.partition("@")[0].split("/")
        ),
    }
    parsed = from_xml(
        _sanitize_xml(body, tags), schema, {"columnNameOfCorruptRecord": _CORRUPT}
    )

    def get_text(element: Column, segments: list[str]) -> Column:
        for segment in segments:
            element = (
                element[segment] if _is_attribute(segment) else get(element[segment], 0)
            )
        return strip(text_or_empty(element))

    def build_record(element: Column) -> Column:
        return struct(
            *(get_text(element, p).alias(name) for name, p in field_paths.items())
        )

    def extract_records(document: Column) -> Column:
        records = coalesce(transform(document[tag], build_record), array())
        return when(document[_CORRUPT].isNull(), records)

    return when(strip(body).endswith(">"), transform(array(parsed), extract_records)[0])


def xml_records(
    body: ColumnOrName, tags: Collection[str], paths: Mapping[str, str]
) -> Column:
    """Parse the root's children into one array per tag in ``tags``; null for malformed XML.

    Each child becomes a struct with one trimmed string per entry in ``paths``. The path
    ``vitamins/a`` selects the text of the first ``a`` in the first ``vitamins``, and
    ``serving@units`` selects an attribute of the first ``serving``. Missing values become ``''``.
    """
    record_schema = StructType([StructField(name, StringType()) for name in paths])
    output_schema = StructType(
        [StructField(tag, ArrayType(record_schema)) for tag in tags]
    )
    arrow_type = to_arrow_type(output_schema)
    field_paths = [
        (element_path.split("/"), attribute)
        for element_path, _, attribute in (
            path.partition("@") for path in paths.values()
        )
    ]

    # Nest the helpers so they are serialized with the UDF and executors need not import them.
    def get_text(
        element: ElementTree.Element, segments: list[str], attribute: str
    ) -> str:
        for segment in segments:
            element = element.find(segment)
            if element is None:
                return ""
        return ((element.get(attribute) if attribute else element.text) or "").strip(
            WHITE_SPACE
        )

    def parse_document(text: str | None) -> dict[str, list[tuple[str, ...]]] | None:
        try:
            root = ElementTree.fromstring(text or "")
        except ElementTree.ParseError:
            return None
        return {
            tag: [
                tuple(get_text(child, *p) for p in field_paths)
                for child in root.findall(tag)
            ]
            for tag in tags
        }

    @arrow_udf(output_schema)
    def parse_xml(bodies: pa.Array) -> pa.Array:
        return pa.array((parse_document(text.as_py()) for text in bodies), arrow_type)

    return parse_xml(body)


def _sanitize_xml(body: ColumnOrName, tags: Collection[str]) -> Column:
    """Remove XML comments, which would split text nodes, and rename case variants of ``tags``.

    Spark matches tags case-insensitively, so each variant's name is doubled to prevent a match.
    """
    tag_pattern = "|".join(map(re.escape, sorted(tags)))
    case_variant = rf"(</?)(?!(?:{tag_pattern})[\s/>])((?i:{tag_pattern}))(?=[\s/>])"
    return regexp_replace(
        body, rf"(?s)(<!\[CDATA\[.*?]]>)|<!--.*?-->|{case_variant}", "$1$2$3$3"
    )


def _path_segments(path: str) -> list[str]:
    """Split a path into the field names ``from_xml`` uses for elements, attributes and text."""
    element_path, _, attribute = path.partition("@")
    return [*element_path.split("/"), f"_{attribute}" if attribute else _TEXT]


def _is_attribute(segment: str) -> bool:
    return segment.startswith("_") and segment != _TEXT


def _element_type(field_paths: list[list[str]]) -> StructType:
    """Build an element's schema from its field paths.

    Children and text nodes are arrays; otherwise ``from_xml`` would keep only the last of each.
    """
    schema = StructType()
    for segment in dict.fromkeys(path[0] for path in field_paths):
        child_paths = [
            rest for first, *rest in field_paths if first == segment and rest
        ]
        field_type = _element_type(child_paths) if child_paths else StringType()
        schema.add(
            segment, field_type if _is_attribute(segment) else ArrayType(field_type)
        )
    return schema
