"""Split CSV text whose schema is not known in advance.

``from_csv`` requires one schema for all rows, so it cannot handle headers that vary between
files or distinguish missing fields from empty ones.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from loadstone.functions.columns import ColumnOrName, as_column

_QUOTED = r'"((?:[^"]++|"")*+)"'
_FIELD = rf'(?:{_QUOTED}|(?!"))[^,]*+'


def split_lines(text: ColumnOrName) -> Column:
    """Split text on LF or CRLF line endings, keeping empty lines."""
    return split(text, r"\r?\n")


def split_fields(line: ColumnOrName) -> Column:
    """Split a line into unquoted, untrimmed fields, or return null if a quote is unclosed.

    A quote is special only at the start of a field. In a quoted field it is escaped by doubling.
    """
    line = as_column(line)
    terminated = concat(line, lit(","))
    fields = regexp_extract_all(terminated, lit(rf"\G({_FIELD}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        terminated.rlike(rf"\A(?:{_FIELD},)*+\z"), transform(fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    quoted_content = regexp_extract(field, rf"\A{_QUOTED}", 1)
    remainder = regexp_replace(field, rf"\A{_QUOTED}", "")
    return concat(replace(quoted_content, lit('""'), lit('"')), remainder)
