"""Unicode-aware text cleaning and normalization."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, lower, regexp_extract_all

from loadstone.functions.columns import ColumnOrName, as_column

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace. The built-in ``trim`` removes only ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def normalize(text: ColumnOrName) -> Column:
    """Strip and lowercase text so that inconsistently formatted labels can be compared."""
    return lower(strip(text))


def matches_label(text: ColumnOrName, label: str) -> Column:
    """Check if text equals ``label``, ignoring case and padding, without allocating a string."""
    case_variants = ({char.lower(), char.upper()} for char in label.strip(WHITE_SPACE))
    pattern = "".join(
        f"(?:{'|'.join(map(re.escape, sorted(cases)))})" for cases in case_variants
    )
    return as_column(text).rlike(rf"(?U)\A\s*+{pattern}\s*+\z")


def text_or_empty(value: ColumnOrName) -> Column:
    """Cast to string, replacing null with ``''``."""
    return coalesce(as_column(value).cast("string"), lit(""))


def words(text: ColumnOrName) -> Column:
    """Tokenize text in any script into lowercase words. Null text yields an empty array."""
    return regexp_extract_all(lower(text_or_empty(text)), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
