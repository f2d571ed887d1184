"""Content hashes for identifying texts, since document ids may be null or duplicated."""

from pyspark.sql import Column
from pyspark.sql.functions import sha2, substring, unhex

from loadstone.functions.text import text_or_empty


def text_digest() -> Column:
    """Return ``digest``: the SHA-256 of ``text`` truncated to 128 bits, treating null as empty."""
    return substring(unhex(sha2(text_or_empty("text"), 256)), 1, 16).alias("digest")
