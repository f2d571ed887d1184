r"""Format conversations for training and compute their loss masks, entirely in Spark SQL.

Each turn is formatted as ``<|im_start|>role\ntext<|im_end|>\n``. To prevent special-token
injection, a backslash is inserted wherever ``<`` and ``|`` are separated by zero or more
backslashes. This escaping is lossless and leaves other text unchanged. Roles are URL-encoded.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    url_decode,
    url_encode,
    when,
)

from loadstone.functions.columns import ColumnOrName, as_column
from loadstone.functions.text import text_or_empty
from loadstone.llm.reply_trees import best_branches

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def format_reply_trees(
    messages_df: DataFrame, branches_per_tree: int | None = 1
) -> DataFrame:
    """Format each branch from :func:`~loadstone.llm.reply_trees.best_branches` as a conversation.

    Returns ``conv_id``, ``branch``, ``branch_score``, the ``formatted`` text and its ``loss_mask``:
    the zero-based ``start`` and the ``length``, in UTF-8 bytes, of each assistant message. Null
    roles and texts are treated as empty. Texts may be any length, but a conversation must fit in
    one row.
    """
    header = concat(lit(TURN_START), url_encode(text_or_empty("role")), lit("\n"))
    turns_df = best_branches(messages_df, branches_per_tree).withColumns(
        {"header": header, "body": escape(text_or_empty("text"))}
    )
    turn_text = concat("header", "body", lit(TURN_END))
    branch_window = Window.partitionBy("conv_id", "branch").orderBy("position")
    length = octet_length("body").cast("long")
    start = F.sum(octet_length(turn_text)).over(branch_window) - len(TURN_END) - length
    span = struct(start.alias("start"), length.alias("length"))
    spans_df = turns_df.withColumn("span", when(col("role") == TRAINED_ROLE, span))
    sorted_turns = sort_array(
        collect_list(struct("position", turn_text.alias("written")))
    )
    return spans_df.groupBy("conv_id", "branch", "branch_score").agg(
        array_join(sorted_turns["written"], "").alias("formatted"),
        sort_array(collect_list("span")).alias("loss_mask"),
    )


def escape(text: ColumnOrName) -> Column:
    """Escape text so that it contains no ``<|``. :func:`unescape` restores the original."""
    return regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescape(text: ColumnOrName) -> Column:
    """Undo :func:`escape`."""
    return regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def parse_turns(formatted: ColumnOrName) -> Column:
    """Parse a formatted conversation into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        parts = split(substr(turn, lit(len(TURN_START) + 1)), "\n", 2)
        return struct(
            url_decode(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    turns = split(formatted, rf"\Q{TURN_END}\E")
    return transform(array_remove(turns, ""), parse_turn)


def masked_texts(formatted_bytes: ColumnOrName, loss_mask: ColumnOrName) -> Column:
    """Extract the unescaped text of each loss mask span from a conversation cast to binary."""

    def extract_span(span: Column) -> Column:
        start = (span["start"] + 1).cast("int")
        length = span["length"].cast("int")
        return unescape(
            substring(as_column(formatted_bytes), start, length).cast("string")
        )

    return transform(loss_mask, extract_span)
