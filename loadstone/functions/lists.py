"""Array column expressions that handle null arrays and null elements."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_size,
    arrays_zip,
    concat_ws,
    lit,
    try_element_at,
    when,
)

from loadstone.functions.columns import ColumnOrName, as_column


def join_entries(entries: ColumnOrName, separator: str = ", ") -> Column:
    """Join the non-null elements in order, without escaping. Return null for a null array."""
    return array_join(entries, separator)


def join_entries_or_empty(entries: ColumnOrName, separator: str = ", ") -> Column:
    """Like :func:`join_entries`, but return ``''`` for a null array."""
    return concat_ws(separator, entries)


def distinct_entries(entries: ColumnOrName) -> Column:
    """Return the distinct non-null elements."""
    return array_distinct(array_compact(entries))


def last_entry(entries: ColumnOrName) -> Column:
    """Return the last non-null element, or null if there is none."""
    return try_element_at(array_compact(entries), lit(-1))


def with_successors(
    entries: ColumnOrName, entry_field: str, successor_field: str
) -> Column:
    """Pair each element with the next as a struct. The last element has a null successor."""
    successors = F.slice(entries, 2, array_size(entries))
    return arrays_zip(
        as_column(entries).alias(entry_field), successors.alias(successor_field)
    )


def matching_condition_names(conditions: dict[str, Column]) -> Column:
    """Return the names of the conditions that evaluate to true, in input order."""
    return array_compact(
        array(*(when(cond, name) for name, cond in conditions.items()))
    )
