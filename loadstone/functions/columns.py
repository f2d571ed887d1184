"""Helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Coerce a column or column name to a ``Column``, as the built-in functions do."""
    return col(column) if isinstance(column, str) else column


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive top-level expression so that a downstream filter does not re-evaluate it.

    Predicate pushdown would move the filter below the projection and duplicate the expression.
    The optimizer cannot push that filter below a generator.
    """
    return explode(array(expression))


def quoted(name: str) -> str:
    """Quote an identifier so that dots, slashes and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"
