"""Small helpers for writing column expressions."""

from collections.abc import Iterable
from functools import reduce
from operator import add, and_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Escape and backtick-quote a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def all_not_null(columns: Iterable[ColumnOrName]) -> Column:
    """Return true for rows where all the columns are non-null."""
    return reduce(and_, map(F.isnotnull, columns))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the true conditions in each row, or return null if any condition is null."""
    return reduce(add, (condition.cast("int") for condition in conditions))


def alias_columns(columns: dict[str, ColumnOrName]) -> list[Column]:
    """Alias each column with its dictionary key."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def make_struct(**fields: ColumnOrName) -> Column:
    """Build a struct with the given field names."""
    return F.struct(*alias_columns(fields))


def explode_structs(structs: Iterable[Column]) -> Column:
    """Explode the structs into one row each, with one column per field."""
    return F.inline(F.array(*structs))
