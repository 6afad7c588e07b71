"""Pack and unpack feed columns that are not in the known schema.

Their headers can be arbitrary text, so during cleaning they are packed into a single `extras` column: a row's
non-null values as strings, each with its header, sorted by header. Rows are then equal only if their extras match.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import ColumnOrName, as_column, make_struct
from tillbook.schemas import FACT, FEED

EXTRAS_COLUMN = "extras"

# Headers that an extra column cannot have (case-insensitive).
RESERVED_HEADERS = sorted({"", *FEED.names, *FACT.names})


def extras_from_entries(entries: Column) -> Column:
    """Build the `extras` column from an array of `(header, value)` structs."""
    entries = entries.cast("array<struct<header: string, value: string>>")
    return F.sort_array(
        F.filter(entries, lambda entry: F.isnotnull(entry["value"]))
    ).alias(EXTRAS_COLUMN)


def pack_extras(columns: Mapping[str, ColumnOrName]) -> Column:
    """Build the `extras` column from a mapping of header to column."""
    entries = (
        make_struct(header=F.lit(header), value=as_column(value).cast("string"))
        for header, value in columns.items()
    )
    return extras_from_entries(F.array(*entries))


def unpack_extras(
    df: DataFrame, headers: Sequence[str]
) -> tuple[DataFrame, dict[str, str]]:
    """Replace `extras` with one numbered column per header, appended last. Also return the header-to-column mapping."""
    column_names = {header: f"extra_{index}" for index, header in enumerate(headers)}
    extra_columns = (
        F.map_from_entries(EXTRAS_COLUMN)[header].alias(name)
        for header, name in column_names.items()
    )
    return df.select("*", *extra_columns).drop(EXTRAS_COLUMN), column_names


def format_extras() -> Column:
    """Format a row's extra values as semicolon-separated `header=value` pairs."""
    return F.array_join(
        F.transform(
            EXTRAS_COLUMN,
            lambda entry: F.concat_ws("=", entry["header"], entry["value"]),
        ),
        ";",
    )
