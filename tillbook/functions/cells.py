"""Parse spreadsheet cells (structs of `kind` and `value`) into declared types. Type mismatches return null."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillbook import schemas
from tillbook.functions.columns import make_struct
from tillbook.functions.dates import SERIAL_EPOCH, midnight_literal
from tillbook.sources.xlsx import DATE_SERIAL, ERROR, ISO_DATE, NUMBER, TEXT

# Strings that are treated as null.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None")

DECIMAL_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d{1,2})?\z"

_DAYS_TO_1904 = (date(1904, 1, 1) - SERIAL_EPOCH).days
_SERIAL_RANGE = ((date.min - SERIAL_EPOCH).days, (date.max - SERIAL_EPOCH).days)
_MILLISECONDS_PER_DAY = 86_400_000


def _text(kind: Column, value: Column) -> Column:
    return F.when((kind == TEXT) & ~value.isin(*NULL_MARKERS), value)


def _is_numeric(kind: Column, value: Column) -> Column:
    return (kind == NUMBER) | ((kind == TEXT) & value.rlike(DECIMAL_PATTERN))


def _parse_long(value: Column) -> Column:
    """Parse an integer value as a decimal, because long ids lose precision as doubles."""
    return F.when(value.try_cast("double") % 1 == 0, value.try_cast("decimal(38, 0)"))


def _as_text(kind: Column, value: Column) -> Column:
    return F.when(kind == NUMBER, _parse_long(value).cast("string")).otherwise(
        _text(kind, value)
    )


def _serial_to_timestamp(serial: Column, date1904: Column) -> Column:
    # Excel's 1900 date system includes a nonexistent 29 February 1900, so earlier serials are off by one day.
    days = serial + F.when(date1904, _DAYS_TO_1904).when(
        (serial >= 1) & (serial < 60), 1
    ).otherwise(0)
    milliseconds = F.when(
        days.between(*_SERIAL_RANGE), F.rint(days * _MILLISECONDS_PER_DAY).cast("long")
    )
    return F.timestamp_add("MILLISECOND", milliseconds, midnight_literal(SERIAL_EPOCH))


def cell_to_text(cell: Column) -> Column:
    """Convert any cell to a string using text-column rules, falling back to its raw value. Error cells return null."""
    kind, value = cell["kind"], cell["value"]
    return F.coalesce(_as_text(kind, value), F.when(~kind.isin(TEXT, ERROR), value))


def read_cell(cell: Column, data_type: DataType, date1904: Column) -> Column:
    """Parse a cell as a string, long, double or date cell struct, according to `data_type`.

    Numeric types accept numbers stored as text. The string type accepts integers, such as phone numbers.
    """
    kind, value = cell["kind"], cell["value"]
    if data_type == schemas.TEXT:
        return _as_text(kind, value)
    if data_type == schemas.LONG:
        return F.when(_is_numeric(kind, value), _parse_long(value).try_cast("long"))
    number = value.try_cast("double")
    if data_type == schemas.DOUBLE:
        return F.when(_is_numeric(kind, value), number)
    if data_type == schemas.DATE_CELL:
        timestamp = F.when(kind == DATE_SERIAL, _serial_to_timestamp(number, date1904))
        timestamp = timestamp.when(kind == ISO_DATE, value.try_cast("timestamp_ntz"))
        return make_struct(
            num=F.when(kind == NUMBER, number), text=_text(kind, value), ts=timestamp
        )
    raise ValueError(f"cells cannot be read as {data_type.simpleString()}")
