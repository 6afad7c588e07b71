"""Spreadsheet date parsing and calendar features. All functions are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

from tillbook.functions.columns import ColumnOrName, as_column
from tillbook.schemas import DATE_CELL

# The epoch of spreadsheet serial dates, and the valid ranges for serials and calendar dates.
SERIAL_EPOCH = date(1899, 12, 30)
MIN_SERIAL, MAX_SERIAL = -81182, 106751
EARLIEST_DAY = "1677-09-22"
LATEST_DAY = "2262-04-11"

MONTH_DAY_YEAR_PATTERN = r"\A[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}\z"

MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
WEEKEND_DAYS = ("Saturday", "Sunday")

_UNIX_EPOCH_SERIAL = (date(1970, 1, 1) - SERIAL_EPOCH).days


def serial_to_date(serial: ColumnOrName) -> Column:
    """Convert a spreadsheet serial to a date, truncating toward zero. Out-of-range values return null."""
    serial = as_column(serial)
    in_range = (serial > MIN_SERIAL - 1) & (serial < MAX_SERIAL + 1)
    return F.when(
        in_range, F.date_from_unix_date(serial.cast("int") - _UNIX_EPOCH_SERIAL)
    )


def text_to_date(text: ColumnOrName) -> Column:
    """Parse a dash-separated month-day-year string. Other formats and out-of-range dates return null."""
    year_first = F.concat_ws(
        "-", F.substring_index(text, "-", -1), F.substring_index(text, "-", 2)
    )
    parsed = year_first.try_cast("date")
    return F.when(
        as_column(text).rlike(MONTH_DAY_YEAR_PATTERN)
        & parsed.between(EARLIEST_DAY, LATEST_DAY),
        parsed,
    )


def as_date_cell(value: ColumnOrName, dtype: DataType) -> Column:
    """Wrap a numeric, string, date or timestamp column of type `dtype` in a `DATE_CELL` struct."""
    target_field = (
        "num"
        if isinstance(dtype, NumericType)
        else "text" if isinstance(dtype, StringType) else "ts"
    )
    fields = [
        as_column(value) if name == target_field else F.lit(None)
        for name in DATE_CELL.names
    ]
    return F.struct(*fields).cast(DATE_CELL)


def normalize_date(cell: ColumnOrName) -> Column:
    """Convert a date cell to a timestamp using its first populated field, with no fallback if parsing fails."""
    cell = as_column(cell)
    serial, text = cell["num"], cell["text"]
    return (
        F.when(
            F.isnotnull(serial) & ~F.isnan(serial),
            serial_to_date(serial).cast("timestamp_ntz"),
        )
        .when(F.isnotnull(text), text_to_date(text).cast("timestamp_ntz"))
        .otherwise(cell["ts"])
    )


def midnight_literal(day: date) -> Column:
    """Return a `timestamp_ntz` literal for the start of the given day."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def date_parts(moment: ColumnOrName) -> dict[str, Column]:
    """Extract the calendar year, month and quarter."""
    return {
        "year": F.year(moment),
        "month": F.month(moment),
        "quarter": F.quarter(moment),
    }


def _name_at(names: tuple[str, ...], index: Column) -> Column:
    return F.get(F.split(F.lit(" ".join(names)), " "), index)


def month_name(month: ColumnOrName) -> Column:
    """Map month numbers 1 to 12 to `Jan` through `Dec`."""
    return _name_at(MONTH_NAMES, as_column(month) - 1)


def day_name(weekday: ColumnOrName) -> Column:
    """Map weekday numbers 0 to 6 to `Monday` through `Sunday`."""
    return _name_at(DAY_NAMES, as_column(weekday))


def date_names(moment: ColumnOrName) -> dict[str, Column]:
    """Return the abbreviated month name and the full day name."""
    return {
        "month_name": month_name(F.month(moment)),
        "day_of_week": day_name(F.weekday(moment)),
    }


def is_weekend(day_of_week: ColumnOrName) -> Column:
    """Return true for Saturday and Sunday, and false for anything else, including null."""
    return F.coalesce(as_column(day_of_week).isin(*WEEKEND_DAYS), F.lit(False))


def weekend_label(flag: ColumnOrName) -> Column:
    """Return `Weekend` where the flag is true, otherwise `Weekday`."""
    return F.when(as_column(flag), "Weekend").otherwise("Weekday")


def period_label(year: ColumnOrName = "year", month: ColumnOrName = "month") -> Column:
    """Format a year and month as, for example, `2024-03`. Returns null if either is null."""
    return F.concat(F.lpad(year, 4, "0"), F.lit("-"), F.lpad(month, 2, "0"))


def hour_start(moment: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour. Avoids `date_trunc`, which converts through the session time zone."""
    return F.timestamp_add(
        "HOUR", F.hour(moment), F.to_date(moment).cast("timestamp_ntz")
    )


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count complete 24-hour periods from `start` to `end`, rather than calendar day boundaries."""
    return F.extract(F.lit("DAY"), as_column(end) - as_column(start)).cast("long")


def is_day_month_swappable(moment: ColumnOrName) -> Column:
    """Return true where swapping the day and month produces a different valid date."""
    return (F.day(moment) <= 12) & (F.day(moment) != F.month(moment))


def swap_day_and_month(moment: ColumnOrName) -> Column:
    """Swap the day and month, preserving the time of day. Returns null unless `is_day_month_swappable`."""
    swapped_date = F.make_date(
        F.year(moment), F.least(F.day(moment), F.lit(12)), F.month(moment)
    )
    return F.when(
        is_day_month_swappable(moment),
        F.timestamp_add("DAY", F.datediff(swapped_date, moment), moment),
    )
