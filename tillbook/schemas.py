"""Schema definitions for input and stored tables, and input schema validation."""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FractionalType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

FEED_NAMES = ("retail_data1", "retail_data2")
PRODUCT_SHEET_NAME = "product_details"

LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampNTZType()

# Store monetary values as exact decimals so that sums do not depend on how rows are partitioned.
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def column_types(
    schema: StructType, without: Collection[str] = ()
) -> dict[str, DataType]:
    """Map column names to data types for use with `build_schema`, excluding the columns in `without`."""
    return {field.name: field.dataType for field in schema if field.name not in without}


# A spreadsheet date cell, which may hold a serial day number, a string or a native datetime.
DATE_CELL = build_schema(num=DOUBLE, text=TEXT, ts=TIMESTAMP)

FEED = build_schema(
    transaction_id=LONG,
    customer_id=LONG,
    customer_name=TEXT,
    product_id=LONG,
    product_name=TEXT,
    category=TEXT,
    price=DOUBLE,
    quantity=LONG,
    discount=DOUBLE,
    transaction_date=DATE_CELL,
    payment_status=TEXT,
    payment_method=TEXT,
    purchase_location=TEXT,
    city=TEXT,
    email=TEXT,
    phone=TEXT,
)

PRODUCT = build_schema(product_id=LONG, product_name=TEXT, category=TEXT, price=DOUBLE)
PRODUCT_SHEET = build_schema(row_no=LONG, **column_types(PRODUCT))
PRODUCT_UPDATES = build_schema(
    update_id=LONG, changed_at=TIMESTAMP, **column_types(PRODUCT)
)
ARRIVALS = build_schema(
    arrival_id=LONG, received_at=TIMESTAMP, source=TEXT, **column_types(FEED)
)
WORKBOOKS = build_schema(
    workbook_id=LONG, file_name=TEXT, received_at=TIMESTAMP, content=BinaryType()
)

# A feed row with its date struct flattened into three columns, plus lineage columns (workbook, sheet and row).
_DATE_COLUMN_INDEX = FEED.names.index("transaction_date")
WORKBOOK_ROWS = build_schema(
    workbook_id=LONG,
    source=TEXT,
    row_no=LONG,
    **column_types(FEED[:_DATE_COLUMN_INDEX]),
    **{
        f"date_{name}": data_type for name, data_type in column_types(DATE_CELL).items()
    },
    **column_types(FEED[_DATE_COLUMN_INDEX + 1 :]),
)
WORKBOOK_PRODUCTS = build_schema(workbook_id=LONG, **column_types(PRODUCT_SHEET))

FACT = build_schema(
    **(
        column_types(FEED, without=("email", "phone")) | {"transaction_date": TIMESTAMP}
    ),
    source=TEXT,
    email_masked=TEXT,
    phone_masked=TEXT,
    revenue=MONEY,
    year=INT,
    month=INT,
    month_name=TEXT,
    quarter=INT,
    day_of_week=TEXT,
    is_weekend=BOOLEAN,
)

ID_COLUMNS = ("transaction_id", "customer_id", "product_id")


def widen_schema(schema: StructType, input_schemas: Iterable[StructType]) -> StructType:
    """Widen each ID column to string if any input has it as a string, and quantity to double if any is fractional.

    Tables used together must have matching types; otherwise comparing their IDs would implicitly cast `007` to 7.
    """
    columns = column_types(schema)
    for name, data_type in (
        column
        for input_schema in input_schemas
        for column in column_types(input_schema).items()
        if column[0] in columns
    ):
        if name in ID_COLUMNS and data_type == TEXT:
            columns[name] = TEXT
        elif name == "quantity" and isinstance(data_type, FractionalType):
            columns[name] = DOUBLE
    return build_schema(**columns)


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an incompatible type."""


def _is_compatible_type(actual_type: DataType, expected_type: DataType) -> bool:
    if actual_type.simpleString() == expected_type.simpleString():
        return True
    if expected_type == DATE_CELL:
        return isinstance(
            actual_type, (NumericType, StringType, DateType, TimestampNTZType)
        )
    if expected_type in (LONG, TEXT):
        return isinstance(actual_type, IntegralType)
    return expected_type == DOUBLE and isinstance(actual_type, NumericType)


def validate_schema(
    df: DataFrame, schema: StructType, table_name: str, optional: Collection[str] = ()
) -> None:
    """Validate `df` against `schema`, raising `SchemaError` listing all missing required or incompatible columns."""
    actual_types = column_types(df.schema)
    errors = []
    for name, expected_type in column_types(schema).items():
        if name not in actual_types:
            if name not in optional:
                errors.append(f"{name} is missing")
        elif not _is_compatible_type(actual_types[name], expected_type):
            errors.append(
                f"{name} is {actual_types[name].simpleString()}, expected {expected_type.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
