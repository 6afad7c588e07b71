"""Read tables from a landing folder, where each is stored as `<name>.parquet`: a single file or a directory."""

from collections.abc import Collection, Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField, StructType

from tillbook import schemas
from tillbook.functions.columns import quoted
from tillbook.functions.dates import as_date_cell
from tillbook.operators.extras import RESERVED_HEADERS, pack_extras
from tillbook.operators.feeds import union_sources
from tillbook.session import run_concurrently
from tillbook.storage import is_file, join_path, literal_path

TABLE_SCHEMAS = {
    **dict.fromkeys(schemas.FEED_NAMES, schemas.FEED),
    schemas.PRODUCT_SHEET_NAME: schemas.PRODUCT_SHEET,
    "product_updates": schemas.PRODUCT_UPDATES,
    "feed_arrivals": schemas.ARRIVALS,
    "workbooks": schemas.WORKBOOKS,
}
OPTIONAL_COLUMNS = {schemas.PRODUCT_SHEET_NAME: ("product_name", "category")}

# The file stream source ignores files older than maxFileAge. Late-arriving files must never be skipped.
UNLIMITED_FILE_AGE = "36500d"


def table_path(folder: str, name: str) -> str:
    """Return the path of a table in a landing folder."""
    return join_path(folder, f"{name}.parquet")


def _nan_to_null(field: StructField) -> Column:
    """Return the column with NaN replaced by null, since some tools write missing values as NaN."""
    value = F.col(quoted(field.name))
    return (
        F.when(~F.isnan(value), value)
        if isinstance(field.dataType, (DoubleType, FloatType))
        else value
    )


def conform_to_schema(
    df: DataFrame,
    schema: StructType,
    name: str,
    optional: Collection[str] = (),
    extra_columns: Iterable[Column] = (),
) -> DataFrame:
    """Validate `df` against a schema, select and cast the schema's columns, and append any `extra_columns`.

    Missing `optional` columns are filled with null.
    """
    schemas.validate_schema(df, schema, name, optional)
    actual_types = schemas.column_types(df.schema)
    columns = []
    for column, expected_type in schemas.column_types(schema).items():
        if column not in actual_types:
            columns.append(F.lit(None).cast(expected_type).alias(column))
        elif column == "quantity":
            columns.append(
                _nan_to_null(df.schema[column]).cast(expected_type).alias(column)
            )
        elif actual_types[column].simpleString() == expected_type.simpleString():
            columns.append(column)
        elif expected_type == schemas.DATE_CELL:
            columns.append(as_date_cell(column, actual_types[column]).alias(column))
        else:
            columns.append(F.col(column).cast(expected_type))
    return df.select(*columns, *extra_columns)


def read_landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a raw landing table without validation or casting."""
    return spark.read.parquet(literal_path(table_path(folder, name)))


def read_raw_tables(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read raw tables, keyed by name. Schema inference triggers a Spark job, so they are read concurrently."""
    return run_concurrently(
        spark, {name: partial(read_landed, spark, folder, name) for name in names}
    )


def _conform_table(
    name: str,
    raw_tables: Mapping[str, DataFrame],
    allow_missing: bool,
    *extra_columns: Column,
) -> DataFrame:
    schema = schemas.widen_schema(
        TABLE_SCHEMAS[name], (df.schema for df in raw_tables.values())
    )
    optional = schema.names if allow_missing else OPTIONAL_COLUMNS.get(name, ())
    return conform_to_schema(raw_tables[name], schema, name, optional, extra_columns)


def conform_tables(
    raw_tables: Mapping[str, DataFrame], allow_missing: bool = False
) -> dict[str, DataFrame]:
    """Conform raw tables to their schemas. Missing columns and incompatible types raise before any row is read.

    IDs may also be strings and quantities may be fractional; see `schemas.widen_schema`.
    """
    return {
        name: _conform_table(name, raw_tables, allow_missing) for name in raw_tables
    }


def read_tables(
    spark: SparkSession, folder: str, *names: str, allow_missing: bool = False
) -> dict[str, DataFrame]:
    """Read several tables, keyed by name, and conform them with `conform_tables`."""
    return conform_tables(read_raw_tables(spark, folder, names), allow_missing)


def read_table(
    spark: SparkSession, folder: str, name: str, allow_missing: bool = False
) -> DataFrame:
    """Read a single table and conform it to its schema, like `read_tables`."""
    return _conform_table(name, {name: read_landed(spark, folder, name)}, allow_missing)


def read_with_extras(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return the union of all feeds with `source` and `extras`, the product sheet, and the sorted extra headers."""
    raw_tables = read_raw_tables(
        spark, folder, (*schemas.FEED_NAMES, schemas.PRODUCT_SHEET_NAME)
    )
    feeds, extra_headers = {}, set()
    for name in schemas.FEED_NAMES:
        extra_fields = [
            field
            for field in raw_tables[name].schema
            if field.name.lower() not in RESERVED_HEADERS
        ]
        feeds[name] = _conform_table(
            name,
            raw_tables,
            False,
            pack_extras({field.name: _nan_to_null(field) for field in extra_fields}),
        )
        extra_headers.update(field.name for field in extra_fields)
    return (
        union_sources(feeds),
        _conform_table(schemas.PRODUCT_SHEET_NAME, raw_tables, False),
        sorted(extra_headers),
    )


def read_feeds(
    spark: SparkSession, folder: str, allow_missing: bool = False
) -> dict[str, DataFrame]:
    """Read the transaction feeds, keyed by name."""
    return read_tables(spark, folder, *schemas.FEED_NAMES, allow_missing=allow_missing)


def read_products(spark: SparkSession, folder: str) -> DataFrame:
    """Read the product sheet."""
    return read_table(spark, folder, schemas.PRODUCT_SHEET_NAME)


def stream_table(
    spark: SparkSession, folder: str, name: str, max_files: int = 0
) -> DataFrame:
    """Read a table as a file stream, with at most `max_files` files per micro-batch (0 means no limit)."""
    path = literal_path(table_path(folder, name))
    if is_file(spark, table_path(folder, name)):
        # The file stream source requires a directory or a glob, so match a single file with a glob.
        path = join_path(literal_path(folder), f"{{{name}.parquet}}")
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxFileAge", UNLIMITED_FILE_AGE
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)
