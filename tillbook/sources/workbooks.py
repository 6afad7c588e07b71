"""Validate uploaded XLSX workbooks in bulk and read their sheets as typed rows.

XLSX files are not splittable, so each is parsed by a single task; parallelism comes from the number of uploads.
`unpack` is the only step that runs Python on the executors. Its output feeds `validate`, `transactions` and
`products`, so materialize it when using more than one of them.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook import schemas
from tillbook.functions.cells import read_cell, cell_to_text
from tillbook.functions.columns import count_true, make_struct
from tillbook.operators.extras import (
    EXTRAS_COLUMN,
    RESERVED_HEADERS,
    extras_from_entries,
)
from tillbook.operators.joins import lookup
from tillbook.operators.ordering import with_row_number
from tillbook.operators.shaping import repartition_if_small
from tillbook.sources import xlsx
from tillbook.sources.tables import read_table, table_path
from tillbook.storage import exists, list_input_paths, literal_path, materialize

# Pickle the module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(xlsx)

STATUS_OK = "ok"

REQUIRED_COLUMNS = {
    schemas.PRODUCT_SHEET_NAME: ["product_id", "price"],
    **dict.fromkeys(schemas.FEED_NAMES, schemas.FEED.names),
}
ROW_COUNT_NAMES = dict(
    zip(REQUIRED_COLUMNS, ("product_rows", "feed1_rows", "feed2_rows"))
)


def _validation_status(required: Mapping[str, Sequence[str]]) -> Column:
    def any_missing(expected: Iterable[str], actual: Column) -> Column:
        return F.array_size(F.array_except(F.lit(list(expected)), actual)) > 0

    missing_column_flags = [
        any_missing(columns, F.col("sheets")[sheet]["header"])
        for sheet, columns in required.items()
    ]
    return (
        F.when(F.isnotnull("error"), "unreadable")
        .when(any_missing(required, F.map_keys("sheets")), "missing_sheet")
        .when(count_true(missing_column_flags) > 0, "missing_column")
        .otherwise(STATUS_OK)
    )


def unpack(
    uploads: DataFrame,
    required: Mapping[str, Sequence[str]] = REQUIRED_COLUMNS,
    emit: Collection[str] | None = None,
) -> DataFrame:
    """Parse the `required` sheets into bounded-size parts of cells, each tagged with its workbook's `status`.

    `emit` lists the sheets whose cells are returned. The others are only validated and counted.
    """
    uploads = repartition_if_small(
        uploads.select("workbook_id", "file_name", "content"),
        "workbook_id",
        "file_name",
    )
    parse_batches = partial(
        xlsx.unpack_workbooks,
        sheets=list(required),
        emit=set(required if emit is None else emit),
    )
    return uploads.mapInArrow(
        parse_batches, from_arrow_schema(xlsx.PARTS_SCHEMA)
    ).withColumn("status", _validation_status(required))


@dataclass(frozen=True)
class UploadTable:
    """Uploaded workbooks stored as rows of a landing table."""

    uploads: DataFrame

    def unpack(self, **options) -> DataFrame:
        """Parse the workbooks into parts, forwarding `options` to the module-level `unpack`."""
        return unpack(self.uploads, **options)

    def without(self, excluded_df: DataFrame) -> DataFrame:
        """Return the uploads whose `workbook_id` is not in `excluded_df`."""
        return lookup(
            self.uploads,
            excluded_df.select("workbook_id"),
            ["workbook_id"],
            "left_anti",
        )


class UploadFolder:
    """The `.xlsx` files found recursively under a folder, assigned IDs from 1 in path order.

    Files are keyed by path until they are parsed, which avoids shuffling their binary content to join on the IDs.
    """

    def __init__(self, spark: SparkSession, folder: str):
        options = {"pathGlobFilter": "*.{xlsx,XLSX}", "recursiveFileLookup": True}
        files = spark.read.load(literal_path(folder), "binaryFile", **options)
        self.numbers = materialize(
            with_row_number(list_input_paths(files), ["path"], "workbook_id")
        )
        if self.numbers.isEmpty():
            raise FileNotFoundError(f"{folder} holds no workbooks")
        contents = files.select(F.input_file_name().alias("path"), "content")
        # Spark's scan skips empty files, which must be reported too.
        empty_files = self.numbers.join(contents, "path", "left_anti").select(
            "path", F.lit(b"").alias("content")
        )
        self.files = contents.union(empty_files)

    def unpack(self, **options) -> DataFrame:
        """Parse the workbooks into parts, forwarding `options` to the module-level `unpack`."""
        parts = unpack(
            self.files.selectExpr("0L AS workbook_id", "path AS file_name", "content"),
            **options,
        )
        parts_with_ids = (
            parts.drop("workbook_id")
            .withColumnRenamed("file_name", "path")
            .join(self.numbers, "path")
        )
        file_name = F.url_decode(
            F.replace(F.substring_index("path", "/", -1), F.lit("+"), F.lit("%2B"))
        )
        return parts_with_ids.withColumn("file_name", file_name).select(*parts.columns)

    def without(self, excluded_df: DataFrame) -> DataFrame:
        """Return the `path` and `content` of the files whose `workbook_id` is not in `excluded_df`."""
        excluded_paths = materialize(
            self.numbers.join(excluded_df, "workbook_id", "left_semi")
        )
        return lookup(self.files, excluded_paths, ["path"], "left_anti")


def read_uploads(spark: SparkSession, folder: str) -> UploadTable | UploadFolder:
    """Read a folder's `workbooks` table, falling back to its XLSX files if the table does not exist."""
    if exists(spark, table_path(folder, "workbooks")):
        return UploadTable(read_table(spark, folder, "workbooks"))
    return UploadFolder(spark, folder)


def validate(parts: DataFrame) -> DataFrame:
    """Return one row per workbook with its status, its row counts if valid, and the `error` if unreadable."""
    row_counts = [
        F.when(F.col("status") == STATUS_OK, F.col("sheets")[sheet]["row_count"]).alias(
            name
        )
        for sheet, name in ROW_COUNT_NAMES.items()
    ]
    return parts.where(F.col("part") == 0).select(
        "workbook_id", "file_name", "status", *row_counts, "error"
    )


def rejected(parts: DataFrame) -> DataFrame:
    """Return the workbooks that failed validation, with the rejection reason."""
    return (
        validate(parts)
        .where(F.col("status") != STATUS_OK)
        .drop(*ROW_COUNT_NAMES.values())
    )


def _filter_extra_headers(header: Column) -> Column:
    return F.filter(
        F.array_distinct(header),
        lambda column_name: ~F.lower(column_name).isin(RESERVED_HEADERS),
    )


def collect_extra_headers(parts: DataFrame) -> list[str]:
    """Collect the sorted, distinct headers of the extra columns in the feed sheets of valid workbooks."""
    headers = F.concat(
        *(F.col("sheets")[sheet]["header"] for sheet in schemas.FEED_NAMES)
    )
    valid_workbooks = parts.where((F.col("part") == 0) & (F.col("status") == STATUS_OK))
    return sorted(
        row[0]
        for row in valid_workbooks.select(F.explode(_filter_extra_headers(headers)))
        .distinct()
        .collect()
    )


def read_sheets(
    parts: DataFrame, sheets: Sequence[str], schema: StructType, extras: bool = False
) -> DataFrame:
    """Read the given sheets of valid workbooks as typed rows, with `workbook_id`, `sheet` and `row_no`.

    Columns are matched to `schema` by header, using the first of any duplicate headers. Missing columns are null.
    If `extras` is set, cells under non-reserved headers are packed into a trailing `extras` column.
    """
    header = F.expr("sheets[sheet].header")
    columns_by_type: dict[DataType, list[str]] = {}
    for field in schema:
        columns_by_type.setdefault(field.dataType, []).append(field.name)

    # Parse all columns of a type in one array transform: per-column codegen would be too large for the JVM to compile.
    def find_positions(names: Sequence[str]) -> Column:
        return F.array(*(F.array_position(header, name) for name in names)).cast(
            "array<int>"
        )

    def parse_values(data_type: DataType) -> Column:
        return F.transform(
            data_type.typeName(),
            lambda position: read_cell(
                F.get("cells", position - 1), data_type, F.col("date1904")
            ),
        )

    def build_extra_entry(column_name: Column) -> Column:
        position = F.array_position(header, column_name).cast("int")
        return make_struct(
            header=column_name, value=cell_to_text(F.get("cells", position - 1))
        )

    extra_columns = (
        {
            EXTRAS_COLUMN: extras_from_entries(
                F.transform(_filter_extra_headers(header), build_extra_entry)
            )
        }
        if extras
        else {}
    )
    column_exprs = [
        f"{field.dataType.typeName()}[{columns_by_type[field.dataType].index(field.name)}]"
        for field in schema
    ]
    return (
        # Use a single predicate so the status is evaluated even for parts with no sheet; `read_workbooks` relies on this.
        parts.where(F.when(F.col("status") == STATUS_OK, F.col("sheet")).isin(*sheets))
        .withColumns(
            {
                data_type.typeName(): find_positions(names)
                for data_type, names in columns_by_type.items()
            }
        )
        .selectExpr("* EXCEPT (rows)", "inline(rows)")
        .withColumns(
            {
                data_type.typeName(): parse_values(data_type)
                for data_type in columns_by_type
            }
            | extra_columns
        )
        .selectExpr("workbook_id", "sheet", "row_no", *column_exprs, *extra_columns)
        .toDF("workbook_id", "sheet", "row_no", *schema.names, *extra_columns)
    )


def read_workbooks(
    spark: SparkSession, folder: str, sheets: Sequence[str], schema: StructType
) -> DataFrame:
    """Read the named sheets of a folder's workbooks as typed rows. Any invalid workbook fails the job."""
    parts = read_uploads(spark, folder).unpack(
        required=dict.fromkeys(sheets, schema.names)
    )
    validation_error = F.raise_error(F.concat_ws(": ", "file_name", "status", "error"))
    return read_sheets(
        parts.withColumn(
            "status",
            F.when(F.col("status") == STATUS_OK, STATUS_OK).otherwise(validation_error),
        ),
        sheets,
        schema,
    )


def transactions(parts: DataFrame, extras: bool = False) -> DataFrame:
    """Return the raw feed rows of valid workbooks, with `workbook_id`, `source` sheet and `row_no` for lineage."""
    return read_sheets(
        parts, schemas.FEED_NAMES, schemas.FEED, extras
    ).withColumnRenamed("sheet", "source")


def products(parts: DataFrame) -> DataFrame:
    """Return the product rows of valid workbooks, with the `workbook_id` and `row_no` used to resolve list prices."""
    return read_sheets(parts, [schemas.PRODUCT_SHEET_NAME], schemas.PRODUCT).drop(
        "sheet"
    )
