"""Profile raw and cleaned tables for nulls, duplicates, misspellings and out-of-range values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillbook.functions.columns import (
    ColumnOrName,
    alias_columns,
    explode_structs,
    quoted,
    make_struct,
)
from tillbook.functions.dates import normalize_date
from tillbook.functions.money import total
from tillbook.functions.text import CATEGORY_SPELLINGS, standardize_category
from tillbook.operators.cleaning import CONTACT_COLUMNS, TEXT_RULES
from tillbook.operators.feeds import (
    deduplicate_with_counts,
    normalize_missing_values,
    flatten_date_cell,
    union_sources,
)
from tillbook.operators.ordering import descending_order, top_k_per_group, with_position
from tillbook.operators.rejections import (
    RULE_COLUMNS,
    funnel_aggregates,
    funnel_from_counts,
)
from tillbook.operators.shaping import labels, union_by_name, append_null_row
from tillbook.storage import materialize

_CELL_COLUMNS = {
    "int_value": (IntegralType, "long"),
    "double_value": (FractionalType, "double"),
    "text_value": (StringType, "string"),
    "time_value": (TimestampNTZType, "timestamp_ntz"),
}


def _count_rows(df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    return df.groupBy(*keys).agg(F.count("*").alias("row_count"))


def _type_name(df: DataFrame) -> Column:
    """Return an expression that maps `column_name` to that column's data type in `df`."""
    names, types = zip(*df.dtypes)
    return F.map_from_arrays(F.lit(list(names)), F.lit(list(types)))[
        F.col("column_name")
    ].alias("data_type")


def _duplicate_count_aggregates() -> list[Column]:
    return [
        total("copies").alias("row_count"),
        total(F.col("copies") - 1).alias("duplicate_rows"),
    ]


def count_duplicates(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count total and duplicate rows. Three identical rows count as two `duplicate_rows`."""
    return (
        deduplicate_with_counts(df, keep=by)
        .groupBy(*by)
        .agg(*_duplicate_count_aggregates())
    )


def count_nulls(
    df: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per column with its count of missing values: nulls, NaNs and empty date structs."""
    columns = [quoted(name) for name in columns or df.columns if name not in by]
    counts = (
        normalize_missing_values(df)
        .groupBy(*by)
        .agg(*(F.expr(f"count_if({name} IS NULL) {name}") for name in columns))
    )
    return counts.unpivot(list(by), columns, "column_name", "null_count")


def _with_missing_flags(df: DataFrame) -> DataFrame:
    """Add `_missing`, a bit string with a 1 for each missing value. Keeping it through deduplication avoids a second scan."""
    flags = " || ".join(
        f"if({quoted(column)} IS NULL, '1', '0')" for column in df.columns
    )
    return normalize_missing_values(df).withColumn("_missing", F.expr(flags))


def _profile_from_patterns(
    pattern_counts: DataFrame, df: DataFrame, source_name: str
) -> DataFrame:
    is_missing = F.substring("_missing", F.col("place") + 1, 1) == "1"
    return (
        append_null_row(pattern_counts)
        .select("*", F.posexplode(F.lit(df.columns)).alias("place", "column_name"))
        .groupBy(F.lit(source_name).alias("source"), "column_name", _type_name(df))
        .agg(
            total(F.when(is_missing, F.col("row_count"))).alias("null_count"),
            total("row_count").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
            total("duplicate_rows").alias("duplicate_rows"),
        )
    )


def profile_table(df: DataFrame, source_name: str) -> DataFrame:
    """Return one row per column with its type and null count, plus the table's row, column and duplicate counts."""
    return _profile_from_patterns(
        count_duplicates(_with_missing_flags(df), by=["_missing"]), df, source_name
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run `profile_table` on each named table and union the results."""
    return union_by_name(profile_table(df, name) for name, df in tables.items())


def build_profiles_and_funnel(
    feeds: Mapping[str, DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Compute the results of both `profile_tables` and `cleaning_funnel` in a single pass over the feeds."""
    flagged = union_sources(
        {name: _with_missing_flags(df) for name, df in feeds.items()}
    )
    deduplicated = deduplicate_with_counts(
        flagged, keep=["source", "_missing", *RULE_COLUMNS]
    )
    counts = materialize(
        deduplicated.groupBy("source", "_missing").agg(
            *_duplicate_count_aggregates(), *alias_columns(funnel_aggregates())
        )
    )
    profiles = union_by_name(
        _profile_from_patterns(
            counts.filter(F.col("source") == name).drop("source"), df, name
        )
        for name, df in feeds.items()
    )
    return profiles, funnel_from_counts(counts)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's type and exact row, null and distinct counts, computed in a single pass.

    Values are unpivoted into one column per data type, which is far narrower than one per source column.
    """
    column_types = dict(df.dtypes)
    slot_by_type = {
        data_type: f"slot_{index}"
        for index, data_type in enumerate(dict.fromkeys(column_types.values()))
    }

    def make_cell_struct(name: str) -> Column:
        slot_values = {
            slot: name if data_type == column_types[name] else F.lit(None)
            for data_type, slot in slot_by_type.items()
        }
        return make_struct(
            column_name=F.lit(name), missing=F.isnull(name), **slot_values
        )

    cells = df.select(explode_structs(map(make_cell_struct, column_types)))
    frequencies = union_by_name(
        [
            _count_rows(cells, *cells.columns),
            labels(df.sparkSession, "column_name", df.columns),
        ]
    )
    aggregates = {
        "row_count": total("row_count"),
        "null_count": total(F.when(F.col("missing"), F.col("row_count"))),
        "distinct_count": F.count_if(~F.col("missing")),
    }
    return (
        frequencies.groupBy("column_name")
        .agg(*alias_columns(aggregates))
        .select("column_name", _type_name(df), *aggregates)
    )


def count_by_value(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the `row_count` for each distinct value of a column, including null."""
    return _count_rows(df, *by, column)


def value_counts(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the frequency table of a categorical column, excluding nulls and ranked by descending count."""
    counts = count_by_value(df.filter(F.isnotnull(column)), column, by)
    return with_position(counts, descending_order("row_count", column), by)


def preview(df: DataFrame, columns: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first `n` rows of `columns`, sorted with nulls last so the result is independent of file order."""
    return top_k_per_group(
        df.select(*columns), n, [F.asc_nulls_last(name) for name in columns]
    ).select("position", *columns)


def unpivot_to_cells(df: DataFrame, dataset: str) -> DataFrame:
    """Unpivot to one row per `position` and remaining column, so tables with different schemas can be unioned.

    Each value, and each field of a date struct, goes in the output column for its data type.
    """

    def make_cell_struct(field: StructField) -> Column:
        value = F.col(quoted(field.name))
        is_struct = isinstance(field.dataType, StructType)
        typed_values = (
            [(value[subfield.name], subfield.dataType) for subfield in field.dataType]
            if is_struct
            else [(value, field.dataType)]
        )
        output_columns = {
            name: next(
                (
                    column
                    for column, data_type in typed_values
                    if isinstance(data_type, base_type)
                ),
                F.lit(None),
            ).cast(target_type)
            for name, (base_type, target_type) in _CELL_COLUMNS.items()
        }
        return make_struct(column_name=F.lit(field.name), **output_columns)

    cells = explode_structs(
        make_cell_struct(field) for field in df.schema if field.name != "position"
    )
    return df.select(F.lit(dataset).alias("dataset"), "position", cells)


def _quantity_violation_aggregates() -> list[Column]:
    return [
        F.count_if(F.col("quantity") < 0).alias("negative_quantities"),
        F.count_if(F.col("quantity") == 0).alias("zero_quantities"),
    ]


def count_quantity_violations(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count rows with a negative quantity and rows with a zero quantity."""
    return df.groupBy(*by).agg(*_quantity_violation_aggregates())


def summarize_quality_issues(raw_df: DataFrame) -> DataFrame:
    """Return one row per source with a count for each known data quality issue."""
    date_struct = F.col("transaction_date")
    date_encoding = F.coalesce(
        *(
            F.when(F.isnotnull(date_struct[field]), field)
            for field in ("num", "text", "ts")
        )
    )
    aggregates = [
        F.count_if(F.isnull("price")).alias("missing_prices"),
        *_quantity_violation_aggregates(),
        F.count_distinct("category").alias("category_spellings"),
        F.count_if(date_encoding == "num").alias("serial_dates"),
        F.count_if(date_encoding == "text").alias("text_dates"),
        F.count_if(date_encoding == "ts").alias("datetime_dates"),
        F.count(F.coalesce(*CONTACT_COLUMNS)).alias("contact_rows"),
    ]
    issues = normalize_missing_values(raw_df).groupBy("source").agg(*aggregates)
    duplicate_id_counts = (
        _count_rows(
            raw_df.filter(F.isnotnull("transaction_id")), "source", "transaction_id"
        )
        .groupBy("source")
        .agg(F.count_if(F.col("row_count") > 1).alias("repeated_ids"))
    )
    joined = issues.join(F.broadcast(duplicate_id_counts), "source", "left").fillna(
        0, ["repeated_ids"]
    )
    return joined.select(*issues.columns[:-1], "repeated_ids", "contact_rows")


def profile_date_parsing(raw_df: DataFrame) -> DataFrame:
    """Return each distinct raw date with its parsed timestamp, or null if it cannot be parsed."""
    raw_dates = normalize_missing_values(
        flatten_date_cell(raw_df.select("transaction_date"))
    )
    parsed_date = normalize_date(
        make_struct(num="date_num", text="date_text", ts="date_ts")
    )
    return _count_rows(raw_dates, *raw_dates.columns).select(
        *raw_dates.columns, parsed_date.alias("transaction_date"), "row_count"
    )


def category_spellings(raw_df: DataFrame) -> DataFrame:
    """Return each source's category spellings with their standardized category and whether they are mapped."""
    known_spellings = [
        spelling for spellings in CATEGORY_SPELLINGS.values() for spelling in spellings
    ]
    return count_by_value(raw_df, "category", by=["source"]).select(
        "source",
        F.col("category").alias("raw_category"),
        standardize_category("category").alias("category"),
        F.coalesce(F.col("category").isin(known_spellings), F.lit(False)).alias(
            "is_mapped"
        ),
        "row_count",
    )


def profile_text_cleaning(raw_df: DataFrame) -> DataFrame:
    """Return each distinct non-null value of the `TEXT_RULES` columns with its cleaned form."""
    raw_values = raw_df.unpivot(
        [], list(TEXT_RULES), "column_name", "raw_value"
    ).filter(F.isnotnull("raw_value"))
    cleaned_values = (
        F.when(F.col("column_name") == name, rule("raw_value"))
        for name, rule in TEXT_RULES.items()
    )
    return count_by_value(raw_values, "raw_value", by=["column_name"]).select(
        "column_name",
        "raw_value",
        F.coalesce(*cleaned_values).alias("clean_value"),
        "row_count",
    )
