"""The incrementally loaded sales fact table and the aggregates derived from it."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.functions.money import total
from tillbook.operators import reports, rfm
from tillbook.operators.cleaning import add_features, repair_sales, filter_valid_sales
from tillbook.operators.feeds import DIGEST_COLUMNS, drop_exact_duplicates, row_digest
from tillbook.operators.joins import is_broadcastable
from tillbook.operators.shaping import aggregate_by
from tillbook.operators.sifting import split_match_candidates
from tillbook.schemas import (
    DOUBLE,
    FACT,
    FEED,
    INT,
    LONG,
    MONEY_TOTAL,
    TEXT,
    TIMESTAMP,
    column_types,
    build_schema,
)
from tillbook.sinks.exports import FACT_PARTITIONS
from tillbook.sinks.tables import BatchTable, KeyedTable
from tillbook.storage import create_marker, exists, join_path, short_lived_stages
from tillbook.streaming.digests import DigestIndex

LEDGER_SCHEMA = build_schema(
    **column_types(FACT), **dict.fromkeys(DIGEST_COLUMNS, LONG)
)


@dataclass(frozen=True)
class IncrementalAggregate:
    """The definition of an aggregate table that can be updated from new fact rows alone."""

    name: str
    schema: StructType
    summarize: Callable[[DataFrame], DataFrame]
    combine: Callable[[DataFrame], DataFrame]
    snapshot_every: int = 1


def _aggregate_monthly_category_revenue(fact: DataFrame) -> DataFrame:
    return aggregate_by(
        fact,
        ["year", "month", "category"],
        revenue=total("revenue"),
        units_sold=total("quantity"),
        transactions=F.count("transaction_id"),
    )


def _merge_monthly_category_revenue(months: DataFrame) -> DataFrame:
    sums = [
        F.sum(name).alias(name) for name in ("revenue", "units_sold", "transactions")
    ]
    return months.groupBy("year", "month", "category").agg(*sums)


MONTHLY_GROWTH = IncrementalAggregate(
    "monthly_growth",
    build_schema(
        year=INT,
        month=INT,
        month_name=TEXT,
        revenue=MONEY_TOTAL,
        prev_revenue=MONEY_TOTAL,
        growth_pct=DOUBLE,
    ),
    summarize=lambda fact: reports.revenue_by(fact, "year", "month"),
    combine=lambda months: reports.with_month_over_month_growth(
        reports.revenue_by_month(months)
    ),
)
CATEGORY_REVENUE = IncrementalAggregate(
    "category_revenue",
    build_schema(
        year=INT,
        month=INT,
        category=TEXT,
        revenue=MONEY_TOTAL,
        units_sold=LONG,
        transactions=LONG,
    ),
    summarize=_aggregate_monthly_category_revenue,
    combine=_merge_monthly_category_revenue,
)
CUSTOMER_METRICS = IncrementalAggregate(
    "customer_metrics",
    build_schema(
        customer_id=LONG, last_purchase=TIMESTAMP, frequency=LONG, monetary=MONEY_TOTAL
    ),
    summarize=lambda fact: rfm.customer_totals(fact.filter(F.isnotnull("customer_id"))),
    combine=rfm.combine_totals,
    snapshot_every=16,
)


class SalesLedger:
    """A stored fact table whose contents do not depend on how raw rows are batched, ordered or duplicated.

    Each row stores a digest of its raw source row, so resent rows can be deduplicated at any later
    time without storing the raw contact details.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.table = BatchTable(
            spark, join_path(root, "sales_ledger"), LEDGER_SCHEMA, FACT_PARTITIONS
        )
        self.index = DigestIndex(spark, join_path(root, "sales_digests"), self.table)

    def read(self) -> DataFrame:
        """Return the fact rows without the digest columns."""
        return self.table.read().drop(*DIGEST_COLUMNS)

    def merge_first_load(self, raw_df: DataFrame, products: DataFrame | None) -> None:
        """Run the initial load of historical data. Once it has completed, later runs skip it."""
        marker_path = join_path(self.table.path, "_FIRST_LOAD")
        if not exists(self.spark, marker_path):
            self.merge(raw_df, products)
            create_marker(self.spark, marker_path)

    def merge(self, raw_df: DataFrame, products: DataFrame | None) -> None:
        """Clean and deduplicate raw rows tagged with their `source`, and append those not already in the ledger."""
        sales = filter_valid_sales(raw_df.select(*FEED.names, "source"))
        digest_exprs = row_digest(sales.schema, sales.columns)
        batch_id = self.table.last_batch() + 1
        with short_lived_stages():
            new_sales = drop_exact_duplicates(sales, sift=True).withColumns(
                digest_exprs
            )
            if batch_id:
                new_sales = new_sales.join(
                    self._seen(sales.withColumns(digest_exprs)),
                    list(DIGEST_COLUMNS),
                    "left_anti",
                )
            self.table.append(batch_id, add_features(repair_sales(new_sales, products)))

    def _seen(self, sales: DataFrame) -> DataFrame:
        """Return a superset of the stored digests that match `sales`."""
        stored_digests = self.index.near(
            repair_sales(
                sales.select("transaction_date", "transaction_id", *DIGEST_COLUMNS)
            )
        )
        if is_broadcastable(sales):
            # Broadcast a small batch to avoid shuffling the stored digests.
            return F.broadcast(
                stored_digests.join(
                    F.broadcast(sales.select(*DIGEST_COLUMNS)),
                    list(DIGEST_COLUMNS),
                    "left_semi",
                )
            )
        return split_match_candidates(stored_digests, sales, DIGEST_COLUMNS)[0]

    def table_of(self, aggregate: IncrementalAggregate) -> KeyedTable:
        """Return the table that stores an aggregate of this ledger."""
        path = join_path(self.root, aggregate.name)
        return KeyedTable(
            self.spark,
            path,
            aggregate.schema,
            aggregate.combine,
            aggregate.snapshot_every,
        )

    def refresh(self, aggregate: IncrementalAggregate) -> None:
        """Merge unprocessed batches into an aggregate table. Its version is the ID of the last batch it includes."""
        table = self.table_of(aggregate)
        version = table.version()
        latest_batch = self.table.last_batch()
        if version < latest_batch:
            table.upsert(
                latest_batch,
                aggregate.summarize(self.table.read(version + 1, latest_batch)),
            )


def compare_growth_reports(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the monthly growth report `after`, with each month labeled new, restated or same relative to `before`."""
    previous_revenue = before.select(
        "year", "month", F.col("revenue").alias("revenue_before")
    )
    change_type = (
        F.when(F.isnull("revenue_before"), "new")
        .when(F.col("revenue") != F.col("revenue_before"), "restated")
        .otherwise("same")
    )
    return after.join(F.broadcast(previous_revenue), ["year", "month"], "left").select(
        "year",
        "month",
        "revenue_before",
        "revenue",
        "prev_revenue",
        "growth_pct",
        change_type.alias("change"),
    )
