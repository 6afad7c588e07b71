"""Match failed payments to their successful retries."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tillbook.operators.cleaning import STATUS_FAILED, STATUS_SUCCESSFUL, has_status
from tillbook.operators.joins import as_of_join, lookup
from tillbook.schemas import LONG, TEXT, TIMESTAMP, build_schema
from tillbook.sinks.tables import BatchTable, KeyedTable
from tillbook.storage import join_path

RETRY_WINDOW_DAYS = 1
PAYMENT_KEY = ("source", "transaction_id")

ATTEMPT_SCHEMA = build_schema(
    arrival_id=LONG,
    source=TEXT,
    transaction_id=LONG,
    payment_status=TEXT,
    received_at=TIMESTAMP,
    day=DateType(),
)
FAILURE_SCHEMA = build_schema(
    arrival_id=LONG,
    source=TEXT,
    transaction_id=LONG,
    failed_at=TIMESTAMP,
    recovered_at=TIMESTAMP,
)


def match_retries(attempts: DataFrame) -> DataFrame:
    """Return each failed attempt with the time of its first successful retry within a day, if any."""
    failures = attempts.filter(has_status(STATUS_FAILED)).selectExpr(
        "arrival_id", *PAYMENT_KEY, "received_at AS failed_at"
    )
    successes = attempts.filter(has_status(STATUS_SUCCESSFUL)).select(
        *PAYMENT_KEY, "received_at", "arrival_id"
    )
    matched = as_of_join(
        failures, successes, PAYMENT_KEY, "failed_at", ["received_at"], "forward"
    )
    retried_at = F.col("event.received_at")
    within_window = retried_at <= F.col("failed_at") + F.expr(
        f"INTERVAL {RETRY_WINDOW_DAYS} DAY"
    )
    return matched.withColumn("recovered_at", F.when(within_window, retried_at)).drop(
        "event"
    )


def _get_earliest_recoveries(failures: DataFrame) -> DataFrame:
    return failures.groupBy(*FAILURE_SCHEMA.names[:-1]).agg(
        F.min("recovered_at").alias("recovered_at")
    )


class PaymentRecovery:
    """Tracks the outcome of every failed payment. Failures and their retries may be processed out of order."""

    def __init__(self, spark: SparkSession, root: str):
        self.attempts = BatchTable(
            spark, join_path(root, "payment_attempts"), ATTEMPT_SCHEMA, ["day"]
        )
        self.failures = KeyedTable(
            spark,
            join_path(root, "failed_payments"),
            FAILURE_SCHEMA,
            _get_earliest_recoveries,
        )

    def apply(self, arrivals: DataFrame, batch_id: int) -> None:
        """Append a batch of payment attempts and upsert the failures whose outcome it may change."""
        attempts = arrivals.filter(
            F.col("payment_status").isin(STATUS_FAILED, STATUS_SUCCESSFUL)
        )
        self.attempts.append(
            batch_id, attempts.withColumn("day", F.to_date("received_at"))
        )
        candidates = self.attempts.read(batch_id, batch_id)
        if batch_id:
            candidates = candidates.unionByName(
                self._related(candidates, self.attempts.read(last=batch_id - 1))
            )
        self.failures.upsert(batch_id, match_retries(candidates))

    @staticmethod
    def _related(new_attempts: DataFrame, stored_attempts: DataFrame) -> DataFrame:
        """Return stored attempts for the same payments on days within the retry window. Other partitions are pruned."""
        days = new_attempts.agg(F.collect_set("day")).first()[0]
        window_days = {
            day + timedelta(days=offset)
            for day in days
            for offset in range(-RETRY_WINDOW_DAYS, RETRY_WINDOW_DAYS + 1)
        }
        payment_keys = new_attempts.select(*PAYMENT_KEY).distinct()
        return lookup(
            stored_attempts.filter(F.col("day").isin(sorted(window_days))),
            payment_keys,
            PAYMENT_KEY,
            "left_semi",
        )

    def read(self) -> DataFrame:
        """Return one row per failed payment attempt."""
        return self.failures.read()
