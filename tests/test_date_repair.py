"""Test the repair of day/month swaps on synthetic sales with known true dates."""

import random
from collections import Counter
from datetime import datetime, timedelta

from tests.builders import RAW_SCHEMA, make_dataframe, write_landing_folder, sale
from tillbook.operators import date_repair
from tillbook.plans.preparation import build_sales_fact
from tillbook.plans.quality import date_repair_effect

START = datetime(2023, 4, 1, 9, 30)


def generate_sales(
    ids: list[int], swap_share: float
) -> tuple[list[dict], dict[int, datetime]]:
    """Return eight sales per day, about a third with datetime cells, and the true timestamps of those cells by ID."""
    rng = random.Random(1)
    sales = []
    true_timestamps = {}
    for i, transaction_id in enumerate(ids):
        timestamp = recorded_date = START + timedelta(hours=3 * i)
        if rng.random() > 1 / 3:
            recorded_date = f"{timestamp:%m-%d-%Y}"
        else:
            true_timestamps[transaction_id] = timestamp
            if timestamp.day <= 12 and rng.random() < swap_share:
                recorded_date = timestamp.replace(
                    day=timestamp.month, month=timestamp.day
                )
        sales.append(sale(transaction_id, recorded_date))
    return sales, true_timestamps


def test_repairs_all_swapped_dates_and_leaves_others_unchanged(spark):
    sales, true_timestamps = generate_sales(
        [7 * i for i in range(4000)], swap_share=0.4
    )
    edge_cases = [
        sale(-1, None),
        sale(-2, "junk"),
        sale(-3, 0),
        sale(10**15, "06-05-2023"),
    ]
    repaired = date_repair.repair_swapped_dates(
        make_dataframe(spark, sales + edge_cases, RAW_SCHEMA)
    ).collect()
    timestamps = {
        row.transaction_id: row.transaction_date and row.transaction_date.ts
        for row in repaired
    }
    assert len(repaired) == len(sales + edge_cases)
    assert {
        transaction_id: timestamp
        for transaction_id, timestamp in timestamps.items()
        if timestamp
    } == true_timestamps


def test_non_chronological_ids_cause_no_false_positives(spark):
    sales, _ = generate_sales(random.Random(2).sample(range(10**9), 4000), swap_share=0)
    assert date_repair.find_swapped_dates(
        make_dataframe(spark, sales, RAW_SCHEMA)
    ).isEmpty()


def test_sale_with_null_id_is_repaired_only_if_recorded_in_inactive_month(spark):
    sales = generate_sales(list(range(1000)), swap_share=0)[0] + [
        sale(None, datetime(2023, month, 5)) for month in (2, 6)
    ]
    [swapped_row] = date_repair.find_swapped_dates(
        make_dataframe(spark, sales, RAW_SCHEMA)
    ).collect()
    assert (swapped_row.repaired_date, swapped_row.evidence) == (
        datetime(2023, 5, 2),
        "month_without_trade",
    )


def test_repair_moves_most_rows_out_of_months_before_sales_began(spark, small_sample):
    monthly_effect = (
        date_repair_effect(spark, small_sample)
        .where("year = 2022 AND month < 4")
        .toPandas()
    )
    assert monthly_effect.recorded_rows.sum() > 10 * monthly_effect.repaired_rows.sum()


def test_repair_effect_attributes_revenue_to_true_month(spark, tmp_path):
    ids = list(range(1500))
    input_dir = write_landing_folder(tmp_path, generate_sales(ids, swap_share=0.4)[0])
    monthly_effect = date_repair_effect(spark, input_dir).collect()
    expected_counts = Counter((START + timedelta(hours=3 * i)).month for i in ids)
    assert {
        row.month: row.repaired_revenue / 100
        for row in monthly_effect
        if row.repaired_rows
    } == expected_counts
    assert len(monthly_effect) == 12 and sum(
        row.recorded_rows for row in monthly_effect
    ) == len(ids)
    assert (
        dict(
            build_sales_fact(spark, input_dir, repair_dates=True)
            .groupBy("month")
            .count()
            .collect()
        )
        == expected_counts
    )
