"""Test audits and analyses against hand-computed results. Each case covers a tie, a null key and a boundary value."""

from datetime import date, datetime
from functools import partial

import pytest

from tests.builders import NAN, write_landing_folder, make_product_rows, sale
from tillbook.plans import customers, dashboards, products, quality, sales

SECOND_FEED = "retail_data2"
second_feed_sale = partial(sale, source=SECOND_FEED)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job and collects its rows, sorted with nulls first."""

    def run_job(job, transactions, options=None, **tables) -> list[tuple]:
        rows = job(
            spark,
            write_landing_folder(tmp_path, transactions, **tables),
            **(options or {}),
        ).collect()
        return sorted(
            map(tuple, rows),
            key=lambda row: [(value is not None, value) for value in row],
        )

    return run_job


def test_segment_migration(run):
    transactions = [
        *(sale(n, "12-31-2023", customer_id=n) for n in (1, 2)),
        sale(3, "01-01-2024", customer_id=3),
        sale(4, "03-31-2024", customer_id=1),
        sale(5, "12-01-2023", customer_id=None),
        sale(6, None, customer_id=2),
    ]
    # At the January cutoff, customers 1 and 2 tie, so the id tiebreaker gives RFM scores of 4+1+1 and 4+4+4.
    # At the April cutoff, customers 1, 2 and 3 score 12, 3 and 3+2+2.
    april_cutoff = date(2024, 4, 1)
    assert run(
        customers.segment_migration,
        transactions,
        {"cutoffs": (date(2024, 1, 1), april_cutoff)},
    ) == [
        (april_cutoff, "Champions", "At Risk", 1),
        (april_cutoff, "New", "Loyal Customers", 1),
        (april_cutoff, "Potential Loyalists", "Champions", 1),
    ]


def test_cohort_retention(run):
    transactions = [
        sale(1, datetime(2023, 12, 31, 23, 59, 59)),
        sale(2, "12-01-2023", customer_id=2),
        *(sale(n, "02-01-2024") for n in (3, 4)),
        sale(5, datetime(2024, 1, 1), customer_id=3, price=None),
        sale(6, "11-01-2023", customer_id=None),
        sale(7, None, customer_id=2),
    ]
    assert run(customers.cohort_retention, transactions) == [
        (date(2023, 12, 1), 0, 2, 2, 1.0, 200.0),
        (date(2023, 12, 1), 2, 1, 2, 0.5, 200.0),
        (date(2024, 1, 1), 0, 1, 1, 1.0, 0.0),
    ]


def test_repurchase_gaps(run):
    days_by_customer = {1: (1, 1, 4, 12), 2: (3, 11), 3: (5, 5), None: (1, 20)}
    purchases = [
        (customer_id, day)
        for customer_id, days in days_by_customer.items()
        for day in days
    ]
    transactions = [
        sale(n, f"01-{day}-2024", customer_id=customer_id)
        for n, (customer_id, day) in enumerate(purchases)
    ]
    assert run(customers.repurchase_gaps, transactions) == [
        (1, 3, 5.5, 5.5, 8, False),
        (2, 2, 8.0, 8.0, 8, True),
    ]


def test_daily_revenue_peaks(run):
    daily_revenue = [
        ("A", "01-01", 280.0),
        ("A", "01-29", 20.0),
        ("B", "01-01", 280.0),
        ("B", "01-29", 20.01),
        ("C", "01-01", 280.0),
        ("C", "01-30", 900.0),
        (None, "01-02", 5.0),
    ]
    transactions = [
        sale(1, f"{day}-2024", city=city, price=price)
        for city, day, price in daily_revenue
    ]
    assert run(sales.daily_revenue_peaks, transactions) == [
        ("A", date(2024, 1, 1), 280.0, 0.0, False),
        ("A", date(2024, 1, 29), 20.0, 10.0, False),
        ("B", date(2024, 1, 1), 280.0, 0.0, False),
        ("B", date(2024, 1, 29), 20.01, 10.0, True),
        ("C", date(2024, 1, 1), 280.0, 0.0, False),
        ("C", date(2024, 1, 30), 900.0, 0.0, False),
    ]


def test_reconcile_feeds(run):
    transactions = [
        *(
            sale(1, city=None),
            second_feed_sale(1, city=None, category="electronics"),
            second_feed_sale(1, quantity=2),
        ),
        *(sale(2), second_feed_sale(2, price=None)),
        *(sale(3), second_feed_sale(3, quantity=0)),
        *(sale(None), second_feed_sale(None)),
    ]
    assert run(quality.reconcile_feeds, transactions) == [
        (1, 1, 2, 100.0, 300.0, "copy"),
        (2, 1, 1, 100.0, 0.0, "conflict"),
    ]


def test_double_counted_sales(run):
    transactions = [
        *(
            sale(1, "01-31-2024"),
            sale(1, "01-31-2024"),
            sale(1, 45322),
            second_feed_sale(1, "1-31-2024"),
        ),
        sale(1, "02-01-2024"),
        *(
            sale(None, None),
            second_feed_sale(None, None),
            sale(2, None, price=None),
            second_feed_sale(2, None, price=None),
        ),
    ]
    assert run(quality.double_counted_sales, transactions) == [
        ("2024-01", 3, 300.0, 2, 200.0),
        ("2024-02", 1, 100.0, 0, 0.0),
        ("undated", 4, 200.0, 1, 0.0),
    ]


def test_catalog_audit(run):
    product_rows = make_product_rows(
        (1, 90.0), (1, 100.0), (1, 100.0), (2, 5.0), (2, NAN), (3, 7.0), (None, 1.0)
    )
    transactions = [
        *(
            sale(1),
            sale(2, price=None, product_name="DESK LAMP"),
            sale(3, price=100.01, product_name="lamp"),
        ),
        *(
            sale(4, product_id=2, price=None),
            sale(5, product_id=4, product_name=None),
            sale(6, product_id=None),
        ),
    ]
    assert run(quality.catalog_audit, transactions, product_details=product_rows) == [
        (1, 3, 2, 100.0, 3, 2, 0, 1),
        (2, 2, 1, None, 1, 1, 1, 0),
        (3, 1, 1, 7.0, 0, 0, 0, 0),
        (4, 0, 0, None, 1, 0, 0, 0),
    ]


def test_dashboard_slicer_totals(run):
    sparse_sale = partial(sale, category=None, purchase_location=None)
    transactions = [
        *(sparse_sale(1, "01-31-2024"), sparse_sale(2, "02-01-2024")),
        *(
            sparse_sale(3, "02-01-2024", city=None, customer_id=2, quantity=2),
            sparse_sale(4, None, customer_id=None, price=None),
        ),
    ]
    assert run(dashboards.dashboard_slicer_totals, transactions) == [
        ("0000", None, None, None, None, 400.0, 5, 4, 2),
        ("0010", None, None, "Northby", None, 200.0, 3, 3, 1),
        ("1000", "2024-01", None, None, None, 100.0, 1, 1, 1),
        ("1000", "2024-02", None, None, None, 300.0, 3, 2, 2),
        ("1010", "2024-01", None, "Northby", None, 100.0, 1, 1, 1),
        ("1010", "2024-02", None, "Northby", None, 100.0, 1, 1, 1),
    ]


def test_fit_discount_response(run):
    transactions = [
        *(
            sale(units, category="A", quantity=units, discount=discount)
            for units, discount in ((1, 0.0), (2, 0.5), (3, 1.0))
        ),
        *(sale(units, category="B", quantity=units) for units in (1, 2)),
        *(
            sale(1, category="C", price=None, discount=discount)
            for discount in (0.0, 0.5)
        ),
        sale(9, category=None),
    ]
    # The revenues for category A are 100, 100 and 0.
    assert run(sales.fit_discount_response, transactions) == [
        pytest.approx(("A", "quantity", 3, 1.0, 2.0, 1.0)),
        pytest.approx(("A", "revenue", 3, 350 / 3, -100.0, -(0.75**0.5))),
        ("B", "quantity", 2, None, None, None),
        ("B", "revenue", 2, None, None, None),
        ("C", "quantity", 2, 1.0, 0.0, None),
        ("C", "revenue", 0, None, None, None),
    ]


def test_restate_filled_prices(run):
    price_changes = [
        (1, 1, 20.0),
        (2, 1, 0.125),
        (3, 2, None),
        (4, 3, 7.0),
        (5, 4, 3.0),
        (6, None, 1.0),
    ]
    updates = [
        (update_id, datetime(2025, 1, 1), product_id, None, None, price)
        for update_id, product_id, price in price_changes
    ]
    transactions = [
        sale(0),
        *(
            sale(n, product_id=product_id, price=None)
            for n, product_id in enumerate((1, 1, 2, 3, 4, None), start=1)
        ),
    ]
    product_rows = make_product_rows((1, 10.0), (2, 5.0), (3, 7.0))
    assert run(
        products.restate_filled_prices,
        transactions,
        product_details=product_rows,
        product_updates=updates,
    ) == [
        (1, 10.0, 0.125, 2, 20.0, 0.24),
        (2, 5.0, None, 1, 5.0, 0.0),
        (4, None, 3.0, 1, 0.0, 3.0),
    ]


def test_price_outliers(run):
    prices = (50.0, 49.99, 2.0, 2.01, 0.0, None)
    transactions = [
        *(sale(n, price=price) for n, price in enumerate(prices)),
        second_feed_sale(6, product_id=None, price=-1.0),
    ]
    assert run(
        quality.price_outliers,
        transactions * 2,
        product_details=make_product_rows((1, 50.0), (1, 10.0)),
    ) == [
        ("retail_data1", 0, 1, 50.0, 10.0, "too_high", 40.0),
        ("retail_data1", 2, 1, 2.0, 10.0, "too_low", -8.0),
        ("retail_data1", 4, 1, 0.0, 10.0, "not_positive", -10.0),
        (SECOND_FEED, 6, None, -1.0, None, "not_positive", None),
    ]


def test_category_mismatches(run):
    catalog_categories = [(1, "ELEC"), (1, "FURN"), (2, "Furniture"), (3, "Toys")]
    product_rows = [
        (row_no, product_id, None, category, None)
        for row_no, (product_id, category) in enumerate(catalog_categories)
    ]
    transactions = [
        *(sale(1), sale(2, category="electronics"), sale(3, product_id=2, price=None)),
        *(sale(4, category="FURN"), sale(5, category="Toys"), sale(6, category=None)),
        *(sale(7, product_id=3), sale(8, product_id=None)),
    ]
    assert run(
        quality.category_mismatches, transactions, product_details=product_rows
    ) == [("Electronics", "Furniture", 2, 3, 200.0)]


def test_match_returns(run):
    purchases = [
        sale(1, "01-05-2024", quantity=9),
        sale(2, datetime(2024, 1, 9, 18)),
        second_feed_sale(3, "01-09-2024"),
    ]
    returns = [
        *[sale(4, datetime(2024, 1, 9, 8), quantity=-2)] * 2,
        sale(5, "06-01-2024", quantity=-3, discount=None),
        sale(6, "01-04-2024", quantity=-1),
        sale(7, "01-09-2024", quantity=-1, customer_id=None),
        sale(8, "01-09-2024", quantity=-1, payment_status="failed"),
    ]
    assert [
        (row[1], *row[6:]) for row in run(quality.match_returns, purchases + returns)
    ] == [
        (4, date(2024, 1, 9), 2, "matched"),
        (5, date(2024, 1, 9), 2, "excess"),
        (6, None, None, "no_purchase"),
        (7, None, None, "unknown"),
    ]


def test_monthly_growth_drivers(run):
    december_sale = partial(sale, 1, "12-31-2023")
    march_sale = partial(sale, 1, "03-01-2024")
    transactions = [
        *(
            december_sale(price=10.0, quantity=2),
            december_sale(product_id=2, price=7.0),
            december_sale(product_id=None, price=4.0),
        ),
        *(
            march_sale(price=12.0, quantity=5, discount=0.25),
            march_sale(product_id=2, price=None),
        ),
        march_sale(product_id=3, price=9.0),
    ]
    # Revenue grows from 31 to 54. Volume effect: 3 more units at 10. Price effect: +2 on 5 units. Discount effect: -15.
    assert run(sales.monthly_growth_drivers, transactions) == [
        (2024, 3, 23.0, 30.0, 10.0, -15.0, 9.0, -7.0, -4.0)
    ]


def test_preview_stages(run):
    duplicates = [sale(1, datetime(2024, 1, 2))] * 2
    transactions = [
        sale(None, None),
        sale(2, {"num": NAN, "text": "x"}),
        sale(2, 45000.5),
        *duplicates,
    ]
    cells = run(
        quality.preview_stages,
        transactions,
        product_details=make_product_rows((9, NAN), (1, 2.0)),
    )
    preview = {row[:3]: row[3:] for row in cells}
    null_cell = (None,) * 4
    assert len(preview) == 2 * 4 + 5 + 4 * 17 + 9
    assert [preview["product_details", position, "price"] for position in (1, 2)] == [
        null_cell,
        (None, 2.0, None, None),
    ]
    assert [
        preview["raw_dates", position, "transaction_date"] for position in range(2, 6)
    ] == [
        (None, None, None, datetime(2024, 1, 2)),
        (None, 45000.5, None, None),
        (None, None, "x", None),
        null_cell,
    ]
    assert preview["clean_transactions", 4, "transaction_id"] == null_cell
    assert preview["clean_transactions", 1, "product_name"] == (
        None,
        None,
        "Desk Lamp",
        None,
    )
    assert preview["rfm_segments", 1, "frequency"] == (3, None, None, None)
