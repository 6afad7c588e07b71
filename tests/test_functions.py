"""Tests for the column functions, using known examples and Python's behaviour as a reference."""

import hashlib
import random
import sys
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import NAN, make_dataframe
from tillbook.functions import dates, money, text
from tillbook.operators.rfm import segment_label


@pytest.fixture
def apply(spark):
    """Apply a column function to each input, which is a value or a tuple of values of the given types."""

    def evaluate(column_fn, data_types, inputs):
        schema = ", ".join(
            f"c{index} {data_type}"
            for index, data_type in enumerate(data_types.split())
        )
        df = make_dataframe(
            spark,
            [value if isinstance(value, tuple) else (value,) for value in inputs],
            schema,
        )
        return [result for [result] in df.select(column_fn(*df.columns)).collect()]

    return evaluate


def test_serial_to_date_counts_days_and_truncates_toward_zero(apply):
    cases = {
        0: date(1899, 12, 30),
        61: date(1900, 3, 1),
        45997.9: date(2025, 12, 6),
        -1.5: date(1899, 12, 29),
        -81182.9: date(1677, 9, 22),
        106751.9: date(2192, 4, 8),
        **dict.fromkeys((-81183, 106752, 2e9, 1e300, float("inf"), NAN, None)),
    }
    assert apply(dates.serial_to_date, "double", cases) == list(cases.values())


def test_text_to_date_parses_only_dash_separated_month_day_year(apply):
    invalid_dates = (
        "02-30-2026",
        "13-01-2026",
        "2026-02-19",
        "45997",
        "02-19-26",
        "2/9/2026",
        " 2-9-2026",
        "2-9-2026\n",
        "",
    )
    cases = {
        "02-19-2026": date(2026, 2, 19),
        "2-9-2026": date(2026, 2, 9),
        "02-29-2024": date(2024, 2, 29),
    }
    cases |= dict.fromkeys(
        (*invalid_dates, "٢-٩-٢٠٢٦", "09-21-1677", "04-12-2262", None)
    )
    assert apply(dates.text_to_date, "string", cases) == list(cases.values())


def test_normalize_date_uses_first_populated_field(apply):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 5)
    cells = [
        {"ts": timestamp},
        {"text": "junk", "ts": timestamp},
        {"num": NAN, "text": "1-2-2024"},
        {},
        None,
    ]
    actual = apply(
        dates.normalize_date, "struct<num:double,text:string,ts:timestamp_ntz>", cells
    )
    assert actual == [timestamp, None, datetime(2024, 1, 2), None, None]


def test_elapsed_days_counts_full_days_across_dst_transitions(apply):
    intervals = [
        (datetime(2026, 1, 1, 23), datetime(2026, 1, 3, 1)),
        (datetime(2024, 3, 9, 12), datetime(2024, 3, 10, 12)),
        (datetime(2024, 11, 2, 12), datetime(2024, 11, 3, 11, 30)),
    ]
    assert apply(dates.elapsed_days, "timestamp_ntz timestamp_ntz", intervals) == [
        1,
        1,
        0,
    ]


def test_swap_day_and_month_preserves_time_and_requires_ambiguous_date(apply):
    timestamps = [
        datetime(2024, 10, 3, 2, 30),
        datetime(2024, 5, 5),
        datetime(2024, 2, 13),
        None,
    ]
    assert apply(dates.swap_day_and_month, "timestamp_ntz", timestamps) == [
        datetime(2024, 3, 10, 2, 30),
        None,
        None,
        None,
    ]


def test_standardize_category_requires_exact_match(apply):
    cases = {
        "HOME": "Home Appliances",
        "CLOTH": "Clothing",
        "Elec": "Elec",
        " ELEC": " ELEC",
        None: None,
    }
    assert apply(text.standardize_category, "string", cases) == list(cases.values())


def test_whitespace_list_is_complete():
    assert set(text.WHITESPACE) == {
        chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()
    }


def test_case_conversion_matches_python(apply):
    rng = random.Random(1)
    alphabet = "aBz  4-'$\\\t\n\x1f\x00\xa0　éÉßǆﬁİıªЖж青́\U00010428\U0001f6d2"
    inputs = ["TV", "t-shirt", "men's 4k TV", "ΟΔΟΣ ΟΔΟΣ", "a\x1f b\x1f\x1f  c"]
    inputs += ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(3000)]
    assert apply(text.title_case, "string", inputs) == [
        value.strip().title() for value in inputs
    ]
    assert apply(text.lower_case, "string", inputs) == [
        value.strip().lower() for value in inputs
    ]


def test_hash_token_returns_sha256_prefix(apply):
    # The email addresses and the phone number are synthetic.
    values = ["a@example.com", " A@example.com", "", "é" * 5000]
    expected = [hashlib.sha256(value.encode()).hexdigest()[:20] for value in values]
    assert apply(text.hash_token, "string", [*values, None]) == [*expected, None]
    assert apply(text.hash_token, "long", [9876543210]) == ["7619ee8cea49187f3096"]
    assert apply(
        lambda value: text.hash_token(value, null_token="nan"), "string", [None]
    ) == ["9b2d5b4678781e53038e"]


def test_round_scaled_matches_numpy_half_even_rounding(apply):
    values = [0.125, 1.005, 1.015, 0.545, *(np.arange(-3000, 3000) / 1000).tolist()]
    actual = apply(lambda value: money.round_scaled(value, 2), "double", values)
    assert actual[:4] == [0.12, 1.0, 1.01, 0.55]
    assert actual == np.round(values, 2).tolist()


def test_net_revenue_is_null_for_missing_or_out_of_range_amounts(apply):
    sales = [
        (50.0, 2, 0.1),
        (-1.015, 1, 0.0),
        (None, 1, 0.0),
        (1e16, 1, 0.0),
        (float("inf"), 1, 1.0),
    ]
    actual = apply(
        lambda *cols: money.net_revenue(*cols).cast("string"),
        "double long double",
        sales,
    )
    assert actual == ["90.00", "-1.01", None, None, None]


def test_percent_change_is_null_for_zero_or_null_baseline(apply):
    revenue_pairs = [
        (6064440, 9342250),
        (57418535, 7949055),
        (86363465, 86209270),
        (490, 100),
        (5, 0),
        (5, None),
    ]
    assert apply(money.percent_change, "long long", revenue_pairs) == [
        -35.09,
        622.33,
        0.18,
        390.0,
        None,
        None,
    ]


def test_display_formats(apply):
    def format_values(kind, values):
        return apply(lambda value: money.format_kpi(value, kind), "double", values)

    assert format_values("money", [1234567.8, -5.0, None]) == [
        "₹1,234,567.80",
        "₹-5.00",
        None,
    ]
    assert format_values("count", [12345]) == ["12,345"]
    assert format_values("percent", [0.125]) == ["12.5%"]
    with pytest.raises(ValueError):
        money.format_kpi(F.lit(1), "weight")


def test_segment_thresholds_are_inclusive(apply):
    actual = apply(segment_label, "int", [4, 5, 6, 7, 9, 10, None])
    assert actual == [
        "At Risk",
        *["Potential Loyalists"] * 2,
        *["Loyal Customers"] * 2,
        "Champions",
        None,
    ]
