"""Tests for column expressions, using Python's formatting and rounding as the reference."""

import html
import random
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
from pyspark.sql.functions import col, lit, struct

from tallywatch.functions import text
from tallywatch.functions.amounts import (
    from_cents,
    percent_deviation,
    to_cents,
    to_hundredths,
)
from tallywatch.functions.bands import bucketize
from tallywatch.functions.times import timestamp_literal, days, to_whole_seconds
from tallywatch.operators.admission import cast_to_history_type
from tallywatch.schemas import NET, NET_TOTAL, DOUBLE, STRING, TIMESTAMP, schema
from tests.builders import table
from tests.datasets import EDGE_CASE_TEXTS, DST_GAP_TIMESTAMP

_rng = random.Random(1)
DOUBLES = [0.0, 0.125, 0.375, 1.005, 2.675, -1234.5, 999.995, 70387329282304.1]
DOUBLES += [10 ** _rng.uniform(-2, 15.9) for _ in range(500)]
DOUBLES += [_rng.randrange(10**7) / 100 + 0.005 for _ in range(500)]


def evaluate(spark, column_fn, data_type, inputs):
    df = table(spark, schema(amount=data_type), [(value,) for value in inputs])
    return [row[0] for row in df.select(column_fn(col("amount"))).collect()]


def test_doubles_are_formatted_from_exact_binary_value(spark):
    assert evaluate(spark, text.money_text, DOUBLE, DOUBLES) == [
        f"${value:,.2f}" for value in DOUBLES
    ]
    assert evaluate(spark, text.percent_text, DOUBLE, DOUBLES) == [
        f"{value:.2f}%" for value in DOUBLES
    ]


def test_decimals_are_formatted_with_full_precision(spark):
    amounts = [
        Decimal(digits)
        for digits in ("0", "-1234.5", "-12345678901234567.89", "9" * 27 + ".01")
    ]
    assert evaluate(spark, text.money_text, NET_TOTAL, amounts) == [
        f"${value:,.2f}" for value in amounts
    ]


def test_history_cast_rounds_half_up_from_shortest_repr(spark):
    expected = [
        Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for value in DOUBLES
    ]
    assert (
        evaluate(spark, lambda _: cast_to_history_type("amount"), DOUBLE, DOUBLES)
        == expected
    )


def test_summaries_round_half_to_even(spark):
    assert (
        evaluate(spark, to_hundredths, DOUBLE, DOUBLES) == np.round(DOUBLES, 2).tolist()
    )


def test_net_amounts_round_trip_through_cents(spark):
    amounts = [Decimal("19999999999999999.98"), Decimal("-0.01")]
    assert (
        evaluate(spark, lambda amount: from_cents(to_cents(amount)), NET, amounts)
        == amounts
    )


def test_percent_deviation_is_null_for_zero_baseline(spark):
    assert evaluate(
        spark,
        lambda baseline: percent_deviation(lit(3), baseline),
        DOUBLE,
        [2.0, 0.0, None],
    ) == [50, None, None]


def test_text_is_escaped_and_padded_by_code_point(spark):
    assert evaluate(spark, text.html_text, STRING, [*EDGE_CASE_TEXTS, None]) == [
        *map(html.escape, EDGE_CASE_TEXTS),
        "",
    ]
    padded = evaluate(
        spark, lambda name: text.to_fixed_width(name, 30), STRING, EDGE_CASE_TEXTS
    )
    assert padded == [name[:30].ljust(30) for name in EDGE_CASE_TEXTS]


def test_bucket_lower_bounds_are_inclusive(spark):
    inputs = [None, 0.9, 1.0, 2.0, 4.9, 5.0, 99.0]
    assert evaluate(
        spark, lambda value: bucketize(value, [1, 2, 5]), DOUBLE, inputs
    ) == [0, 0, 1, 2, 2, 3, 3]


def test_timestamp_functions_ignore_session_timezone(large_spark):
    def build_time_expressions(ts):
        return struct(
            text.format_timestamp(ts),
            text.export_name(ts),
            ts + days(1),
            to_whole_seconds("amount"),
            timestamp_literal(DST_GAP_TIMESTAMP),
        )

    [actual] = evaluate(
        large_spark, build_time_expressions, TIMESTAMP, ["2023-03-12 02:30:00.5"]
    )
    assert tuple(actual) == (
        "2023-03-12 02:30:00",
        "anomalies_20230312_023000.csv",
        datetime(2023, 3, 13, 2, 30, 0, 500000),
        (DST_GAP_TIMESTAMP - datetime.min).total_seconds(),
        DST_GAP_TIMESTAMP,
    )
