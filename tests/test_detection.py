"""Tests for the anomaly detection rule against hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tallywatch import Ledger
from tallywatch.operators import rollup, summaries
from tallywatch.operators.detection import (
    compute_account_statistics,
    detect,
    flag_anomalies,
    score,
)
from tallywatch.operators.ledger import LISTING_ORDER
from tests.builders import RUN_TIMESTAMP, RUN, make_ledger, make_posting, values
from tests.compare import assert_same_rows

ACCOUNTS = [(account_id, f"Account {account_id}") for account_id in range(1, 11)]
POSTINGS = [
    *(make_posting(1, debit) for debit in (700, 700, 1600)),
    # Exactly on the threshold, and just below it.
    make_posting(2, 50, "2024-01-10 08:00"),
    make_posting(2, 150, "2024-01-10 17:00"),
    *(make_posting(3, debit) for debit in (50.01, 149.99)),
    make_posting(4, 9999),
    # Only the last two postings of this account are net debits.
    *(
        make_posting(5, debit, curcredit=credit)
        for debit, credit in ((None, None), (None, 80), (100, 100))
    ),
    make_posting(5, 100),
    make_posting(5, 600, curcredit=200),
    # Before the rollup and detection cutoffs, between them, on the detection cutoff, and after the run timestamp.
    make_posting(6, 5000, "2023-03-01 08:59:59"),
    make_posting(6, 5000, "2023-03-02 08:59:59"),
    make_posting(6, 10, "2023-03-02 09:00"),
    make_posting(6, 90, "2024-03-05"),
    # Duplicates are counted, and account numbers under the same account ID share a baseline.
    *[make_posting(7, 900)] * 2,
    *[make_posting(7, 100, accountnumber="7001")] * 2,
    # In double precision, this deviation is just under 50%.
    *(make_posting(8, debit) for debit in (0.1, 0.3)),
    *(make_posting(9, debit) for debit in (1, 2468.13)),
    make_posting(99, 500),
]


@pytest.fixture
def ledger(spark):
    return make_ledger(spark, POSTINGS, ACCOUNTS)


def test_detects_expected_anomalies(ledger):
    anomalies = detect(ledger, RUN, 50).orderBy(*LISTING_ORDER).collect()
    assert [
        (
            row.accountid,
            float(row.amount),
            row.avg_amount,
            round(row.pct_diff_from_avg, 2),
        )
        for row in anomalies
    ] == [
        (1, 1600, 1000, 60),
        (2, 150, 100, 50),
        (5, 400, 250, 60),
        (6, 90, 50, 80),
        (7, 900, 500, 80),
        (7, 900, 500, 80),
        (9, 2468.13, 1234.565, 99.92),
    ]
    assert {row[-4:] for row in anomalies} == {(True, RUN_TIMESTAMP, 50, RUN.company)}


def test_higher_threshold_flags_subset(ledger):
    assert values(detect(ledger, RUN, 75), "accountid") == [6, 7, 7, 9]


def test_load_profile_and_anomaly_totals(ledger):
    transactions = ledger.transactions(RUN.since)
    assert tuple(summaries.load_profile(transactions).first()) == (
        20,
        9,
        date(2023, 3, 2),
        date(2024, 3, 5),
    )
    totals = summaries.compute_anomaly_totals(
        flag_anomalies(score(transactions), 50)
    ).first()
    assert tuple(totals) == (
        20,
        7,
        35,
        Decimal("6508.13"),
        pytest.approx(72.85, abs=0.005),
    )


def test_rollup_preserves_time_of_day_and_covers_full_year(ledger):
    rollup_df = rollup.roll_up(rollup.filter_last_year(ledger, RUN_TIMESTAMP))
    assert values(rollup_df.where(col("accountid").isin(2, 6)), "amount") == [
        10,
        50,
        90,
        150,
        5000,
    ]


def test_stddev_is_null_for_single_amount_and_zero_for_equal_amounts(spark):
    ledger = make_ledger(spark, [make_posting(1, 5), *[make_posting(2, 0.1)] * 7])
    assert dict(
        compute_account_statistics(ledger).select("accountid", "std_amount").collect()
    ) == {1: None, 2: 0}


def test_duplicate_account_is_flagged_twice_against_same_mean(spark):
    anomalies = detect(
        make_ledger(spark, POSTINGS, [(1, "Cash"), (1, "Till")]), RUN, 50
    ).collect()
    assert sorted(
        (row.account, row.avg_amount, row.count_transactions) for row in anomalies
    ) == [
        ("Cash", 1000, 6),
        ("Till", 1000, 6),
    ]


def test_detection_is_invariant_to_credits_partitioning_and_join_strategy(
    ledger, large_spark
):
    credits = [
        make_posting(account_id, None, curcredit=10**6) for account_id, _ in ACCOUNTS
    ]
    variant = make_ledger(large_spark, credits + POSTINGS[::-1], ACCOUNTS)
    assert_same_rows(
        detect(Ledger(variant.postings.repartition(5), variant.catalogue), RUN, 50),
        detect(ledger, RUN, 50),
    )
