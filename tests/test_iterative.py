"""Tests for sigma clipping and account families (connected components) against reference results."""

import random
import statistics
from fractions import Fraction

import pytest

from tallywatch.operators.clipping import compute_clipped_baselines
from tallywatch.operators.families import connected_components
from tallywatch.operators.variants import detect_zscore_anomalies
from tallywatch.schemas import LONG, schema
from tests.builders import make_ledger, make_posting, table, values

# The largest of these lies exactly three sample standard deviations above the mean.
BOUNDARY_AMOUNTS = [97, 103, *[100] * 17]


def reference_sigma_clip(amounts):
    """Return the number of clipping rounds and the retained amounts, computed with exact fractions."""
    rounds, amounts = 0, [Fraction(amount) for amount in amounts]
    while len(amounts) > 1:
        mean, variance = statistics.mean(amounts), statistics.variance(amounts)
        inliers = [
            amount
            for amount in amounts
            if amount <= mean or (amount - mean) ** 2 <= 9 * variance
        ]
        if len(inliers) == len(amounts):
            break
        rounds, amounts = rounds + 1, inliers
    return rounds, amounts


def test_sigma_clipping_matches_reference_implementation(large_spark):
    rng = random.Random(5)
    amounts = {
        1: [int(rng.lognormvariate(4, 1.4)) + 1 for _ in range(1500)],
        2: BOUNDARY_AMOUNTS,
        3: [5],
    }
    amounts |= {
        4: [10**15 + amount for amount in BOUNDARY_AMOUNTS],
        5: [1] * 50 + [5**power for power in range(1, 22)],
    }
    for account in range(6, 60):
        typical = rng.choices(range(1, 51), k=rng.randrange(1, 25))
        amounts[account] = typical * 3 + [
            rng.randint(1, 10 ** rng.randrange(16)) for _ in range(account % 5)
        ]
    ledger = make_ledger(
        large_spark,
        [
            make_posting(account, debit)
            for account in amounts
            for debit in amounts[account]
        ],
    )
    baselines = {
        row.accountid: row for row in compute_clipped_baselines(ledger).collect()
    }
    assert baselines.keys() == amounts.keys() and baselines[5].rounds > 16
    assert baselines[1].removed > 8
    for account, row in baselines.items():
        rounds, inliers = reference_sigma_clip(amounts[account])
        assert row[1:4] == (
            rounds,
            len(inliers),
            len(amounts[account]) - len(inliers),
        ) and row.max_amount == max(inliers)
        assert row.std_amount == (
            pytest.approx(statistics.stdev(inliers)) if len(inliers) > 1 else None
        )


def test_zscore_equal_to_threshold_is_flagged(spark):
    ledger = make_ledger(spark, [make_posting(1, debit) for debit in BOUNDARY_AMOUNTS])
    assert values(detect_zscore_anomalies(ledger, 3), "z_score") == [3]


def test_connected_components_handles_long_chain_star_and_ring(spark):
    chain = [(node, node + 1) for node in range(200)]
    star = [(node, 1000) for node in range(1000, 1300)]
    ring = [(-1, -2), (-2, -3), (-3, -1), (-2, -1)]
    components = {}
    for node, component_id in connected_components(
        table(spark, schema(a=LONG, b=LONG), chain + star + ring)
    ).collect():
        components.setdefault(component_id, []).append(node)
    assert sorted(map(sorted, components.values())) == [
        [-3, -2, -1],
        list(range(201)),
        list(range(1000, 1300)),
    ]
