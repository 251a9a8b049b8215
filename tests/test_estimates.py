"""Sketches stay within their error bounds, and models outperform naive baselines on held-out data."""

import math
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tallywatch import Ledger, schemas
from tallywatch.models import isolation_forest
from tallywatch.models.expected_amount import predict_expected_amounts
from tallywatch.models.peer_groups import assign_peer_groups
from tallywatch.models.triage import rank_for_review
from tallywatch.operators.detection import score
from tallywatch.operators.sketches import estimate_account_quantiles
from tallywatch.queries import estimates, example
from tallywatch.sources.dataset import Dataset
from tests.builders import (
    RUN,
    make_ledger,
    make_posting,
    make_history_row,
    table,
    values,
)
from tests.compare import run_sql, to_sorted_tuples

on_sample_data = pytest.mark.parametrize("data_dir", ["sf0.01"], indirect=True)


@pytest.fixture(params=["extreme", "sf0.01"])
def data_dir(request, dataset_dir):
    return dataset_dir(request.param)


@pytest.fixture
def exact(data_dir):
    """Return all scored transactions from the reference SQL as a pandas DataFrame."""
    scored = run_sql(f"{example.WITH_LEDGER} FROM scored", data_dir).to_pandas()
    return scored.assign(
        month=scored.dtmdate.dt.strftime("%Y-%m"),
        log_amount=np.log(scored.amount.astype(float)),
    )


@pytest.fixture
def reshuffled(spark, data_dir):
    """Return the same transactions, repartitioned."""
    transactions = example.transactions(spark, data_dir)
    return Ledger(transactions.postings.repartition(7), transactions.catalogue)


def rank_error(population, value, quantile):
    """Return the smallest distance between a rank of ``value`` and the target rank for ``quantile``."""
    ranks = np.flatnonzero(np.sort(population) == value) + 1
    return np.abs(ranks - quantile * len(population)).min()


def compute_roc_auc(scores, labels):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_load_profile(spark, data_dir, exact):
    periods = {"all": exact, **dict(list(exact.groupby("month")))}
    profile = estimates.approx_load_profile(spark, data_dir).collect()
    assert sorted(row.period_label for row in profile) == sorted(periods)
    for row in profile:
        period_rows = periods[row.period_label]
        assert (row.transactions, row.total_amount) == (
            len(period_rows),
            period_rows.amount.sum(),
        )
        assert row.accounts == pytest.approx(
            period_rows.accountid.nunique(), rel=0.05, abs=2
        )


def test_account_quantiles(spark, data_dir, exact):
    amounts_by_account = dict(list(exact.groupby("accountid").amount))
    quantiles = estimates.approx_account_quantiles(spark, data_dir).collect()
    assert {row[:2] for row in quantiles} == {
        (account, len(amounts)) for account, amounts in amounts_by_account.items()
    }
    for account, count, *estimated in quantiles:
        for value, quantile in zip(estimated, (0.5, 0.9, 0.99)):
            assert (
                rank_error(amounts_by_account[account], value, quantile)
                <= 0.005 * count + 1
            )


def test_account_quantiles_beyond_sketch_capacity(spark):
    amounts = spark.range(1, 200_001).select(
        lit(1).alias("accountid"), col("id").cast(schemas.NET).alias("amount")
    )
    ledger = Ledger(amounts, make_ledger(spark, [make_posting(1, 1)]).catalogue)
    assert estimate_account_quantiles(
        ledger, {"p90": 0.9}
    ).first().p90 == pytest.approx(180_000, abs=1000)


def test_deviation_quantiles(spark, data_dir, exact):
    deviations_by_month = dict(list(exact.groupby("month").pct_diff_from_avg))
    quantiles = estimates.approx_deviation_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 5 * len(deviations_by_month)
    for row in quantiles:
        deviations = deviations_by_month[f"{row.month_start:%Y-%m}"]
        assert row.transactions == len(deviations)
        assert (
            rank_error(deviations, row.deviation, row.per_mille / 1000)
            <= 0.001 * len(deviations) + 1
        )


def test_isolation_forest_flags_extreme_ratios_deterministically(
    spark, data_dir, exact, reshuffled
):
    result = estimates.isolation_forest_scores(spark, data_dir).toArrow()
    scored = result.to_pandas()
    assert (
        len(scored) == len(exact)
        and scored.score.between(0, 1, inclusive="right").all()
    )
    assert scored.groupby(["ratio", "amount"]).score.nunique().max() == 1
    assert scored.is_outlier.equals(
        scored.score >= scored.score.nlargest(math.ceil(len(scored) / 50)).min()
    )
    assert (
        scored.nlargest(math.ceil(len(scored) / 500), "ratio").is_outlier.mean() >= 0.8
    )
    assert to_sorted_tuples(
        isolation_forest.score_transactions(score(reshuffled))
    ) == to_sorted_tuples(result)


def test_tree_isolates_single_outlier_in_one_split():
    points = np.array([[0.0, 0.0], [9.0, 9.0]])
    counts = np.array([7, 1])
    path_lengths = isolation_forest.compute_path_lengths(
        points, counts, np.random.default_rng(0)
    )
    assert path_lengths.tolist() == pytest.approx(
        [1 + 2 * sum(1 / n for n in range(2, 8)), 1], abs=1e-4
    )


def test_isolation_forest_detects_extremely_rare_outlier():
    points = np.array([[1.0, 0.0], [2.0, 0.0], [900.0, 0.0]])
    counts = np.array([10**12, 10**12, 1])
    scores = isolation_forest.compute_anomaly_scores(points, counts, trees=20, seed=0)
    assert max(scores[:2]) < 0.5 and scores[2] > 0.95


def test_peer_grouping_logs_when_iteration_limit_is_reached(spark, caplog):
    ledger = make_ledger(
        spark, [make_posting(account, account**2) for account in range(1, 40)]
    )
    assign_peer_groups(ledger, tolerance=0, max_iterations=1)
    assert "limit of 1 iterations" in caplog.text


def test_peer_groups_are_compact_and_deterministic(spark, data_dir, exact, reshuffled):
    accounts = (
        estimates.account_peer_groups(spark, data_dir)
        .toPandas()
        .set_index("accountid")
        .sort_index()
    )
    amounts = exact.amount.astype(float).groupby(exact.accountid)
    assert accounts.variation.tolist() == pytest.approx(
        (amounts.std(ddof=0) / amounts.mean()).tolist()
    )

    features = np.column_stack(
        [
            accounts.variation,
            np.log(accounts.avg_amount),
            np.log(accounts.count_transactions),
        ]
    )
    features, groups = (features - features.mean(axis=0)) / features.std(
        axis=0
    ), accounts.peer_group.to_numpy()
    centroids = np.array([features[groups == group].mean(axis=0) for group in range(8)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == groups).mean() >= 0.95
    assert ((features - centroids[groups]) ** 2).sum() <= (features**2).sum() / 2
    assert (
        dict(assign_peer_groups(reshuffled).select("accountid", "peer_group").collect())
        == accounts.peer_group.to_dict()
    )


@on_sample_data
def test_triage_beats_deviation_baseline_without_label_leakage(spark, data_dir):
    dataset = Dataset(spark, data_dir)
    history = dataset["anomaly_history"]
    ranked = estimates.review_triage_model(spark, data_dir)
    held_out = ranked.dropna().join(history, "anomaly_id").toPandas()
    baseline_auc = compute_roc_auc(
        held_out.pct_diff_from_avg.astype(float), held_out.label
    )
    assert compute_roc_auc(held_out.probability, held_out.label) >= baseline_auc + 0.03

    train_reviews = (
        dataset["anomaly_reviews"]
        .join(ranked, "anomaly_id", "left_anti")
        .repartition(5)
    )
    ranked_without_test_labels = rank_for_review(
        history.repartition(3), train_reviews, estimates.TRIAGED_SINCE
    )
    assert to_sorted_tuples(
        ranked_without_test_labels.drop("label")
    ) == to_sorted_tuples(ranked.drop("label"))


def test_triage_learns_synthetic_rule_from_latest_reviews(spark):
    history, reviews = [], []
    for anomaly_id in range(400):
        posted_at = datetime(2023, 6, 1) + timedelta(days=anomaly_id % 91)
        detected_at = "2024-02-20" if anomaly_id % 4 == 0 else "2024-02-01"
        overrides = (
            {"amount": -anomaly_id, "pct_diff_from_avg": -5}
            if anomaly_id % 25 == 0
            else {}
        )
        history.append(
            make_history_row(
                anomaly_id, dtmdate=posted_at, detection_date=detected_at, **overrides
            )
        )
        # Weekend postings are the true positives. Each anomaly also has an earlier review with the opposite verdict.
        earlier_verdict, latest_verdict = (
            ("dismissed", " Confirmed ")
            if posted_at.weekday() >= 5
            else ("confirmed", "DISMISSED")
        )
        reviews += [
            (2 * anomaly_id, anomaly_id, "2024-02-22", latest_verdict),
            (2 * anomaly_id + 1, anomaly_id, "2024-02-21", earlier_verdict),
        ]
    reviews += [(-1, 4, "2024-02-23", None), (-2, 9999, "2024-02-23", "confirmed")]

    tables = table(spark, schemas.HISTORY_SCHEMA, history), table(
        spark, schemas.REVIEWS_SCHEMA, reviews
    )
    held_out = rank_for_review(*tables, estimates.TRIAGED_SINCE).collect()
    assert len(held_out) == 100 and [
        row.anomaly_id for row in held_out if row.label is None
    ] == [4]
    assert all(
        (row.probability > 0.5) == row.label
        for row in held_out
        if row.label is not None
    )


def test_triage_without_reviews_predicts_neutral_probability(spark):
    history = table(
        spark,
        schemas.HISTORY_SCHEMA,
        [make_history_row(1, detection_date="2024-02-20")],
    )
    ranked = rank_for_review(
        history, table(spark, schemas.REVIEWS_SCHEMA, []), estimates.TRIAGED_SINCE
    )
    assert to_sorted_tuples(ranked) == [(1, 0.5, None)]


@on_sample_data
def test_expected_amount_model_beats_geometric_mean_and_is_deterministic(
    spark, data_dir, exact, reshuffled
):
    result = estimates.expected_amount_model(spark, data_dir).toArrow()
    predictions = result.to_pandas()
    training = exact[exact.dtmdate < estimates.PREDICTED_SINCE]
    assert len(predictions) == len(exact) - len(training)
    assert (
        predictions.groupby(["accountid", "dtmdate"]).expected_amount.nunique().max()
        == 1
    )
    actual = np.log(predictions.amount.astype(float))
    baseline = predictions.accountid.map(
        training.groupby("accountid").log_amount.mean()
    ).fillna(training.log_amount.mean())
    assert (actual - np.log(predictions.expected_amount)).abs().mean(
        skipna=False
    ) <= 0.99 * (actual - baseline).abs().mean()
    assert to_sorted_tuples(
        predict_expected_amounts(reshuffled, estimates.PREDICTED_SINCE, 50)
    ) == to_sorted_tuples(result)


def test_expected_amount_model_flags_peak_mid_month_but_not_at_month_end(spark):
    def seasonal_amount(account, day):
        return (
            100 * account * (3 if (day + timedelta(days=2)).month != day.month else 1)
        )

    days = [datetime(2023, 9, 1) + timedelta(days=offset) for offset in range(182)]
    postings = [
        make_posting(account, seasonal_amount(account, day), day)
        for account in (1, 2, 50)
        for day in days
    ]
    noisy_postings = [
        make_posting(1, 0.01, "2023-10-10"),
        make_posting(2, 10**6, "2023-11-14"),
        make_posting(None, 5),
        make_posting(1, 5, None),
    ]
    mid_month_postings = [
        make_posting(1, 300, "2024-02-14"),
        make_posting(7, 1, "2024-02-14"),
    ]
    transactions = make_ledger(
        spark, postings + noisy_postings + mid_month_postings
    ).transactions(RUN.since)

    held_out = predict_expected_amounts(
        transactions, estimates.PREDICTED_SINCE, 50
    ).collect()
    assert [row[:3] for row in held_out if row.is_anomaly] == [
        (1, datetime(2024, 2, 14), 300)
    ]
    for row in held_out:
        if row.accountid == 7:
            assert 100 < row.expected_amount < 5000
        else:
            assert row.expected_amount == pytest.approx(
                seasonal_amount(row.accountid, row.dtmdate), rel=0.05
            )


def test_peer_groups_with_fewer_distinct_points_than_clusters(spark):
    ledger = make_ledger(
        spark, [make_posting(1, 5), make_posting(2, 5), make_posting(3, 900)]
    )
    groups = dict(
        assign_peer_groups(ledger).select("accountid", "peer_group").collect()
    )
    assert groups[1] == groups[2] != groups[3]


def test_models_handle_single_transaction(spark):
    ledger = make_ledger(spark, [make_posting(1, 5, "2024-02-10")])
    assert [
        row[-2:] for row in isolation_forest.score_transactions(score(ledger)).collect()
    ] == [(0.5, True)]
    assert values(assign_peer_groups(ledger), "peer_group") == [0]
    assert values(
        predict_expected_amounts(ledger, estimates.PREDICTED_SINCE, 50),
        "expected_amount",
    ) == [1]
