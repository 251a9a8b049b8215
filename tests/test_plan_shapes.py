"""Tests for the physical plan properties that determine whether a job scales to a large ledger."""

from datetime import datetime
from unittest.mock import patch

import pytest

from tallywatch import Coverage
from tallywatch.operators.detection import score
from tallywatch.operators.joins import ROW_BYTES, HotKeys
from tallywatch.operators.scenarios import Scenarios
from tallywatch.queries import (
    detection,
    history,
    rollups,
    get_query_sql,
    tuning,
    variants,
)
from tests import datasets
from tests.builders import make_ledger, make_posting
from tests.compare import (
    assert_matches_sql,
    largest_partition_share,
    find_plan_nodes,
    get_physical_plan,
)


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.001")


def find_ledger_scans(plan):
    return [scan for scan in find_plan_nodes(plan, "Scan") if "curdebit" in scan]


def find_posting_shuffles(plan):
    return [
        exchange
        for exchange in find_plan_nodes(plan, "Exchange")
        if "dtmdate" in exchange
    ]


def test_detection_prunes_scans_and_does_not_shuffle_postings(spark, data_dir):
    plan = get_physical_plan(detection.detect_anomalies(spark, data_dir))
    assert sorted("accountnumber" in scan for scan in find_ledger_scans(plan)) == [
        False,
        True,
    ]
    for scan in find_ledger_scans(plan):
        assert (
            "GreaterThanOrEqual(dtmdate,2023-03-02T09:00)" in scan
            and "loaded_at" not in scan
        )
    assert find_posting_shuffles(plan) == []
    assert "row_index" not in plan
    assert "Python" not in plan and "Window" not in plan


def test_large_catalogue_uses_one_salted_shuffle_of_postings(large_spark, data_dir):
    plan = get_physical_plan(detection.detect_anomalies(large_spark, data_dir))
    [shuffle] = find_posting_shuffles(plan)
    assert "_salt" in shuffle and "curdebit" not in shuffle
    assert not any(
        "accountid" in broadcast
        for broadcast in find_plan_nodes(plan, "BroadcastExchange")
    )
    assert "loaded_at" not in plan


def test_identical_postings_from_one_file_are_spread_across_partitions(
    large_spark, tmp_path
):
    tables = {
        "ledger_postings": [make_posting(1, 5)] * 2000,
        "ledger_accounts": [{"accountid": 1}],
    }
    transactions = detection.load_transactions(
        large_spark, datasets.write(tables, tmp_path)
    )
    assert transactions.count() == 2000
    assert largest_partition_share(transactions) < 0.5


def test_hot_account_missing_from_catalogue_is_salted_before_shuffle(large_spark):
    large_spark.conf.set("spark.sql.shuffle.partitions", 16)
    postings = [make_posting(n if n % 3 else 0, n + 1) for n in range(3000)]
    ledger = make_ledger(large_spark, postings, [(n, "Listed") for n in range(1, 3000)])
    with patch.object(
        HotKeys, "join", autospec=True, side_effect=HotKeys.join
    ) as mock_join:
        score(ledger)
    hot_keys, left_df, *_ = mock_join.call_args.args
    hot_bucket = left_df.where("accountid = 0").select(hot_keys.bucket).first()[0]
    assert 1000 / hot_keys.pieces.get(hot_bucket, 1) < len(postings) / 16


def test_hot_keys_from_scenario_totals_match_hot_keys_from_postings(large_spark):
    postings = [
        make_posting((0, None, n)[n % 3], n + 1, datetime(2024, 1, 1 + n % 20))
        for n in range(600)
    ]
    ledger = make_ledger(large_spark, postings, [(n, "Listed") for n in range(1, 600)])
    scenarios = Scenarios.of(
        ledger, [Coverage(datetime(2024, 1, day)) for day in (3, 10)]
    )
    with patch.object(HotKeys, "of") as mock_of, patch.object(
        HotKeys, "join", autospec=True
    ) as mock_join:
        scenarios.rows()
    mock_of.assert_not_called()
    hot_keys, *_ = mock_join.call_args.args
    assert len(hot_keys.pieces) == 2
    assert (
        hot_keys.pieces
        == HotKeys.of(scenarios.transactions.postings, ["accountid"]).pieces
    )


def test_health_check_computes_rollup_once(spark, data_dir):
    health = rollups.rollup_health(spark, data_dir)
    health.collect()
    assert any(
        "dtmdate" in node
        for node in find_plan_nodes(get_physical_plan(health), "ReusedExchange")
    )


@pytest.mark.parametrize(
    "query",
    [detection.detect_anomalies, tuning.run_flag_changes, variants.zscore_anomalies],
)
def test_hot_account_postings_are_filtered_before_shuffle(large_spark, data_dir, query):
    large_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", 40 * ROW_BYTES)
    result = query(large_spark, data_dir)
    assert any(
        "isnull(count_transactions" in condition
        for condition in find_plan_nodes(get_physical_plan(result), "Filter")
    )
    assert_matches_sql(result, get_query_sql(query), data_dir)


@pytest.mark.parametrize(
    "query",
    [tuning.threshold_sweep, tuning.lookback_comparison, tuning.run_flag_changes],
)
def test_comparison_queries_have_same_ledger_scan_count_as_single_run(
    spark, data_dir, query
):
    plan = get_physical_plan(query(spark, data_dir))
    assert len(find_ledger_scans(plan)) == 2
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_top_n_limit_is_applied_before_shuffle(spark, data_dir):
    per_account_plan = get_physical_plan(
        detection.top_anomalies_per_account(spark, data_dir)
    )
    assert any(
        "Partial" in node
        for node in find_plan_nodes(per_account_plan, "WindowGroupLimit")
    )
    global_plan = get_physical_plan(history.latest_anomalies(spark, data_dir))
    assert find_plan_nodes(
        global_plan, "TakeOrderedAndProject"
    ) and not find_plan_nodes(global_plan, "Exchange")
