"""Tests for run parameters and their date arithmetic."""

from dataclasses import replace
from datetime import UTC, datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallywatch.config import days_before, year_before
from tests.builders import RUN_TIMESTAMP, RUN


def test_365_days_and_calendar_year_differ_across_leap_day():
    assert RUN.since == datetime(2023, 3, 2, 9)
    assert year_before(RUN_TIMESTAMP) == datetime(2023, 3, 1, 9)
    assert year_before(datetime(2024, 2, 29, 9)) == datetime(2023, 2, 28, 9)


@pytest.mark.parametrize("lookback", [-1, 1.5, "30", None, True])
def test_lookback_must_be_non_negative_integer(lookback):
    with pytest.raises(ValueError, match="lookback"):
        replace(RUN, lookback_days=lookback)


@given(st.integers(min_value=0, max_value=2**40))
def test_longer_lookback_never_starts_later(days):
    assert (
        days_before(RUN_TIMESTAMP, days + 1)
        <= days_before(RUN_TIMESTAMP, days)
        <= RUN_TIMESTAMP
    )


def test_rejects_timezone_aware_as_of():
    with pytest.raises(ValueError, match="zone"):
        replace(RUN, as_of=RUN_TIMESTAMP.replace(tzinfo=UTC))


def test_run_labels_are_unique_and_path_safe():
    runs = [
        RUN,
        replace(RUN, company="../R&D"),
        replace(RUN, tag="2"),
        RUN.repeated_at(RUN_TIMESTAMP + timedelta(0, 0, 1)),
    ]
    assert len({run.label for run in runs}) == len(runs)
    assert all(run.label.replace("-", "").isalnum() for run in runs)


def test_rerun_preserves_lookback_window():
    rerun = RUN.repeated_at(RUN_TIMESTAMP + timedelta(hours=1))
    assert (
        rerun.since
        == rerun.repeated_at(RUN_TIMESTAMP + timedelta(hours=2)).since
        == RUN.since
    )
