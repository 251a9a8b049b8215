"""Small edge-case datasets. All rows are synthetic, and the corrupted text is intentional."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallywatch.config import DEFAULT_SETTING_KEY
from tallywatch.sources.dataset import TABLE_SCHEMAS
from tests.builders import (
    RUN_TIMESTAMP,
    RUN,
    make_posting,
    make_history_row,
    coerce_to_schema,
)

Rows = list[dict[str, Any]]

SKEWED_ACCOUNT_ID = 900001
ONE_MICROSECOND = timedelta(microseconds=1)
# This local time does not exist in New York because of the daylight saving transition.
DST_GAP_TIMESTAMP = datetime(2023, 3, 12, 2, 30)
EDGE_CASE_TEXTS = [
    'R&D, "Año" <x>',
    " padded ",
    "",
    "back\\slash\\",
    "two\nlines",
    "return\rand\r\nboth",
    "tab\tand 100%s {0}",
    "é \U0001f9fe",
    '"',
    '#hash\0"',
    "\U0001f9fe" * 50,
]


def _to_dict_rows(table_name: str, rows: list[tuple]) -> Rows:
    return [dict(zip(TABLE_SCHEMAS[table_name].names, row)) for row in rows]


def _postings(rng: random.Random) -> Rows:
    """Generate random postings, with a third skewed to one account, plus boundary-value rows."""
    rows = []
    for _ in range(1500):
        account_id = rng.choice([SKEWED_ACCOUNT_ID] * 15 + [None, 99, *range(1, 29)])
        posted_at = RUN_TIMESTAMP - timedelta(days=rng.triangular(-20, 760, 20))
        posted_at = (
            posted_at.replace(hour=0, minute=0, second=0, microsecond=0)
            if rng.random() < 0.5
            else posted_at
        )
        loaded_at = min(
            RUN_TIMESTAMP, posted_at + timedelta(days=rng.choice([0, 0, 1, 7, 8, 40]))
        ).replace(minute=0, second=0)
        amount = rng.choice(
            [round(rng.lognormvariate(4, 1.3), 2)] * 4 + [100, 500, 0.01]
        )
        debit_credit_pairs = [(amount, None)] * 5 + [
            (amount, 0),
            (None, amount),
            (0, amount),
            (None, -amount),
            (amount, 20),
        ]
        debit, credit = rng.choice([*debit_credit_pairs, (None, None), (-amount, None)])
        account_number = (
            None
            if posted_at.year < 2023 and rng.random() < 0.2
            else rng.choice(["A", "a "]) + str(account_id)
        )
        row = make_posting(
            account_id,
            debit,
            posted_at,
            curcredit=credit,
            loaded_at=loaded_at,
            accountnumber=account_number,
        )
        rows += [row] * rng.choice([1] * 12 + [2])

    rows += [make_posting(SKEWED_ACCOUNT_ID, 500, "2024-01-31")] * 60
    for run_time in (RUN_TIMESTAMP, datetime(2024, 2, 1, 9), datetime(2024, 2, 23, 9)):
        for days, offset in (
            (days, offset)
            for days in (0, 30, 90, 365, 366, 730)
            for offset in (-1, 0, 1)
        ):
            posted_at = run_time - timedelta(days=days) + offset * ONE_MICROSECOND
            rows.append(
                make_posting(
                    30,
                    rng.choice([10, 20, 90]),
                    posted_at,
                    loaded_at=run_time + rng.choice([0, 1]) * ONE_MICROSECOND,
                )
            )
    rows += [make_posting(31, debit) for debit in (50, 150)] + [
        make_posting(32, debit) for debit in (0.1, 0.3)
    ]
    rows += [
        make_posting(33, 9999),
        *[make_posting(34, 0.1)] * 7,
        make_posting(1, 5, None),
        make_posting(1, 5, "1900-01-01"),
    ]
    rows += [
        make_posting(35, 10),
        make_posting(35, 900, DST_GAP_TIMESTAMP),
        make_posting(35, 10, "2024-03-31", loaded_at=RUN_TIMESTAMP),
    ]
    rows += [make_posting(36, 3**power) for power in range(14)] + [
        make_posting(36, 1)
    ] * 40

    start = datetime(2023, 11, 3)
    gap = timedelta(hours=72)
    week = timedelta(days=7)
    rows += [
        make_posting(37, 77, start + offset)
        for offset in (0 * gap, gap, 2 * gap + ONE_MICROSECOND, 3 * gap)
    ]
    for amount, delay in (
        (700, week),
        (800, week + ONE_MICROSECOND),
        (900, 0 * week),
        (950, -ONE_MICROSECOND),
    ):
        rows += [
            make_posting(37, amount, start),
            make_posting(37, None, start + delay, curcredit=amount),
            make_posting(37, 1),
        ]
    rows += [
        make_posting(100 + i // 2, 5, accountnumber=f" Link{(i + 1) // 2}")
        for i in range(40)
    ]
    rows += [
        make_posting(38, 5, accountnumber="link7 "),
        make_posting(39, 5, accountnumber=" "),
    ]
    rows += [make_posting(40, 5, accountnumber=text) for text in ("É", "")] + [
        make_posting(41, 5, accountnumber="é")
    ]
    return rows


def _make_account_rows() -> Rows:
    accounts = [
        (account_id, EDGE_CASE_TEXTS[account_id % len(EDGE_CASE_TEXTS)])
        for account_id in (*range(1, 33), *range(35, 45))
    ]
    duplicate_key_rows = [
        accounts[1],
        accounts[2],
        accounts[2],
        (4, "Second name"),
        (None, "No id"),
        (None, None),
    ]
    return _to_dict_rows(
        "ledger_accounts",
        [
            *accounts,
            *duplicate_key_rows,
            (SKEWED_ACCOUNT_ID, "Cash"),
            (33, None),
            (34, "n" * 256),
        ],
    )


def _make_extract_rows() -> Rows:
    dates = [
        "2024-02-29",
        "2023-02-29",
        "2024-1-5",
        "2024-01-05T23:59:59.123456",
        "2024-01-05 24:00:00",
    ]
    dates += [
        "2024-01-05 10:00",
        "2024-01-05 10:00:00.",
        "0000-01-01",
        "2023-03-12 02:30:00",
        "2024-01-05\n",
    ]
    amounts = [
        "-0.5",
        "1.234",
        "1,5",
        "$5",
        "+5",
        ".5",
        "5.",
        "9" * 16 + ".99",
        "9" * 17,
        "1e3",
        "٣",
    ]
    lines = [
        None,
        "",
        "   ",
        "\t",
        "||||",
        "1|2|3",
        "1|a|||||",
        " accountid |x|y|z|w",
        "x|a|||",
        "-1|a|||",
    ]
    lines += [
        "9" * 18 + "|a|||",
        "9" * 19 + "|a|||",
        " 007 | A 1 | 2024-01-05 | 5 | ",
        "1|" + "x" * 6000 + "|||",
    ]
    lines += [f"1|a|{date}|1|" for date in dates] + [
        f"1|a|2024-01-05||{amount}" for amount in amounts
    ]
    return _to_dict_rows(
        "ledger_extract",
        [(i, f"file {i % 3}.txt", line) for i, line in enumerate(lines * 2)],
    )


def _make_history_rows(rng: random.Random, postings: Rows) -> Rows:
    large_debits = [
        row
        for row in postings
        if row["accountid"] and row["dtmdate"] and (row["curdebit"] or 0) > 300
    ]
    run_times = [
        datetime(2024, 1, 5, 9) + timedelta(days=9 * step) for step in range(7)
    ]
    run_times += [run_times[-1] + timedelta(hours=1, microseconds=5), DST_GAP_TIMESTAMP]
    rows = []
    for i in range(400):
        posting = rng.choice(large_debits[:25] + large_debits[-90::9])
        row = make_history_row(
            2**33 + 3 * i,
            accountid=posting["accountid"],
            account=rng.choice(
                [
                    "Cash",
                    "cash",
                    EDGE_CASE_TEXTS[posting["accountid"] % len(EDGE_CASE_TEXTS)],
                ]
            ),
            dtmdate=posting["dtmdate"],
            amount=posting["curdebit"],
            pct_diff_from_avg=rng.choice([50, 99.99, 100, 480.5, 480.5]),
            detection_date=rng.choice(run_times),
            company=rng.choice([RUN.company] * 3 + ["example co", "R&D/Año=1"]),
        )
        rows.append(row)
    return rows


def _make_staging_rows() -> Rows:
    valid_row = {
        **make_history_row(0),
        "amount": 1.005,
        "avg_amount": -2.675,
        "pct_diff_from_avg": 0.125,
    }
    boundary_values = [
        float("nan"),
        float("inf"),
        1e16,
        9999999999999998.0,
        99999999.995,
        99999999.994,
        -0.001,
    ]
    overrides = [
        {column: None} for column in TABLE_SCHEMAS["staged_anomalies"].names[1:]
    ]
    overrides += [
        {column: value}
        for column in ("amount", "pct_diff_from_avg", "threshold_used")
        for value in boundary_values
    ]
    for column, max_length in (
        ("accountnumber", 50),
        ("account", 255),
        ("company", 100),
    ):
        overrides += [
            {column: "\U0001f9fe" * max_length},
            {column: "x" * max_length + " "},
        ]
    overrides += [{}, {}, {"account": None, "amount": None, "company": "c" * 101}]
    return [
        {**valid_row, **override, "stage_id": 1000 - i}
        for i, override in enumerate(overrides)
    ]


def awkward() -> dict[str, Rows]:
    """Build a dataset with nulls, duplicates, a skewed account and boundary rows. The example run succeeds on it."""
    rng = random.Random(7)
    postings = _postings(rng)
    history = _make_history_rows(rng, postings)
    verdicts = ["confirmed", " Confirmed ", "DISMISSED", "dismissed", "open", None]
    reviewed_ids = [row["anomaly_id"] for row in history[:150]] + [5]
    settings = {
        "both": ["2e2", "200.0"],
        "torn": ["30", "45"],
        "half": ["60", None],
        "low": ["-10"],
        None: ["1"],
    }
    settings |= {
        f"odd {text}": [text]
        for text in ("", "nan", "1e999", "5d", "40%", ".5", "5.", "+9e7", "5\n", "0x10")
    }
    settings |= {
        DEFAULT_SETTING_KEY: [" 50 ", "5e1"],
        DEFAULT_SETTING_KEY + " ": ["35"],
        "huge": ["-1e8"],
    }
    change_types = ["insert", " Insert", "UPDATE", "update", "note"]
    changed_keys = ["both", "half", *"abcdefghijkl"]
    return {
        "ledger_postings": postings,
        "ledger_accounts": _make_account_rows(),
        "ledger_extract": _make_extract_rows(),
        "anomaly_history": history,
        "staged_anomalies": _make_staging_rows(),
        "anomaly_reviews": _to_dict_rows(
            "anomaly_reviews",
            [
                (
                    i,
                    rng.choice(reviewed_ids),
                    f"2024-02-0{i % 3 + 1}",
                    rng.choice(verdicts),
                )
                for i in range(300)
            ],
        ),
        "app_settings": _to_dict_rows(
            "app_settings",
            [(key, value, "set") for key in settings for value in settings[key]],
        ),
        "setting_changes": _to_dict_rows(
            "setting_changes",
            [
                (
                    rng.choice(changed_keys),
                    rng.choice([None, str(i)]),
                    f"by {i}",
                    i,
                    rng.choice(change_types),
                    day,
                )
                for i, day in enumerate(["2024-02-02", "2024-02-01"] * 25)
            ],
        ),
        "run_profiles": _to_dict_rows(
            "run_profiles",
            [
                (
                    1,
                    RUN.company,
                    DEFAULT_SETTING_KEY,
                    None,
                    None,
                    ["a@ledger.example", None],
                ),
                (2, RUN.company, "both", 90, False, ["a@ledger.example"]),
                (3, "Zero days", "low", 0, True, [None]),
                (4, "Too far back", DEFAULT_SETTING_KEY, 2**31 - 1, True, []),
                (5, "Quiet", "odd +9e7", 30, True, ["a@ledger.example"]),
                (6, None, "torn", 30, True, None),
                (7, "c" * 101, "both", 30, True, None),
                (8, "Backwards", "both", -1, True, None),
                (9, "Torn", "torn", 30, True, None),
                (10, "Keyless", None, 30, True, None),
                (11, "Unset", "absent", 30, True, None),
                (12, "Overflowing", "huge", 30, True, None),
            ],
        ),
    }


def extreme() -> dict[str, Rows]:
    """Extend the ``awkward`` dataset with amounts at their type's limit, so the history table rejects the run."""
    tables, max_amount = awkward(), "9" * 16 + ".99"
    tables["ledger_postings"] += [
        make_posting(42, max_amount, curcredit="-" + max_amount)
    ] * 30 + [make_posting(42, 0.01)] * 400
    tables["ledger_postings"] += [
        make_posting(43, "1234567890123456.78"),
        make_posting(43, "98765432109876.54"),
    ]
    return tables


def empty() -> dict[str, Rows]:
    """Build a dataset that is empty except for the threshold setting and one run profile."""
    return {
        **{name: [] for name in TABLE_SCHEMAS},
        "app_settings": _to_dict_rows("app_settings", [(DEFAULT_SETTING_KEY, "50")]),
        "run_profiles": _to_dict_rows(
            "run_profiles", [(1, RUN.company, DEFAULT_SETTING_KEY)]
        ),
    }


def write(tables: dict[str, Rows], output_dir: Path) -> str:
    """Write each table to a Parquet file in ``output_dir`` and return the directory path."""
    for name, rows in tables.items():
        arrow_table = pa.Table.from_pylist(
            [coerce_to_schema(row, TABLE_SCHEMAS[name]) for row in rows],
            to_arrow_schema(TABLE_SCHEMAS[name]),
        )
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)
