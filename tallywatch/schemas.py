"""Table schemas shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
STRING = StringType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)
NET = DecimalType(19, 2)
NET_TOTAL = DecimalType(29, 2)
PERCENT = DecimalType(10, 2)


def schema(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a flat schema from ``base_fields`` followed by the named columns."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


def select_fields(source_schema: StructType, names: Iterable[str]) -> StructType:
    """Return a schema containing only the named fields."""
    return StructType([source_schema[name] for name in names])


POSTINGS_SCHEMA = schema(
    accountid=LONG,
    accountnumber=STRING,
    dtmdate=TIMESTAMP,
    curdebit=MONEY,
    curcredit=MONEY,
    loaded_at=TIMESTAMP,
)
ACCOUNTS_SCHEMA = schema(accountid=LONG, description=STRING)
EXTRACT_SCHEMA = schema(line_id=LONG, file_name=STRING, line_text=STRING)
SETTINGS_SCHEMA = schema(
    settingkey=STRING, settingvalue=STRING, settingdescription=STRING
)
SETTING_CHANGES_SCHEMA = schema(
    *SETTINGS_SCHEMA, change_id=LONG, change_kind=STRING, changed_at=TIMESTAMP
)
REVIEWS_SCHEMA = schema(
    review_id=LONG, anomaly_id=LONG, reviewed_at=TIMESTAMP, verdict=STRING, note=STRING
)
PROFILES_SCHEMA = schema(
    profile_id=LONG,
    company=STRING,
    setting_key=STRING,
    lookback_days=IntegerType(),
    alerts_enabled=BOOLEAN,
    recipients=ArrayType(STRING),
)
STAGED_SCHEMA = schema(
    stage_id=LONG,
    accountid=LONG,
    accountnumber=STRING,
    account=STRING,
    dtmdate=TIMESTAMP,
    amount=DOUBLE,
    avg_amount=DOUBLE,
    pct_diff_from_avg=DOUBLE,
    threshold_used=DOUBLE,
    detection_date=TIMESTAMP,
    company=STRING,
)

# Detection output, before rounding.
ANOMALIES_SCHEMA = schema(
    accountid=LONG,
    accountnumber=STRING,
    account=STRING,
    dtmdate=TIMESTAMP,
    amount=NET,
    avg_amount=DOUBLE,
    pct_diff_from_avg=DOUBLE,
)

# The history table allows no nulls; its string length limits are measured in Unicode code points.
HISTORY_SCHEMA = schema(
    anomaly_id=LONG,
    accountid=LONG,
    accountnumber=STRING,
    account=STRING,
    dtmdate=TIMESTAMP,
    amount=MONEY,
    avg_amount=MONEY,
    pct_diff_from_avg=PERCENT,
    threshold_used=PERCENT,
    detection_date=TIMESTAMP,
    company=STRING,
    created_at=TIMESTAMP,
)
MAX_STRING_LENGTHS = {"accountnumber": 50, "account": 255, "company": 100}
