"""Queries for job setup and settings management."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallywatch.operators.settings import profile_keys, resolve_thresholds
from tallywatch.plans import setup
from tallywatch.queries import example
from tallywatch.queries.example import RUN, THRESHOLD, THRESHOLD_CTES
from tallywatch.sources.dataset import Dataset
from tallywatch.sources.folder import Folder
from tallywatch.sources.history import History


def threshold_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold for each stored or configured key, or the reason a run using it would fail."""
    dataset = Dataset(spark, data_dir)
    return resolve_thresholds(
        dataset["app_settings"], profile_keys(dataset["run_profiles"])
    )


THRESHOLD_LOOKUP_SQL = f"""WITH {THRESHOLD_CTES},
wanted AS (SELECT settingkey FROM app_settings UNION SELECT setting_key FROM run_profiles),
counts AS (SELECT settingkey, count(*) AS n, count(number) AS usable FROM setting_numbers GROUP BY settingkey)
SELECT settingkey, coalesce(n, 0) AS setting_rows,
       CASE WHEN n IS NULL THEN 'missing' WHEN usable < n THEN 'invalid'
            WHEN threshold IS NULL THEN 'conflict' ELSE 'ok' END AS status, threshold
FROM wanted LEFT JOIN counts USING (settingkey) LEFT JOIN thresholds USING (settingkey)
WHERE settingkey IS NOT NULL"""


def history_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the history table, seed missing thresholds and return the resulting settings."""
    dataset = Dataset(spark, data_dir)
    settings = example.copy_settings(dataset)
    history = History(Folder.scratch(spark))
    table_name = f"anomaly_history_{uuid.uuid4().hex}"
    seeded_df = setup.install(
        history,
        table_name,
        RUN.company,
        settings,
        profile_keys(dataset["run_profiles"]),
    )
    return (
        settings.read()
        .join(
            seeded_df.select("settingkey", lit(True).alias("seeded")),
            "settingkey",
            "left",
        )
        .select(
            "settingkey", "settingvalue", col("seeded").isNotNull().alias("inserted")
        )
    )


HISTORY_SETUP_SQL = f"""
WITH wanted(settingkey) AS (
    SELECT '{RUN.setting_key}' UNION SELECT setting_key FROM run_profiles WHERE setting_key IS NOT NULL)
SELECT settingkey, settingvalue, false AS inserted FROM app_settings
UNION ALL SELECT settingkey, '{THRESHOLD}', true FROM wanted ANTI JOIN app_settings USING (settingkey)"""


def setting_changes_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a change log of insert-if-absent and update operations and return the new settings version."""
    dataset = Dataset(spark, data_dir)
    settings = example.copy_settings(dataset)
    setup.merge_changes(settings, dataset["setting_changes"])
    return settings.read()


SETTING_CHANGES_MERGE_SQL = """
WITH changes AS (
    SELECT *, lower(trim(change_kind, ' ')) AS kind, row_number() OVER (ORDER BY changed_at, change_id) AS turn
    FROM setting_changes),
all_rows AS (
    SELECT settingkey, settingvalue, settingdescription, NULL AS change_id, 0 AS turn FROM app_settings
    UNION ALL
    SELECT settingkey, settingvalue, settingdescription, change_id, turn
    FROM changes ANTI JOIN app_settings USING (settingkey) WHERE kind = 'insert'
    QUALIFY turn = min(turn) OVER (PARTITION BY settingkey)),
updates AS (FROM changes WHERE kind = 'update' QUALIFY turn = max(turn) OVER (PARTITION BY settingkey))
SELECT r.settingkey, if(u.turn IS NULL, r.settingvalue, u.settingvalue) AS settingvalue, r.settingdescription,
       coalesce(u.change_id, r.change_id) AS last_change_id
FROM all_rows r LEFT JOIN updates u ON u.settingkey = r.settingkey AND u.turn > r.turn"""
