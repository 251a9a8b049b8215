"""Job installation and settings maintenance."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallywatch.operators.settings import apply_changes, missing_defaults, with_value
from tallywatch.schemas import SETTINGS_SCHEMA
from tallywatch.sources.dataset import create_empty_df
from tallywatch.sources.history import History
from tallywatch.sources.settings import Settings

log = logging.getLogger(__name__)


def seed_settings(settings: Settings, required_keys: DataFrame) -> DataFrame:
    """Insert the default threshold for each missing key and return the inserted rows."""
    if not settings.folder.exists():
        log.warning(
            "there is no settings table at %s; add the threshold once it exists",
            settings.folder.path,
        )
        return create_empty_df(required_keys.sparkSession, SETTINGS_SCHEMA)
    current = settings.read()
    missing = missing_defaults(current, required_keys)
    if not missing.isEmpty():
        settings.write(current.unionByName(missing, allowMissingColumns=True))
    return missing


def install(
    history: History,
    table_name: str,
    company: str,
    settings: Settings,
    required_keys: DataFrame,
) -> DataFrame:
    """Create the history table and seed the settings for ``required_keys``, leaving existing data unchanged."""
    history.register(table_name, company)
    return seed_settings(settings, required_keys)


def update_setting(settings: Settings, key: str, value: str) -> bool:
    """Update a setting and return whether its key exists. A missing key is not inserted."""
    current = settings.read()
    if current.where(col("settingkey") == key).isEmpty():
        log.warning("there is no setting %r to change", key)
        return False
    settings.write(with_value(current, key, value))
    return True


def merge_changes(settings: Settings, changes: DataFrame) -> None:
    """Apply a change log of insert-if-absent and update operations as a single new version."""
    settings.write(apply_changes(settings.read(), changes))
