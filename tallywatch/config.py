"""Detection run configuration: company, as-of time, lookback window and alert recipients."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

# Daily job defaults: the threshold's key in the settings table, its initial value,
# the lookback window, and the number of anomalies listed in a report.
DEFAULT_SETTING_KEY = "percentage Anomalias"
DEFAULT_THRESHOLD = 50
DEFAULT_LOOKBACK_DAYS = 365
REPORT_ROWS = 50

DEFAULT_SENDER = "Ledger Alerts <alerts@ledger.example>"


def days_before(timestamp: datetime, days: int) -> datetime:
    """Subtract whole days from ``timestamp``, preserving the time of day. Clamps to ``datetime.min``."""
    if isinstance(days, bool) or not isinstance(days, int) or days < 0:
        raise ValueError(
            f"the lookback must be a non-negative whole number of days, not {days!r}"
        )
    if days > (timestamp - datetime.min).days:
        return datetime.min
    return timestamp - timedelta(days=days)


def year_before(timestamp: datetime) -> datetime:
    """Return the same time one calendar year earlier; 29 February falls back to the 28th."""
    is_leap_day = (timestamp.month, timestamp.day) == (2, 29)
    return timestamp.replace(
        year=timestamp.year - 1, day=28 if is_leap_day else timestamp.day
    )


@dataclass(frozen=True)
class Coverage:
    """A range of postings: dated on or after ``since`` and loaded by ``loaded_through`` (None means now)."""

    since: datetime
    loaded_through: datetime | None = None


@dataclass(frozen=True)
class Run:
    """The parameters of one detection run.

    ``as_of`` is the run's logical timestamp, in the ledger's local time. Together with ``company`` and ``tag``
    it identifies the run: reruns are idempotent and only complete unfinished work. The lookback
    is measured from ``lookback_from`` if set, and otherwise from ``as_of``.
    """

    company: str
    as_of: datetime
    lookback_days: int = DEFAULT_LOOKBACK_DAYS
    setting_key: str = DEFAULT_SETTING_KEY
    alerts_enabled: bool = True
    sender: str = DEFAULT_SENDER
    recipients: tuple[str, ...] = ()
    tag: str = ""
    lookback_from: datetime | None = None

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is not None:
            raise ValueError(
                "ledger times have no time zone, so the run's clock must have none"
            )
        days_before(self.as_of, self.lookback_days)

    @property
    def since(self) -> datetime:
        """The start of the lookback window, in accounting time."""
        return days_before(self.lookback_from or self.as_of, self.lookback_days)

    def repeated_at(self, as_of: datetime) -> Run:
        """Return a new run at ``as_of`` with the same lookback window, for example to try another threshold."""
        return replace(
            self, as_of=as_of, lookback_from=self.lookback_from or self.as_of
        )

    @property
    def label(self) -> str:
        """A run identifier that is safe to use in a folder name."""
        company_tag_hash = hashlib.sha256(
            f"{self.company}\0{self.tag}".encode()
        ).hexdigest()[:12]
        return f"{self.as_of:%Y%m%dT%H%M%S%f}-{company_tag_hash}"

    @property
    def export_name(self) -> str:
        """The file name of the run's CSV export."""
        return f"anomalies_{self.as_of:%Y%m%d_%H%M%S}.csv"
