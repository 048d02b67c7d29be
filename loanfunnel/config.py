"""Report parameters.

Every constant that a lender would tune (dates, milestone groups, marketing
code lists, labels) lives in one frozen dataclass, so a report run is fully
described by its ``FunnelConfig``.  Code lists are normalised once here
(upper-cased, trailing spaces removed), matching how codes are compared.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace


def normalise_code(code: str) -> str:
    """Upper-case and drop trailing spaces, the form codes are compared in."""
    return code.rstrip(" ").upper()


def _numbered(prefix: str, first: int, last: int, width: int) -> tuple[str, ...]:
    return tuple(f"{prefix}{i:0{width}d}" for i in range(first, last + 1))


# Marketing codes of the warehouse's peer-referral programme.
REFERRAL_CODES = _numbered("PEERREF", 1, 10, 2)
# The referral sub-segment reported on its own.
SUBSEGMENT_CODES = ("PEERREF03", "PEERREF08")
# Chat, language and idle-campaign codes that never count as organic leads.
EXCLUDED_CODES = (
    _numbered("CHATLIVE", 1, 24, 2)
    + _numbered("ESPWEB", 1, 20, 2)
    + ("DIGIDLE1", "DIGIDLE2")
)

# Milestone groups of the warehouse's milestone dimension.
GROUP_APPLICATION = 2
GROUP_ALLOCATION = 7
GROUP_SOFT_CREDIT = 112
GROUP_HARD_CREDIT = 1
GROUP_FOLDER = 3
GROUP_FUNDED = 8
GROUP_FALLOUT = 13
GROUP_WITHDRAWN = 110
GROUP_DENIED = 120

# Status transactions: the event type of a status change, and the statuses that end a loan.
EVENT_STATUS_CHANGE = 2
STATUS_WITHDRAWN = 84
STATUS_DENIED = 87
STATUS_CLOSED = 98

# The loan version of events whose loan the source doesn't know.
UNKNOWN_LOAN = -1

# The warehouse snapshot the standard reports are pinned to.  Production runs
# pass ``as_of=datetime.now()``.
SNAPSHOT_AS_OF = dt.datetime(2026, 12, 28, 8, 0, 0)


@dataclass(frozen=True)
class FunnelConfig:
    """Parameters of the allocation and folder funnels."""

    as_of: dt.datetime = SNAPSHOT_AS_OF
    start_key: int = 20230401
    allocation_lag_days: int = 1
    folder_lag_days: int = 35
    maturity_days: int = 60
    allocation_groups: tuple[int, ...] = (GROUP_ALLOCATION,)
    folder_groups: tuple[int, ...] = (GROUP_FOLDER,)
    credit_groups: tuple[int, ...] = (GROUP_SOFT_CREDIT, GROUP_HARD_CREDIT)
    loss_groups: tuple[int, ...] = (GROUP_FALLOUT, GROUP_WITHDRAWN)
    funded_groups: tuple[int, ...] = (GROUP_FUNDED,)
    # How loans end, as closed, withdrawn and denied: milestone groups and transaction statuses.
    ended_groups: tuple[int, int, int] = (GROUP_FUNDED, GROUP_WITHDRAWN, GROUP_DENIED)
    ended_statuses: tuple[int, int, int] = (STATUS_CLOSED, STATUS_WITHDRAWN, STATUS_DENIED)
    status_change_event: int = EVENT_STATUS_CHANGE
    channel: str = "Core Purchase"
    excluded_purpose: int = 7
    referral_codes: tuple[str, ...] = REFERRAL_CODES
    subsegment_codes: tuple[str, ...] = SUBSEGMENT_CODES
    excluded_codes: tuple[str, ...] = EXCLUDED_CODES
    referral_label: str = "Referral"
    other_label: str = "Non-Referral"
    case_sensitive: bool = False
    # Where staged intermediates and output tables go; None means the
    # session's ``spark.checkpoint.dir``.
    work_dir: str | None = None
    # Stage cohort and detail rows and write report tables (the production
    # path).  Off, the reports stay one lazy plan.
    stage: bool = True

    def with_(self, **changes) -> "FunnelConfig":
        return replace(self, **changes)

    # Normalised code lists, compared against ``norm(web_code)``.
    def codes(self, which: tuple[str, ...]) -> list[str]:
        if self.case_sensitive:
            return sorted({c.rstrip(" ") for c in which})
        return sorted({normalise_code(c) for c in which})

    @property
    def as_of_date(self) -> dt.date:
        return self.as_of.date()

    def day_key(self, days_back: int) -> int:
        """yyyyMMdd of the as_of day minus ``days_back`` days; time of day never matters."""
        day = self.as_of_date - dt.timedelta(days=days_back)
        return int(day.strftime("%Y%m%d"))

    @property
    def allocation_end_key(self) -> int:
        return self.day_key(self.allocation_lag_days)

    @property
    def folder_end_key(self) -> int:
        return self.day_key(self.folder_lag_days)

    @property
    def maturity_key(self) -> int:
        return self.day_key(self.maturity_days)


DEFAULT = FunnelConfig()


def resolve(cfg: FunnelConfig | None) -> FunnelConfig:
    return DEFAULT if cfg is None else cfg
