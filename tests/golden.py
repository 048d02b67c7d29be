"""A small hand-built warehouse of 29 loans, each pinning one rule of the funnels.

Every loan, code, banker and reason here is made up for the tests.  Loan n has,
unless its overrides say otherwise: one current version (loan_sk n, number
``L<n>``), one lead of purpose 1 whose own lead-type web code is ``code``, one
``Core Purchase`` channel row, one status row with ``is_excluded = 0``, and a
rank-1 event for each given time (allocation group 7, folder 3, credit pulls
112 and 1), owned by a known banker and a current team member.
"""

from __future__ import annotations

import datetime as dt

from loanfunnel import FunnelConfig
from loanfunnel.sources.schemas import SCHEMAS
from loanfunnel.sources.tables import Sources

AS_OF = dt.datetime(2023, 12, 28, 8, 0, 0)
CONFIG = FunnelConfig(
    as_of=AS_OF, start_key=20230401,
    referral_codes=("REF_A", "REF_SUB"), subsegment_codes=("REF_SUB",),
    excluded_codes=("livechat", "PROMO_X"),
    referral_label="Partner", other_label="Other",
    stage=False)

BANKER, UNKNOWN_BANKER = 500, 999
MEMBER, EXPIRED_MEMBER = 600, 601
MISSING_DAY = dt.date(2023, 5, 15)


def ts(text: str | None) -> dt.datetime | None:
    if text is None:
        return None
    for fmt in ("%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d"):
        try:
            return dt.datetime.strptime(text, fmt)
        except ValueError:
            pass
    raise ValueError(text)


# loan: (allocation, folder, closing, web code, overrides)
LOANS = {
    1: ("2023-04-01", "2023-04-10", "2023-05-10 12:00:00", "REF_A", {"credit112": "2023-04-02"}),
    2: ("2023-04-05", "2023-04-20", "2023-04-30", "ref_a",
        {"credit112": "2023-04-04", "credit1": "2023-04-06"}),
    3: ("2023-04-07", "2023-04-25", None, "REF_SUB", {"credit1": "2023-04-07"}),
    4: ("2023-10-28 23:59:59", None, None, "ORGANIC", {"statuses": 0}),
    5: ("2023-10-29", None, "2023-10-29", "ORGANIC", {"is_excluded": None}),
    6: ("2023-12-27 23:59:59", None, None, "ORGANIC", {"credit1": "2023-12-28"}),
    7: ("2023-12-28", "2023-11-24", None, "ORGANIC", {}),
    8: ("2023-03-31 23:59:59", "2023-11-23 23:59:59", "2023-11-20", "ORGANIC", {}),
    9: (None, "2023-06-01", None, "ORGANIC", {"withdrawn": "2023-06-20"}),
    10: (None, "2023-06-02", "2023-06-12", "ORGANIC", {}),
    11: (None, "2023-06-03", None, "ORGANIC", {"denied": "2023-06-09"}),
    12: (None, "2023-06-04", "2023-06-06 06:00:00", "ORGANIC", {"denied": "2023-06-05"}),
    13: ("2023-07-01", "2023-07-02", None, "ORGANIC", {"leads": 2}),
    14: ("2023-08-01", "2023-08-02", None, "ORGANIC", {"banker_known": 0}),
    15: ("2023-08-01", "2023-08-02", None, "ORGANIC", {"member_current": 0}),
    16: (None, "2023-09-01 00:00:00.9", "2023-09-01 00:00:54.1", "ORGANIC", {}),
    17: ("2023-05-01", "2023-05-02", None, "LIVECHAT", {}),
    18: ("2023-05-01", "2023-05-02", None, None, {}),
    19: ("2023-05-01", "2023-05-02", None, "ORGANIC", {"is_lead_type": 0}),
    20: ("2023-05-01", "2023-05-02", None, "ORGANIC", {"purpose_id": 7}),
    21: ("2023-05-01", "2023-05-02", None, "ORGANIC", {"purpose_id": None}),
    22: ("2023-05-01", "2023-05-02", None, "ORGANIC", {"channel_name": "Other"}),
    23: ("2023-05-01", "2023-05-02", None, "ORGANIC", {"channels": 0}),
    24: ("2023-05-01", "2023-05-02", None, "ORGANIC", {"is_excluded": 1}),
    25: ("2023-05-01", "2023-05-02", None, "ORGANIC", {"is_current": 0}),
    26: ("2023-05-01", "2023-05-02", None, "ORGANIC", {"loan_number": None}),
    27: ("2023-05-01", "2023-05-02", None, "ORGANIC", {"group_rank": 2}),
    28: ("2023-05-01", "2023-05-02", None, "ORGANIC", {"leads": 0}),
    29: ("2023-05-15", "2023-05-15", None, "ORGANIC", {}),
}

# (loan, group, event_date_key, event_time_key, bridge_sk)
REASON_EVENTS = [
    (9, 13, 20230610, 86399, 1),
    (9, 110, 20230620, 100, 1),
    (9, 110, 20230620, 200, 2),
    (9, 99, 20230625, 0, 1),
    (10, 13, 20230605, 0, 1),
    (12, 13, 20230605, 0, 3),
]

# (bridge_sk, reason_sk, reason, subreason_sk, subreason)
BRIDGE = [
    (1, 1, "Price", 1, "Rate"),
    (2, 2, "Property", 2, "Appraisal"),
    (3, 1, "Price", 3, "Fees"),
    (3, 2, "Property", 2, "Appraisal"),
]

GROUPS = {7: "Allocation", 3: "Folder", 112: "Soft credit", 1: "Hard credit", 13: "Fallout",
          110: "Withdrawn", 99: "Reason update"}

EXPECTED_ALLOCATION = [
    (202304, 1, 0, "Partner", 2, 2, 1, 1.0),
    (202304, 1, 1, "Partner", 1, 0, 0, 0.0),
    (202307, 1, 0, "Other", 2, 0, 0, 0.0),
    (202308, 1, 0, "Other", 1, 0, 0, 0.0),
    (202310, 1, 0, "Other", 1, 0, 0, 0.0),
    (202310, 0, 0, "Other", 1, 0, 0, 0.0),
    (202312, 0, 0, "Other", 1, 0, 1, 0.0),
]

EXPECTED_FOLDER = [
    ("Partner", 202304, None, None, 3, 2, 20.25),
    ("Other", 202306, "Property", "Appraisal", 1, 0, None),
    ("Other", 202306, None, None, 2, 1, 10.0),
    ("Other", 202306, "Price", "Fees", 1, 1, 2.25),
    ("Other", 202307, None, None, 2, 0, None),
    ("Other", 202308, None, None, 1, 0, None),
    ("Other", 202309, None, None, 1, 1, 0.000625),
    ("Other", 202311, None, None, 1, 0, None),
]


def _key(d: dt.datetime) -> int:
    return int(d.strftime("%Y%m%d"))


def tables() -> dict[str, list[tuple]]:
    load = dt.datetime(2023, 12, 28, 1, 0, 0)
    rows: dict[str, list[tuple]] = {name: [] for name in SCHEMAS}
    for n, (alloc, folder, closing, code, o) in LOANS.items():
        number = o.get("loan_number", f"L{n}")
        rows["loan_dim"].append((n, number, o.get("is_current", 1), ts("2023-01-01"), None))
        events = [(7, alloc), (3, folder), (112, o.get("credit112")), (1, o.get("credit1"))]
        for group, when in events:
            if when is None:
                continue
            t = ts(when)
            banker = UNKNOWN_BANKER if o.get("banker_known", 1) == 0 else BANKER
            member = EXPIRED_MEMBER if o.get("member_current", 1) == 0 else MEMBER
            rank = o.get("group_rank", 1) if group in (7, 3) else 1
            rows["milestone_fact"].append((n, group, t, _key(t), rank, banker, member, load))
        rows["web_code_dim"].append((n, code, o.get("is_lead_type", 1), None))
        for i in range(o.get("leads", 1)):
            rows["leads"].append((n * 10 + i, f"L{n}", n, o.get("purpose_id", 1),
                                  ts("2023-01-01")))
        for _ in range(o.get("channels", 1)):
            rows["loan_channel"].append((n, o.get("channel_name", "Core Purchase")))
        for _ in range(o.get("statuses", 1)):
            rows["loan_status"].append((f"L{n}", ts(closing), ts(o.get("withdrawn")),
                                        ts(o.get("denied")), o.get("is_excluded", 0), load))
    for g, name in GROUPS.items():
        rows["milestone_dim"].append((g, g, name, name))
    rows["banker_dim"].append((BANKER, 5000, "Team"))
    rows["team_member_dim"] += [(1, MEMBER, 6000, 1, "Banker", ts("2023-01-01"), None),
                                (2, EXPIRED_MEMBER, 6001, 0, "Banker", ts("2023-01-01"),
                                 ts("2023-02-01"))]
    day = dt.date(2023, 1, 1)
    while day.year == 2023:
        if day != MISSING_DAY:
            rows["date_dim"].append((_key(dt.datetime.combine(day, dt.time())), day,
                                     day.year * 100 + day.month, day.strftime("%B"),
                                     day.isoweekday(), int(day.isoweekday() <= 5)))
        day += dt.timedelta(days=1)
    for n, group, key, tkey, bridge in REASON_EVENTS:
        rows["reason_fact"].append((n, group, bridge, key, tkey, load))
    rows["reason_bridge"] = list(BRIDGE)
    return rows


def sources(spark) -> Sources:
    frames = {name: spark.createDataFrame(data, SCHEMAS[name]) for name, data in tables().items()}
    return Sources(spark, frames=frames)
