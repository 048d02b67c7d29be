"""The latest valid status change per loan, on small rows built here."""

from __future__ import annotations

import datetime as dt

from loanfunnel.plans.folder import latest_valid_status

TXN = ("loan_number string, txn_ts timestamp_ntz, event_type_id int, status_id int, "
       "is_deleted int, is_rolled_back int, bridge_sk int")
BRIDGE = "bridge_sk int, reason_sk int, reason string, subreason_sk int, subreason string"


def d(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 3, day, hour)


def test_latest_valid_change(spark):
    # Made-up loans, status changes and reasons.
    loans = spark.createDataFrame([("A",), ("B",), ("C",), ("D",), ("E",)], "loan_number string")
    txns = spark.createDataFrame([
        ("A", d(1), 2, 84, 0, 0, 1),       # older valid change
        ("A", d(5), 2, 87, 0, 0, 9),       # latest valid change; bridge 9 has no pairs
        ("A", d(9), 2, 84, 1, 0, 1),       # deleted
        ("A", d(8), 2, 84, 0, 1, 1),       # rolled back
        ("A", d(7), 1, 84, 0, 0, 1),       # other event type
        ("A", d(6), 2, 50, 0, 0, 1),       # other status
        ("B", d(2), 2, 84, None, None, 3),  # null flags count as not set; two pairs
        ("C", d(3), 2, 87, 1, 0, 1),       # only a deleted change
        ("E", None, 2, 84, 0, 0, 1),       # change without a time
        (None, d(4), 2, 84, 0, 0, 1),      # change without a loan
    ], TXN)
    bridge = spark.createDataFrame([
        (1, 1, "Price", 1, "Rate"),
        (3, 2, "Property", 2, "Appraisal"),
        (3, 1, "Price", 3, "Fees"),
    ], BRIDGE)
    got = {r.loan_number: r for r in latest_valid_status(loans, txns, bridge).collect()}
    assert set(got) == {"A", "B", "C", "D", "E"}
    assert (got["A"].txn_ts, got["A"].status_id, got["A"].reason) == (d(5), 87, None)
    assert (got["B"].reason_sk, got["B"].reason, got["B"].subreason) == (1, "Price", "Fees")
    assert got["C"].txn_ts is None and got["C"].status_id is None
    assert got["D"].status_id is None
    assert (got["E"].txn_ts, got["E"].status_id, got["E"].reason) == (None, 84, "Price")


def _brute_force(loans, txns, bridge, statuses=(84, 87)):
    """Latest valid change per loan number, by plain Python over the same rows."""
    pairs = {}
    for b in bridge:
        pairs.setdefault(b[0], []).append(b[1:])
    best = {}
    for num, ts, etype, status, deleted, rolled, bsk in txns:
        if num is None or etype != 2 or status not in statuses or deleted or rolled:
            continue
        for reason in pairs.get(bsk, [(None, None, None, None)]):
            key = (ts is not None, ts or dt.datetime.min,
                   reason[0] is not None, -(reason[0] or 0), reason[2] is not None, -(reason[2] or 0),
                   status, reason[1] or "", reason[3] or "")
            if num not in best or key > best[num][0]:
                best[num] = (key, (ts, status, reason[0], reason[1], reason[2], reason[3]))
    return {(n, sk): best.get(n, (None, (None,) * 6))[1] for n, sk in loans}


def test_folder_loans_latest_change_matches_brute_force(spark, sf001):
    from loanfunnel.plans.cohorts import folder_cohort
    from loanfunnel.plans.folder import latest_valid_status_change
    from loanfunnel.sources.tables import Sources

    t = Sources.parquet(spark, sf001)
    loans = sorted({(r.loan_number, r.loan_sk) for r in folder_cohort(spark, t).collect()})
    assert len(loans) > 10
    bridge = [tuple(r) for r in t.reason_bridge.select(
        "bridge_sk", "reason_sk", "reason", "subreason_sk", "subreason").collect()]
    bridge_keys = sorted({b[0] for b in bridge})
    # Made-up status changes for the real folder loans: several per loan, with
    # deleted, rolled-back, other-status and untimed rows, ties on time, and a
    # bridge key that has no reason pairs.
    txns = []
    for i, (num, _) in enumerate(loans):
        for j in range(i % 5):
            txns.append((num, None if (i + j) % 11 == 0 else d(1 + (i * 7 + j * 3) % 20),
                         2 if j % 4 else 1 if i % 3 == 0 else 2,
                         (84, 87, 50)[(i + j) % 3],
                         1 if (i * j) % 7 == 3 else None if j == 2 else 0,
                         1 if (i + 2 * j) % 9 == 4 else 0,
                         -5 if (i + j) % 6 == 0 else bridge_keys[(i * 5 + j) % len(bridge_keys)]))
    txns.append((None, d(3), 2, 84, 0, 0, bridge_keys[0]))
    df = spark.createDataFrame(txns, TXN)
    got = {(r.loan_number, r.loan_sk): (r.txn_ts, r.status_id, r.reason_sk, r.reason,
                                         r.subreason_sk, r.subreason)
           for r in latest_valid_status_change(spark, t.replace(status_txn_fact=df)).collect()}
    assert got == _brute_force(loans, txns, bridge)
    assert sum(v[1] is not None for v in got.values()) > 5
