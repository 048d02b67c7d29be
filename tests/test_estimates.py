"""Queries whose result is an estimate or a solved system, checked by brute force."""

from __future__ import annotations

import numpy as np

from loanfunnel.plans import audits, journeys
from loanfunnel.plans.reference_sql import GROUP_FIRSTS
from tests.conftest import duck


def test_distinct_loans_approx_within_error(spark, sf01):
    got = {(r.month_key, r.group_id): r.approx_loans
           for r in audits.distinct_loans_approx(spark, sf01).collect()}
    exact = dict(((m, g), n) for m, g, n in duck(sf01).execute("""
        SELECT d.month_key, m.group_id, count(DISTINCT f.loan_sk)
        FROM milestone_fact f JOIN milestone_dim m ON m.milestone_sk = f.milestone_sk
        JOIN date_dim d ON d.date_key = f.event_date_key
        WHERE f.loan_sk <> -1 GROUP BY 1, 2""").fetchall())
    assert set(got) == set(exact)
    for key, n in exact.items():
        allowed = 0.05 * n if n >= 1000 else 50
        assert abs(got[key] - n) <= allowed, (key, got[key], n)


def _brute_force_absorption(folder: str, target: int = 8) -> dict[int, float]:
    rows = duck(folder).execute(
        f"SELECT loan_sk, group_id FROM ({GROUP_FIRSTS}) ORDER BY loan_sk, first_ts, group_id"
    ).fetchall()
    seqs: dict[int, list[int]] = {}
    for loan, group in rows:
        seqs.setdefault(loan, []).append(group)
    moves: dict[int, dict] = {}
    for seq in seqs.values():
        if target in seq:
            seq = seq[:seq.index(target) + 1]
        else:
            seq = seq + ["END"]
        for a, b in zip(seq, seq[1:]):
            moves.setdefault(a, {}).setdefault(b, 0)
            moves[a][b] += 1
    # Value iteration from h = 0 converges to the absorption probability.
    h = {a: 0.0 for a in moves}
    for _ in range(20000):
        new = {}
        for a, out in moves.items():
            total = sum(out.values())
            new[a] = sum(n * (1.0 if b == target else 0.0 if b == "END" else h[b])
                         for b, n in out.items()) / total
        done = max(abs(new[a] - h[a]) for a in h) < 1e-13
        h = new
        if done:
            break
    return h


def test_absorption_matches_brute_force(spark, sf001):
    got = {r.group_id: r.p_funded
           for r in journeys.milestone_absorption_probability(spark, sf001).collect()}
    want = _brute_force_absorption(sf001)
    assert set(got) == set(want)
    for g, p in want.items():
        assert 0.0 <= got[g] <= 1.0
        assert np.isclose(got[g], p, rtol=1e-6, atol=1e-9), (g, got[g], p)


def test_approximate_quartiles_within_rank_error(spark, sf01):
    import math

    from loanfunnel.plans import folder

    got = {r.month_key: r for r in folder.time_to_close_quantiles_approx(spark, sf01).collect()}
    values: dict[int, list[float]] = {}
    for r in folder.folder_detail(spark, sf01).where("closed = 1").collect():
        values.setdefault(r.month_key, []).append(r.days_to_close)
    assert set(got) == set(values)
    for month, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[month]
        assert row.converted == n
        for q, v in ((0.25, row.q25_days), (0.5, row.q50_days), (0.75, row.q75_days)):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (month, q, v)
            assert min(abs(rk - exact) for rk in ranks) <= 0.01 * n + 1e-9
        assert vals[0] <= row.q25_days <= row.q50_days <= row.q75_days <= vals[-1]
