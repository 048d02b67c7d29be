"""Operators and column rules on small rows built here, odd cases included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from loanfunnel.functions.columns import (
    code_flag,
    happened_after,
    kill_date,
    seconds_between,
)
from loanfunnel.operators.filters import code_not_excluded, flag_off_or_missing, not_value
from loanfunnel.operators.ranking import earliest_tagged, latest_per_key


def ts(*parts) -> dt.datetime:
    return dt.datetime(*parts)


def test_earliest_tagged_null_first_and_smaller_tag_on_ties(spark):
    rows = [
        (1, ts(2024, 1, 2), 112), (1, ts(2024, 1, 1), 1),
        (2, None, 112), (2, ts(2024, 1, 1), 1),
        (3, ts(2024, 1, 5), 112), (3, ts(2024, 1, 5), 1),
        (4, None, 1), (4, None, 112),
        (5, ts(1969, 12, 31, 23, 59, 59), 112), (5, ts(2024, 1, 1), 1),
    ]
    df = spark.createDataFrame(rows, "loan_sk bigint, event_ts timestamp_ntz, group_id int")
    got = {r.loan_sk: (r.event_ts, r.group_id)
           for r in earliest_tagged(df, "loan_sk", "event_ts", "group_id", (112, 1)).collect()}
    assert got == {1: (ts(2024, 1, 1), 1), 2: (None, 112), 3: (ts(2024, 1, 5), 1),
                   4: (None, 1), 5: (ts(1969, 12, 31, 23, 59, 59), 112)}


def test_latest_per_key_orders_by_fields(spark):
    rows = [(1, 20240101, 5, "a"), (1, 20240102, None, "b"), (1, 20240102, 3, "c"),
            (2, 20240101, None, "d")]
    df = spark.createDataFrame(rows, "k int, day int, t int, v string")
    order = [F.col("day"), F.col("t").isNotNull(), F.coalesce(F.col("t"), F.lit(0))]
    got = {r.k: r.v for r in latest_per_key(df, "k", order, ["v"]).collect()}
    assert got == {1: "c", 2: "d"}


def test_seconds_count_boundaries_and_ignore_the_session_zone(spark):
    df = spark.createDataFrame(
        [(ts(2024, 1, 1, 0, 0, 0, 900000), ts(2024, 1, 1, 0, 0, 1, 100000)),
         (ts(2024, 3, 10, 1, 30), ts(2024, 3, 10, 3, 30)),
         (ts(2024, 1, 2), ts(2024, 1, 1, 23, 0)),
         (None, ts(2024, 1, 1))],
        "a timestamp_ntz, b timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r.s for r in df.select(seconds_between("a", "b").alias("s")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [1, 7200, -3600, None]


def test_flags_and_rules_with_nulls(spark):
    rows = [("PEERREF01  ", 1, ts(2024, 1, 2), ts(2024, 1, 1), None, 0),
            (" PEERREF01", None, ts(2024, 1, 1), ts(2024, 1, 1), ts(2024, 1, 5), None),
            (None, 7, None, ts(2024, 1, 1), None, 1),
            ("chatlive03", 1, None, None, ts(2024, 1, 3), 0)]
    df = spark.createDataFrame(rows, "code string, purpose int, closing timestamp_ntz, "
                                     "entry timestamp_ntz, withdrawn timestamp_ntz, excluded int")
    out = df.select(
        code_flag("code", ["PEERREF01"]).alias("ref"),
        happened_after("closing", "entry").alias("closed"),
        kill_date("withdrawn", "closing").alias("kill"),
        F.coalesce(not_value("purpose", 7), F.lit(False)).alias("purpose_ok"),
        flag_off_or_missing("excluded").alias("status_ok"),
        F.coalesce(code_not_excluded("code", ["CHATLIVE03"]), F.lit(False)).alias("code_ok"),
    ).collect()
    assert [r.ref for r in out] == [1, 0, 0, 0]
    assert [r.closed for r in out] == [1, 0, 0, 0]
    assert [r.kill for r in out] == [ts(2024, 1, 2), ts(2024, 1, 5), None, ts(2024, 1, 3)]
    assert [r.purpose_ok for r in out] == [True, False, False, True]
    assert [r.status_ok for r in out] == [True, True, False, True]
    assert [r.code_ok for r in out] == [True, True, False, False]
