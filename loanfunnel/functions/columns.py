"""Derived columns of the funnels, as native Column expressions.

All of them stay inside whole-stage code generation; none needs Python at
run time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def norm_code(col, case_sensitive: bool = False) -> Column:
    """Comparison form of a code or label: trailing spaces removed, upper-cased.

    Leading and inner spaces are kept.
    """
    c = F.rtrim(_c(col))
    return c if case_sensitive else F.upper(c)


def in_codes(col, codes: list[str], case_sensitive: bool = False) -> Column:
    """True when the normalised value is one of ``codes``; null for a null value."""
    if not codes:
        return F.when(_c(col).isNotNull(), F.lit(False))
    return norm_code(col, case_sensitive).isin(codes)


def code_flag(col, codes: list[str], case_sensitive: bool = False) -> Column:
    """0/1 membership flag; a null code gives 0."""
    return F.when(in_codes(col, codes, case_sensitive), 1).otherwise(0)


def code_segment(col, codes: list[str], yes: str, no: str,
                 case_sensitive: bool = False) -> Column:
    return F.when(in_codes(col, codes, case_sensitive), F.lit(yes)).otherwise(F.lit(no))


def second_of_day(col) -> Column:
    c = _c(col)
    return F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)


def seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end``, counting second boundaries crossed.

    86400 per calendar day between the two dates plus the difference of the
    seconds of day; fractions of a second are dropped from each side first,
    so 00.9 s to 01.1 s is one second.  Signed; null if either side is null.
    Works on zone-less timestamps, so no daylight-saving shift applies.
    """
    s, e = _c(start), _c(end)
    days = F.datediff(F.to_date(e), F.to_date(s)).cast("long")
    return days * F.lit(86400) + (second_of_day(e) - second_of_day(s)).cast("long")


def elapsed_days(start, end) -> Column:
    """Signed fractional days between two timestamps (whole seconds / 86400)."""
    return seconds_between(start, end) / F.lit(86400.0)


def happened_after(outcome, entry) -> Column:
    """1 when ``outcome`` is strictly after ``entry``; equal or null gives 0."""
    return F.when(_c(outcome) > _c(entry), 1).otherwise(0)


def seconds_to_convert(entry, outcome) -> Column:
    """Whole seconds from entry to outcome when the outcome came strictly later, else null."""
    return F.when(_c(outcome) > _c(entry), seconds_between(entry, outcome))


def maturity_flag(key, cutoff: int) -> Column:
    """1 when the entry day key is strictly before the cutoff key, else 0."""
    return F.when(_c(key) < F.lit(cutoff), 1).otherwise(0)


def kill_date(withdrawn, denied) -> Column:
    """Withdrawal time when present, else denial time (withdrawal wins even if later)."""
    return F.coalesce(_c(withdrawn), _c(denied))


def reason_if_killed(kill_ts, text) -> Column:
    return F.when(_c(kill_ts).isNotNull(), _c(text))


def ts_literal(value: dt.datetime) -> Column:
    """A zone-less timestamp literal."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date_key(col) -> Column:
    """yyyyMMdd integer key of a date or timestamp."""
    c = _c(col)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def month_key(col) -> Column:
    """yyyyMM integer key of a date or timestamp."""
    c = _c(col)
    return (F.year(c) * 100 + F.month(c)).cast("int")


def key_to_date(key) -> Column:
    """The date of a yyyyMMdd key; null for keys that are not a valid day (such as -1)."""
    k = _c(key)
    return F.when(k > 0, F.try_to_date(k.cast("string"), "yyyyMMdd"))


def ratio(num, den) -> Column:
    """num / den as a double, null when the denominator is 0 or null."""
    n, d = _c(num), _c(den)
    return F.when(d != 0, n.cast("double") / d.cast("double"))
