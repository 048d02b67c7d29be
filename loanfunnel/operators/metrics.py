"""Funnel aggregates.

Counts are of joined rows, never of distinct loans: a loan that matches two
leads is counted twice, as the reports always have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanfunnel.functions.columns import ratio


def count_rows(name: str) -> Column:
    return F.count(F.lit(1)).alias(name)


def sum_flag(col: str, name: str | None = None) -> Column:
    """Sum of a 0/1 flag as bigint; 0 for a group whose flags are all 0."""
    return F.coalesce(F.sum(F.col(col)), F.lit(0)).cast("long").alias(name or col)


def mean_days(seconds: str, name: str) -> Column:
    """Mean of a duration in whole seconds, in days, skipping nulls.

    Sums whole seconds and divides once, so the result does not depend on
    the order rows are added in.  Null when no value is present.
    """
    n = F.count(F.col(seconds))
    return F.when(n > 0, F.sum(F.col(seconds)).cast("double") / (n * F.lit(86400.0))).alias(name)


def funnel_counts(df: DataFrame, keys: list[str], entered: str,
                  flags: dict[str, str], *extra: Column) -> DataFrame:
    """Row count plus sums of outcome flags (``{output: flag column}``) per group,
    and any ``extra`` aggregates; Spark combines them map-side before the shuffle."""
    aggs = [count_rows(entered)] + [sum_flag(src, dst) for dst, src in flags.items()]
    return df.groupBy(*keys).agg(*aggs, *extra)


def conversion_rate(num: str, den: str, name: str) -> Column:
    return ratio(num, den).alias(name)
