"""Project how many closings allocation months end with, so recent months compare with older ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanfunnel.config import FunnelConfig, resolve
from loanfunnel.functions.columns import seconds_between, ts_literal
from loanfunnel.operators.metrics import count_rows
from loanfunnel.plans.allocation import allocation_detail

PROJECTED_AS_OF = dt.datetime(2026, 7, 1)


def _chances(rows: DataFrame) -> DataFrame:
    """For each age in days the chance that a loan open at that age still closes.

    ``rows`` has age, the days until a loan closed, was lost or was last seen open, and the
    flags closed and lost.  Daily rates of closing and loss among the loans still open give
    the share open at each age and the share that closes later.  The rows are reduced to
    one for each age first.
    """
    days = rows.groupBy("age").agg(count_rows("n"), F.sum("closed").alias("closed"), F.sum("lost").alias("lost"))
    earlier = Window.orderBy("age").rowsBetween(Window.unboundedPreceding, -1)
    on = Window.orderBy(F.col("age").desc()).rowsBetween(Window.unboundedPreceding, 0)
    # Loans last seen open at an age weren't watched over that day.
    watched = F.sum("n").over(on) - (F.col("n") - F.col("closed") - F.col("lost"))
    rates = days.select("age", (F.col("closed") / F.greatest(watched, F.lit(1))).alias("closing"),
                        ((F.col("closed") + F.col("lost")) / F.greatest(watched, F.lit(1))).alias("leaving"))
    # The last day can end all loans; the bound keeps its logarithm finite.
    still_open = F.exp(F.coalesce(F.sum(F.log(F.greatest(1 - F.col("leaving"), F.lit(1e-9)))).over(earlier), F.lit(0.0)))
    shares = rates.select("age", still_open.alias("open"), (still_open * F.col("closing")).alias("closes"))
    return shares.select("age", F.least(F.lit(1.0), F.sum("closes").over(on) / F.col("open")).alias("chance"))


def closings_projection(spark: SparkSession, source, cfg: FunnelConfig | None = None,
                        known_until: dt.datetime = PROJECTED_AS_OF) -> DataFrame:
    """Per allocation month and segment, the closings before ``known_until`` and those expected in the end.

    Nothing that happened at or after ``known_until`` is used.  A loan that is still open
    counts with the chance that loans of its age had to close.
    """
    cfg = resolve(cfg)
    cut = ts_literal(known_until)
    last_month = int((known_until - dt.timedelta(days=1)).strftime("%Y%m"))
    closing = F.when((F.col("closing_ts") > F.col("event_ts")) & (F.col("closing_ts") < cut), F.col("closing_ts"))
    first_loss = F.least("withdrawn_ts", "denied_ts")
    loss = F.when(closing.isNull() & (first_loss < cut), F.greatest(first_loss, "event_ts"))
    age = F.floor(seconds_between(F.col("event_ts"), F.coalesce(closing, loss, cut)) / 86400)
    # Only seven values of a row matter from here on, and many rows share them.
    rows = allocation_detail(spark, source, cfg).where((F.col("month_key") <= last_month)).select(
        "month_key", "segment", F.greatest(age, F.lit(0)).alias("age"), F.when(closing.isNotNull(), 1).otherwise(0).alias("closed"),
        F.when(loss.isNotNull(), 1).otherwise(0).alias("lost"))
    chances = _chances(rows.where("age IS NOT NULL"))
    expected = F.when(F.col("closed") == 1, 1.0).when(F.col("lost") == 1, 0.0).otherwise(F.coalesce("chance", F.lit(0.0)))
    return rows.join(chances, "age", "left").groupBy("month_key", "segment").agg(
        count_rows("allocations"), F.sum("closed").alias("closed_so_far"), F.sum(expected).alias("projected_closed"))
