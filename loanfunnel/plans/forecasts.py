"""Forecasts: monthly funnel volumes and the remaining time of open folders.

``monthly_volume_forecast`` fits, per series (eligible allocations, eligible
folders), a linear trend to the monthly counts of complete months by least
squares, and scales it by how calendar months differ from the trend.  Spark
aggregates the sums that the fit needs; the monthly tables are one row per month.

``days_to_close_forecast`` gives each open eligible folder the expected
number of further days until it closes.  For each segment and day of age it
takes the share of folders that close that day among all that reach that age,
open ones included.  Beyond the age of the slowest closing the segment's
closings per day of waiting take over.  Folders are reduced to counts per whole
day, so no open folder is ever paired with individual closed ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanfunnel.config import FunnelConfig, resolve
from loanfunnel.functions.columns import elapsed_days, kill_date, ts_literal
from loanfunnel.plans.allocation import allocation_detail
from loanfunnel.plans.folder import folder_detail
from loanfunnel.sources.tables import Sources

HORIZON_MONTHS = 6
# Months at the trend that are added to each calendar month's own, to steady its factor.
SEASON_PRIOR = 6


def _month_index(col: str) -> F.Column:
    """Months since year 0 of a yyyyMM key, so consecutive months differ by one."""
    return (F.floor(F.col(col) / 100) * 12 + F.col(col) % 100 - 1).cast("long")


def _index_to_month(col: str) -> F.Column:
    return (F.floor(F.col(col) / 12) * 100 + F.col(col) % 12 + 1).cast("int")


def monthly_series(spark: SparkSession, source, cfg: FunnelConfig | None = None) -> DataFrame:
    """Monthly counts of eligible allocations and folders, complete months only.

    A month is complete when its entry window ends after it: the month of
    each report's end key is still filling and is left out.
    """
    cfg = resolve(cfg)
    t = Sources.resolve(spark, source)
    alloc = (allocation_detail(spark, t, cfg).groupBy("month_key").agg(F.count(F.lit(1)).alias("n"))
             .where(F.col("month_key") < cfg.allocation_end_key // 100)
             .select(F.lit("allocations").alias("series"), "month_key", "n"))
    fold = (folder_detail(spark, t, cfg).groupBy("month_key").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("month_key") < cfg.folder_end_key // 100)
            .select(F.lit("folders").alias("series"), "month_key", "n"))
    return alloc.unionByName(fold)


def fit_and_project(series: DataFrame, horizon: int = HORIZON_MONTHS, fit_months: int | None = None,
                    season_prior: float = SEASON_PRIOR) -> DataFrame:
    """Seasonal linear-trend forecast of each series for ``horizon`` months after its last.

    Trend: least squares over all months, or the last ``fit_months``.  Season: what the
    same months of the year counted, divided by what the trend gives for them; both
    with ``season_prior`` average months added, as a calendar month occurs only a few times.
    """
    s = series.withColumn("_i", _month_index("month_key"))
    s = s.join(s.groupBy("series").agg(F.max("_i").alias("_last")), "series").withColumn(
        "_x", F.col("_i") - F.col("_last"))
    if fit_months is not None:
        s = s.where(F.col("_x") > -fit_months)
    slope = F.coalesce(F.regr_slope("n", "_x"), F.lit(0.0))
    fit = s.groupBy("series", "_last").agg(
        slope.alias("_b"), (F.avg("n") - slope * F.avg("_x")).alias("_a"), F.avg("n").alias("_mean"))
    extra = F.first("_mean") * season_prior
    on_trend = F.sum(F.greatest(F.lit(0.0), F.col("_a") + F.col("_b") * F.col("_x")))
    season = (s.join(fit.drop("_last"), "series").groupBy("series", (F.col("month_key") % 100).alias("_moy"))
              .agg(((F.sum("n") + extra) / (on_trend + extra)).alias("season_factor")))
    ahead = (fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("months_ahead"))
             .withColumn("_i", F.col("_last") + F.col("months_ahead"))
             .withColumn("month_key", _index_to_month("_i"))
             .withColumn("_moy", F.col("month_key") % 100)
             .withColumn("trend", F.col("_a") + F.col("_b") * F.col("months_ahead"))
             .join(season, ["series", "_moy"], "left")
             .withColumn("season_factor", F.coalesce("season_factor", F.lit(1.0))))
    return ahead.select("series", "month_key", "months_ahead",
                        F.greatest(F.lit(0.0), F.col("trend") * F.col("season_factor")).alias("forecast"),
                        "trend", "season_factor")


def monthly_volume_forecast(spark: SparkSession, source, cfg: FunnelConfig | None = None,
                            horizon: int = HORIZON_MONTHS, fit_months: int | None = None) -> DataFrame:
    """Forecast eligible allocation and folder counts for the next ``horizon`` months."""
    return fit_and_project(monthly_series(spark, source, cfg), horizon, fit_months)


def remaining_days(folders: DataFrame) -> DataFrame:
    """Expected further days until closing by ``segment`` and whole day of age ``day``.

    ``folders`` has segment, age (days until closing, or until now or withdrawal) and
    closed (0 or 1).  The last day of each segment stands for all later ones.
    """
    per_day = folders.groupBy("segment", F.floor("age").cast("int").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("closed").alias("closed"), F.sum("age").alias("waited"))
    this_age_or_older = Window.partitionBy("segment").orderBy(F.desc("day"))
    segments = per_day.withColumn("rate", F.col("closed") / F.sum("n").over(this_age_or_older)).groupBy("segment").agg(
        # A segment without a closing counts as half a closing.
        (F.sum("waited") / F.greatest(F.sum("closed"), F.lit(0.5))).alias("tail"),
        F.coalesce(F.max(F.when(F.col("closed") > 0, F.col("day"))), F.lit(0)).alias("last"),
        F.map_from_entries(F.collect_list(F.struct("day", "rate"))).alias("rates"))

    def day_before(known, day):
        rate = F.coalesce(F.try_element_at("rates", day), F.lit(0.0))
        # Who closes on a day does so at noon on average.
        days = rate * 0.5 + (1 - rate) * (1 + F.element_at(known, -1)["days"])
        return F.array_append(known, F.struct(day.alias("day"), days.alias("days")))

    beyond = F.array(F.struct((F.col("last") + 1).alias("day"), F.col("tail").alias("days")))
    return segments.select("segment", F.inline(F.aggregate(
        F.sequence("last", F.lit(0), F.lit(-1)), beyond, day_before)))


def days_to_close_forecast(spark: SparkSession, source,
                           cfg: FunnelConfig | None = None) -> DataFrame:
    """Expected further days until close for each open eligible folder.

    Open: neither closed nor withdrawn or denied by as_of.  The forecast supposes that
    the folder isn't withdrawn.  Folders without a time have no age and are left out.
    """
    cfg = resolve(cfg)
    now = ts_literal(cfg.as_of)
    known = folder_detail(spark, source, cfg).where(F.col("event_ts") <= now).select(
        "loan_sk", "lead_id", "month_key", "segment", "event_ts",
        *[F.when(c <= now, c).alias(name) for name, c in (
            ("_closing", F.col("closing_ts")), ("_kill", kill_date("withdrawn_ts", "denied_ts")))])
    end = F.coalesce("_closing", "_kill", now)
    # Some closings and withdrawals are dated before the folder; they tell nothing about its pace.
    aged = known.where(end >= F.col("event_ts")).withColumn("age", elapsed_days("event_ts", end))
    pace = remaining_days(aged.select("segment", "age", F.col("_closing").isNotNull().cast("int").alias("closed")))
    last = pace.groupBy("segment").agg(F.max("day").alias("_beyond"))
    waiting = (aged.where(F.col("_closing").isNull() & F.col("_kill").isNull()).join(last, "segment")
               .withColumn("day", F.least(F.floor("age").cast("int"), F.col("_beyond"))))
    return waiting.join(pace, ["segment", "day"]).select(
        "loan_sk", "lead_id", "month_key", "segment", F.col("age").alias("days_open"),
        F.col("days").alias("expected_days_to_close"))
