"""Forecasts on rows built for the test, and against what happened later."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from loanfunnel.config import FunnelConfig
from loanfunnel.plans import folder, forecasts
from tests.conftest import data_root


def test_remaining_days_by_hand(spark):
    rows = [("a", 1.5, 1), ("a", 3.5, 1), ("a", 9.0, 0), ("a", 10.0, 0), ("b", 7.0, 0)]
    got = {(r.segment, r.day): r.days for r in
           forecasts.remaining_days(spark.createDataFrame(rows, "segment string, age double, closed int")).collect()}
    a4 = 24 / 2                            # 24 days of waiting, two closings
    a3 = 0.5 / 3 + 2 / 3 * (1 + a4)        # one of the three that reach day 3 closes
    a2 = 1 + a3
    a1 = 0.5 / 4 + 3 / 4 * (1 + a2)
    expected = {("a", 4): a4, ("a", 3): a3, ("a", 2): a2, ("a", 1): a1, ("a", 0): 1 + a1,
                ("b", 1): 14.0, ("b", 0): 15.0}
    assert got == pytest.approx(expected)


def test_every_open_folder_has_a_forecast_better_than_the_mean(spark):
    """Forecasts of June against the half year after it, in days waited within that time."""
    source = os.path.join(data_root(), "sf0.1")
    june, horizon = FunnelConfig(as_of=dt.datetime(2026, 6, 28, 8)), 180.0
    got = forecasts.days_to_close_forecast(spark, source, june)
    later = folder.folder_detail(spark, source, june)
    mean = later.where(F.col("closing_ts") <= F.lit(june.as_of)).agg(F.avg("days_to_close")).first()[0]
    waits = (F.unix_timestamp(F.col("closing_ts").cast("timestamp")) - june.as_of.replace(
        tzinfo=dt.timezone.utc).timestamp()) / 86400
    true = F.least(F.coalesce(waits, F.lit(horizon)), F.lit(horizon))
    rows = (got.join(later.select("loan_sk", "lead_id", true.alias("waited")).distinct(), ["loan_sk", "lead_id"])
            .select("waited", "expected_days_to_close").collect())
    assert len(rows) > 500 and all(r.expected_days_to_close > 0 for r in rows)
    error = sum(abs(min(r.expected_days_to_close, horizon) - r.waited) for r in rows)
    assert error < 0.5 * sum(abs(mean - r.waited) for r in rows)


def test_volume_forecast_finds_trend_and_season(spark):
    """Growth by 2 a month, Decembers doubled: the factor holds the season alone."""
    rows = [("s", year * 100 + month, (100 + 2 * (12 * (year - 2020) + month)) * (2 if month == 12 else 1))
            for year in range(2020, 2026) for month in range(1, 13)]
    series = spark.createDataFrame(rows, "series string, month_key int, n long")
    got = {r.month_key: r for r in forecasts.fit_and_project(series, 12, season_prior=0).collect()}
    assert sorted(got) == list(range(202601, 202613))
    assert got[202612].season_factor / got[202611].season_factor == pytest.approx(2, rel=0.03)
    assert got[202612].forecast == pytest.approx(2 * 268, rel=0.08)
    assert got[202606].forecast == pytest.approx(256, rel=0.08)


def test_volume_forecast_is_no_worse_than_last_years_mean(spark):
    """Back-test from every month with two years before and six months after it."""
    history = forecasts.monthly_series(spark, os.path.join(data_root(), "sf0.1")).toPandas()
    cut, actual, simple = [], {}, {}
    for name, g in history.sort_values("month_key").groupby("series"):
        for start in range(24, len(g) - 5):
            label = f"{name} {start}"
            cut += [(label, int(m), int(n)) for m, n in zip(g.month_key[:start], g.n[:start])]
            for m, n in zip(g.month_key[start:start + 6], g.n[start:start + 6]):
                actual[label, m], simple[label, m] = n, g.n[start - 12:start].mean()
    found = forecasts.fit_and_project(spark.createDataFrame(cut, "series string, month_key int, n long")).collect()
    assert len(found) == len(actual)

    def error(forecast: dict) -> float:
        return sum(abs(forecast[k] - n) for k, n in actual.items())

    assert error({(r.series, r.month_key): r.forecast for r in found}) <= error(simple)
