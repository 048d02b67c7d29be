"""Milestone-funnel analytics for a loan-origination warehouse, on Spark DataFrames.

From milestone events and their dimensions the library builds first-occurrence
cohorts, applies eligibility rules, segments by referral source and reports
monthly conversion, cohort maturity, time to close and loss reasons.  Every
query is a function ``(spark, source, cfg=None) -> DataFrame`` where
``source`` is the folder holding the warehouse tables (``<name>.parquet``) or
a ``loanfunnel.sources.Sources`` bundle, and ``cfg`` a ``FunnelConfig``.
"""

from loanfunnel.config import DEFAULT, FunnelConfig

__all__ = ["DEFAULT", "FunnelConfig"]
