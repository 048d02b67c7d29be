"""Data-quality audits of the warehouse tables.

The funnel reports silently depend on the state of their inputs: orphaned
keys, repeated rows, type-2 dimensions without exactly one current version,
loans that match several leads or statuses, and events keyed to expired
loan versions all change who is counted.  These jobs measure each of those
effects over whole tables so a data team can see them before trusting a
report.

Every audit reduces the facts with a map-side partial aggregation before
any shuffle or join: the unknown-loan member (``loan_sk = -1``) can hold a
large share of all events, and counting per key first turns that hot key
into one row per task instead of one skewed join partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanfunnel.config import FunnelConfig
from loanfunnel.functions.columns import date_key, key_to_date, month_key, norm_code
from loanfunnel.operators.joins import current_loans
from loanfunnel.operators.ranking import micros_since_epoch
from loanfunnel.sources.schemas import SCHEMAS, TABLES
from loanfunnel.sources.tables import Sources

UNKNOWN_LOAN = -1
LATE_AFTER_DAYS = 7
_DAY_MICROS = 86_400_000_000

# Foreign-key checks: (check name, table, column, target table, target column).
ORPHAN_CHECKS = [
    ("milestone_fact.loan_sk", "milestone_fact", "loan_sk", "loan_dim", "loan_sk"),
    ("milestone_fact.milestone_sk", "milestone_fact", "milestone_sk", "milestone_dim",
     "milestone_sk"),
    ("milestone_fact.banker_key", "milestone_fact", "banker_key", "banker_dim", "banker_key"),
    ("milestone_fact.employee_id", "milestone_fact", "employee_id", "team_member_dim",
     "employee_id"),
    ("milestone_fact.event_date_key", "milestone_fact", "event_date_key", "date_dim", "date_key"),
    ("reason_fact.loan_sk", "reason_fact", "loan_sk", "loan_dim", "loan_sk"),
    ("reason_fact.milestone_sk", "reason_fact", "milestone_sk", "milestone_dim", "milestone_sk"),
    ("reason_fact.bridge_sk", "reason_fact", "bridge_sk", "reason_bridge", "bridge_sk"),
    ("reason_fact.event_date_key", "reason_fact", "event_date_key", "date_dim", "date_key"),
    ("leads.web_code_id", "leads", "web_code_id", "web_code_dim", "web_code_id"),
    ("loan_channel.loan_sk", "loan_channel", "loan_sk", "loan_dim", "loan_sk"),
]

# Tables that carry exact repeated rows.
REPEATING_TABLES = ("milestone_fact", "reason_fact", "loan_status", "loan_channel")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def orphan_fact_keys(spark: SparkSession, source, cfg: FunnelConfig | None = None) -> DataFrame:
    """Rows whose foreign key has no row in the referenced dimension, per checked column.

    Each source table is scanned once: its checked columns are stacked into
    ``(check, target, key)`` rows and counted per key with a partial
    aggregation, so a hot key is one row per task.  Each target column is
    read once for its distinct keys (any version), and the counted keys are
    left-joined to them.
    """
    t = Sources.resolve(spark, source)
    counted = []
    for table in dict.fromkeys(c[1] for c in ORPHAN_CHECKS):
        checks = [c for c in ORPHAN_CHECKS if c[1] == table]
        pairs = F.explode(F.array(*[
            F.struct(F.lit(name).alias("check_name"), F.lit(f"{tt}.{tc}").alias("target"),
                     F.col(col).cast("long").alias("key"))
            for name, _tab, col, tt, tc in checks]))
        counted.append(t.table(table).select(pairs.alias("p")).select("p.*")
                       .where(F.col("key").isNotNull())
                       .groupBy("check_name", "target", "key").agg(F.count(F.lit(1)).alias("n")))
    targets = _union([
        t.table(tt).select(F.lit(f"{tt}.{tc}").alias("target"), F.col(tc).cast("long").alias("key"))
        for tt, tc in dict.fromkeys((c[3], c[4]) for c in ORPHAN_CHECKS)]
    ).distinct().withColumn("_hit", F.lit(1))
    joined = _union(counted).join(targets, ["target", "key"], "left")
    agg = joined.groupBy("check_name").agg(
        F.sum("n").cast("long").alias("rows_checked"),
        F.sum(F.when(F.col("_hit").isNull(), F.col("n")).otherwise(0)).cast("long")
        .alias("orphan_rows"))
    names = spark.createDataFrame([(c[0],) for c in ORPHAN_CHECKS], "check_name string")
    return (names.join(agg, "check_name", "left")
            .select("check_name", F.coalesce("rows_checked", F.lit(0)).cast("long")
                    .alias("rows_checked"),
                    F.coalesce("orphan_rows", F.lit(0)).cast("long").alias("orphan_rows")))


def _copy_counts(df: DataFrame) -> DataFrame:
    """One row per distinct row of ``df`` (nulls equal to nulls) with its number of copies."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))


def duplicate_rows_audit(spark: SparkSession, source,
                         cfg: FunnelConfig | None = None) -> DataFrame:
    """Exact repeated rows in the tables that carry them, with the largest number of copies."""
    t = Sources.resolve(spark, source)
    parts = []
    for table in REPEATING_TABLES:
        c = _copy_counts(t.table(table))
        parts.append(c.agg(
            F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("total_rows"),
            F.count(F.lit(1)).cast("long").alias("distinct_rows"),
            F.coalesce(F.max("_copies"), F.lit(1)).cast("long").alias("max_copies"))
            .select(F.lit(table).alias("table_name"), "total_rows", "distinct_rows",
                    (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows"),
                    "max_copies"))
    return _union(parts)


def group_rank_audit(spark: SparkSession, source, cfg: FunnelConfig | None = None) -> DataFrame:
    """Stored first-occurrence ranks against the event order they claim, per milestone group.

    The expected rank of an event is its dense rank by time among the timed
    events of the same loan version and group.  The window is partitioned by
    (loan version, group), a handful of rows each; the unknown-loan member is
    left out, as its events belong to no single loan.
    """
    t = Sources.resolve(spark, source)
    ms = t.milestone_dim.where(F.col("group_id").isNotNull()).select("milestone_sk", "group_id")
    ev = (t.milestone_fact.where(F.col("loan_sk") != UNKNOWN_LOAN)
          .select("loan_sk", "milestone_sk", "event_ts", "group_rank")
          .join(ms, "milestone_sk"))
    w = Window.partitionBy("loan_sk", "group_id").orderBy(F.col("event_ts").asc_nulls_last())
    ranked = ev.withColumn("_expected", F.dense_rank().over(w))
    bad = (F.col("group_rank").isNotNull() & F.col("event_ts").isNotNull()
           & (F.col("group_rank") != F.col("_expected")))
    return ranked.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("group_rank").isNull(), 1)).alias("null_rank"),
        F.count(F.when(F.col("event_ts").isNull(), 1)).alias("null_time"),
        F.count(F.when(bad, 1)).alias("mismatched"))


def date_key_consistency(spark: SparkSession, source,
                         cfg: FunnelConfig | None = None) -> DataFrame:
    """Milestone events whose day key disagrees with their timestamp, per load month."""
    t = Sources.resolve(spark, source)
    f = t.milestone_fact
    mismatch = (F.col("event_ts").isNotNull() & (F.col("event_date_key") != UNKNOWN_LOAN)
                & (F.col("event_date_key") != date_key("event_ts")))
    return f.groupBy(month_key("load_ts").alias("load_month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("event_ts").isNull(), 1)).alias("null_time"),
        F.count(F.when(F.col("event_date_key") == UNKNOWN_LOAN, 1)).alias("unknown_key"),
        F.count(F.when(mismatch, 1)).alias("mismatched"))


def current_version_conflicts(spark: SparkSession, source,
                              cfg: FunnelConfig | None = None) -> DataFrame:
    """Loans and employees whose type-2 history lacks exactly one current version."""
    t = Sources.resolve(spark, source)

    def conflicts(df: DataFrame, entity: str, key: Column) -> DataFrame:
        g = df.groupBy(key.alias("entity_key")).agg(
            F.count(F.lit(1)).alias("versions"),
            F.count(F.when(F.col("is_current") == 1, 1)).alias("current_versions"))
        return (g.where(F.col("current_versions") != 1)
                .select(F.lit(entity).alias("entity"), "entity_key", "versions",
                        "current_versions"))

    loans = conflicts(t.loan_dim.where(F.col("loan_number").isNotNull()), "loan",
                      F.col("loan_number"))
    people = conflicts(t.team_member_dim, "employee", F.col("employee_id").cast("string"))
    return loans.unionByName(people)


def fanout_audit(spark: SparkSession, source, cfg: FunnelConfig | None = None) -> DataFrame:
    """Current numbered loans without exactly one lead, status and channel row.

    Each loan-sized table is counted per key before it is joined, so the
    joins are one-to-one and stay small.
    """
    t = Sources.resolve(spark, source)
    leads = (t.leads.where(F.col("jacket_number").isNotNull())
             .groupBy(F.col("jacket_number").alias("loan_number"))
             .agg(F.count(F.lit(1)).alias("leads")))
    statuses = t.loan_status.groupBy("loan_number").agg(F.count(F.lit(1)).alias("statuses"))
    channels = t.loan_channel.groupBy("loan_sk").agg(F.count(F.lit(1)).alias("channels"))
    df = (current_loans(t).join(channels, "loan_sk", "left")
          .join(leads, "loan_number", "left").join(statuses, "loan_number", "left"))
    cols = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
            for c in ("leads", "statuses", "channels")]
    out = df.select("loan_sk", "loan_number", *cols)
    return out.where((F.col("leads") != 1) | (F.col("statuses") != 1) | (F.col("channels") != 1))


def null_profile(spark: SparkSession, source, cfg: FunnelConfig | None = None) -> DataFrame:
    """Null counts for every declared column of every source table, one scan per table."""
    t = Sources.resolve(spark, source)
    parts = []
    for table in TABLES:
        cols = [f.name for f in SCHEMAS[table].fields]
        counts = t.table(table).agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"_n{i}") for i, c in enumerate(cols)])
        long_form = counts.select(F.col("_rows"), F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"))
            for i, c in enumerate(cols)])).alias("c"))
        parts.append(long_form.select(
            F.lit(table).alias("table_name"), "c.column_name",
            F.col("_rows").cast("long").alias("rows"), F.col("c.nulls").cast("long").alias("nulls"),
            F.when(F.col("_rows") > 0, F.col("c.nulls") / F.col("_rows")).alias("null_share")))
    return _union(parts)


def expired_version_events(spark: SparkSession, source,
                           cfg: FunnelConfig | None = None) -> DataFrame:
    """Per event month, events keyed to expired loan versions or to no version at all."""
    t = Sources.resolve(spark, source)
    months = t.date_dim.select(F.col("date_key").alias("event_date_key"), "month_key")
    per_loan = (t.milestone_fact.join(months, "event_date_key")
                .groupBy("month_key", "loan_sk").agg(F.count(F.lit(1)).alias("n")))
    versions = t.loan_dim.groupBy("loan_sk").agg(
        F.max(F.when(F.col("is_current") == 0, 1).otherwise(0)).alias("_expired"))
    df = per_loan.join(versions, "loan_sk", "left")
    return df.groupBy("month_key").agg(
        F.sum("n").cast("long").alias("events"),
        F.sum(F.when(F.col("_expired") == 1, F.col("n")).otherwise(0)).cast("long")
        .alias("expired"),
        F.sum(F.when(F.col("_expired").isNull(), F.col("n")).otherwise(0)).cast("long")
        .alias("unmatched"))


def web_code_spelling_conflicts(spark: SparkSession, source,
                                cfg: FunnelConfig | None = None) -> DataFrame:
    """Marketing codes stored under several ids that differ only by case or trailing spaces."""
    t = Sources.resolve(spark, source)
    w = t.web_code_dim.where(F.col("web_code").isNotNull())
    g = w.groupBy(norm_code("web_code").alias("code")).agg(
        F.count(F.lit(1)).alias("ids"),
        F.count(F.when(F.col("is_lead_type") == 1, 1)).alias("lead_type_ids"),
        F.array_sort(F.collect_set("web_code")).alias("spellings"))
    return g.where(F.col("ids") >= 2)


def late_arrival_profile(spark: SparkSession, source,
                         cfg: FunnelConfig | None = None) -> DataFrame:
    """Per fact table and event month, rows loaded more than seven days after the event.

    Lags are exact microsecond differences of zone-less timestamps, so no
    daylight-saving shift enters them.
    """
    t = Sources.resolve(spark, source)
    ms = t.milestone_fact.where(F.col("event_ts").isNotNull()).select(
        F.lit("milestone_fact").alias("table_name"), F.col("event_ts").alias("_ev"), "load_ts")
    day = F.to_timestamp_ntz(key_to_date("event_date_key").cast("string"))
    secs = F.make_dt_interval(secs=F.coalesce(F.col("event_time_key"), F.lit(0)))
    rs = t.reason_fact.where(F.col("event_date_key") != UNKNOWN_LOAN).select(
        F.lit("reason_fact").alias("table_name"), (day + secs).alias("_ev"), "load_ts")
    ev = ms.unionByName(rs)
    lag = micros_since_epoch("load_ts") - micros_since_epoch("_ev")
    g = ev.groupBy("table_name", month_key("_ev").alias("month_key")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(lag > LATE_AFTER_DAYS * _DAY_MICROS, 1)).alias("late_rows"),
        F.max(lag).alias("_max_lag"))
    return g.select("table_name", "month_key", "rows", "late_rows",
                    F.floor(F.col("_max_lag") / F.lit(_DAY_MICROS)).cast("long")
                    .alias("max_lag_days"))


def load_sources(spark: SparkSession, source, cfg: FunnelConfig | None = None) -> DataFrame:
    """Read all twelve tables with their declared schemas and report what was read.

    A missing declared column fails when the plan is built; a value that
    cannot be cast fails the job when it runs (ANSI casts), so nothing is
    reported from a table that does not conform.
    """
    t = Sources.resolve(spark, source)
    parts = []
    for table in TABLES:
        df = t.table(table)
        first = SCHEMAS[table].fields[0].name
        c = _copy_counts(df)
        parts.append(c.agg(
            F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("row_count"),
            F.coalesce(F.sum(F.when(F.col(first).isNull(), F.col("_copies"))), F.lit(0))
            .cast("long").alias("null_key_rows"),
            F.count(F.lit(1)).cast("long").alias("_distinct"))
            .select(F.lit(table).alias("table_name"), "row_count", "null_key_rows",
                    (F.col("row_count") - F.col("_distinct")).alias("repeated_rows")))
    return _union(parts)


def events_by_month(spark: SparkSession, source, cfg: FunnelConfig | None = None) -> DataFrame:
    """Milestone events and distinct loan versions per calendar month and milestone group.

    Counted per (month, group, loan) first, so the distinct count is a second
    small aggregation rather than a set per group.
    """
    t = Sources.resolve(spark, source)
    months = t.date_dim.select(F.col("date_key").alias("event_date_key"), "month_key")
    ms = t.milestone_dim.select("milestone_sk", "group_id")
    per_loan = (t.milestone_fact.select("loan_sk", "milestone_sk", "event_date_key")
                .join(months, "event_date_key").join(ms, "milestone_sk")
                .groupBy("month_key", "group_id", "loan_sk").agg(F.count(F.lit(1)).alias("n")))
    return per_loan.groupBy("month_key", "group_id").agg(
        F.sum("n").cast("long").alias("events"), F.count(F.lit(1)).alias("loans"))


def distinct_loans_approx(spark: SparkSession, source, cfg: FunnelConfig | None = None,
                          rsd: float = 0.01) -> DataFrame:
    """Approximate distinct loan versions per event month and milestone group.

    A HyperLogLog++ sketch per group is built in each task and merged, so
    memory stays fixed however long the history; ``rsd`` is the relative
    standard deviation of the estimate.
    """
    t = Sources.resolve(spark, source)
    months = t.date_dim.select(F.col("date_key").alias("event_date_key"), "month_key")
    ms = t.milestone_dim.select("milestone_sk", "group_id")
    ev = (t.milestone_fact.where(F.col("loan_sk") != UNKNOWN_LOAN)
          .select("loan_sk", "milestone_sk", "event_date_key")
          .join(ms, "milestone_sk").join(months, "event_date_key"))
    return ev.groupBy("month_key", "group_id").agg(
        F.approx_count_distinct("loan_sk", rsd).cast("long").alias("approx_loans"))
