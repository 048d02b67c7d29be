"""Streaming jobs over the milestone and reason facts as they are loaded.

The facts arrive as Parquet files in a landing folder, in load order.  Each
job reads them with Structured Streaming, joins the static dimensions per
micro-batch, and keeps its progress in a checkpoint folder, so a restarted
job neither loses nor re-counts rows.  Results go to tables under a sink
folder:

* keyed results (counts per month or day, the latest reason per loan) are
  written per micro-batch as a change set of the updated keys only, and read
  back as the newest row per key, so a micro-batch costs its own rows, not a
  rewrite of the whole table, and a re-executed micro-batch replaces its own
  change set;
* the de-duplicated event stream is appended through Spark's file sink,
  whose log makes each micro-batch's files visible exactly once.

``run`` drives a job with ``availableNow``: it processes every file present,
then stops, which is how a scheduled job consumes a landing folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanfunnel.config import FunnelConfig, resolve
from loanfunnel.operators.filters import first_occurrence, in_date_window, known_loans
from loanfunnel.operators.joins import banker_owners, current_loans, milestones_in, month_of_day
from loanfunnel.operators.ranking import micros_since_epoch
from loanfunnel.plans.folder import latest_reason_order, REASON_COLUMNS
from loanfunnel.sources.schemas import SCHEMAS
from loanfunnel.sources.sinks import read_if_exists
from loanfunnel.sources.tables import Sources

LATE_AFTER_DAYS = 7
CREDIT_WITHIN_DAYS = 7
BATCH_BYTES = 512 * 2**20
_DAY_MICROS = 86_400_000_000


def read_fact_stream(spark: SparkSession, landing: str, table: str = "milestone_fact",
                     bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """A stream of one fact's rows from the Parquet files of ``landing``, oldest file first.

    A micro-batch has a fixed cost for its state and its change set, so it takes files by
    their size, however many they are.
    """
    return (spark.readStream.schema(SCHEMAS[table])
            .option("maxBytesPerTrigger", bytes_per_batch)
            .option("recursiveFileLookup", "true")
            .parquet(landing))


def keyed_changes(root: str):
    """A ``foreachBatch`` function that records each micro-batch's updated rows.

    The rows of micro-batch ``n`` are written as change set ``_batch=n`` of
    the table at ``root`` (overwriting only that partition), so the cost of a
    micro-batch is its own rows, and a micro-batch re-executed after a failure
    rewrites the same change set instead of adding a second one.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("_batch", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("_batch").parquet(root))

    return apply


def read_keyed(spark: SparkSession, root: str, keys: list[str]) -> DataFrame | None:
    """The current rows of a keyed table written by ``keyed_changes``: per key, the row of its newest change set."""
    changes = read_if_exists(spark, root)
    if changes is None:
        return None
    values = [c for c in changes.columns if c not in (*keys, "_batch")]
    newest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "_batch").alias("_row"))
    return newest.select(*keys, "_row.*")


def run(query_writer, checkpoint: str) -> StreamingQuery:
    """Start a prepared ``DataStreamWriter`` on everything available, wait, and return it."""
    q = (query_writer.option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return q


# ---------------------------------------------------------------------------
# Jobs


def allocation_counts(events: DataFrame, t: Sources, cfg: FunnelConfig | None = None
                      ) -> DataFrame:
    """Running count of first allocations per month, from a stream of milestone rows.

    The same cohort as the batch report: stored rank 1, inside the window,
    current numbered loan version, known banker; repeated rows count.  The
    dimensions are static and joined per micro-batch; the running counts are
    one state row per month.
    """
    cfg = resolve(cfg)
    ev = in_date_window(first_occurrence(known_loans(events)), "event_date_key", cfg.start_key,
                        cfg.allocation_end_key)
    cohort = (ev.join(milestones_in(t, cfg.allocation_groups), "milestone_sk")
              .join(current_loans(t), "loan_sk")
              .join(banker_owners(t), "banker_key")
              .join(month_of_day(t), "event_date_key"))
    return cohort.groupBy("month_key").agg(F.count(F.lit(1)).alias("allocations"))


def start_allocation_counts(events: DataFrame, t: Sources, sink: str, checkpoint: str,
                            cfg: FunnelConfig | None = None) -> StreamingQuery:
    counts = allocation_counts(events, t, cfg)
    return run(counts.writeStream.outputMode("update")
               .foreachBatch(keyed_changes(sink)), checkpoint)


def latest_reasons(events: DataFrame, t: Sources, cfg: FunnelConfig | None = None) -> DataFrame:
    """Each loan version's latest loss reason, maintained over a stream of reason rows.

    The per-loan state is the best candidate so far (a maximum over the same
    order as the batch job), so a late event older than the current winner
    never replaces it, and the state store keeps it across restarts.
    """
    cfg = resolve(cfg)
    ms = (t.milestone_dim.where(F.col("group_id").isin(list(cfg.loss_groups)))
          .select("milestone_sk"))
    bridge = t.reason_bridge.select("bridge_sk", "reason_sk", "reason", "subreason_sk",
                                    "subreason")
    cand = events.join(ms, "milestone_sk").join(bridge, "bridge_sk")
    payload = [c for c in REASON_COLUMNS if c != "loan_sk"]
    order = [o.alias(f"_o{i}") for i, o in enumerate(latest_reason_order())]
    best = cand.groupBy("loan_sk").agg(F.max(F.struct(*order, *payload)).alias("_b"))
    return best.select("loan_sk", *[F.col(f"_b.{c}").alias(c) for c in payload])


def start_latest_reasons(events: DataFrame, t: Sources, sink: str, checkpoint: str,
                         cfg: FunnelConfig | None = None) -> StreamingQuery:
    best = latest_reasons(events, t, cfg)
    return run(best.writeStream.outputMode("update")
               .foreachBatch(keyed_changes(sink)), checkpoint)


def distinct_changes(root: str):
    """A ``foreachBatch`` writer that adds the rows of a batch which ``root`` lacks.

    Copies of a row share ``load_ts``, so only rows of the batch's load months are read
    back, in whatever order files arrive.  Each batch is a change set of its own that a
    repeated batch replaces.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("_month", F.year("load_ts") * 100 + F.month("load_ts"))
        months = [r[0] for r in rows.select("_month").distinct().collect()]
        stored = read_if_exists(batch.sparkSession, root)
        if stored is None:
            fresh = rows.distinct()
        else:
            earlier = stored.where((F.col("_batch") != batch_id) & F.col("_month").isin(months))
            fresh = rows.subtract(earlier.select(*rows.columns))
        (fresh.withColumn("_batch", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("_batch", "_month").parquet(root))

    return apply


def start_dedup_events(events: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Store each distinct milestone row once; read it with ``read_distinct``."""
    return run(events.writeStream.foreachBatch(distinct_changes(sink)), checkpoint)


def read_distinct(spark: SparkSession, sink: str) -> DataFrame:
    """The rows stored by ``start_dedup_events``."""
    return spark.read.parquet(sink).drop("_batch", "_month")


def event_lateness(events: DataFrame) -> DataFrame:
    """On-time and late milestone rows per event day (late: loaded over seven days after)."""
    lag = micros_since_epoch("load_ts") - micros_since_epoch("event_ts")
    late = lag > LATE_AFTER_DAYS * _DAY_MICROS
    return (events.where(F.col("event_ts").isNotNull())
            .groupBy(F.to_date("event_ts").alias("event_day"))
            .agg(F.count(F.when(~late, 1)).alias("on_time"),
                 F.count(F.when(late, 1)).alias("late")))


def start_event_lateness(events: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    return run(event_lateness(events).writeStream.outputMode("update")
               .foreachBatch(keyed_changes(sink)), checkpoint)


def credit_pull_times(events: DataFrame, t: Sources, cfg: FunnelConfig | None = None) -> DataFrame:
    """Per loan number, over all its versions: first allocation and its banker, first credit pull and last load.

    Rows of unnumbered loans and of other milestones only tell how far the fact is loaded; they
    form the loan null.
    """
    cfg = resolve(cfg)
    allocation, credit = cfg.allocation_groups, cfg.credit_groups
    versions = t.loan_dim.where(F.col("loan_number").isNotNull()).select("loan_sk", "loan_number")
    rows = events.join(milestones_in(t, allocation + credit).select("milestone_sk", "group_id"), "milestone_sk", "left").join(
        versions, "loan_sk", "left")
    first = F.min(F.when(F.col("group_id").isin(list(allocation)) & F.col("event_ts").isNotNull(), F.struct(
        "event_ts", F.col("banker_key").isNull().alias("unowned"), "banker_key")))
    return rows.groupBy(F.when(F.col("group_id").isNotNull(), F.col("loan_number")).alias("loan_number")).agg(
        first.alias("first"), F.min(F.when(F.col("group_id").isin(list(credit)), F.col("event_ts"))).alias("credited_ts"),
        F.max("load_ts").alias("loaded_ts"))


def start_overdue_credit_pulls(events: DataFrame, t: Sources, sink: str, checkpoint: str,
                               cfg: FunnelConfig | None = None) -> StreamingQuery:
    """Keep each loan's first allocation and credit pull; read the loans to follow up with ``read_overdue``."""
    return run(credit_pull_times(events, t, cfg).writeStream.outputMode("update")
               .foreachBatch(keyed_changes(sink)), checkpoint)


def read_overdue(spark: SparkSession, sink: str, days: int = CREDIT_WITHIN_DAYS) -> DataFrame:
    """Loans whose credit pull was due by the last load and didn't come in time.

    A pull that arrives late takes its loan off the list, an earlier allocation can add one.
    """
    loans = read_keyed(spark, sink, ["loan_number"])
    loaded = loans.agg(F.max("loaded_ts").alias("upto"))
    due = F.col("allocated_ts") + F.make_dt_interval(F.lit(days))
    return loans.where("loan_number IS NOT NULL").select(
        "loan_number", F.col("first.event_ts").alias("allocated_ts"), "credited_ts", F.col("first.banker_key").alias("banker_key")
    ).where((due <= loaded.scalar()) & (F.col("credited_ts").isNull() | (F.col("credited_ts") > due)))


def sink_paths(root: str, name: str) -> tuple[str, str]:
    """(sink, checkpoint) folders of a job under ``root``."""
    return os.path.join(root, name, "table"), os.path.join(root, name, "checkpoint")
