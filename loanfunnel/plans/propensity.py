"""Propensity scores for recent eligible allocations, and a loss-reason classifier.

A logistic regression learns, from allocations of older months and their
outcomes, the chance that an allocation closes (or reaches a folder); it
then scores the allocations of recent months.  Features are what is known
about an allocation row without its closing outcome:

* the loan's milestone history on or before the allocation day: number of
  events, and whether it already had an application, a credit pull or a
  folder;
* the referral flags of its marketing code, its credit flag, and whether
  it has been withdrawn or denied;
* the allocation's weekday and hour.

Feature building is joins and aggregations per allocation row; fitting and
scoring are Spark ML, so both run distributed.  Every allocation row of the
scoring months gets one score, repeated rows included.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanfunnel.config import (
    GROUP_APPLICATION,
    GROUP_FOLDER,
    GROUP_HARD_CREDIT,
    GROUP_SOFT_CREDIT,
    FunnelConfig,
    resolve,
)
from loanfunnel.operators.ranking import micros_since_epoch
from loanfunnel.plans.allocation import allocation_detail, detail_with_folder
from loanfunnel.plans.folder import folder_detail
from loanfunnel.sources.sinks import stage_result
from loanfunnel.sources.tables import Sources

# Months learned from and months scored by the standard runs (yyyyMM).
TRAIN_UNTIL = 202506
SCORE_FROM = 202507
SCORE_UNTIL = 202510

FEATURES = ["prior_events", "had_application", "had_credit", "had_folder", "is_referral",
            "is_subsegment", "credited", "withdrawn", "denied", "weekday", "hour"]


def history_features(t: Sources, rows: DataFrame) -> DataFrame:
    """Milestone history of each (loan_sk, event_date_key) of ``rows``, up to that day.

    Events are first counted per (loan, day, group) with map-side combine, so
    a loan with a very large number of events (such as the unknown-loan
    member) is one small row set before the join.  The history is computed
    once per distinct (loan, day) and joined back, so repeated rows share it.
    """
    keys = rows.select("loan_sk", F.col("event_date_key").alias("_as_of")).distinct()
    ms = t.milestone_dim.select("milestone_sk", "group_id")
    ev = (t.milestone_fact.where(F.col("event_date_key") > 0)
          .select("loan_sk", "milestone_sk", "event_date_key")
          .join(ms, "milestone_sk", "left")
          .groupBy("loan_sk", "event_date_key", "group_id").agg(F.count(F.lit(1)).alias("_n")))
    past = keys.join(ev, "loan_sk").where(F.col("event_date_key") <= F.col("_as_of"))

    def had(groups) -> F.Column:
        return F.max(F.when(F.col("group_id").isin(list(groups)), 1).otherwise(0))

    hist = past.groupBy("loan_sk", "_as_of").agg(
        F.sum("_n").alias("prior_events"),
        had([GROUP_APPLICATION]).alias("had_application"),
        had([GROUP_SOFT_CREDIT, GROUP_HARD_CREDIT]).alias("had_credit"),
        had([GROUP_FOLDER]).alias("had_folder"))
    out = rows.join(hist.withColumnRenamed("_as_of", "event_date_key"),
                    ["loan_sk", "event_date_key"], "left")
    return out.fillna(0, subset=["prior_events", "had_application", "had_credit", "had_folder"])


def with_features(t: Sources, detail: DataFrame) -> DataFrame:
    d = detail.select(
        "*",
        F.when(F.col("withdrawn_ts").isNotNull(), 1).otherwise(0).alias("withdrawn"),
        F.when(F.col("denied_ts").isNotNull(), 1).otherwise(0).alias("denied"),
        F.coalesce(F.dayofweek("event_ts"), F.lit(0)).alias("weekday"),
        F.coalesce(F.hour("event_ts"), F.lit(0)).alias("hour"))
    return history_features(t, d).select(
        "*", *[F.col(c).cast("double").alias(f"_f_{c}") for c in FEATURES])


def score_rows(train: DataFrame, score: DataFrame, label: str) -> DataFrame:
    """Fit on ``train`` (label column ``label``) and add a ``score`` in [0, 1] to ``score``."""
    assembler = VectorAssembler(inputCols=[f"_f_{c}" for c in FEATURES], outputCol="_raw",
                                handleInvalid="keep")
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True)
    lr = LogisticRegression(featuresCol="_features", labelCol="_label", regParam=0.01,
                            maxIter=50, probabilityCol="_prob")
    model = Pipeline(stages=[assembler, scaler, lr]).fit(
        train.withColumn("_label", F.col(label).cast("double")))
    scored = model.transform(score)
    return scored.withColumn("score", vector_to_array("_prob")[1])


def _propensity(spark: SparkSession, source, cfg: FunnelConfig | None, label: str,
                train_until: int, score_from: int, score_until: int) -> DataFrame:
    cfg = resolve(cfg)
    t = Sources.resolve(spark, source)
    detail = detail_with_folder(t, cfg) if label == "foldered" else allocation_detail(spark, t, cfg)
    # Each step of the fitting reads the rows again.
    rows = stage_result(with_features(t, detail), "propensity_features", cfg)
    train = rows.where(F.col("month_key") <= train_until)
    score = rows.where(F.col("month_key").between(score_from, score_until))
    out = score_rows(train, score, label)
    return out.select("loan_sk", "lead_id", "month_key", F.col("score").cast("double"))


def close_propensity(spark: SparkSession, source, cfg: FunnelConfig | None = None,
                     train_until: int = TRAIN_UNTIL, score_from: int = SCORE_FROM,
                     score_until: int = SCORE_UNTIL) -> DataFrame:
    """Chance of closing for each eligible allocation row of the scoring months."""
    return _propensity(spark, source, cfg, "closed", train_until, score_from, score_until)


def folder_propensity(spark: SparkSession, source, cfg: FunnelConfig | None = None,
                      train_until: int = TRAIN_UNTIL, score_from: int = SCORE_FROM,
                      score_until: int = SCORE_UNTIL) -> DataFrame:
    """Chance of reaching a folder after allocation, for each row of the scoring months."""
    return _propensity(spark, source, cfg, "foldered", train_until, score_from, score_until)


REASON_FEATURES = ["prior_events", "had_application", "had_credit", "had_folder", "is_referral",
                   "closed", "withdrawn", "denied", "log_days_to_kill", "weekday", "hour"]


def loss_reason_classifier(spark: SparkSession, source, cfg: FunnelConfig | None = None,
                           train_until: int = TRAIN_UNTIL) -> DataFrame:
    """Predicted latest loss reason of every killed eligible folder.

    A multinomial logistic regression learns from the killed folders of
    months up to ``train_until`` whose reason is known, using the folder's
    milestone history up to the folder day, its referral segment, whether it
    closed, whether it was withdrawn or only denied, the days from folder to
    kill, and the folder's weekday and hour.  Every killed folder is scored;
    ``kill_reason`` keeps the known reason (null when none was recorded) next
    to ``predicted_reason`` and its ``probability``.
    """
    cfg = resolve(cfg)
    t = Sources.resolve(spark, source)
    d = folder_detail(spark, t, cfg).where(F.col("kill_ts").isNotNull())
    kill_days = F.floor(
        (micros_since_epoch("kill_ts") - micros_since_epoch("event_ts")) / 1_000_000) / F.lit(86400.0)
    d = d.select(
        "*",
        F.when(F.col("segment") == cfg.referral_label, 1).otherwise(0).alias("is_referral"),
        F.when(F.col("withdrawn_ts").isNotNull(), 1).otherwise(0).alias("withdrawn"),
        F.when(F.col("withdrawn_ts").isNull() & F.col("denied_ts").isNotNull(), 1)
        .otherwise(0).alias("denied"),
        F.coalesce(F.signum(kill_days) * F.log1p(F.abs(kill_days)), F.lit(0.0))
        .alias("log_days_to_kill"),
        F.coalesce(F.dayofweek("event_ts"), F.lit(0)).alias("weekday"),
        F.coalesce(F.hour("event_ts"), F.lit(0)).alias("hour"))
    rows = stage_result(history_features(t, d).select(
        "*", *[F.col(c).cast("double").alias(f"_f_{c}") for c in REASON_FEATURES]), "reason_features", cfg)
    train = rows.where((F.col("month_key") <= train_until) & F.col("kill_reason").isNotNull())
    indexer = StringIndexer(inputCol="kill_reason", outputCol="_label", handleInvalid="skip",
                            stringOrderType="alphabetAsc")
    assembler = VectorAssembler(inputCols=[f"_f_{c}" for c in REASON_FEATURES],
                                outputCol="_raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True)
    lr = LogisticRegression(featuresCol="_features", labelCol="_label", family="multinomial",
                            regParam=0.01, maxIter=100, probabilityCol="_prob",
                            predictionCol="_pred")
    model = Pipeline(stages=[indexer, assembler, scaler, lr]).fit(train)
    labels = model.stages[0].labels
    to_text = IndexToString(inputCol="_pred", outputCol="predicted_reason", labels=labels)
    # The scoring rows need no label column, so the indexer stage is skipped.
    scored = model.stages[3].transform(model.stages[2].transform(
        model.stages[1].transform(rows)))
    scored = to_text.transform(scored)
    return scored.select("loan_sk", "lead_id", "month_key", "kill_reason", "predicted_reason",
                         F.array_max(vector_to_array("_prob")).alias("probability"))
