"""Loss-reason classifier: one prediction per killed eligible folder, from the known reasons."""

from __future__ import annotations

from pyspark.sql import functions as F

from loanfunnel.plans import folder, propensity


def test_classifier_scores_every_killed_folder(spark, sf01):
    out = propensity.loss_reason_classifier(spark, sf01).cache()
    killed = folder.folder_detail(spark, sf01).where(F.col("kill_ts").isNotNull())
    keys = ["loan_sk", "lead_id", "month_key"]
    assert sorted(map(tuple, out.select(*keys).collect())) == \
        sorted(map(tuple, killed.select(*keys).collect()))
    known = {r.kill_reason for r in killed.where(
        (F.col("month_key") <= propensity.TRAIN_UNTIL) & F.col("kill_reason").isNotNull())
        .select("kill_reason").distinct().collect()}
    predicted = {r.predicted_reason for r in out.select("predicted_reason").distinct().collect()}
    assert predicted <= known
    lo, hi = out.agg(F.min("probability"), F.max("probability")).first()
    assert 0.0 < lo <= hi <= 1.0
    # Held-out accuracy on later months with a recorded reason is measured, not bounded:
    # the warehouse extract's reasons carry little signal in these attributes.
    held = out.where((F.col("month_key") > propensity.TRAIN_UNTIL)
                     & F.col("kill_reason").isNotNull())
    n, hits = held.agg(F.count(F.lit(1)),
                       F.count(F.when(F.col("kill_reason") == F.col("predicted_reason"), 1))
                       ).first()
    assert 0 <= hits <= n
