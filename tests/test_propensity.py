"""Propensity scores: every row of the scoring months is scored once, scores lie
in [0, 1], and on enough rows the held-out ranking beats chance."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from loanfunnel.config import DEFAULT
from loanfunnel.plans import allocation, propensity
from loanfunnel.sources.tables import Sources


@pytest.mark.parametrize("name,label", [("close_propensity", "closed"),
                                        ("folder_propensity", "foldered")])
def test_scores_cover_rows_and_rank(spark, sf01, name, label):
    t = Sources.parquet(spark, sf01)
    scored = getattr(propensity, name)(spark, t)
    detail = allocation.detail_with_folder(t, DEFAULT)
    recent = detail.where(F.col("month_key").between(propensity.SCORE_FROM,
                                                     propensity.SCORE_UNTIL))
    keys = ["loan_sk", "lead_id", "month_key"]
    assert sorted(map(tuple, scored.select(*keys).collect())) == \
        sorted(map(tuple, recent.select(*keys).collect()))
    lo, hi = scored.agg(F.min("score"), F.max("score")).first()
    assert 0.0 <= lo <= hi <= 1.0
    labels = recent.groupBy(*keys).agg(F.max(label).cast("double").alias("y"))
    joined = scored.join(labels, keys)
    n, positives = joined.agg(F.count(F.lit(1)), F.sum("y")).first()
    if n >= 2000 and 0 < positives < n:
        auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="y").evaluate(joined)
        assert auc >= 0.58
