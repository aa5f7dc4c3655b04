"""Learned models: held-out accuracy against simple baselines, and one score per row.

The models have no exact answer, so they are checked on rows they were not
trained on: flat prices must beat the locality median price per square
metre, and payer scores must rank held-out payers above non-payers.
"""

from __future__ import annotations

import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from bizmetrics.plans import funding, models
from bizmetrics.plans import property as prop


@pytest.fixture(scope="module")
def root(tables_root):
    return os.path.join(tables_root, "sf0.01")


def median_abs_pct_error(pred, truth, col):
    err = F.abs(F.col(col) / F.col("last_price") - 1)
    return pred.join(truth, "listing_id").select(F.percentile(err, F.lit(0.5))).first()[0]


def test_flat_price_model_beats_locality_median(spark, root):
    clean = prop.clean_listings(spark, root).select("listing_id", "last_price")
    pred = models.flat_price_model(spark, root)
    held = clean.where(models.held_out(F.col("listing_id")))
    assert pred.count() == held.count() == pred.select("listing_id").distinct().count()
    assert pred.where(F.col("predicted_price").isNull() | (F.col("predicted_price") <= 0)).count() == 0
    model_err = median_abs_pct_error(pred, clean, "predicted_price")
    base_err = median_abs_pct_error(models.baseline_flat_price(spark, root), clean, "baseline_price")
    assert model_err <= 0.9 * base_err


def test_payer_propensity_ranks_held_out_payers(spark, root):
    scored = models.payer_propensity_model(spark, root)
    players = spark.read.parquet(os.path.join(root, "gamers.parquet"))
    assert scored.count() == players.count() == scored.select("player_id").distinct().count()
    assert scored.where((F.col("payer_score") < 0) | (F.col("payer_score") > 1)).count() == 0
    held = scored.where("held_out").select(
        F.col("payer").cast("double").alias("label"), F.col("payer_score").alias("rawPrediction")
    )
    assert held.count() > 0
    assert BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(held) > 0.65


def test_startup_outcome_scores_every_operating_company(spark, root):
    scored = models.startup_outcome_model(spark, root)
    operating = funding.company_table(spark, root).where(F.col("status") == "operating")
    assert scored.count() == operating.count() == scored.select("company_id").distinct().count()
    assert scored.where(F.col("close_score").isNull() | (F.col("close_score") < 0)
                        | (F.col("close_score") > 1)).count() == 0


def test_startup_closure_ranks_held_out_companies(spark, root):
    df = models.startup_features(spark, root).where(F.col("status").isin(models.FINAL_STATUSES))
    df = df.withColumn("_held", (F.xxhash64("company_id") % 5) == 0)
    model = models.startup_outcome_pipeline().fit(df.where(~F.col("_held")))
    held = model.transform(df.where("_held")).select(
        "label", vector_to_array("probability")[1].alias("rawPrediction")
    )
    assert held.where(F.col("label") == 1).count() > 0
    # closure is hard to predict from funding history alone: held-out AUC is about 0.55
    assert BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(held) > 0.5
