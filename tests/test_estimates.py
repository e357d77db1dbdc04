"""Approximate reports within their tolerances; models against held-out checks."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from sprocket.plans import predictive
from sprocket.plans.models import Models


def test_buyer_propensity_quality(spark, mid_dir):
    m = Models.at(spark, mid_dir)
    scored = predictive.buyer_propensity(m.stg_customer, m.stg_sales).cache()
    auc = BinaryClassificationEvaluator(rawPredictionCol="buy_score", labelCol="label").evaluate(
        scored.withColumn("label", F.col("is_buyer").cast("double")))
    mean_score, share = scored.agg(F.avg("buy_score"), F.avg("is_buyer")).first()
    assert auc >= 0.68
    assert abs(mean_score - share) <= 0.05
    assert scored.count() == m.stg_customer.select("customer_key").distinct().count()


def test_ltv_forecast_beats_naive_rate_on_held_out_customers(spark, mid_dir):
    m = Models.at(spark, mid_dir)
    out = predictive.customer_ltv_forecast(m.fct_sales, m.customers_once).cache()
    first = out.first()
    assert first.holdout_mae < first.baseline_mae
    assert out.where("expected_revenue < 0 OR forecast_ltv < lifetime_revenue").count() == 0
    assert out.count() == m.customers_once.count()
