"""Predictive customer scores trained with Spark ML.

``buyer_propensity`` learns who buys from demographics only (never from
sales) with a logistic regression, so a newly registered customer can be
scored the day they sign up. Categorical attributes are one-hot encoded,
with occupation x education as one crossed attribute because buying depends
on the pair; missing values get their own category or an imputed number.
An unregularized logistic regression with an intercept has mean predicted
probability equal to the share of buyers it was trained on, so the scores
stay calibrated.

``customer_ltv_forecast`` gives the forward-looking lifetime value: history
up to a cutoff is summarized into recency, frequency and monetary features,
a regression learns the revenue of the following horizon, and the model is
then applied to features as of the last order date to forecast the next
horizon. The evaluation on the held-out horizon is returned alongside, so
the forecast's accuracy is visible next to it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprocket.functions import dates
from sprocket.plans.customer_reports import distinct_customers, with_buyer_flag
from sprocket.plans.models import Models

_CATEGORICAL = ("gender", "marital_status", "education_level", "occupation", "segment", "children", "home_owner")


def propensity_features(customers: DataFrame, as_of: dt.date = dt.date(2017, 6, 30)) -> DataFrame:
    """Model inputs from cleaned customer attributes only."""
    age = dates.completed_years("birth_date", F.lit(as_of))
    return customers.select(
        "customer_key",
        *[F.coalesce(F.col(c).cast("string"), F.lit("missing")).alias(c)
          for c in ("gender", "marital_status", "education_level", "occupation")],
        F.concat_ws("|", F.coalesce("occupation", F.lit("?")), F.coalesce("education_level", F.lit("?")))
        .alias("segment"),
        F.coalesce(F.col("total_children").cast("string"), F.lit("missing")).alias("children"),
        F.col("is_home_owner").cast("string").alias("home_owner"),
        F.coalesce(F.col("annual_income").cast("double") / 10000.0, F.lit(0.0)).alias("income"),
        F.col("annual_income").isNull().cast("double").alias("income_missing"),
        F.coalesce(age.cast("double") / 10.0, F.lit(0.0)).alias("age"),
        age.isNull().cast("double").alias("age_missing"),
    )


def _propensity_pipeline() -> Pipeline:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in _CATEGORICAL]
    ohe = OneHotEncoder(inputCols=[f"{c}_i" for c in _CATEGORICAL], outputCols=[f"{c}_v" for c in _CATEGORICAL],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_v" for c in _CATEGORICAL] + ["income", "income_missing", "age",
                                                                       "age_missing"],
                          outputCol="features")
    lr = LogisticRegression(labelCol="is_buyer", featuresCol="features", maxIter=100, regParam=0.0)
    return Pipeline(stages=[*idx, ohe, vec, lr])


def buyer_propensity(stg_customer: DataFrame, stg_sales: DataFrame) -> DataFrame:
    """Per registered customer: the label and a [0, 1] buying score."""
    labelled = with_buyer_flag(distinct_customers(stg_customer), stg_sales)
    feats = propensity_features(labelled).join(labelled.select("customer_key", "is_buyer"), "customer_key")
    feats = feats.withColumn("is_buyer", F.col("is_buyer").cast("double"))
    model = _propensity_pipeline().fit(feats)
    scored = model.transform(feats)
    return scored.select(
        "customer_key", F.col("is_buyer").cast("int").alias("is_buyer"),
        vector_to_array("probability")[1].cast("double").alias("buy_score"))


def rfm_features(fct: DataFrame, cutoff: F.Column) -> DataFrame:
    """Recency, frequency and monetary features from lines dated up to ``cutoff``."""
    hist = fct.where(F.col("customer_key").isNotNull() & (F.col("order_date") <= cutoff))
    per = hist.groupBy("customer_key").agg(
        F.count_distinct("order_number").alias("orders"),
        F.coalesce(F.sum("order_line_revenue"), F.lit(0)).cast("double").alias("revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.max(cutoff).alias("_cutoff"),
    )
    return per.select(
        "customer_key", "orders", "revenue", "first_order_date", "last_order_date",
        F.datediff("_cutoff", "last_order_date").cast("double").alias("recency_days"),
        F.datediff("_cutoff", "first_order_date").cast("double").alias("tenure_days"),
        (F.col("revenue") / F.col("orders")).alias("avg_order_value"),
        F.col("orders").cast("double").alias("frequency"),
    )


_RFM_INPUTS = ["frequency", "revenue", "avg_order_value", "recency_days", "tenure_days"]


def customer_ltv_forecast(fct: DataFrame, customers_once: DataFrame, horizon_days: int = 180) -> DataFrame:
    """Forecast each registered customer's revenue over the next ``horizon_days``.

    Output per customer: history to date, expected revenue in the horizon and
    forecast lifetime value (history plus expectation). ``holdout_mae`` and
    ``baseline_mae`` repeat, on every row, the mean absolute error over the
    last horizon for customers held out of training, for the model and for
    predicting each customer's past revenue rate.
    """
    end = fct.agg(F.max("order_date").alias("end"))
    end_date = F.col("end")
    with_end = fct.crossJoin(F.broadcast(end))
    cutoff = F.date_sub(end_date, horizon_days)
    train_feats = rfm_features(with_end, cutoff)
    future = with_end.where(F.col("customer_key").isNotNull() & (F.col("order_date") > cutoff)).groupBy(
        "customer_key").agg(F.coalesce(F.sum("order_line_revenue"), F.lit(0)).cast("double").alias("label"))
    labelled = train_feats.join(future, "customer_key", "left").withColumn(
        "label", F.coalesce("label", F.lit(0.0)))
    # One customer in five (by key hash, so the split is repeatable) is held out.
    held_out = F.pmod(F.xxhash64("customer_key"), F.lit(5)) == 0
    assembler = VectorAssembler(inputCols=_RFM_INPUTS, outputCol="features")
    gbt = GBTRegressor(labelCol="label", featuresCol="features", maxIter=30, maxDepth=4, seed=7)
    model = Pipeline(stages=[assembler, gbt]).fit(labelled.where(~held_out))
    # Held-out check: the model against a naive rate (past revenue per day of tenure).
    naive = F.col("revenue") / F.greatest(F.col("tenure_days"), F.lit(1.0)) * F.lit(float(horizon_days))
    scored_test = model.transform(labelled.where(held_out))
    errors = scored_test.agg(
        F.avg(F.abs(F.greatest(F.col("prediction"), F.lit(0.0)) - F.col("label"))).alias("holdout_mae"),
        F.avg(F.abs(naive - F.col("label"))).alias("baseline_mae"))
    now_feats = rfm_features(with_end, end_date)
    forecast = model.transform(now_feats).select(
        "customer_key", F.greatest(F.col("prediction"), F.lit(0.0)).alias("expected_revenue"))
    hist = now_feats.select("customer_key", "orders", "revenue", "last_order_date")
    out = (customers_once.select("customer_key").join(hist, "customer_key", "left")
           .join(forecast, "customer_key", "left").crossJoin(F.broadcast(errors)))
    return out.select(
        "customer_key",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("lifetime_orders"),
        F.coalesce("revenue", F.lit(0.0)).cast("decimal(38,2)").alias("lifetime_revenue"),
        "last_order_date",
        F.lit(horizon_days).alias("horizon_days"),
        F.coalesce("expected_revenue", F.lit(0.0)).cast("decimal(38,2)").alias("expected_revenue"),
        (F.coalesce("revenue", F.lit(0.0)) + F.coalesce("expected_revenue", F.lit(0.0))).cast("decimal(38,2)")
        .alias("forecast_ltv"),
        F.col("holdout_mae").cast("double"), F.col("baseline_mae").cast("double"),
    )


def buyer_propensity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    m = Models.at(spark, base_dir)
    return buyer_propensity(m.stg_customer, m.stg_sales)


def customer_ltv_forecast_job(spark: SparkSession, base_dir: str) -> DataFrame:
    m = Models.at(spark, base_dir)
    return customer_ltv_forecast(m.fct_sales, m.customers_once)
