"""Physical plans: no Python in the row path, lookups without a fact shuffle,
and no single-task numbering of a fact."""

from __future__ import annotations

import contextlib
import io

import pytest

from sprocket.operators import relational
from sprocket.plans import customer_reports, marts, quality, sales_reports, scorecard, staging
from sprocket.plans.models import Models


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def models(spark, small_dir):
    return Models.at(spark, small_dir)


def test_no_python_in_row_path(spark, small_dir, models):
    jobs = [models.fct_sales, models.fct_returns, scorecard.fct_kpi_master(models.fct_sales, models.returns_priced),
            customer_reports.customer_360(models.customers_once, models.fct_sales),
            sales_reports.sales_wide_job(spark, small_dir), models.stg_customer]
    for df in jobs:
        plan = _plan(df)
        assert "PythonUDF" not in plan and "EvalPython" not in plan and "MapInPandas" not in plan


def test_product_lookup_does_not_shuffle_the_fact_by_product(models):
    plan = _plan(models.fct_sales)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_scans_read_only_needed_columns(models):
    plan = _plan(scorecard.headline_kpis(models.fct_sales))
    sales_schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "ordernumber" in line]
    assert sales_schemas
    assert all("stockdate" not in line and "customerkey" not in line for line in sales_schemas)


def test_nearly_unique_keys_are_counted_only_once_dealt(spark, models, monkeypatch):
    monkeypatch.setattr(relational, "KEY_BYTES", 1 << 10)
    key = ["order_number", "order_line_item"]
    found = quality.check_unique(models.stg_sales, key, "stg_sales")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        found.explain()
    plan = out.getvalue()
    assert plan.rindex("HashAggregate") < plan.index("Exchange hashpartitioning")  # a plan shows later steps first
    parts = relational.deal_by_key(models.stg_sales.select(*key)).rdd.getNumPartitions()
    assert parts > spark.sparkContext.defaultParallelism
    want = models.stg_sales.dropna(subset=key).groupBy(*key).count().where("count > 1")
    assert found.count() == want.count()
