"""The scorecard on small hand-built facts: a golden row, empty inputs and odd keys."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sprocket.functions import measures
from sprocket.plans import marts, scorecard, staging
from sprocket.sources import schemas

D = Decimal


def _raw_products(spark):
    rows = [(1, 1, "SKU-1", "One", "M1", None, "Red", "0", "U", D("60.00"), D("100.00")),
            (2, 1, "SKU-2", "Two", "M1", None, "NA", "S", "M", D("4.00"), D("10.00")),
            (3, 2, "SKU-3", "Three", None, None, None, "62", "0", D("1.00"), D("0.00"))]
    return spark.createDataFrame(rows, schemas.PRODUCTS)


def _raw_sales(spark):
    t = dt.datetime
    rows = [("SO1", t(2016, 1, 1), "2015-12-01", 1, 1, 1, 1, 1),
            ("SO1", t(2016, 1, 1), "12/1/2015", 2, 1, 1, 2, 2),
            (" SO2", t(2016, 3, 1, 10, 30), None, 2, 1, 1, 1, 3),
            ("SO3", t(2016, 2, 15), "junk", 2, 2, 1, 1, 1),
            ("SO3", t(2016, 2, 15), "", 3, 2, 1, 2, 1),
            ("SO4", t(2016, 2, 20), "2016-02-30", 9, 3, 1, 1, 2)]
    return spark.createDataFrame(rows, schemas.SALES)


def _raw_returns(spark):
    rows = [(9, None, 1, 1), (2, "2016-01-10", 1, 1), (2, "1/10/2016", 1, 1)]
    return spark.createDataFrame(rows, schemas.RETURNS)


@pytest.fixture()
def facts(spark):
    products = staging.stg_product(_raw_products(spark))
    sales = marts.fct_sales(staging.stage_sales_lines(_raw_sales(spark)), products)
    returns = marts.fct_returns(staging.stg_return(_raw_returns(spark)), products)
    return sales, returns


def test_line_measures(facts):
    sales, _ = facts
    rows = {(r.order_number, r.order_line_item): r for r in sales.collect()}
    assert rows[("SO1", 1)].order_line_revenue == D("100.00")
    assert rows[("SO1", 1)].profit_margin_pct == D("40.00")
    assert rows[("SO2", 1)].order_date == dt.date(2016, 3, 1)
    assert rows[("SO3", 2)].order_line_revenue == D("0.00") and rows[("SO3", 2)].profit_margin_pct is None
    assert rows[("SO4", 1)].product_price is None and rows[("SO4", 1)].order_line_revenue is None
    assert rows[("SO1", 2)].stock_date == dt.date(2015, 12, 1)
    assert rows[("SO4", 1)].stock_date is None


def test_margin_is_worked_out_once_per_price(spark):
    prices = [(p, c) for p in ("0.00", "0.03", "9.99", "3578.27", "-5.00", "12345678901234.56", None) for c in ("0.00", "0.01", "7.77", "2171.29", "-1.00", None)]
    rows = [(q, p and D(p), c and D(c)) for p, c in prices for q in (1, 3, 7, -2, 0, None)]
    lines = spark.createDataFrame(rows, "order_quantity int, product_price decimal(18,2), product_cost decimal(18,2)")
    lines = lines.withColumns({c: F.lit(None).cast(t) for c, t in {
        "order_date": "date", "stock_date": "date", "order_number": "string", "order_line_item": "int", "product_key": "bigint",
        "customer_key": "bigint", "territory_key": "int"}.items()})
    each = measures.line_margin_pct("order_quantity", "product_price", "product_cost").alias("each")
    valued = marts.value_lines(marts.with_margin(lines).withColumn("each", each), ("each",))
    assert valued.where("not (profit_margin_pct <=> each)").collect() == []
    given = marts.value_lines(lines.withColumn("product_margin_pct", F.lit("12.34").cast("decimal(18,2)")))
    assert {r.profit_margin_pct for r in given.where("order_quantity != 0").collect()} == {D("12.34")}


def test_return_ids_and_values(facts):
    _, returns = facts
    rows = sorted(returns.collect(), key=lambda r: r.return_id)
    assert [r.return_id for r in rows] == [1, 2, 3]
    assert rows[0].return_date is None and rows[0].return_value is None
    assert [r.return_value for r in rows[1:]] == [D("10.00"), D("10.00")]


def test_golden_scorecard(facts):
    sales, returns = facts
    row = scorecard.fct_kpi_master(sales, returns).first().asDict()
    assert list(row) == scorecard.KPI_COLUMNS
    assert row["data_start_date"] == dt.date(2016, 1, 1) and row["data_end_date"] == dt.date(2016, 3, 1)
    assert row["data_span_days"] == 60
    assert (row["total_orders"], row["total_line_items"], row["total_units_sold"],
            row["total_unique_customers"]) == (4, 6, 10, 3)
    assert (row["total_gross_revenue"], row["avg_order_value"], row["avg_revenue_per_customer"],
            row["avg_selling_price_per_unit"]) == (D("160.00"), D("40.00"), D("53.33"), D("16.00"))
    assert (row["total_cogs"], row["total_gross_profit"], row["gross_margin_pct"],
            row["avg_profit_per_order"]) == (D("85.00"), D("75.00"), D("46.88"), D("18.75"))
    assert (row["total_units_returned"], row["total_return_value"], row["return_rate_pct"]) == (
        3, D("20.00"), D("30.00"))
    assert (row["avg_orders_per_customer"], row["avg_units_per_order"]) == (1.33, 2.5)
    assert (row["repeat_customers"], row["one_time_customers"], row["repeat_customer_rate_pct"]) == (
        1, 2, D("33.33"))
    # line-weighted: (3 x 150 + 2 x 10) / 5; a plain mean over customers gives 80.00
    assert row["avg_customer_ltv"] == D("94.00")


def test_empty_sales_give_one_row(spark, facts):
    sales, returns = facts
    row = scorecard.fct_kpi_master(sales.limit(0), returns).first().asDict()
    assert (row["total_orders"], row["total_line_items"], row["total_unique_customers"],
            row["repeat_customers"], row["one_time_customers"]) == (0, 0, 0, 0, 0)
    assert row["total_units_returned"] is None and row["total_return_value"] is None
    assert row["gross_margin_pct"] is None and row["avg_customer_ltv"] is None


def test_no_returns(facts):
    sales, returns = facts
    row = scorecard.fct_kpi_master(sales, returns.limit(0)).first()
    assert row.total_units_returned is None and row.return_rate_pct is None


def test_order_shared_by_two_customers_counts_once(spark, facts):
    sales, returns = facts
    extra = sales.where("order_number = 'SO1' AND order_line_item = 1").selectExpr(
        "order_number", "2 AS order_line_item", "product_key", "CAST(7 AS BIGINT) AS customer_key",
        *[c for c in sales.columns if c not in ("order_number", "order_line_item", "product_key", "customer_key")])
    both = sales.unionByName(extra.select(*sales.columns))
    row = scorecard.fct_kpi_master(both, returns).first()
    assert row.total_orders == 4 and row.total_unique_customers == 4


def test_headline_equals_scorecard_columns(facts):
    sales, returns = facts
    head = scorecard.headline_kpis(sales).first().asDict()
    full = scorecard.fct_kpi_master(sales, returns).first().asDict()
    assert all(head[k] == full[k] for k in head)


def test_salted_models_give_the_same_scorecard(spark, small_dir):
    from sprocket.plans.models import Models
    from sprocket.sources.tables import RawTables
    plain = Models(RawTables(spark, small_dir))
    salted = Models(RawTables(spark, small_dir), lookup_salt=8)
    a = scorecard.fct_kpi_master(plain.fct_sales, plain.returns_priced).collect()
    b = scorecard.fct_kpi_master(salted.fct_sales, salted.returns_priced).collect()
    assert a == b
