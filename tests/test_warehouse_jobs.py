"""Stored tables that later runs update: monthly report, price history, quarantine; rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from sprocket.operators.relational import lookup_join, repeat_rows
from sprocket.plans import monthly_report, price_history, quarantine
from sprocket.plans.build import build_warehouse
from sprocket.plans.customer_reports import cohort_retention_job, customer_360_job
from sprocket.plans.sales_reports import category_performance_job, kpi_by_territory_job, return_rate_by_category_job
from sprocket.plans.models import Models
from sprocket.sources.publish import Warehouse
from sprocket.sources.tables import RawTables

D = dt.date
SALES = ("order_date date, territory_key int, product_key bigint, order_quantity int, order_line_revenue decimal(29,2), "
         "order_line_profit decimal(30,2)")
RETURNS = "return_date date, territory_key int, product_key bigint, return_quantity int, return_value decimal(29,2)"


def table(spark, rows, schema):
    """Rows whose numbers for decimal columns are written as plain ones."""
    decimal = ["decimal" in c for c in schema.replace(",2)", ";2)").split(",")]
    return spark.createDataFrame([tuple(Decimal(v) if d and v is not None else v for v, d in zip(r, decimal)) for r in rows], schema)


def publish_facts(spark, wh, sales, returns):
    wh.publish("fct_sales", table(spark, sales, SALES))
    wh.publish("fct_returns", table(spark, returns, RETURNS))


def report(wh):
    return {tuple(r[:4]): tuple(float(x) for x in r[4:]) for r in wh.read(monthly_report.TABLE).collect()}


def test_monthly_report_refreshes_one_month(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    wh.publish("dim_product", spark.createDataFrame([(1, "Bicycles"), (2, "Parts"), (3, None)], "product_key bigint, product_category string"))
    wh.publish("dim_territory", spark.createDataFrame([(1, "North")], "territory_key int, region string"))
    sales = [(D(2016, 1, 31), 1, 1, 2, 20.0, 5.0), (D(2016, 1, 1), 1, 1, None, None, None), (D(2016, 2, 1), None, 3, 1, 4.0, 1.0),
             (D(2016, 2, 29), None, 99, 1, None, None)]
    returns = [(D(2016, 1, 5), 1, 1, 1, 10.0), (D(2016, 1, 6), 1, 2, 3, 9.0), (None, 7, 1, 1, 10.0)]
    publish_facts(spark, wh, sales, returns)
    monthly_report.publish_monthly_report(wh)
    expected = {
        (D(2016, 1, 1), 1, "North", "Bicycles"): (2, 2, 20, 5, 1, 1, 10),
        (D(2016, 1, 1), 1, "North", "Parts"): (0, 0, 0, 0, 1, 3, 9),
        (D(2016, 2, 1), None, None, None): (2, 2, 4, 1, 0, 0, 0),
        (None, 7, None, "Bicycles"): (0, 0, 0, 0, 1, 1, 10),
    }
    assert report(wh) == expected
    before = dict(zip(wh.current(monthly_report.TABLE).segments, wh.current(monthly_report.TABLE).paths))

    publish_facts(spark, wh, [*sales, (D(2016, 1, 9), 1, 2, 1, 3.0, 1.0), (D(2016, 2, 9), 1, 2, 1, 3.0, 1.0)], returns[1:2])
    monthly_report.refresh_month(wh, D(2016, 1, 15))
    after = dict(zip(wh.current(monthly_report.TABLE).segments, wh.current(monthly_report.TABLE).paths))
    assert {m for m in before if before[m] != after[m]} == {"2016-01"}
    expected[D(2016, 1, 1), 1, "North", "Bicycles"] = (2, 2, 20, 5, 0, 0, 0)
    expected[D(2016, 1, 1), 1, "North", "Parts"] = (1, 1, 3, 1, 1, 3, 9)
    assert report(wh) == expected

    monthly_report.refresh_month(wh, None)
    del expected[None, 7, None, "Bicycles"]
    assert report(wh) == expected


PRODUCTS = "product_key bigint, product_cost decimal(18,2), product_price decimal(18,2)"


def product_list(spark, rows):
    return table(spark, rows, PRODUCTS)


def versions(history):
    return sorted(((r.product_key, r.product_cost and float(r.product_cost), float(r.product_price), r.valid_from, r.valid_to)
                  for r in history.collect()), key=repr)


def test_price_history_by_hand(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    d1, d2, d3, d4 = D(2015, 1, 1), D(2016, 1, 1), D(2017, 1, 1), D(2018, 1, 1)
    lists = {d1: [(1, 1, 5), (2, None, 7), (3, 1, 9)], d2: [(1, 1, 6), (2, None, 7)], d3: [(1, 1, 6), (2, 2, 7), (3, 1, 9)], d4: [(2, 2, 7), (1, 1, 5)]}
    expected = sorted([
        (1, 1.0, 5.0, d1, d2), (1, 1.0, 6.0, d2, d4), (1, 1.0, 5.0, d4, None),  # back to an old price: a new version
        (2, None, 7.0, d1, d3), (2, 2.0, 7.0, d3, None),
        (3, 1.0, 9.0, d1, d2), (3, 1.0, 9.0, d3, d4)], key=repr)  # dropped, returned, dropped again
    for day in (d1, d2, d3, d4):
        history = price_history.take_in_product_list(wh, product_list(spark, lists[day]), day)
    assert versions(history) == expected
    again = price_history.take_in_product_list(wh, product_list(spark, lists[d2][::-1] * 2), d2)
    assert versions(again) == expected
    late = Warehouse(spark, scratch_dir + "/late")
    for day in (d3, d1, d4, d2):
        history = price_history.take_in_product_list(late, product_list(spark, lists[day]), day)
    assert versions(history) == expected


def test_lines_take_the_price_of_their_day(spark):
    choose = random.Random(2)
    days = [D(2016, 1, 1) + dt.timedelta(days=30 * k) for k in range(8)]
    history = []
    for product in range(12):
        cuts = sorted(choose.sample(days, choose.randint(2, 6)))
        history += [(product, float(k), float(10 * product + k), a, b) for k, (a, b) in enumerate(zip(cuts, [*cuts[1:], None])) if choose.random() < 0.8]
    lines = [(choose.choice([1, 1, 1, None, *range(13)]), choose.choice([None, *days, D(2015, 1, 1), D(2019, 1, 1), days[2] - dt.timedelta(days=1)]))
             for _ in range(600)]
    stored = spark.createDataFrame(history, "product_key bigint, product_cost double, product_price double, valid_from date, valid_to date")
    stored = stored.withColumns({c: F.col(c).cast("decimal(18,2)") for c in ("product_cost", "product_price")})
    sales = spark.createDataFrame([(d, None, "SO1", 1, p, None, None, 2) for p, d in lines],
                                  "order_date date, stock_date date, order_number string, order_line_item int, product_key bigint, "
                                  "customer_key bigint, territory_key int, order_quantity int")

    def price(product, day):
        found = [p for k, _, p, a, b in history if k == product and day and a <= day and (b is None or day < b)]
        return found[0] if found else None

    expected = sorted(((p, d, price(p, d)) for p, d in lines), key=repr)
    valued = price_history.sales_at_period_price(sales, stored)
    assert sorted(((r.product_key, r.order_date, r.product_price if r.product_price is None else float(r.product_price))
                   for r in valued.collect()), key=repr) == expected
    assert all(r.order_line_revenue == (r.product_price if r.product_price is None else 2 * r.product_price) for r in valued.collect())


def test_quarantine_by_hand(spark, scratch_dir):
    day = D(2016, 5, 1)
    line = lambda number, item, product=1, customer=1, quantity=1: (day, None, number, item, product, customer, None, quantity)
    lines = [line("A", 1), line("A", 1), line("A", 1), line("A", 2), line("B", 1, quantity=1), line("B", 1, quantity=2), line("B", 1, quantity=2),
             line("C", 1, customer=None), line("D", 1, customer=9), line("E", 1, product=9), line("F", 1, quantity=None), line("G", 1, quantity=0)]
    sales = spark.createDataFrame(lines, "order_date date, stock_date date, order_number string, order_line_item int, product_key bigint, "
                                         "customer_key bigint, territory_key int, order_quantity int")
    products = product_list(spark, [(1, 1, 5)])
    customers = spark.createDataFrame([(1,), (1,), (None,)], "customer_key bigint")
    wh = Warehouse(spark, scratch_dir)
    bad = quarantine.split_sales_lines(quarantine.judge_sales_lines(sales, products, customers), wh)
    assert sorted((r.order_number, r.order_quantity, r.failed_tests) for r in bad.fillna(-1).collect()) == [
        ("A", 1, "repeated"), ("A", 1, "repeated"), ("B", 1, "key_conflict"), ("B", 2, "key_conflict"), ("B", 2, "repeated"),
        ("C", 1, "missing_customer"), ("D", 1, "unknown_customer"), ("E", 1, "unknown_product,missing_revenue,missing_margin"),
        ("F", -1, "missing_revenue,missing_margin"), ("G", 0, "missing_margin")]
    accepted = wh.read(quarantine.ACCEPTED)
    assert sorted((r.order_number, r.order_line_item) for r in accepted.collect()) == [("A", 1), ("A", 2)]
    columns = sales.columns
    assert accepted.select(columns).unionByName(bad.select(columns)).exceptAll(sales).isEmpty() and accepted.count() + bad.count() == len(lines)


def test_quarantine_moves_lines_once_to_find_copies_and_conflicts(spark, small_dir):
    m = Models.at(spark, small_dir)
    judged = quarantine.judge_sales_lines(m.stg_sales, m.stg_product, m.stg_customer)
    plan = judged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(order_number") == 1 and "Exchange hashpartitioning(order_date" not in plan


def test_rows_repeat_in_blocks(spark):
    rows = repeat_rows(spark.createDataFrame([("a", 1), ("b", 70_000), ("c", 65_536)], "k string, n bigint"), "n")
    found = {r.k: (r.n, r.first, r.last, r.different) for r in rows.groupBy("k").agg(
        F.count("*").alias("n"), F.min("copy").alias("first"), F.max("copy").alias("last"), F.count_distinct("copy").alias("different")).collect()}
    assert found == {"a": (1, 1, 1, 1), "b": (70_000, 1, 70_000, 70_000), "c": (65_536, 1, 65_536, 65_536)}


def test_large_lookups_are_salted(spark):
    fact = spark.range(1000).select((F.col("id") % 3).alias("k"), "id")
    dim = spark.range(3).select(F.col("id").alias("k"), F.col("id").cast("string").alias("name"))
    plain = lookup_join(fact, dim, "k", ["name"])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        salted = lookup_join(fact, dim, "k", ["name"])
        assert "_lk_salt" in salted._jdf.queryExecution().toString()
        assert sorted(salted.collect()) == sorted(plain.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_reports_read_a_published_warehouse(spark, small_dir, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    build_warehouse(RawTables(spark, small_dir), wh)
    for job in (kpi_by_territory_job, category_performance_job, return_rate_by_category_job, customer_360_job, cohort_retention_job):
        assert sorted(map(str, job(spark, wh).collect())) == sorted(map(str, job(spark, small_dir).collect()))
