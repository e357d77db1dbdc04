"""Recommendations and forecasts against simple rivals, other reports against figures worked out by hand (rows are made up)."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sprocket.plans.customer_marketing import reengagement_contacts, second_purchase_curve
from sprocket.plans.demand import margin_change_drivers, subcategory_demand_forecast
from sprocket.plans.models import Models
from sprocket.operators.relational import repeat_rows
from sprocket.plans import recommendations
from sprocket.plans.recommendations import recommend_products, subcategory_lifts

D = dt.date
LINES = "customer_key bigint, order_number string, order_date date, product_key bigint"


def test_recommendations_keep_up_with_popularity(spark, mid_dir):
    m = Models.at(spark, mid_dir)
    lines = m.stg_sales.select("customer_key", "product_key", "order_date").distinct().collect()
    products = {r.product_key for r in m.stg_product.select("product_key").collect()}
    customers = {r.customer_key for r in m.stg_customer.select("customer_key").collect()}
    cut_off = max(r.order_date for r in lines) - dt.timedelta(days=29)
    bought, later, buyers = defaultdict(set), defaultdict(set), defaultdict(set)
    for r in lines:
        (bought if r.order_date < cut_off else later)[r.customer_key].add(r.product_key)
        if r.order_date < cut_off and r.product_key in products and r.customer_key is not None:
            buyers[r.product_key].add(r.customer_key)
    popular = sorted(buyers, key=lambda p: (-len(buyers[p]), p))
    lists = defaultdict(list)
    for r in recommend_products(m.stg_sales, m.stg_product, m.stg_customer).orderBy("customer_key", "rank").collect():
        lists[r.customer_key].append(r.product_key)
        assert r.rank == len(lists[r.customer_key])
    known = {c for c in bought if c in customers}
    assert set(lists) == known
    assert all(len(set(lists[c])) == 10 and not set(lists[c]) & bought[c] for c in known)
    judged = [c for c in known if (later[c] & set(buyers)) - bought[c]]
    hits = sum(bool(set(lists[c]) & later[c]) for c in judged)
    rival = sum(bool({p for p in popular if p not in bought[c]} and set([p for p in popular if p not in bought[c]][:10]) & later[c]) for c in judged)
    assert hits >= 0.9 * rival > 0
    assert len({tuple(x) for x in lists.values()}) > 20  # lists depend on the buyer


def test_recommendations_run_out_only_with_the_candidates(spark):
    day = D(2017, 1, 1)
    lines = [(1, "A", day, p) for p in range(5)] + [(2, "B", day, 1), (3, "C", day, 99), (4, "D", D(2017, 6, 1), 7), (None, "E", day, 6), (8, "F", day, 1)]
    products = spark.createDataFrame([(p, p % 2 if p else None) for p in range(9)], "product_key bigint, product_subcategory_key int")
    customers = spark.createDataFrame([(1,), (2,), (2,), (3,), (4,), (5,)], "customer_key bigint")
    rows = recommend_products(spark.createDataFrame(lines, LINES), products, customers).collect()
    found = defaultdict(set)
    for r in rows:
        found[r.customer_key].add(r.product_key)
    assert found == {1: {6}, 2: {0, 2, 3, 4, 6}, 3: {0, 1, 2, 3, 4, 6}} and len(rows) == 12
    assert recommend_products(spark.createDataFrame([], LINES), products, customers).count() == 0


def test_products_are_ranked_once_for_buyers_with_equal_subcategories(spark, monkeypatch):
    ranked = []
    monkeypatch.setattr(recommendations, "repeat_rows", lambda rows, times: ranked.append(rows.count()) or repeat_rows(rows, times))
    lines = [(c, str(c), D(2017, 1, 1), c % 3) for c in range(90)] + [(90, "last", D(2017, 6, 1), 0)]
    products = spark.createDataFrame([(p, 1) for p in range(3)], "product_key bigint, product_subcategory_key int")
    customers = spark.createDataFrame([(c,) for c in range(90)], "customer_key bigint")
    rows = recommend_products(spark.createDataFrame(lines, LINES), products, customers).collect()
    assert sorted((r.customer_key, r.product_key) for r in rows) == [(c, p) for c in range(90) for p in range(3) if p != c % 3]
    assert ranked == [1]


def test_lifts_by_hand(spark):
    bought = spark.createDataFrame([(1, 1, 10), (1, 2, 20), (2, 1, 10), (2, 3, 10), (3, 2, 20)], "customer_key bigint, product_key bigint, shelf int")
    lifts = {(r.had, r.wants): r.lift for r in subcategory_lifts(bought).collect()}
    chance = 2 * 2 / 3
    assert lifts == pytest.approx({(10, 10): 21 / (chance + 20), (10, 20): 21 / (chance + 20), (20, 10): 21 / (chance + 20), (20, 20): 20 / (chance + 20)})


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_forecast_beats_recent_mean(spark, data_root, size):
    sales = Models.at(spark, f"{data_root}/{size}").sales_with("product_subcategory")
    last = sales.agg(F.max("order_date")).first()[0]
    rows = subcategory_demand_forecast(sales).collect()
    held_out, future = [r for r in rows if r.phase == "held_out"], [r for r in rows if r.phase == "future"]
    assert min(r.week_start for r in future) == last + dt.timedelta(days=1) and all(r.actual_units is None for r in future)
    begin = min(r.week_start for r in held_out)
    assert begin == last - dt.timedelta(days=55) and all(r.forecast_units >= 0 for r in rows)
    recent = {r[0]: r[1] / 4 for r in sales.where((F.col("order_date") < begin) & (F.col("order_date") >= begin - dt.timedelta(days=28)))
              .groupBy("product_subcategory").agg(F.sum("order_quantity")).collect()}
    ours = sum(abs(r.forecast_units - r.actual_units) for r in held_out)
    assert ours <= sum(abs(recent.get(r.product_subcategory, 0) - r.actual_units) for r in held_out)


def test_forecast_by_hand(spark):
    last = D(2017, 6, 30)
    lines = [("Bikes", last - dt.timedelta(days=7 * k), 3) for k in range(30)] + [("Caps", last - dt.timedelta(days=7 * k + 6), 1) for k in range(30)]
    lines += [("Old", last - dt.timedelta(days=300), None), (None, last, 5)]
    rows = subcategory_demand_forecast(spark.createDataFrame(lines, "product_subcategory string, order_date date, order_quantity int")).collect()
    assert len(rows) == 2 * 3 * 8
    assert {(r.phase, r.product_subcategory, r.actual_units, round(r.forecast_units, 9)) for r in rows} == {
        ("future", "Bikes", None, 3), ("future", "Caps", None, 1), ("future", "Old", None, 0),
        ("held_out", "Bikes", 3, 3), ("held_out", "Caps", 1, 1), ("held_out", "Old", 0, 0)}


def test_margin_effects_by_hand(spark):
    first, second, third, gap = D(2015, 3, 1), D(2015, 9, 1), D(2016, 6, 30), D(2017, 7, 1)
    lines = [("Bikes", first, 100, 10), ("Caps", first, 100, 50),
             ("Bikes", second, 50, 5), ("Caps", second, 150, 75),       # only the mix changes
             ("Bikes", third, 50, 10), ("Caps", third, 100, 50), (None, third, 50, 40),  # a category comes
             ("Caps", gap, 10, 1), ("Caps", gap, None, None)]
    sales = spark.createDataFrame([(c, d, r and Decimal(r), p and Decimal(p)) for c, d, r, p in lines],
                                  "product_category string, order_date date, order_line_revenue decimal(29,2), order_line_profit decimal(30,2)")
    rows = {r.period: tuple(r)[1:] for r in margin_change_drivers(sales).collect()}
    assert rows.keys() == {"2015-H2", "2016-H1"}
    assert rows["2015-H2"] == pytest.approx((40, 30, 10, 0))
    # shares: Bikes stay at 1/4, Caps go from 3/4 to 1/2, the new category has 1/4 at 80 %
    assert rows["2016-H1"] == pytest.approx((50, 40, -0.25 * 50 + 0.25 * 80, 50 - 40 - 7.5))


def test_second_purchases_by_hand(spark):
    start = D(2017, 1, 1)
    after = lambda days: start + dt.timedelta(days=days)
    lines = [(1, "A", after(0)), (1, "A", after(3)), (1, "B", after(10)), (1, "C", after(11)),   # reordered after 10 days
             (2, "D", after(5)), (2, "E", after(5)),                                           # on the same day
             (3, "F", after(20)), (4, "G", after(95)),                                         # not yet: 80 and 5 days
             (5, "H", after(0)), (5, "I", after(80)), (5, "I", after(80)), (None, "J", after(100)), (None, "K", after(100))]
    rows = second_purchase_curve(spark.createDataFrame([(*x, 1) for x in lines], LINES)).orderBy("days").collect()
    assert [tuple(r)[:3] for r in rows] == [(0, 5, 1), (10, 3, 1), (80, 2, 1)]
    assert [r.reordered_share for r in rows] == pytest.approx([1 - 4 / 5, 1 - 4 / 5 * 2 / 3, 1 - 4 / 5 * 2 / 3 / 2])


def test_contacts_by_hand(spark):
    customers = spark.createDataFrame([(1, "Ann A", " A@x.example "), (2, "Bob B", "a@X.example"), (2, "Bob B", "a@X.example"), (3, "Cy C", "c@x.example"),
                                       (4, "Di D", "  "), (5, "Ed E", None), (6, "Flo F", "f@x.example")], "customer_key bigint, full_name string, email_address string")
    day = D(2017, 1, 1)
    lines = [(2, "A", day, 1), (2, "A", day, 1), (3, "B", day, 1), (3, "C", day, 1), (5, "D", day, 1), (None, "E", day, 1)]
    sales = spark.createDataFrame(lines, LINES)
    assert sorted(map(tuple, reengagement_contacts(customers, sales).collect())) == [
        ("a@x.example", "bought_once", 1, "Ann A", 2, day), ("f@x.example", "never_bought", 6, "Flo F", 1, None)]
    shared = spark.createDataFrame([*lines, (1, "F", day, 1)], LINES)  # each of two customers ordered once: two orders at one address
    assert [r.email_address for r in reengagement_contacts(customers, shared).collect()] == ["f@x.example"]
