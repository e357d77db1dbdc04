"""Customer reports: conversion, loyalty, demographics, cohorts and purchase rhythm.

Registered customers count once per key (repeated source rows are copies).
Per-customer work is always pre-aggregated before any per-customer window:
a window partitioned by customer runs over one row per (customer, day) or
(customer, month), so even a customer holding a large share of all lines
adds at most one row per calendar day to its partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sprocket.functions import dates
from sprocket.functions.measures import exact_ratio
from sprocket.operators.ordering import rank_within_groups
from sprocket.operators.relational import attach_totals, lookup_spreading_nulls
from sprocket.plans.duck import duck_date_key, duck_ratio
from sprocket.plans.marts import with_warehouse
from sprocket.plans.models import Models
from sprocket.plans.scorecard import KPI_CTES, customer_lifetime, fct_kpi_master

M38 = "decimal(38,2)"
AGE_EDGES = (25, 35, 45, 55, 65)


def _zero_money(c: Column) -> Column:
    return F.coalesce(c, F.lit(0).cast(M38)).cast(M38)


def distinct_customers(stg_customer: DataFrame) -> DataFrame:
    """One row per customer key (repeated rows are copies)."""
    return stg_customer.dropDuplicates(["customer_key"])


def buyer_keys(stg_sales: DataFrame) -> DataFrame:
    """Distinct non-NULL customer keys found on any sales line."""
    return stg_sales.select("customer_key").where(F.col("customer_key").isNotNull()).distinct()


def with_buyer_flag(customers: DataFrame, stg_sales: DataFrame) -> DataFrame:
    """Add ``is_buyer`` (1 when any sales line carries the customer key, else 0)."""
    buyers = buyer_keys(stg_sales).withColumn("is_buyer", F.lit(1))
    return customers.join(buyers, "customer_key", "left").withColumn(
        "is_buyer", F.coalesce("is_buyer", F.lit(0)))


def _share(count_col: str, total_col: str = "_total") -> Column:
    return exact_ratio(count_col, total_col, factor=100)


def buyer_conversion(stg_customer: DataFrame, stg_sales: DataFrame) -> DataFrame:
    """Customers who have bought and who never have, with shares (two rows)."""
    keys = stg_customer.select("customer_key").where(F.col("customer_key").isNotNull()).distinct()
    flagged = with_buyer_flag(keys, stg_sales)
    counts = flagged.agg(F.count_if(F.col("is_buyer") == 1).alias("b"),
                         F.count_if(F.col("is_buyer") == 0).alias("nb"), F.count(F.lit(1)).alias("_total"))
    rows = counts.select(F.inline(F.array(
        F.struct(F.lit("buyer").alias("segment"), F.col("b").alias("customers"), F.col("_total")),
        F.struct(F.lit("non_buyer").alias("segment"), F.col("nb").alias("customers"), F.col("_total")),
    )))
    return rows.select("segment", F.col("customers").cast("bigint"), _share("customers").alias("share_pct"))


def segment_buy_rate(stg_customer: DataFrame, stg_sales: DataFrame) -> DataFrame:
    """Buy rate by occupation and education, one column per gender."""
    flagged = with_buyer_flag(distinct_customers(stg_customer), stg_sales)
    g = F.col("gender")
    agg = flagged.groupBy("occupation", "education_level").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(g == "M").alias("m"), F.sum(F.when(g == "M", F.col("is_buyer"))).alias("mb"),
        F.count_if(g == "F").alias("f"), F.sum(F.when(g == "F", F.col("is_buyer"))).alias("fb"),
    )
    return agg.select(
        "occupation", "education_level", F.col("customers").cast("bigint"),
        exact_ratio("mb", "m", factor=100).alias("buy_rate_m_pct"),
        exact_ratio("fb", "f", factor=100).alias("buy_rate_f_pct"))


def repeat_customer_stats(lifetime: DataFrame) -> DataFrame:
    """One row of loyalty figures over buying customers: repeat rate, mean orders, lifetime revenue range."""
    buyers = lifetime.where(F.col("customer_key").isNotNull())
    agg = buyers.agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("lifetime_orders") > 1).alias("repeat_buyers"),
        F.sum(F.when(F.col("lifetime_orders") > 1, F.col("lifetime_orders"))).alias("_rep_orders"),
        F.sum("lifetime_orders").alias("_all_orders"),
        F.min("lifetime_revenue").alias("min_lifetime_revenue"),
        F.max("lifetime_revenue").alias("max_lifetime_revenue"),
    )
    return agg.select(
        F.col("buyers").cast("bigint"), F.col("repeat_buyers").cast("bigint"),
        exact_ratio("repeat_buyers", "buyers", factor=100).alias("repeat_rate_pct"),
        exact_ratio("_rep_orders", "repeat_buyers").alias("avg_orders_repeat"),
        exact_ratio("_all_orders", "buyers").alias("avg_orders_all"),
        F.col("min_lifetime_revenue").cast(M38), F.col("max_lifetime_revenue").cast(M38))


def vip_customers(lifetime: DataFrame, customers_once: DataFrame, min_orders: int = 7) -> DataFrame:
    """Customers with at least ``min_orders`` distinct orders, with name, orders and lifetime revenue."""
    vips = lifetime.where(F.col("customer_key").isNotNull() & (F.col("lifetime_orders") >= min_orders))
    names = customers_once.select("customer_key", "full_name")
    return vips.join(names, "customer_key", "left").select(
        "customer_key", "full_name", "lifetime_orders", "lifetime_revenue")


def income_by_household(stg_customer: DataFrame) -> DataFrame:
    """Customers and exact mean income per (number of children, home ownership)."""
    agg = distinct_customers(stg_customer).groupBy("total_children", "is_home_owner").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("annual_income").alias("_s"),
        F.count("annual_income").alias("_n"))
    return agg.select("total_children", "is_home_owner", F.col("customers").cast("bigint"),
                      exact_ratio("_s", "_n", num_scale=2).alias("avg_income"))


def income_bands(stg_customer: DataFrame) -> DataFrame:
    """Customers and share at each cleaned income, unparsable income as the NULL row."""
    cust = distinct_customers(stg_customer)
    agg = cust.groupBy("annual_income").agg(F.count(F.lit(1)).alias("customers"))
    total = cust.agg(F.count(F.lit(1)).alias("_total"))
    return attach_totals(agg, total).select(
        "annual_income", F.col("customers").cast("bigint"), _share("customers").alias("share_pct"))


def age_bands(stg_customer: DataFrame, as_of: dt.date = dt.date(2017, 6, 30),
              edges: tuple[int, ...] = AGE_EDGES) -> DataFrame:
    """Customers and share per age band at ``as_of``, unknown birth dates as their own band."""
    cust = distinct_customers(stg_customer)
    age = dates.completed_years("birth_date", F.lit(as_of))
    agg = cust.groupBy(dates.age_band(age, edges).alias("age_band")).agg(F.count(F.lit(1)).alias("customers"))
    total = cust.agg(F.count(F.lit(1)).alias("_total"))
    return attach_totals(agg, total).select(
        "age_band", F.col("customers").cast("bigint"), _share("customers").alias("share_pct"))


def customer_360(customers_once: DataFrame, fct: DataFrame) -> DataFrame:
    """One wide row per registered customer with lifetime figures and main territory."""
    per_cust = fct.where(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        F.count_distinct("order_number").alias("lifetime_orders"),
        F.sum("order_line_revenue").cast(M38).alias("lifetime_revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    # Main territory: most lines, ties to the smaller key. Counting per
    # (customer, territory) first keeps the choice an aggregation, not a window.
    per_terr = fct.where(F.col("customer_key").isNotNull() & F.col("territory_key").isNotNull()).groupBy(
        "customer_key", "territory_key").agg(F.count(F.lit(1)).alias("n"))
    main = per_terr.groupBy("customer_key").agg(
        F.max(F.struct(F.col("n"), (-F.col("territory_key")).alias("neg_key"))).alias("best")
    ).select("customer_key", (-F.col("best.neg_key")).cast("int").alias("main_territory_key"))
    out = customers_once.join(per_cust, "customer_key", "left").join(main, "customer_key", "left")
    return out.select(
        "customer_key", "full_name", "gender", "birth_date", "occupation", "education_level", "annual_income",
        "is_home_owner", F.coalesce("lifetime_orders", F.lit(0)).cast("bigint").alias("lifetime_orders"),
        "lifetime_revenue", "first_order_date", "last_order_date", "main_territory_key")


def cohort_retention(stg_sales: DataFrame) -> DataFrame:
    """Of customers first buying in a month, how many are active each later month."""
    active = stg_sales.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull()).select(
        "customer_key", dates.month_start("order_date").alias("month")).distinct()
    by_customer = Window.partitionBy("customer_key")
    cohorts = active.withColumn("cohort_month", F.min("month").over(by_customer)).withColumn(
        "month_offset", F.months_between("month", "cohort_month").cast("int"))
    counts = cohorts.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_customers"))
    sizes = counts.where(F.col("month_offset") == 0).select(
        "cohort_month", F.col("active_customers").alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "month_offset", F.col("cohort_size").cast("bigint"),
        F.col("active_customers").cast("bigint"),
        exact_ratio("active_customers", "cohort_size", factor=100).alias("retention_pct"))


def new_vs_returning_revenue(fct: DataFrame) -> DataFrame:
    """Monthly revenue from customers' first-order day, later days, and no customer."""
    daily = fct.where(F.col("customer_key").isNotNull()).groupBy("customer_key", "order_date").agg(
        F.sum("order_line_revenue").alias("rev"))
    first = F.min("order_date").over(Window.partitionBy("customer_key"))
    daily = daily.withColumn("is_first", F.col("order_date") == first)
    by_month = daily.groupBy(dates.month_start("order_date").alias("month")).agg(
        F.count_if("is_first").alias("new_customers"),
        F.sum(F.when(F.col("is_first"), F.col("rev"))).alias("new_revenue"),
        F.sum(F.when(~F.col("is_first"), F.col("rev"))).alias("returning_revenue"))
    anonymous = fct.groupBy(dates.month_start("order_date").alias("month")).agg(
        F.sum(F.when(F.col("customer_key").isNull(), F.col("order_line_revenue"))).alias("no_customer_revenue"))
    out = anonymous.join(by_month, "month", "left")
    return out.select(
        "month", F.coalesce("new_customers", F.lit(0)).cast("bigint").alias("new_customers"),
        _zero_money(F.col("new_revenue")).alias("new_revenue"),
        _zero_money(F.col("returning_revenue")).alias("returning_revenue"),
        _zero_money(F.col("no_customer_revenue")).alias("no_customer_revenue"))


def days_between_orders(stg_sales: DataFrame) -> DataFrame:
    """Per customer with two or more order days: first and last day and the mean, shortest and longest gap."""
    days = stg_sales.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull()).select(
        "customer_key", "order_date").distinct()
    gap = F.datediff("order_date", F.lag("order_date").over(Window.partitionBy("customer_key").orderBy("order_date")))
    gaps = days.withColumn("gap", gap)
    agg = gaps.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("order_days"), F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"), F.min("gap").alias("min_gap_days"),
        F.max("gap").alias("max_gap_days"))
    agg = agg.where(F.col("order_days") >= 2)
    return agg.select(
        "customer_key", F.col("order_days").cast("bigint"), "first_order_date", "last_order_date",
        exact_ratio(F.datediff("last_order_date", "first_order_date"), F.col("order_days") - 1).alias("avg_gap_days"),
        F.col("min_gap_days").cast("int"), F.col("max_gap_days").cast("int"))


def buyer_age_at_purchase(fct: DataFrame, customers_once: DataFrame, edges: tuple[int, ...] = AGE_EDGES) -> DataFrame:
    """Lines, orders, customers and revenue by the buyer's age band on each order date."""
    births = customers_once.select(F.col("customer_key").alias("_ck"), "birth_date")
    lines = lookup_spreading_nulls(fct, births, "customer_key", "_ck")
    band = dates.age_band(dates.completed_years("birth_date", "order_date"), edges)
    return lines.groupBy(band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("order_number").alias("orders"),
        F.count_distinct("customer_key").alias("customers"),
        F.sum("order_line_revenue").cast(M38).alias("revenue"))


def kpi_reconciliation(kpis: DataFrame, lifetime: DataFrame) -> DataFrame:
    """The line-weighted lifetime value beside revenue per buyer and a plain mean."""
    known = lifetime.where(F.col("customer_key").isNotNull() & F.col("lifetime_revenue").isNotNull())
    mean = known.agg(exact_ratio(F.sum("lifetime_revenue"), F.count(F.lit(1)), num_scale=2)
                     .alias("customer_mean_ltv"))
    row = kpis.select("avg_customer_ltv", "avg_revenue_per_customer").crossJoin(F.broadcast(mean))
    return row.select("avg_customer_ltv", "avg_revenue_per_customer", "customer_mean_ltv",
                      (F.col("avg_customer_ltv") - F.col("customer_mean_ltv")).cast(M38).alias("ltv_gap"))


# Jobs over a folder of raw tables ------------------------------------------------

def _m(spark: SparkSession, base_dir: str) -> Models:
    return Models.at(spark, base_dir)


def buyer_conversion_job(spark, base_dir):
    m = _m(spark, base_dir)
    return buyer_conversion(m.stg_customer, m.stg_sales)


def segment_buy_rate_job(spark, base_dir):
    m = _m(spark, base_dir)
    return segment_buy_rate(m.stg_customer, m.stg_sales)


def repeat_customer_stats_job(spark, base_dir):
    return repeat_customer_stats(customer_lifetime(_m(spark, base_dir).fct_sales))


def vip_customers_job(spark, base_dir):
    m = _m(spark, base_dir)
    return vip_customers(customer_lifetime(m.fct_sales), m.customers_once)


def income_by_household_job(spark, base_dir):
    return income_by_household(_m(spark, base_dir).stg_customer)


def income_bands_job(spark, base_dir):
    return income_bands(_m(spark, base_dir).stg_customer)


def age_bands_job(spark, base_dir):
    return age_bands(_m(spark, base_dir).stg_customer)


def _worse_by_value(customers: DataFrame, value: str, worse: str, descending: bool) -> DataFrame:
    """Add how many customers have a strictly worse value, where there are few distinct values."""
    order = F.col(value).desc() if descending else F.col(value)
    before = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    counts = customers.groupBy(value).count().select(value, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(worse))
    return customers.join(F.broadcast(counts), value)  # most customers may share a value, which would be one task


def customer_rfm_segments(fct: DataFrame, customers_once: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Recency, frequency and monetary scores of buying customers, and the size of each segment.

    A score is 1 + floor(5 x customers with a strictly worse value / all), so
    equal values score alike. ``as_of`` defaults to the latest order date;
    later lines do not count. Customers whose revenue is unknown are worse
    than any with revenue.
    """
    lines = fct if as_of is None else fct.where(F.col("order_date") <= F.lit(as_of))
    day = F.lit(as_of) if as_of else F.lit(lines.agg(F.max("order_date")).first()[0])
    registered = customers_once.select("customer_key").where("customer_key is not null")
    per_order = lines.where("customer_key is not null").groupBy("customer_key", "order_number").agg(
        F.max("order_date").alias("last"), F.sum("order_line_revenue").alias("revenue"))
    buyers = per_order.groupBy("customer_key").agg(
        F.datediff(day, F.max("last")).alias("recency_days"), F.count("order_number").alias("frequency"),
        F.sum("revenue").cast(M38).alias("monetary")).join(registered, "customer_key", "left_semi")
    scored = _worse_by_value(_worse_by_value(buyers, "recency_days", "r_worse", True), "frequency", "f_worse", False)
    # revenue has about as many values as there are customers: rank it without gathering them
    ranked = rank_within_groups(scored.withColumn("_loss", -F.col("monetary")), [], "_loss", "customer_key", "_rank")
    totals = buyers.agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("monetary").isNull()).alias("_unknown"))
    m_worse = F.coalesce(F.col("_rank") - 1 + F.col("_unknown"), F.lit(0))
    score = lambda worse: (F.floor(5 * worse / F.col("_n")) + 1).cast("int")
    out = ranked.crossJoin(F.broadcast(totals)).select(
        "customer_key", "recency_days", "frequency", "monetary", score(F.col("r_worse")).alias("r_score"),
        score(F.col("f_worse")).alias("f_score"), score(m_worse).alias("m_score")).withColumn(
        "segment", F.concat("r_score", "f_score", "m_score"))
    sizes = out.groupBy("segment").agg(F.count(F.lit(1)).alias("segment_customers"))  # at most 125 rows
    return out.join(F.broadcast(sizes), "segment").select(*out.columns, "segment_customers")


def customer_rfm_segments_job(spark, base_dir):
    m = _m(spark, base_dir)
    return customer_rfm_segments(m.fct_sales, m.customers_once)


def customer_360_job(spark, base_dir):
    m = _m(spark, base_dir)
    return customer_360(m.customers_once, m.fct_sales)


def cohort_retention_job(spark, base_dir):
    return cohort_retention(_m(spark, base_dir).stg_sales)


def new_vs_returning_revenue_job(spark, base_dir):
    return new_vs_returning_revenue(_m(spark, base_dir).fct_sales)


def days_between_orders_job(spark, base_dir):
    return days_between_orders(_m(spark, base_dir).stg_sales)


def buyer_age_at_purchase_job(spark, base_dir):
    m = _m(spark, base_dir)
    return buyer_age_at_purchase(m.fct_sales, m.customers_once)


def kpi_reconciliation_job(spark, base_dir):
    m = _m(spark, base_dir)
    return kpi_reconciliation(fct_kpi_master(m.fct_sales, m.returns_priced), customer_lifetime(m.fct_sales))


# DuckDB statements (DuckDB) ---------------------------------------------------

_CUST = "(SELECT DISTINCT ON (customer_key) * FROM stg_customer)"
_BUYERS = "(SELECT DISTINCT customer_key FROM stg_sales WHERE customer_key IS NOT NULL)"

BUYER_CONVERSION_SQL = with_warehouse(f"""
, c AS (SELECT DISTINCT customer_key FROM stg_customer WHERE customer_key IS NOT NULL),
f AS (SELECT c.customer_key, b.customer_key IS NOT NULL AS is_buyer FROM c LEFT JOIN {_BUYERS} b
      ON c.customer_key = b.customer_key),
t AS (SELECT count(*) AS total FROM f),
s(segment, flag) AS (VALUES ('buyer', true), ('non_buyer', false)),
x AS (SELECT s.segment, (SELECT count(*) FROM f WHERE f.is_buyer = s.flag) AS customers FROM s)
SELECT segment, CAST(customers AS BIGINT) AS customers, {duck_ratio('customers', 'total', 100)} AS share_pct FROM x, t
""")

SEGMENT_BUY_RATE_SQL = with_warehouse(f"""
, f AS (SELECT c.*, CASE WHEN b.customer_key IS NULL THEN 0 ELSE 1 END AS is_buyer FROM {_CUST} c
        LEFT JOIN {_BUYERS} b ON c.customer_key = b.customer_key),
g AS (SELECT occupation, education_level, count(*) AS n, count(*) FILTER (WHERE gender = 'M') AS m,
        sum(is_buyer) FILTER (WHERE gender = 'M') AS mb, count(*) FILTER (WHERE gender = 'F') AS fm,
        sum(is_buyer) FILTER (WHERE gender = 'F') AS fb FROM f GROUP BY 1, 2)
SELECT occupation, education_level, CAST(n AS BIGINT) AS customers, {duck_ratio('mb', 'm', 100)} AS buy_rate_m_pct,
  {duck_ratio('fb', 'fm', 100)} AS buy_rate_f_pct FROM g
""")

_LIFETIME = """(SELECT customer_key, count(DISTINCT order_number) AS lifetime_orders,
  CAST(sum(order_line_revenue) AS DECIMAL(38,2)) AS lifetime_revenue FROM fct_sales GROUP BY 1)"""

REPEAT_CUSTOMER_STATS_SQL = with_warehouse(f"""
, a AS (SELECT count(*) AS b, count(*) FILTER (WHERE lifetime_orders > 1) AS r,
          sum(lifetime_orders) FILTER (WHERE lifetime_orders > 1) AS ro, sum(lifetime_orders) AS ao,
          min(lifetime_revenue) AS mn, max(lifetime_revenue) AS mx
        FROM {_LIFETIME} l WHERE customer_key IS NOT NULL)
SELECT CAST(b AS BIGINT) AS buyers, CAST(r AS BIGINT) AS repeat_buyers, {duck_ratio('r', 'b', 100)} AS repeat_rate_pct,
  {duck_ratio('ro', 'r')} AS avg_orders_repeat, {duck_ratio('ao', 'b')} AS avg_orders_all,
  mn AS min_lifetime_revenue, mx AS max_lifetime_revenue FROM a
""")

VIP_CUSTOMERS_SQL = with_warehouse(f"""
SELECT l.customer_key, c.full_name, CAST(l.lifetime_orders AS BIGINT) AS lifetime_orders, l.lifetime_revenue
FROM {_LIFETIME} l LEFT JOIN (SELECT DISTINCT ON (customer_key) * FROM dim_customer) c
  ON l.customer_key = c.customer_key
WHERE l.customer_key IS NOT NULL AND l.lifetime_orders >= 7
""")

INCOME_BY_HOUSEHOLD_SQL = with_warehouse(f"""
SELECT total_children, is_home_owner, CAST(count(*) AS BIGINT) AS customers,
  {duck_ratio('sum(annual_income)', 'count(annual_income)', 1, 2, 0)} AS avg_income
FROM {_CUST} c GROUP BY 1, 2
""")

INCOME_BANDS_SQL = with_warehouse(f"""
, g AS (SELECT annual_income, count(*) AS n FROM {_CUST} c GROUP BY 1), t AS (SELECT sum(n) AS total FROM g)
SELECT annual_income, CAST(n AS BIGINT) AS customers, {duck_ratio('n', 'total', 100)} AS share_pct FROM g, t
""")


def _duck_band(age: str) -> str:
    return (f"CASE WHEN {age} IS NULL THEN 'unknown' WHEN {age} < 25 THEN 'under 25' WHEN {age} < 35 THEN '25-34' "
            f"WHEN {age} < 45 THEN '35-44' WHEN {age} < 55 THEN '45-54' WHEN {age} < 65 THEN '55-64' ELSE '65+' END")


AGE_BANDS_SQL = with_warehouse(f"""
, g AS (SELECT {_duck_band(f"floor((20170630 - {duck_date_key('birth_date')}) / 10000)")} AS age_band, count(*) AS n
        FROM {_CUST} c GROUP BY 1), t AS (SELECT sum(n) AS total FROM g)
SELECT age_band, CAST(n AS BIGINT) AS customers, {duck_ratio('n', 'total', 100)} AS share_pct FROM g, t
""")

CUSTOMER_360_SQL = with_warehouse("""
, pc AS (SELECT customer_key, count(DISTINCT order_number) AS o, CAST(sum(order_line_revenue) AS DECIMAL(38,2)) AS r,
           min(order_date) AS f, max(order_date) AS l FROM fct_sales WHERE customer_key IS NOT NULL GROUP BY 1),
pt AS (SELECT customer_key, territory_key, count(*) AS n FROM fct_sales
       WHERE customer_key IS NOT NULL AND territory_key IS NOT NULL GROUP BY 1, 2),
mt AS (SELECT customer_key, arg_max(territory_key, n * 100000 - territory_key) AS main_territory_key FROM pt GROUP BY 1)
SELECT c.customer_key, c.full_name, c.gender, c.birth_date, c.occupation, c.education_level, c.annual_income,
  c.is_home_owner, CAST(coalesce(pc.o, 0) AS BIGINT) AS lifetime_orders, pc.r AS lifetime_revenue,
  pc.f AS first_order_date, pc.l AS last_order_date, CAST(mt.main_territory_key AS INTEGER) AS main_territory_key
FROM (SELECT DISTINCT ON (customer_key) * FROM dim_customer) c LEFT JOIN pc ON c.customer_key = pc.customer_key
LEFT JOIN mt ON c.customer_key = mt.customer_key
""")

COHORT_RETENTION_SQL = with_warehouse(f"""
, a AS (SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS month FROM stg_sales
        WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT customer_key, min(month) AS cohort_month FROM a GROUP BY 1),
x AS (SELECT c.cohort_month, CAST(datediff('month', c.cohort_month, a.month) AS INTEGER) AS month_offset,
        count(*) AS n FROM a JOIN c USING (customer_key) GROUP BY 1, 2),
s AS (SELECT cohort_month, count(*) AS size FROM c GROUP BY 1)
SELECT x.cohort_month, x.month_offset, CAST(s.size AS BIGINT) AS cohort_size, CAST(x.n AS BIGINT) AS active_customers,
  {duck_ratio('x.n', 's.size', 100)} AS retention_pct FROM x JOIN s USING (cohort_month)
""")

NEW_VS_RETURNING_REVENUE_SQL = with_warehouse("""
, fd AS (SELECT customer_key, min(order_date) AS first_day FROM fct_sales WHERE customer_key IS NOT NULL GROUP BY 1),
x AS (SELECT CAST(date_trunc('month', f.order_date) AS DATE) AS month, f.customer_key, f.order_date, fd.first_day,
        f.order_line_revenue FROM fct_sales f LEFT JOIN fd ON f.customer_key = fd.customer_key)
SELECT month, CAST(count(DISTINCT customer_key) FILTER (WHERE order_date = first_day) AS BIGINT) AS new_customers,
  CAST(coalesce(sum(order_line_revenue) FILTER (WHERE order_date = first_day), 0) AS DECIMAL(38,2)) AS new_revenue,
  CAST(coalesce(sum(order_line_revenue) FILTER (WHERE order_date > first_day), 0) AS DECIMAL(38,2)) AS returning_revenue,
  CAST(coalesce(sum(order_line_revenue) FILTER (WHERE customer_key IS NULL), 0) AS DECIMAL(38,2)) AS no_customer_revenue
FROM x GROUP BY 1
""")

DAYS_BETWEEN_ORDERS_SQL = with_warehouse(f"""
, d AS (SELECT DISTINCT customer_key, order_date FROM stg_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
g AS (SELECT customer_key, order_date, order_date - lag(order_date) OVER (PARTITION BY customer_key ORDER BY order_date)
        AS gap FROM d),
a AS (SELECT customer_key, count(*) AS n, min(order_date) AS f, max(order_date) AS l, min(gap) AS mn, max(gap) AS mx
      FROM g GROUP BY 1)
SELECT customer_key, CAST(n AS BIGINT) AS order_days, f AS first_order_date, l AS last_order_date,
  {duck_ratio('l - f', 'n - 1')} AS avg_gap_days, CAST(mn AS INTEGER) AS min_gap_days, CAST(mx AS INTEGER) AS max_gap_days
FROM a WHERE n >= 2
""")

BUYER_AGE_AT_PURCHASE_SQL = with_warehouse(f"""
, x AS (SELECT f.*, {_duck_band(f"floor(({duck_date_key('f.order_date')} - {duck_date_key('c.birth_date')}) / 10000)")}
          AS age_band
        FROM fct_sales f LEFT JOIN (SELECT DISTINCT ON (customer_key) * FROM dim_customer) c
          ON f.customer_key = c.customer_key)
SELECT age_band, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT order_number) AS BIGINT) AS orders,
  CAST(count(DISTINCT customer_key) AS BIGINT) AS customers, CAST(sum(order_line_revenue) AS DECIMAL(38,2)) AS revenue
FROM x GROUP BY 1
""")

KPI_RECONCILIATION_SQL = with_warehouse(KPI_CTES + f"""
, lt2 AS (SELECT customer_key, CAST(sum(order_line_revenue) AS DECIMAL(38,2)) AS r FROM fct_sales
          WHERE customer_key IS NOT NULL GROUP BY 1),
mean AS (SELECT {duck_ratio('sum(r)', 'count(*)', 1, 2, 0)} AS customer_mean_ltv FROM lt2 WHERE r IS NOT NULL)
SELECT avg_customer_ltv, avg_revenue_per_customer, customer_mean_ltv,
  CAST(avg_customer_ltv - customer_mean_ltv AS DECIMAL(38,2)) AS ltv_gap FROM fct_kpi_master, mean
""")

CUSTOMER_RFM_SEGMENTS_SQL = with_warehouse(f"""
, b AS (SELECT customer_key, (SELECT max(order_date) FROM fct_sales) - max(order_date) AS recency_days,
          count(DISTINCT order_number) AS frequency, CAST(sum(order_line_revenue) AS DECIMAL(38,2)) AS monetary
        FROM fct_sales WHERE customer_key IN (SELECT customer_key FROM {_CUST}) GROUP BY 1),
w AS (SELECT *, count(*) OVER () AS n, rank() OVER (ORDER BY recency_days DESC) - 1 AS r,
        rank() OVER (ORDER BY frequency) - 1 AS f, rank() OVER (ORDER BY monetary NULLS FIRST) - 1 AS m FROM b),
s AS (SELECT *, 1 + 5 * r // n AS rs, 1 + 5 * f // n AS fs, 1 + 5 * m // n AS ms FROM w)
SELECT customer_key, CAST(recency_days AS INT) AS recency_days, frequency, monetary, CAST(rs AS INT) AS r_score,
  CAST(fs AS INT) AS f_score, CAST(ms AS INT) AS m_score, concat(rs, fs, ms) AS segment,
  count(*) OVER (PARTITION BY rs, fs, ms) AS segment_customers FROM s
""")
