"""The all-time KPI scorecard and the per-customer lifetime table behind it.

The scorecard's lifetime value is the mean, over sales lines with a
customer, of that customer's lifetime revenue: a line-weighted mean. Instead
of joining per-customer totals back onto every line (a second pass over the
fact), it is computed as sum(lines x revenue) / sum(lines) over the
per-customer table. Every other KPI comes from one ungrouped aggregate of the
fact, the number of distinct orders, the per-customer table, and one ungrouped
aggregate of returns; the four one-row results are cross-joined, which is safe
because each is exactly one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprocket.functions.measures import double_ratio, exact_ratio, round_money
from sprocket.plans.marts import with_warehouse
from sprocket.plans.duck import duck_ratio
from sprocket.plans.models import Models

KPI_COLUMNS = [
    "data_start_date", "data_end_date", "data_span_days", "total_orders", "total_line_items",
    "total_units_sold", "total_unique_customers", "total_gross_revenue", "avg_order_value",
    "avg_revenue_per_customer", "avg_selling_price_per_unit", "total_cogs", "total_gross_profit",
    "gross_margin_pct", "avg_profit_per_order", "total_units_returned", "total_return_value",
    "return_rate_pct", "avg_orders_per_customer", "avg_units_per_order", "repeat_customers",
    "one_time_customers", "repeat_customer_rate_pct", "avg_customer_ltv",
]

# Description attached to the published scorecard table.
KPI_TABLE_DESCRIPTION = "all-time KPI summary for dashboard scorecards"


def customer_lifetime(fct_sales: DataFrame) -> DataFrame:
    """Per customer key (NULL included): distinct orders and summed revenue.

    Also carries ``lines``, the customer's number of sales lines, which the
    line-weighted lifetime value needs.
    """
    return fct_sales.groupBy("customer_key").agg(
        F.count_distinct("order_number").alias("lifetime_orders"),
        F.sum("order_line_revenue").cast("decimal(38,2)").alias("lifetime_revenue"),
        F.count(F.lit(1)).alias("lines"),
    )


def _totals(rows: DataFrame, start: str = "order_date", end: str = "order_date", lines: str | None = None,
            units: str = "order_quantity", revenue: str = "order_line_revenue", cost: str = "order_line_cost",
            profit: str = "order_line_profit") -> DataFrame:
    """Dates, lines, units and money of all rows together: one row, and no row is shuffled for it."""
    return rows.agg(
        F.min(start).alias("start"), F.max(end).alias("end"),
        F.coalesce(F.sum(lines), F.lit(0)).alias("lines") if lines else F.count(F.lit(1)).alias("lines"),
        F.sum(units).alias("units"), F.sum(revenue).alias("revenue"), F.sum(cost).alias("cost"), F.sum(profit).alias("profit"))


def line_totals(fct_sales: DataFrame) -> DataFrame:
    """The totals of sales lines. Those of several batches merge by ``merge_totals``."""
    return _totals(fct_sales)


def merge_totals(totals: DataFrame) -> DataFrame:
    """Combine the totals of batches into one row."""
    return _totals(totals, "start", "end", "lines", "units", "revenue", "cost", "profit")


def order_partials(fct_sales: DataFrame) -> DataFrame:
    """Sales lines reduced to one row per (customer, order) with lines and
    revenue. Partials of the same pair from different batches merge by
    ``merge_order_partials``, so a stream can keep these instead of lines."""
    return fct_sales.groupBy("customer_key", "order_number").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("order_line_revenue").alias("revenue"))


def merge_order_partials(partials: DataFrame) -> DataFrame:
    """Combine partials of the same (customer, order) into one row."""
    return partials.groupBy("customer_key", "order_number").agg(
        F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"))


def fct_kpi_master(fct_sales: DataFrame, fct_returns: DataFrame) -> DataFrame:
    """Exactly one row of the 24 all-time KPIs over the two facts.

    Sums and dates need no grouping. Distinct orders are counted over order
    numbers, not summed from customers, since an order may carry more than one
    customer key. For the loyalty figures lines are reduced, with map-side
    combining, to one row per (customer, order); a customer's orders are then
    a plain count. Each pass reads and shuffles only the columns it needs.
    """
    return scorecard_row(line_totals(fct_sales), fct_sales, order_partials(fct_sales), fct_returns)


def scorecard_row(totals: DataFrame, orders: DataFrame, per_order: DataFrame, fct_returns: DataFrame) -> DataFrame:
    """The scorecard from the totals of all lines, rows that hold every order
    number, one row per (customer, order), and the returns."""
    counted = orders.select("order_number").distinct().agg(F.count("order_number").alias("orders"))
    per_customer = per_order.where(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        F.count("order_number").alias("lifetime_orders"),
        F.sum("revenue").alias("lifetime_revenue"),
        F.sum("lines").alias("lines"),
    )
    weighted = F.col("lifetime_revenue").isNotNull()
    loyalty = per_customer.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("lifetime_orders") > 1).alias("repeat"),
        F.count_if(F.col("lifetime_orders") == 1).alias("one_time"),
        F.sum(F.when(weighted, F.col("lifetime_revenue") * F.col("lines").cast("decimal(20,0)"))).alias("ltv_num"),
        F.sum(F.when(weighted, F.col("lines"))).alias("ltv_den"),
    )
    returned = fct_returns.agg(
        F.sum("return_quantity").alias("units_returned"),
        F.sum("return_value").alias("return_value"),
    )
    row = totals.crossJoin(F.broadcast(counted)).crossJoin(F.broadcast(loyalty)).crossJoin(F.broadcast(returned))
    has_sales = F.col("lines") > 0
    r, o, n, u = F.col("revenue"), F.col("orders"), F.col("customers"), F.col("units")
    return row.select(
        F.col("start").alias("data_start_date"),
        F.col("end").alias("data_end_date"),
        F.datediff("end", "start").cast("int").alias("data_span_days"),
        o.cast("bigint").alias("total_orders"),
        F.col("lines").cast("bigint").alias("total_line_items"),
        u.cast("bigint").alias("total_units_sold"),
        n.cast("bigint").alias("total_unique_customers"),
        round_money(r).alias("total_gross_revenue"),
        exact_ratio(r, o, num_scale=2).alias("avg_order_value"),
        exact_ratio(r, n, num_scale=2).alias("avg_revenue_per_customer"),
        exact_ratio(r, u, num_scale=2).alias("avg_selling_price_per_unit"),
        round_money("cost").alias("total_cogs"),
        round_money("profit").alias("total_gross_profit"),
        exact_ratio("profit", r, factor=100, num_scale=2, den_scale=2).alias("gross_margin_pct"),
        exact_ratio("profit", o, num_scale=2).alias("avg_profit_per_order"),
        F.when(has_sales, F.col("units_returned")).cast("bigint").alias("total_units_returned"),
        F.when(has_sales, round_money("return_value")).alias("total_return_value"),
        F.when(has_sales, exact_ratio("units_returned", u, factor=100)).alias("return_rate_pct"),
        double_ratio(o, n).alias("avg_orders_per_customer"),
        double_ratio(u, o).alias("avg_units_per_order"),
        F.col("repeat").cast("bigint").alias("repeat_customers"),
        F.col("one_time").cast("bigint").alias("one_time_customers"),
        exact_ratio("repeat", n, factor=100).alias("repeat_customer_rate_pct"),
        exact_ratio("ltv_num", "ltv_den", num_scale=2).alias("avg_customer_ltv"),
    )


def headline_kpis(fct_sales: DataFrame) -> DataFrame:
    """Total orders, revenue, gross margin and average order value: one row."""
    totals = fct_sales.agg(
        F.count_distinct("order_number").alias("orders"),
        F.sum("order_line_revenue").alias("revenue"),
        F.sum("order_line_profit").alias("profit"),
    )
    return totals.select(
        F.col("orders").cast("bigint").alias("total_orders"),
        round_money("revenue").alias("total_gross_revenue"),
        exact_ratio("profit", "revenue", factor=100, num_scale=2, den_scale=2).alias("gross_margin_pct"),
        exact_ratio("revenue", "orders", num_scale=2).alias("avg_order_value"),
    )


# Jobs over a folder of raw tables --------------------------------------------

def headline_kpis_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return headline_kpis(Models.at(spark, base_dir).fct_sales)


def customer_lifetime_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_lifetime(Models.at(spark, base_dir).fct_sales).drop("lines")


# DuckDB statements ----------------------------------------------------------

CUSTOMER_LIFETIME_SQL = with_warehouse("""
SELECT customer_key, CAST(count(DISTINCT order_number) AS BIGINT) AS lifetime_orders,
  CAST(sum(order_line_revenue) AS DECIMAL(38,2)) AS lifetime_revenue
FROM fct_sales GROUP BY customer_key
""")

# Written in the join-back form: lifetime revenue attached to every line,
# then averaged over the lines, which checks the weighted rewrite above.
KPI_CTES = f"""
, lt AS (SELECT customer_key, count(DISTINCT order_number) AS lo, sum(order_line_revenue) AS lr
         FROM fct_sales WHERE customer_key IS NOT NULL GROUP BY customer_key),
t AS (SELECT min(order_date) AS s, max(order_date) AS e, count(DISTINCT order_number) AS o, count(*) AS l,
        sum(order_quantity) AS u, count(DISTINCT customer_key) AS n, sum(order_line_revenue) AS r,
        sum(order_line_cost) AS c, sum(order_line_profit) AS p
      FROM fct_sales),
rt AS (SELECT sum(return_quantity) AS ru, sum(return_value) AS rv FROM fct_returns),
lw AS (SELECT sum(lt.lr) AS ltv_num, count(lt.lr) AS ltv_den FROM fct_sales f JOIN lt ON f.customer_key = lt.customer_key),
rp AS (SELECT count(*) FILTER (WHERE lo > 1) AS rep, count(*) FILTER (WHERE lo = 1) AS one FROM lt),
fct_kpi_master AS (SELECT s AS data_start_date, e AS data_end_date, CAST(e - s AS INTEGER) AS data_span_days,
  CAST(o AS BIGINT) AS total_orders, CAST(l AS BIGINT) AS total_line_items, CAST(u AS BIGINT) AS total_units_sold,
  CAST(n AS BIGINT) AS total_unique_customers, CAST(r AS DECIMAL(38,2)) AS total_gross_revenue,
  {duck_ratio('r', 'o', 1, 2, 0)} AS avg_order_value,
  {duck_ratio('r', 'n', 1, 2, 0)} AS avg_revenue_per_customer,
  {duck_ratio('r', 'u', 1, 2, 0)} AS avg_selling_price_per_unit,
  CAST(c AS DECIMAL(38,2)) AS total_cogs, CAST(p AS DECIMAL(38,2)) AS total_gross_profit,
  {duck_ratio('p', 'r', 100, 2, 2)} AS gross_margin_pct,
  {duck_ratio('p', 'o', 1, 2, 0)} AS avg_profit_per_order,
  CAST(CASE WHEN l > 0 THEN ru END AS BIGINT) AS total_units_returned,
  CAST(CASE WHEN l > 0 THEN rv END AS DECIMAL(38,2)) AS total_return_value,
  CASE WHEN l > 0 THEN {duck_ratio('ru', 'u', 100, 0, 0)} END AS return_rate_pct,
  CAST({duck_ratio('o', 'n', 1, 0, 0)} AS DOUBLE) AS avg_orders_per_customer,
  CAST({duck_ratio('u', 'o', 1, 0, 0)} AS DOUBLE) AS avg_units_per_order,
  CAST(rep AS BIGINT) AS repeat_customers, CAST(one AS BIGINT) AS one_time_customers,
  {duck_ratio('rep', 'n', 100, 0, 0)} AS repeat_customer_rate_pct,
  {duck_ratio('ltv_num', 'ltv_den', 1, 2, 0)} AS avg_customer_ltv
FROM t, rt, lw, rp)
"""

FCT_KPI_MASTER_SQL = with_warehouse(KPI_CTES + "SELECT * FROM fct_kpi_master")


HEADLINE_KPIS_SQL = with_warehouse(f"""
, t AS (SELECT count(DISTINCT order_number) AS o, sum(order_line_revenue) AS r, sum(order_line_profit) AS p
        FROM fct_sales)
SELECT CAST(o AS BIGINT) AS total_orders, CAST(r AS DECIMAL(38,2)) AS total_gross_revenue,
  {duck_ratio('p', 'r', 100, 2, 2)} AS gross_margin_pct, {duck_ratio('r', 'o', 1, 2, 0)} AS avg_order_value
FROM t
""")
