"""Whom to write to and when: re-engagement contacts and the time to a second purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sprocket.plans.customer_reports import distinct_customers
from sprocket.plans.marts import with_warehouse
from sprocket.plans.models import Models


def reengagement_contacts(customers: DataFrame, stg_sales: DataFrame) -> DataFrame:
    """One row per e-mail address whose customers together placed no order, or exactly one.

    Addresses are compared in lower case without outer spaces; customers
    without one are left out. The smallest customer key stands for an address
    that several customers share.
    """
    accounts = (distinct_customers(customers.where(F.col("customer_key").isNotNull()))
                .select("customer_key", "full_name", F.lower(F.trim("email_address")).alias("email_address"))
                .where("email_address != ''"))
    # one row per order first, so a customer with very many lines is no burden to the join
    orders = (stg_sales.where(F.col("customer_key").isNotNull()).groupBy("customer_key", "order_number")
              .agg(F.max("order_date").alias("order_date")))
    placed = (orders.join(accounts.select("customer_key", "email_address"), "customer_key")
              .groupBy("email_address", "order_number").agg(F.max("order_date").alias("order_date"))
              .groupBy("email_address").agg(F.count(F.lit(1)).alias("orders"), F.max("order_date").alias("last_order_date")))
    addresses = accounts.groupBy("email_address").agg(
        F.count(F.lit(1)).alias("customers"), F.min(F.struct("customer_key", "full_name")).alias("first"))
    return addresses.join(placed, "email_address", "left").where("orders is null or orders = 1").select(
        "email_address", F.when(F.col("orders").isNull(), "never_bought").otherwise("bought_once").alias("audience"),
        "first.customer_key", "first.full_name", "customers", "last_order_date")


def second_purchase_curve(stg_sales: DataFrame) -> DataFrame:
    """Share of customers who have reordered by each number of days after their first order.

    Customers with a single order may still reorder. They count as at risk up
    to the last order date of all lines, and not as failures (the
    Kaplan-Meier estimate). One row per number of days at which anyone did.
    """
    last = stg_sales.agg(F.max("order_date").alias("last_day"))
    orders = (stg_sales.where(F.col("customer_key").isNotNull()).groupBy("customer_key", "order_number")
              .agg(F.min("order_date").alias("day")))
    # a customer's orders per day: at most one entry for each day of business
    days = orders.groupBy("customer_key", "day").agg(F.count(F.lit(1)).alias("orders"))
    timed = days.groupBy("customer_key").agg(F.array_sort(F.collect_list(F.struct("day", "orders"))).alias("days"))
    first, second = F.col("days")[0], F.get("days", F.lit(1))
    until = F.when(first["orders"] > 1, 0).otherwise(F.datediff(F.coalesce(second["day"], F.col("last_day")), first["day"]))
    timed = timed.crossJoin(F.broadcast(last)).select(
        until.alias("days"), ((first["orders"] > 1) | second.isNotNull()).cast("bigint").alias("reordered"))
    counts = timed.groupBy("days").agg(F.count(F.lit(1)).alias("customers"), F.sum("reordered").alias("reordered"))
    # from here on there is one row per day of business at most
    longer = Window.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    up_to = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    return (counts.withColumn("at_risk", F.sum("customers").over(longer)).where("reordered > 0")
            .select("days", "at_risk", "reordered", (1 - F.product(1 - F.col("reordered") / F.col("at_risk")).over(up_to)).alias("reordered_share")))


def reengagement_contacts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    m = Models.at(spark, base_dir)
    return reengagement_contacts(m.dim_customer, m.stg_sales)


def second_purchase_curve_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return second_purchase_curve(Models.at(spark, base_dir).stg_sales)


REENGAGEMENT_CONTACTS_SQL = with_warehouse("""
, accounts AS (
  SELECT DISTINCT customer_key, full_name, lower(trim(email_address)) AS email_address
  FROM dim_customer WHERE trim(email_address) <> ''),
orders AS (
  SELECT a.email_address, count(DISTINCT order_number) AS orders, max(order_date) AS last_order_date
  FROM fct_sales s JOIN accounts a ON s.customer_key = a.customer_key GROUP BY 1)
SELECT email_address, CASE WHEN orders IS NULL THEN 'never_bought' ELSE 'bought_once' END AS audience,
  min(customer_key) AS customer_key, min_by(full_name, customer_key) AS full_name,
  count(DISTINCT customer_key) AS customers, last_order_date
FROM accounts LEFT JOIN orders USING (email_address)
WHERE orders IS NULL OR orders = 1 GROUP BY email_address, orders, last_order_date
""")

SECOND_PURCHASE_CURVE_SQL = with_warehouse("""
, orders AS (
  SELECT customer_key, order_number, min(order_date) AS day FROM fct_sales WHERE customer_key IS NOT NULL GROUP BY ALL),
placed AS (
  SELECT customer_key, day, row_number() OVER (PARTITION BY customer_key ORDER BY day) AS place FROM orders),
timed AS (
  SELECT a.customer_key, b.day IS NOT NULL AS done,
    CAST(coalesce(b.day, (SELECT max(order_date) FROM fct_sales)) - a.day AS INTEGER) AS days
  FROM placed a LEFT JOIN placed b ON a.customer_key = b.customer_key AND b.place = 2 WHERE a.place = 1),
steps AS (
  SELECT t.days, (SELECT count(*) FROM timed o WHERE o.days >= t.days) AS at_risk, count(*) AS reordered
  FROM timed t WHERE done GROUP BY t.days)
SELECT days, at_risk, reordered,
  1 - (SELECT product(1 - e.reordered / e.at_risk) FROM steps e WHERE e.days <= s.days) AS reordered_share
FROM steps s
""")
