"""Split sales lines into accepted ones and a quarantine that says what is wrong with each.

The tests are those recommended for the sales fact. Here they act on single
lines, so that bad lines can be set apart and repaired at the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sprocket.operators.relational import lookup_join, lookup_spreading_nulls, repeat_rows
from sprocket.plans.marts import FCT_SALES_COLUMNS, STG_SALES_COLUMNS, value_lines, with_margin, with_warehouse
from sprocket.plans.models import Models
from sprocket.sources.publish import Warehouse, fresh_folder

ACCEPTED, QUARANTINED = "accepted_sales_lines", "quarantined_sales_lines"


def judge_sales_lines(stg_sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Every line with the sales fact's columns and ``failed_tests``, the names of all tests it fails, or ''.

    Lines equal in every column (NULL equals NULL) are copies: one of them is
    judged, and each further one fails 'repeated' only. Different lines with
    the same order number and line item conflict, and each of them fails.
    """
    key = ["order_number", "order_line_item"]
    # copies and conflicting lines share their key, so lines are moved once to find both
    lines = stg_sales.repartition(*key).groupBy(*STG_SALES_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    rivals = F.count(F.lit(1)).over(Window.partitionBy(*key))
    lines = lines.withColumn("conflict", (rivals > 1) & F.col("order_number").isNotNull() & F.col("order_line_item").isNotNull())
    catalogue = with_margin(products.select("product_key", "product_price", "product_cost", F.lit(True).alias("known_product")))
    registered = customers.select(F.col("customer_key").alias("known_customer")).where("known_customer is not null").distinct()
    priced = lookup_join(lines, catalogue, "product_key", ["product_price", "product_cost", "product_margin_pct", "known_product"])
    priced = lookup_spreading_nulls(priced, registered, "customer_key", "known_customer")
    valued = value_lines(priced, ("copies", "conflict", "known_product", "known_customer"))
    failed = F.concat_ws(
        ",",
        F.when(F.col("conflict"), "key_conflict"),
        F.when(F.col("customer_key").isNull(), "missing_customer"),
        F.when(F.col("customer_key").isNotNull() & F.col("known_customer").isNull(), "unknown_customer"),
        F.when(F.col("known_product").isNull(), "unknown_product"),
        F.when(F.col("order_line_revenue").isNull(), "missing_revenue"),
        F.when(F.col("profit_margin_pct").isNull(), "missing_margin"),
    )
    return repeat_rows(valued.withColumn("failed", failed), "copies").select(
        *FCT_SALES_COLUMNS, F.when(F.col("copy") > 1, "repeated").otherwise(F.col("failed")).alias("failed_tests"))


def split_sales_lines(judged: DataFrame, wh: Warehouse) -> DataFrame:
    """Publish judged lines as the accepted and the quarantined table; returns the quarantined one."""
    path = f"{wh.root}/judged_sales_lines/{fresh_folder(wh.spark, 'lines').rpartition('/')[2]}"
    judged.write.parquet(path)  # judged once, read for both tables
    judged = wh.spark.read.schema(judged.schema).parquet(path)
    wh.publish(ACCEPTED, judged.where("failed_tests = ''").drop("failed_tests"), "Sales lines that fail no test.")
    wh.publish(QUARANTINED, judged.where("failed_tests != ''").select(*STG_SALES_COLUMNS, "failed_tests"),
               "Sales lines to repair at the source, with the tests that each fails.")
    return wh.read(QUARANTINED)


def quarantine_sales_lines_job(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Judge all sales lines, publish both tables and return the quarantined lines."""
    m = Models.at(spark, base_dir)
    wh = Warehouse(spark, root or fresh_folder(spark, "warehouse"))
    return split_sales_lines(judge_sales_lines(m.stg_sales, m.stg_product, m.stg_customer), wh)


QUARANTINE_SALES_LINES_SQL = with_warehouse(f"""
, copies AS (
  SELECT *, row_number() OVER (PARTITION BY {', '.join(STG_SALES_COLUMNS)}) AS copy FROM fct_sales),
conflicts AS (
  SELECT order_number, order_line_item FROM copies WHERE copy = 1 GROUP BY ALL HAVING count(*) > 1)
SELECT {', '.join(STG_SALES_COLUMNS)}, failed_tests FROM (
  SELECT *, CASE WHEN copy > 1 THEN 'repeated' ELSE concat_ws(',',
    CASE WHEN (order_number, order_line_item) IN (SELECT (order_number, order_line_item) FROM conflicts) THEN 'key_conflict' END,
    CASE WHEN customer_key IS NULL THEN 'missing_customer' END,
    CASE WHEN customer_key NOT IN (SELECT customer_key FROM dim_customer WHERE customer_key IS NOT NULL) THEN 'unknown_customer' END,
    CASE WHEN product_key NOT IN (SELECT product_key FROM dim_product) THEN 'unknown_product' END,
    CASE WHEN order_line_revenue IS NULL THEN 'missing_revenue' END,
    CASE WHEN profit_margin_pct IS NULL THEN 'missing_margin' END) END AS failed_tests
  FROM copies)
WHERE failed_tests <> ''
""")
