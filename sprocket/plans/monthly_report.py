"""Stored monthly report: sales beside returns by territory and product category.

The report is built from the published facts and dimensions, so dashboards
neither clean nor price raw rows. It is stored with one segment per month. A
refresh of one month reads that month's facts and replaces its segment; the
files of all other months stay as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sprocket.functions import dates
from sprocket.operators.relational import lookup_join
from sprocket.plans.build import publish_missing
from sprocket.plans.marts import with_warehouse
from sprocket.sources.publish import TableVersion, Warehouse, fresh_folder
from sprocket.sources.tables import RawTables

TABLE = "monthly_report"
SOURCES = ("dim_product", "dim_territory", "fct_sales", "fct_returns")
#: Rows whose date is unknown form a month of their own.
NO_MONTH = "undated"

_MEASURES = {"lines": "bigint", "units_sold": "bigint", "revenue": "decimal(38,2)", "profit": "decimal(38,2)",
             "returns": "bigint", "units_returned": "bigint", "return_value": "decimal(38,2)"}


def _totals(facts: DataFrame, day: str, **measures: Column) -> DataFrame:
    """Totals per month, territory and product, which are few even where one product fills most lines."""
    return (facts.groupBy(dates.month_start(day).alias("month"), "territory_key", "product_key")
            .agg(*[total.alias(name) for name, total in measures.items()]))


def monthly_report(sales: DataFrame, returns: DataFrame, products: DataFrame, territories: DataFrame) -> DataFrame:
    """One row per month, territory and category with any sales line or return.

    NULL is a value of its own in all three; an unknown product has no
    category. Sales and returns are totalled apart, so neither multiplies the
    other. Sums skip NULLs and are 0 where nothing is left.
    """
    sold = _totals(sales, "order_date", lines=F.count(F.lit(1)), units_sold=F.sum("order_quantity"),
                   revenue=F.sum("order_line_revenue"), profit=F.sum("order_line_profit"))
    returned = _totals(returns, "return_date", returns=F.count(F.lit(1)), units_returned=F.sum("return_quantity"),
                       return_value=F.sum("return_value"))
    both = lookup_join(sold.unionByName(returned, allowMissingColumns=True), products, "product_key", ["product_category"])
    report = both.groupBy("month", "territory_key", "product_category").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name) for name, kind in _MEASURES.items()])
    return lookup_join(report, territories, "territory_key", ["region"]).select(
        "month", "territory_key", "region", "product_category", *_MEASURES)


def _segment(month: Column) -> Column:
    return F.coalesce(F.date_format(month, "yyyy-MM"), F.lit(NO_MONTH))


def publish_monthly_report(wh: Warehouse) -> TableVersion:
    """Build the report for all months from the published tables."""
    report = monthly_report(wh.read("fct_sales"), wh.read("fct_returns"), wh.read("dim_product"), wh.read("dim_territory"))
    return wh.publish_by(TABLE, report, _segment(F.col("month")), "Sales and returns by month, territory and product category.")


def refresh_month(wh: Warehouse, month: dt.date | None) -> TableVersion:
    """Rebuild one month of the report from that month's facts; None is the month of rows without a date."""
    def within(facts: DataFrame, day: str) -> DataFrame:
        if month is None:
            return facts.where(F.col(day).isNull())
        first = month.replace(day=1)
        following = (first + dt.timedelta(days=31)).replace(day=1)
        return facts.where((F.col(day) >= F.lit(first)) & (F.col(day) < F.lit(following)))

    report = monthly_report(within(wh.read("fct_sales"), "order_date"), within(wh.read("fct_returns"), "return_date"),
                            wh.read("dim_product"), wh.read("dim_territory"))
    return wh.put_segment(TABLE, NO_MONTH if month is None else f"{month:%Y-%m}", report)


def monthly_report_mart_job(spark: SparkSession, base_dir: str, root: str | None = None, month: dt.date | None = None) -> DataFrame:
    """The stored report. With ``month``, only that month is refreshed, if the report exists already.

    Facts and dimensions that the warehouse at ``root`` lacks are published first.
    """
    wh = Warehouse(spark, root or fresh_folder(spark, "warehouse"))
    publish_missing(RawTables(spark, base_dir), wh, SOURCES)
    if month is None or wh.current(TABLE) is None:
        publish_monthly_report(wh)
    else:
        refresh_month(wh, month)
    return wh.read(TABLE)


MONTHLY_REPORT_MART_SQL = with_warehouse("""
SELECT month, f.territory_key, t.region, p.product_category,
  CAST(sum(line) AS BIGINT) AS lines, CAST(coalesce(sum(sold), 0) AS BIGINT) AS units_sold,
  CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,2)) AS revenue, CAST(coalesce(sum(profit), 0) AS DECIMAL(38,2)) AS profit,
  CAST(sum(1 - line) AS BIGINT) AS returns, CAST(coalesce(sum(returned), 0) AS BIGINT) AS units_returned,
  CAST(coalesce(sum(value), 0) AS DECIMAL(38,2)) AS return_value
FROM (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, territory_key, product_key, 1 AS line,
    order_quantity AS sold, order_line_revenue AS revenue, order_line_profit AS profit, NULL AS returned, NULL AS value
  FROM fct_sales
  UNION ALL
  SELECT CAST(date_trunc('month', return_date) AS DATE), territory_key, product_key, 0, NULL, NULL, NULL,
    return_quantity, return_value
  FROM fct_returns) f
LEFT JOIN dim_product p ON f.product_key = p.product_key
LEFT JOIN dim_territory t ON f.territory_key = t.territory_key
GROUP BY ALL
""")
