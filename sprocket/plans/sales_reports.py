"""Sales reports over the sales fact: period, product, territory and basket views.

Each report is a function of the marts (so a caller can restrict the period
by filtering the fact first) plus a ``*_job(spark, base_dir)`` wrapper that
builds the marts from a folder of raw tables. Aggregations run on the fact
with map-side partial aggregation; where a report needs product or territory
attributes, they are attached in the same lookup join that prices the line,
and where one side is small (a one-row total, a few periods) it is
broadcast because its size is bounded by construction.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sprocket.functions import dates
from sprocket.functions.measures import exact_ratio, margin_pct
from sprocket.operators.ordering import rank_within_groups
from sprocket.operators.relational import attach_totals, lookup_spreading_nulls, null_safe_full_join
from sprocket.plans.duck import duck_ratio, duck_week
from sprocket.plans.marts import with_warehouse
from sprocket.plans.models import Models

M38 = "decimal(38,2)"


def _sum_money(c: str) -> Column:
    return F.sum(c).cast(M38)


def _zero_money(c: Column) -> Column:
    return F.coalesce(c, F.lit(0).cast(M38)).cast(M38)


def core_measures(fct: DataFrame, group_cols: list[Column | str]) -> DataFrame:
    """Scorecard measures per group: orders, lines, units, customers, money and ratios."""
    agg = fct.groupBy(*group_cols).agg(
        F.count_distinct("order_number").alias("orders"),
        F.count(F.lit(1)).alias("line_items"),
        F.sum("order_quantity").cast("bigint").alias("units"),
        F.count_distinct("customer_key").alias("customers"),
        _sum_money("order_line_revenue").alias("revenue"),
        _sum_money("order_line_cost").alias("cogs"),
        _sum_money("order_line_profit").alias("profit"),
    )
    return agg.withColumn("margin_pct", margin_pct("profit", "revenue")).withColumn(
        "avg_order_value", exact_ratio("revenue", "orders", num_scale=2))


def kpi_by_year(fct: DataFrame) -> DataFrame:
    """Scorecard measures per order year (from the order date, not the table a line arrived in)."""
    return core_measures(fct, [F.year("order_date").alias("order_year")])


def kpi_by_territory(fct: DataFrame) -> DataFrame:
    """Scorecard measures per territory key, NULL as its own row; an order spanning territories counts in each."""
    return core_measures(fct, ["territory_key"])


def monthly_kpis(fct: DataFrame) -> DataFrame:
    """Scorecard measures per calendar month with sales (month = its first day)."""
    return core_measures(fct, [dates.month_start("order_date").alias("month")])


def order_summary(fct: DataFrame) -> DataFrame:
    """One row per trimmed order number with its date, customer, lines, units and money."""
    return fct.groupBy("order_number").agg(
        F.min("order_date").alias("order_date"),
        F.min("customer_key").alias("customer_key"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("order_quantity").cast("bigint").alias("units"),
        _sum_money("order_line_revenue").alias("revenue"),
        _sum_money("order_line_profit").alias("profit"),
    )


def sales_wide(sales: DataFrame, customers_once: DataFrame, territories: DataFrame) -> DataFrame:
    """Every line with product, customer, territory and calendar attributes.

    ``sales`` already carries product_name, product_subcategory and
    product_category; customers come once per key, so no line multiplies.
    """
    cust = customers_once.select(F.col("customer_key").alias("_ck"), "full_name")
    terr = territories.select(F.col("territory_key").alias("_tk"), "region", "country")
    joined = (lookup_spreading_nulls(sales, cust, "customer_key", "_ck")
              .join(terr, F.col("territory_key") == terr["_tk"], "left"))
    return joined.select(
        "order_number", "order_line_item", "order_date",
        F.year("order_date").alias("order_year"), dates.weekend_flag("order_date").alias("is_weekend"),
        "product_key", "product_name", "product_subcategory", "product_category",
        "customer_key", "full_name", "territory_key", "region", "country",
        "order_quantity", "order_line_revenue", "order_line_profit",
    )


# Named periods of whole months: (name, first month, last month), inclusive.
DEFAULT_TREND_PERIODS = (
    ("Jan-Jun 2016", "2016-01", "2016-06"),
    ("Jul 2016", "2016-07", "2016-07"),
    ("Aug-Dec 2016", "2016-08", "2016-12"),
    ("Jan-Jun 2017", "2017-01", "2017-06"),
)


def _months_in(first: str, last: str) -> int:
    y1, m1 = map(int, first.split("-"))
    y2, m2 = map(int, last.split("-"))
    return (y2 - y1) * 12 + (m2 - m1) + 1


def period_trend(fct: DataFrame, periods=DEFAULT_TREND_PERIODS) -> DataFrame:
    """Average monthly orders, units and revenue within each named period;
    months without sales count as zero."""
    spark = fct.sparkSession
    monthly = fct.groupBy(dates.month_start("order_date").alias("month")).agg(
        F.count_distinct("order_number").alias("orders"),
        F.sum("order_quantity").alias("units"),
        F.sum("order_line_revenue").alias("revenue"),
    )
    spec = spark.createDataFrame(
        [(name, dt.date(*map(int, a.split("-")), 1), dt.date(*map(int, b.split("-")), 1), _months_in(a, b))
         for name, a, b in periods],
        "period string, first_month date, last_month date, months int")
    # one row per calendar month: bounded by the date range, never by volume
    joined = spec.join(F.broadcast(monthly),
                       (monthly["month"] >= spec["first_month"]) & (monthly["month"] <= spec["last_month"]),
                       "left")
    agg = joined.groupBy("period", "months").agg(
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"),
    )
    return agg.select(
        "period", "months",
        exact_ratio("orders", "months").alias("avg_orders_per_month"),
        exact_ratio("units", "months").alias("avg_units_per_month"),
        exact_ratio("revenue", "months", num_scale=2).alias("avg_revenue_per_month"),
    )


def margin_by_period(fct: DataFrame) -> DataFrame:
    """Profit over revenue per order year and half-year (a ratio of totals)."""
    halves = fct.groupBy(
        F.year("order_date").alias("y"),
        F.when(F.month("order_date") <= 6, F.lit("H1")).otherwise(F.lit("H2")).alias("h"),
    ).agg(_sum_money("order_line_revenue").alias("revenue"), _sum_money("order_line_profit").alias("profit"))
    years = halves.groupBy("y").agg(_sum_money("revenue").alias("revenue"), _sum_money("profit").alias("profit"))
    out = halves.select(F.lit("half").alias("period_type"),
                        F.concat_ws("-", F.col("y").cast("string"), "h").alias("period"), "revenue", "profit")
    out = out.unionByName(years.select(F.lit("year").alias("period_type"),
                                       F.col("y").cast("string").alias("period"), "revenue", "profit"))
    return out.where(F.col("period").isNotNull()).withColumn("margin_pct", margin_pct("profit", "revenue"))


def territory_revenue_share(fct: DataFrame, territories: DataFrame) -> DataFrame:
    """Revenue, share of all revenue and rank for every territory, sold or not."""
    per_terr = fct.groupBy("territory_key").agg(_sum_money("order_line_revenue").alias("revenue"))
    total = fct.agg(_sum_money("order_line_revenue").alias("total"))
    t = territories.join(per_terr, "territory_key", "left")
    t = attach_totals(t, total).withColumn("revenue", _zero_money(F.col("revenue")))
    # territories is a small fixed dimension, so an unpartitioned window over it is cheap
    rank = F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("territory_key").asc()))
    return t.select(
        "territory_key", "region", "country", "revenue",
        exact_ratio(F.col("revenue"), "total", factor=100, num_scale=2, den_scale=2).alias("share_pct"),
        rank.cast("int").alias("revenue_rank"),
    )


def category_performance(sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per product category: products, list-margin range, revenue and whether anything sold."""
    per_product = sales.where("product_known").groupBy("product_key").agg(
        F.sum("order_line_revenue").alias("rev"), F.count(F.lit(1)).alias("lines"))
    p = dim_product.join(per_product, "product_key", "left").withColumn(
        "list_margin", exact_ratio(F.col("product_price") - F.col("product_cost"), "product_price",
                                   factor=100, num_scale=2, den_scale=2))
    return p.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("products"),
        F.min("list_margin").alias("min_margin_pct"),
        F.max("list_margin").alias("max_margin_pct"),
        _zero_money(F.sum("rev")).alias("revenue"),
        F.coalesce(F.max(F.col("lines").isNotNull()), F.lit(False)).alias("is_sold"),
    )


def _rate_table(sold: DataFrame, returned: DataFrame, key: str) -> DataFrame:
    joined = null_safe_full_join(sold, returned, [key])
    return joined.select(
        key,
        F.coalesce("units_sold", F.lit(0)).cast("bigint").alias("units_sold"),
        F.coalesce("units_returned", F.lit(0)).cast("bigint").alias("units_returned"),
    ).withColumn("return_rate_pct", exact_ratio("units_returned", "units_sold", factor=100))


def return_rate_by_category(sales: DataFrame, returns: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Units returned over units sold per category; each side totalled on its own."""
    sold = sales.groupBy("product_category").agg(F.sum("order_quantity").alias("units_sold"))
    ret_per_product = returns.groupBy("product_key").agg(F.sum("return_quantity").alias("q"))
    cats = dim_product.select(F.col("product_key").alias("_pk"), "product_category")
    ret = (ret_per_product.join(cats, ret_per_product["product_key"] == cats["_pk"], "left")
           .groupBy("product_category").agg(F.sum("q").alias("units_returned")))
    return _rate_table(sold, ret, "product_category")


def return_rate_by_territory(stg_sales: DataFrame, stg_return: DataFrame) -> DataFrame:
    """Units returned over units sold per territory key; each side is totalled alone, then matched null-safely."""
    sold = stg_sales.groupBy("territory_key").agg(F.sum("order_quantity").alias("units_sold"))
    ret = stg_return.groupBy("territory_key").agg(F.sum("return_quantity").alias("units_returned"))
    return _rate_table(sold, ret, "territory_key")


def top_products(sales: DataFrame, k: int = 5) -> DataFrame:
    """The k products with the highest revenue (ties to the smaller key).

    ``orderBy(...).limit(k)`` plans as a distributed top-k: each task keeps
    its k best rows, so no task ever holds all products.
    """
    per_product = sales.groupBy("product_key").agg(
        F.sum("order_line_revenue").alias("revenue"),
        F.sum("order_quantity").cast("bigint").alias("units"),
        F.max("product_name").alias("product_name"),
    ).where(F.col("revenue").isNotNull())
    best = per_product.orderBy(F.col("revenue").desc(), F.col("product_key").asc()).limit(k)
    total = sales.agg(F.sum("order_line_revenue").alias("total"))
    ranked = attach_totals(best, total).withColumn(
        "revenue_rank",
        F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("product_key").asc())).cast("int"))
    return ranked.select(
        "revenue_rank", "product_key", "product_name", F.col("revenue").cast(M38).alias("revenue"), "units",
        exact_ratio("revenue", "total", factor=100, num_scale=2, den_scale=2).alias("share_pct"))


def model_concentration(sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Variants, revenue and share of all revenue per product model, to show how concentrated sales are."""
    per_product = sales.groupBy("product_key").agg(F.sum("order_line_revenue").alias("rev"))
    total = sales.agg(F.sum("order_line_revenue").alias("total"))
    m = dim_product.join(per_product, "product_key", "left").groupBy("model_name").agg(
        F.count(F.lit(1)).alias("variants"), _zero_money(F.sum("rev")).alias("revenue"))
    return attach_totals(m, total).select(
        "model_name", "variants", "revenue",
        exact_ratio("revenue", "total", factor=100, num_scale=2, den_scale=2).alias("share_pct"))


# Default basket periods: (name, first day or None, day after the last or None).
DEFAULT_BASKET_PERIODS = (
    ("before 2016-07", None, "2016-07-01"),
    ("from 2016-07", "2016-07-01", None),
)


def basket_by_period(fct: DataFrame, periods=DEFAULT_BASKET_PERIODS) -> DataFrame:
    """Average order value, lines per order and units per order per period."""
    d = F.col("order_date")
    label = None
    for name, start, end in periods:
        cond = F.lit(True)
        if start:
            cond = cond & (d >= F.lit(start).cast("date"))
        if end:
            cond = cond & (d < F.lit(end).cast("date"))
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    agg = fct.withColumn("period", label).where(F.col("period").isNotNull()).groupBy("period").agg(
        F.count_distinct("order_number").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("order_quantity").cast("bigint").alias("units"),
        F.sum("order_line_revenue").alias("revenue"),
    )
    names = fct.sparkSession.createDataFrame([(p[0],) for p in periods], "period string")
    out = names.join(agg, "period", "left")
    return out.select(
        "period",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        "units",
        exact_ratio("revenue", "orders", num_scale=2).alias("avg_order_value"),
        exact_ratio("lines", "orders").alias("lines_per_order"),
        exact_ratio("units", "orders").alias("units_per_order"),
    )


def catalog_summary(dim_product: DataFrame) -> DataFrame:
    """SKU count and price range by subcategory, by category and overall."""
    agg = dim_product.rollup("product_category", "product_subcategory").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("skus"),
        F.min("product_price").alias("min_price"),
        F.max("product_price").alias("max_price"),
        F.sum("product_price").alias("_sum"),
        F.count("product_price").alias("_n"),
    )
    level = F.when(F.col("gid") == 0, "subcategory").when(F.col("gid") == 1, "category").otherwise("all")
    return agg.select(
        level.alias("level"), "product_category", "product_subcategory", "skus",
        F.col("min_price").cast("decimal(18,2)").alias("min_price"),
        F.col("max_price").cast("decimal(18,2)").alias("max_price"),
        exact_ratio("_sum", "_n", num_scale=2).alias("avg_price"),
    )


def weekend_sales(fct: DataFrame) -> DataFrame:
    """Lines, orders, units, revenue and revenue share for weekdays against weekends."""
    agg = fct.groupBy(dates.weekend_flag("order_date").alias("is_weekend")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_number").alias("orders"),
        F.sum("order_quantity").cast("bigint").alias("units"),
        _sum_money("order_line_revenue").alias("revenue"),
    )
    total = fct.agg(F.sum("order_line_revenue").alias("total"))
    return attach_totals(agg, total).select(
        "is_weekend", "lines", "orders", "units", "revenue",
        exact_ratio("revenue", "total", factor=100, num_scale=2, den_scale=2).alias("revenue_share_pct"))


def territory_rollup(fct: DataFrame, territories: DataFrame) -> DataFrame:
    """Lines and revenue by continent, country and region with every subtotal and a grand total."""
    terr = territories.select(F.col("territory_key").alias("_tk"), "continent", "country", "region")
    lines = fct.join(terr, fct["territory_key"] == terr["_tk"], "left")
    agg = lines.rollup("continent", "country", "region").agg(
        F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("lines"),
        _sum_money("order_line_revenue").alias("revenue"))
    level = (F.when(F.col("gid") == 0, "region").when(F.col("gid") == 1, "country")
             .when(F.col("gid") == 3, "continent").otherwise("all"))
    return agg.select(level.alias("level"), "continent", "country", "region", "lines", "revenue")


def attach_rate(sales: DataFrame, anchor: str = "Bicycles", addon: str = "Accessories") -> DataFrame:
    """Share of orders holding the anchor category that also hold the add-on."""
    orders = sales.groupBy("order_number").agg(
        F.bool_or(F.coalesce(F.col("product_category") == anchor, F.lit(False))).alias("a"),
        F.bool_or(F.coalesce(F.col("product_category") == addon, F.lit(False))).alias("b"),
    )
    agg = orders.agg(F.count_if("a").alias("anchor_orders"), F.count_if(F.col("a") & F.col("b")).alias("attached"))
    return agg.select(
        F.lit(anchor).alias("anchor_category"), F.lit(addon).alias("addon_category"),
        F.col("anchor_orders").cast("bigint").alias("anchor_orders"),
        F.col("attached").cast("bigint").alias("attached_orders"),
        exact_ratio("attached", "anchor_orders", factor=100).alias("attach_rate_pct"))


def running_revenue(fct: DataFrame) -> DataFrame:
    """Daily revenue with all-time and year-to-date running totals.

    The window runs over one row per day, a table bounded by the calendar
    span rather than by the data volume.
    """
    daily = fct.groupBy("order_date").agg(_zero_money(F.sum("order_line_revenue")).alias("daily_revenue"))
    upto = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ytd = (Window.partitionBy(F.year("order_date")).orderBy("order_date")
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select(
        "order_date", "daily_revenue",
        F.sum("daily_revenue").over(upto).cast(M38).alias("cumulative_revenue"),
        F.sum("daily_revenue").over(ytd).cast(M38).alias("ytd_revenue"))


def month_over_month_growth(fct: DataFrame) -> DataFrame:
    """Monthly revenue beside the previous calendar month (a gap is not bridged) and the growth between them."""
    monthly = fct.groupBy(dates.month_start("order_date").alias("month")).agg(
        _zero_money(F.sum("order_line_revenue")).alias("revenue"))
    prev = monthly.select(F.add_months("month", 1).alias("_next"), F.col("revenue").alias("prev_month_revenue"))
    out = monthly.join(prev, monthly["month"] == prev["_next"], "left")
    return out.select(
        "month", "revenue", "prev_month_revenue",
        exact_ratio(F.col("revenue") - F.col("prev_month_revenue"), "prev_month_revenue",
                    factor=100, num_scale=2, den_scale=2).alias("growth_pct"))


def product_rank_in_category(sales: DataFrame) -> DataFrame:
    """Competition rank of each sold, catalogued product by revenue within its category."""
    per_product = sales.where("product_known").groupBy("product_key", "product_category").agg(
        F.sum("order_line_revenue").cast(M38).alias("revenue"))
    totals = per_product.groupBy("product_category").agg(F.sum("revenue").alias("_cat_total"))
    ranked = rank_within_groups(per_product, ["product_category"], "revenue", "product_key", "category_rank")
    joined = ranked.join(totals, ranked["product_category"].eqNullSafe(totals["product_category"]), "left")
    return joined.select(
        "product_key", ranked["product_category"], "revenue", "category_rank",
        exact_ratio("revenue", "_cat_total", factor=100, num_scale=2, den_scale=2).alias("category_share_pct"))


def product_pair_counts(stg_sales: DataFrame, min_orders: int = 20) -> DataFrame:
    """Pairs of different products held together by at least ``min_orders`` orders.

    A pair can only qualify if both products are each in at least
    ``min_orders`` orders, so (order, product) holdings are first reduced to
    such products; the self-join on the order then only pairs those.
    """
    holds = stg_sales.select("order_number", "product_key").where(
        F.col("order_number").isNotNull() & F.col("product_key").isNotNull()).distinct()
    per_product = holds.groupBy("product_key").agg(F.count(F.lit(1)).alias("orders"))
    frequent = per_product.where(F.col("orders") >= min_orders)
    kept = holds.join(frequent.select("product_key"), "product_key", "left_semi")
    a = kept.select("order_number", F.col("product_key").alias("product_a"))
    b = kept.select("order_number", F.col("product_key").alias("product_b"))
    pairs = (a.join(b, "order_number").where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
             .where(F.col("orders_together") >= min_orders))
    fa = frequent.select(F.col("product_key").alias("product_a"), F.col("orders").alias("orders_a"))
    fb = frequent.select(F.col("product_key").alias("product_b"), F.col("orders").alias("orders_b"))
    return pairs.join(fa, "product_a").join(fb, "product_b").select(
        "product_a", "product_b", F.col("orders_together").cast("bigint").alias("orders_together"),
        F.col("orders_a").cast("bigint").alias("orders_a"), F.col("orders_b").cast("bigint").alias("orders_b"))


def net_units_by_product(stg_sales: DataFrame, stg_return: DataFrame) -> DataFrame:
    """Units sold, returned and net per product key found on either side, known or not."""
    sold = stg_sales.groupBy("product_key").agg(F.sum("order_quantity").alias("units_sold"))
    ret = stg_return.groupBy("product_key").agg(F.sum("return_quantity").alias("units_returned"))
    j = null_safe_full_join(sold, ret, ["product_key"])
    out = j.select(
        "product_key",
        F.coalesce("units_sold", F.lit(0)).cast("bigint").alias("units_sold"),
        F.coalesce("units_returned", F.lit(0)).cast("bigint").alias("units_returned"))
    return out.withColumn("net_units", (F.col("units_sold") - F.col("units_returned")).cast("bigint"))


def revenue_cube(sales: DataFrame) -> DataFrame:
    """Lines and revenue for every grouping of category, territory and order year; grouping_id tells subtotals from NULL values."""
    agg = sales.cube("product_category", "territory_key", F.year("order_date").alias("order_year")).agg(
        F.grouping_id().alias("grouping_id"), F.count(F.lit(1)).alias("lines"),
        _sum_money("order_line_revenue").alias("revenue"))
    return agg.select(F.col("grouping_id").cast("int").alias("grouping_id"), "product_category",
                      "territory_key", "order_year", "lines", "revenue")


def territory_month_pivot(fct: DataFrame, territory_keys=tuple(range(1, 11))) -> DataFrame:
    """Monthly revenue with one column per territory plus the rest and the total.

    Conditional sums instead of ``pivot`` keep the column set fixed, which a
    dashboard needs, and avoid the extra pass ``pivot`` makes to find values.
    """
    t, rev = F.col("territory_key"), F.col("order_line_revenue")
    cols = [_zero_money(F.sum(F.when(t == k, rev))).alias(f"territory_{k}") for k in territory_keys]
    other = _zero_money(F.sum(F.when(t.isNull() | ~t.isin(*territory_keys), rev))).alias("other_revenue")
    return fct.groupBy(dates.month_start("order_date").alias("month")).agg(
        *cols, other, _zero_money(F.sum(rev)).alias("total_revenue"))


def weekly_sales(fct: DataFrame) -> DataFrame:
    """Orders, lines and revenue per Sunday-start calendar week."""
    return fct.groupBy(F.year("order_date").alias("order_year"),
                       dates.week_of_year("order_date").alias("week_of_year")).agg(
        F.count_distinct("order_number").alias("orders"), F.count(F.lit(1)).alias("lines"),
        _sum_money("order_line_revenue").alias("revenue"))


def stock_lag_by_category(sales: DataFrame) -> DataFrame:
    """Days from stocking to sale per product category: mean, shortest and longest."""
    lagged = sales.where(F.col("order_date").isNotNull() & F.col("stock_date").isNotNull()).withColumn(
        "lag", F.datediff("order_date", "stock_date"))
    agg = lagged.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("lag").alias("_sum"),
        F.min("lag").alias("min_lag_days"), F.max("lag").alias("max_lag_days"))
    return agg.select("product_category", "lines", exact_ratio("_sum", "lines").alias("avg_lag_days"),
                      F.col("min_lag_days").cast("int"), F.col("max_lag_days").cast("int"))


def dormant_products(dim_product: DataFrame, stg_sales: DataFrame) -> DataFrame:
    """Catalogue products that appear on no sales line (returns do not count as sales)."""
    sold = stg_sales.select("product_key").where(F.col("product_key").isNotNull())
    return dim_product.join(sold, "product_key", "left_anti").select(
        "product_key", "product_name", "product_category", "product_price")


def monthly_returns(returns: DataFrame, products: DataFrame) -> DataFrame:
    """Return events, units, value and unpriced units per month of the return date (NULL month for unparsed dates)."""
    known = products.select(F.col("product_key").alias("_pk"), F.lit(True).alias("_known"))
    r = returns.join(known, returns["product_key"] == known["_pk"], "left")
    return r.groupBy(dates.month_start("return_date").alias("month")).agg(
        F.count(F.lit(1)).alias("returns"), F.sum("return_quantity").cast("bigint").alias("units"),
        _sum_money("return_value").alias("value"),
        F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("return_quantity"))), F.lit(0))
        .cast("bigint").alias("unpriced_units"))


# Jobs over a folder of raw tables ------------------------------------------------

def _m(spark: SparkSession, base_dir: str) -> Models:
    return Models.at(spark, base_dir)


def kpi_by_year_job(spark, base_dir):
    return kpi_by_year(_m(spark, base_dir).fct_sales)


def kpi_by_territory_job(spark, base_dir):
    return kpi_by_territory(_m(spark, base_dir).fct_sales)


def monthly_kpis_job(spark, base_dir):
    return monthly_kpis(_m(spark, base_dir).fct_sales)


def order_summary_job(spark, base_dir):
    return order_summary(_m(spark, base_dir).fct_sales)


def sales_wide_job(spark, base_dir):
    m = _m(spark, base_dir)
    sales = m.sales_with("product_name", "product_subcategory", "product_category")
    return sales_wide(sales, m.customers_once, m.dim_territory)


def period_trend_job(spark, base_dir):
    return period_trend(_m(spark, base_dir).fct_sales)


def margin_by_period_job(spark, base_dir):
    return margin_by_period(_m(spark, base_dir).fct_sales)


def territory_revenue_share_job(spark, base_dir):
    m = _m(spark, base_dir)
    return territory_revenue_share(m.fct_sales, m.dim_territory)


def category_performance_job(spark, base_dir):
    m = _m(spark, base_dir)
    return category_performance(m.sales_with(), m.dim_product)


def return_rate_by_category_job(spark, base_dir):
    m = _m(spark, base_dir)
    return return_rate_by_category(m.sales_with("product_category"), m.stg_return, m.dim_product)


def return_rate_by_territory_job(spark, base_dir):
    m = _m(spark, base_dir)
    return return_rate_by_territory(m.stg_sales, m.stg_return)


def top_products_job(spark, base_dir):
    return top_products(_m(spark, base_dir).sales_with("product_name"))


def model_concentration_job(spark, base_dir):
    m = _m(spark, base_dir)
    return model_concentration(m.fct_sales, m.dim_product)


def basket_by_period_job(spark, base_dir):
    return basket_by_period(_m(spark, base_dir).fct_sales)


def catalog_summary_job(spark, base_dir):
    return catalog_summary(_m(spark, base_dir).dim_product)


def weekend_sales_job(spark, base_dir):
    return weekend_sales(_m(spark, base_dir).fct_sales)


def territory_rollup_job(spark, base_dir):
    m = _m(spark, base_dir)
    return territory_rollup(m.fct_sales, m.dim_territory)


def attach_rate_job(spark, base_dir):
    return attach_rate(_m(spark, base_dir).sales_with("product_category"))


def running_revenue_job(spark, base_dir):
    return running_revenue(_m(spark, base_dir).fct_sales)


def month_over_month_growth_job(spark, base_dir):
    return month_over_month_growth(_m(spark, base_dir).fct_sales)


def product_rank_in_category_job(spark, base_dir):
    return product_rank_in_category(_m(spark, base_dir).sales_with("product_category"))


def product_pair_counts_job(spark, base_dir):
    return product_pair_counts(_m(spark, base_dir).stg_sales)


def net_units_by_product_job(spark, base_dir):
    m = _m(spark, base_dir)
    return net_units_by_product(m.stg_sales, m.stg_return)


def revenue_cube_job(spark, base_dir):
    return revenue_cube(_m(spark, base_dir).sales_with("product_category"))


def territory_month_pivot_job(spark, base_dir):
    return territory_month_pivot(_m(spark, base_dir).fct_sales)


def weekly_sales_job(spark, base_dir):
    return weekly_sales(_m(spark, base_dir).fct_sales)


def stock_lag_by_category_job(spark, base_dir):
    return stock_lag_by_category(_m(spark, base_dir).sales_with("product_category"))


def return_lag_by_product(stg_sales: DataFrame, stg_return: DataFrame) -> DataFrame:
    """Days from the latest sale of a product to each of its returns, per product.

    A return counts from the latest sale on or before its day; without such a
    sale or without a date it has no lag. Lines and returns are first reduced
    to one row per product and day, so a product with very many lines adds
    one row per day to its window.
    """
    sold = stg_sales.where("product_key is not null and order_date is not null").select(
        "product_key", F.col("order_date").alias("day"), F.col("order_date").alias("sold"), F.lit(0).cast("bigint").alias("n")).distinct()
    back = stg_return.groupBy("product_key", F.col("return_date").alias("day")).agg(F.count(F.lit(1)).alias("n")).select(
        "product_key", "day", F.lit(None).cast("date").alias("sold"), "n")
    upto = Window.partitionBy("product_key").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    lag = F.when(F.col("day").isNotNull(), F.datediff("day", F.max("sold").over(upto)))
    timed = sold.unionByName(back).withColumn("lag", lag).where("n > 0")
    known = F.when(F.col("lag").isNotNull(), F.col("n"))
    totals = timed.groupBy("product_key").agg(
        F.sum("n").alias("returns"), F.coalesce(F.sum(known), F.lit(0)).alias("timed_returns"), F.min("lag").alias("min_lag_days"),
        F.sum(F.col("lag") * F.col("n")).alias("days"), F.max("lag").alias("max_lag_days"))
    return totals.select("product_key", "returns", "timed_returns", "min_lag_days",
                         exact_ratio("days", "timed_returns").alias("avg_lag_days"), "max_lag_days")


def return_lag_by_product_job(spark, base_dir):
    m = _m(spark, base_dir)
    return return_lag_by_product(m.stg_sales, m.stg_return)


def dormant_products_job(spark, base_dir):
    m = _m(spark, base_dir)
    return dormant_products(m.dim_product, m.stg_sales)


def monthly_returns_job(spark, base_dir):
    m = _m(spark, base_dir)
    return monthly_returns(m.returns_priced, m.stg_product)


# DuckDB statements (DuckDB) ---------------------------------------------------

_CORE = f"""
  CAST(count(DISTINCT order_number) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS line_items,
  CAST(sum(order_quantity) AS BIGINT) AS units, CAST(count(DISTINCT customer_key) AS BIGINT) AS customers,
  CAST(sum(order_line_revenue) AS DECIMAL(38,2)) AS revenue, CAST(sum(order_line_cost) AS DECIMAL(38,2)) AS cogs,
  CAST(sum(order_line_profit) AS DECIMAL(38,2)) AS profit,
  {duck_ratio('sum(order_line_profit)', 'sum(order_line_revenue)', 100, 2, 2)} AS margin_pct,
  {duck_ratio('sum(order_line_revenue)', 'count(DISTINCT order_number)', 1, 2, 0)} AS avg_order_value
"""

KPI_BY_YEAR_SQL = with_warehouse(
    f"SELECT CAST(year(order_date) AS INTEGER) AS order_year, {_CORE} FROM fct_sales GROUP BY 1")
KPI_BY_TERRITORY_SQL = with_warehouse(f"SELECT territory_key, {_CORE} FROM fct_sales GROUP BY 1")
MONTHLY_KPIS_SQL = with_warehouse(
    f"SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, {_CORE} FROM fct_sales GROUP BY 1")

ORDER_SUMMARY_SQL = with_warehouse("""
SELECT order_number, min(order_date) AS order_date, min(customer_key) AS customer_key,
  CAST(count(*) AS BIGINT) AS line_count, CAST(sum(order_quantity) AS BIGINT) AS units,
  CAST(sum(order_line_revenue) AS DECIMAL(38,2)) AS revenue, CAST(sum(order_line_profit) AS DECIMAL(38,2)) AS profit
FROM fct_sales GROUP BY order_number
""")

SALES_WIDE_SQL = with_warehouse("""
, c AS (SELECT customer_key, min(full_name) AS full_name FROM dim_customer GROUP BY customer_key)
SELECT f.order_number, f.order_line_item, f.order_date, CAST(year(f.order_date) AS INTEGER) AS order_year,
  CASE WHEN dayofweek(f.order_date) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
  f.product_key, p.product_name, p.product_subcategory, p.product_category,
  f.customer_key, c.full_name, f.territory_key, t.region, t.country,
  f.order_quantity, f.order_line_revenue, f.order_line_profit
FROM fct_sales f LEFT JOIN dim_product p ON f.product_key = p.product_key
LEFT JOIN c ON f.customer_key = c.customer_key LEFT JOIN dim_territory t ON f.territory_key = t.territory_key
""")

PERIOD_TREND_SQL = with_warehouse(f"""
, monthly AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(DISTINCT order_number) AS o,
    sum(order_quantity) AS u, sum(order_line_revenue) AS r FROM fct_sales GROUP BY 1),
spec(period, a, b, months) AS (VALUES ('Jan-Jun 2016', DATE '2016-01-01', DATE '2016-06-01', 6),
  ('Jul 2016', DATE '2016-07-01', DATE '2016-07-01', 1), ('Aug-Dec 2016', DATE '2016-08-01', DATE '2016-12-01', 5),
  ('Jan-Jun 2017', DATE '2017-01-01', DATE '2017-06-01', 6)),
j AS (SELECT period, months, coalesce(sum(o), 0) AS o, coalesce(sum(u), 0) AS u, coalesce(sum(r), 0) AS r
      FROM spec LEFT JOIN monthly ON monthly.month BETWEEN spec.a AND spec.b GROUP BY period, months)
SELECT period, CAST(months AS INTEGER) AS months, {duck_ratio('o', 'months')} AS avg_orders_per_month,
  {duck_ratio('u', 'months')} AS avg_units_per_month, {duck_ratio('r', 'months', 1, 2, 0)} AS avg_revenue_per_month
FROM j
""")

MARGIN_BY_PERIOD_SQL = with_warehouse(f"""
, h AS (SELECT CAST(year(order_date) AS VARCHAR) AS y, CASE WHEN month(order_date) <= 6 THEN 'H1' ELSE 'H2' END AS hh,
          sum(order_line_revenue) AS r, sum(order_line_profit) AS p FROM fct_sales GROUP BY 1, 2),
u AS (SELECT 'half' AS period_type, y || '-' || hh AS period, r, p FROM h
      UNION ALL SELECT 'year', y, sum(r), sum(p) FROM h GROUP BY y)
SELECT period_type, period, CAST(r AS DECIMAL(38,2)) AS revenue, CAST(p AS DECIMAL(38,2)) AS profit,
  {duck_ratio('p', 'r', 100, 2, 2)} AS margin_pct FROM u WHERE period IS NOT NULL
""")

TERRITORY_REVENUE_SHARE_SQL = with_warehouse(f"""
, pt AS (SELECT territory_key, sum(order_line_revenue) AS r FROM fct_sales GROUP BY 1),
tot AS (SELECT sum(order_line_revenue) AS total FROM fct_sales),
x AS (SELECT t.territory_key, t.region, t.country, CAST(coalesce(pt.r, 0) AS DECIMAL(38,2)) AS revenue, tot.total
      FROM dim_territory t LEFT JOIN pt ON t.territory_key = pt.territory_key, tot)
SELECT territory_key, region, country, revenue, {duck_ratio('revenue', 'total', 100, 2, 2)} AS share_pct,
  CAST(row_number() OVER (ORDER BY revenue DESC, territory_key) AS INTEGER) AS revenue_rank FROM x
""")

CATEGORY_PERFORMANCE_SQL = with_warehouse(f"""
, pp AS (SELECT f.product_key, sum(order_line_revenue) AS rev, count(*) AS lines FROM fct_sales f
         JOIN dim_product d ON f.product_key = d.product_key GROUP BY 1),
x AS (SELECT d.product_category, pp.rev, pp.lines,
        {duck_ratio('d.product_price - d.product_cost', 'd.product_price', 100, 2, 2)} AS m
      FROM dim_product d LEFT JOIN pp ON d.product_key = pp.product_key)
SELECT product_category, CAST(count(*) AS BIGINT) AS products, min(m) AS min_margin_pct, max(m) AS max_margin_pct,
  CAST(coalesce(sum(rev), 0) AS DECIMAL(38,2)) AS revenue, coalesce(bool_or(lines IS NOT NULL), false) AS is_sold
FROM x GROUP BY product_category
""")

_RATE = f"""CAST(coalesce(s, 0) AS BIGINT) AS units_sold, CAST(coalesce(r, 0) AS BIGINT) AS units_returned,
  {duck_ratio('coalesce(r, 0)', 'coalesce(s, 0)', 100)} AS return_rate_pct"""

RETURN_RATE_BY_CATEGORY_SQL = with_warehouse(f"""
, s AS (SELECT d.product_category AS k, sum(f.order_quantity) AS s FROM fct_sales f
        LEFT JOIN dim_product d ON f.product_key = d.product_key GROUP BY 1),
r AS (SELECT d.product_category AS k, sum(r.return_quantity) AS r FROM stg_return r
      LEFT JOIN dim_product d ON r.product_key = d.product_key GROUP BY 1)
SELECT coalesce(s.k, r.k) AS product_category, {_RATE}
FROM s FULL JOIN r ON s.k IS NOT DISTINCT FROM r.k
""")

RETURN_RATE_BY_TERRITORY_SQL = with_warehouse(f"""
, s AS (SELECT territory_key AS k, sum(order_quantity) AS s FROM stg_sales GROUP BY 1),
r AS (SELECT territory_key AS k, sum(return_quantity) AS r FROM stg_return GROUP BY 1)
SELECT coalesce(s.k, r.k) AS territory_key, {_RATE}
FROM s FULL JOIN r ON s.k IS NOT DISTINCT FROM r.k
""")

TOP_PRODUCTS_SQL = with_warehouse(f"""
, pp AS (SELECT f.product_key, max(d.product_name) AS product_name, sum(f.order_line_revenue) AS revenue,
           CAST(sum(f.order_quantity) AS BIGINT) AS units
         FROM fct_sales f LEFT JOIN dim_product d ON f.product_key = d.product_key GROUP BY 1),
tot AS (SELECT sum(order_line_revenue) AS total FROM fct_sales),
rk AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, product_key) AS rn FROM pp WHERE revenue IS NOT NULL)
SELECT CAST(rn AS INTEGER) AS revenue_rank, product_key, product_name, CAST(revenue AS DECIMAL(38,2)) AS revenue,
  units, {duck_ratio('revenue', 'total', 100, 2, 2)} AS share_pct FROM rk, tot WHERE rn <= 5
""")

MODEL_CONCENTRATION_SQL = with_warehouse(f"""
, pp AS (SELECT product_key, sum(order_line_revenue) AS rev FROM fct_sales GROUP BY 1),
tot AS (SELECT sum(order_line_revenue) AS total FROM fct_sales),
m AS (SELECT d.model_name, count(*) AS variants, CAST(coalesce(sum(pp.rev), 0) AS DECIMAL(38,2)) AS revenue
      FROM dim_product d LEFT JOIN pp ON d.product_key = pp.product_key GROUP BY 1)
SELECT model_name, CAST(variants AS BIGINT) AS variants, revenue,
  {duck_ratio('revenue', 'total', 100, 2, 2)} AS share_pct FROM m, tot
""")

BASKET_BY_PERIOD_SQL = with_warehouse(f"""
, x AS (SELECT CASE WHEN order_date < DATE '2016-07-01' THEN 'before 2016-07' ELSE 'from 2016-07' END AS period,
          count(DISTINCT order_number) AS o, count(*) AS l, sum(order_quantity) AS u, sum(order_line_revenue) AS r
        FROM fct_sales WHERE order_date IS NOT NULL GROUP BY 1)
SELECT period, CAST(o AS BIGINT) AS orders, CAST(l AS BIGINT) AS lines, CAST(u AS BIGINT) AS units,
  {duck_ratio('r', 'o', 1, 2, 0)} AS avg_order_value, {duck_ratio('l', 'o')} AS lines_per_order,
  {duck_ratio('u', 'o')} AS units_per_order FROM x
""")

CATALOG_SUMMARY_SQL = with_warehouse(f"""
, g AS (SELECT grouping(product_category, product_subcategory) AS gid, product_category, product_subcategory,
          count(*) AS skus, min(product_price) AS mn, max(product_price) AS mx, sum(product_price) AS s,
          count(product_price) AS n
        FROM dim_product GROUP BY ROLLUP (product_category, product_subcategory))
SELECT CASE gid WHEN 0 THEN 'subcategory' WHEN 1 THEN 'category' ELSE 'all' END AS level,
  product_category, product_subcategory, CAST(skus AS BIGINT) AS skus, CAST(mn AS DECIMAL(18,2)) AS min_price,
  CAST(mx AS DECIMAL(18,2)) AS max_price, {duck_ratio('s', 'n', 1, 2, 0)} AS avg_price FROM g
""")

WEEKEND_SALES_SQL = with_warehouse(f"""
, x AS (SELECT CASE WHEN dayofweek(order_date) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend, count(*) AS l,
          count(DISTINCT order_number) AS o, sum(order_quantity) AS u, sum(order_line_revenue) AS r
        FROM fct_sales GROUP BY 1),
tot AS (SELECT sum(order_line_revenue) AS total FROM fct_sales)
SELECT is_weekend, CAST(l AS BIGINT) AS lines, CAST(o AS BIGINT) AS orders, CAST(u AS BIGINT) AS units,
  CAST(r AS DECIMAL(38,2)) AS revenue, {duck_ratio('r', 'total', 100, 2, 2)} AS revenue_share_pct FROM x, tot
""")

TERRITORY_ROLLUP_SQL = with_warehouse("""
, g AS (SELECT grouping(t.continent, t.country, t.region) AS gid, t.continent, t.country, t.region,
          count(*) AS l, sum(f.order_line_revenue) AS r
        FROM fct_sales f LEFT JOIN dim_territory t ON f.territory_key = t.territory_key
        GROUP BY ROLLUP (t.continent, t.country, t.region))
SELECT CASE gid WHEN 0 THEN 'region' WHEN 1 THEN 'country' WHEN 3 THEN 'continent' ELSE 'all' END AS level,
  continent, country, region, CAST(l AS BIGINT) AS lines, CAST(r AS DECIMAL(38,2)) AS revenue FROM g
""")

ATTACH_RATE_SQL = with_warehouse(f"""
, o AS (SELECT f.order_number, bool_or(coalesce(d.product_category = 'Bicycles', false)) AS a,
          bool_or(coalesce(d.product_category = 'Accessories', false)) AS b
        FROM fct_sales f LEFT JOIN dim_product d ON f.product_key = d.product_key GROUP BY 1),
c AS (SELECT count(*) FILTER (WHERE a) AS ao, count(*) FILTER (WHERE a AND b) AS ab FROM o)
SELECT 'Bicycles' AS anchor_category, 'Accessories' AS addon_category, CAST(ao AS BIGINT) AS anchor_orders,
  CAST(ab AS BIGINT) AS attached_orders, {duck_ratio('ab', 'ao', 100)} AS attach_rate_pct FROM c
""")

RUNNING_REVENUE_SQL = with_warehouse("""
, d AS (SELECT order_date, CAST(coalesce(sum(order_line_revenue), 0) AS DECIMAL(38,2)) AS daily_revenue
        FROM fct_sales GROUP BY 1)
SELECT order_date, daily_revenue,
  CAST(sum(daily_revenue) OVER (ORDER BY order_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
       AS DECIMAL(38,2)) AS cumulative_revenue,
  CAST(sum(daily_revenue) OVER (PARTITION BY year(order_date) ORDER BY order_date
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS ytd_revenue
FROM d
""")

MONTH_OVER_MONTH_GROWTH_SQL = with_warehouse(f"""
, m AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
          CAST(coalesce(sum(order_line_revenue), 0) AS DECIMAL(38,2)) AS revenue FROM fct_sales GROUP BY 1)
SELECT a.month, a.revenue, b.revenue AS prev_month_revenue,
  {duck_ratio('a.revenue - b.revenue', 'b.revenue', 100, 2, 2)} AS growth_pct
FROM m a LEFT JOIN m b ON b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
""")

PRODUCT_RANK_IN_CATEGORY_SQL = with_warehouse(f"""
, pp AS (SELECT f.product_key, d.product_category, CAST(sum(f.order_line_revenue) AS DECIMAL(38,2)) AS revenue
         FROM fct_sales f JOIN dim_product d ON f.product_key = d.product_key GROUP BY 1, 2),
ct AS (SELECT product_category, sum(revenue) AS t FROM pp GROUP BY 1)
SELECT pp.product_key, pp.product_category, pp.revenue,
  CAST(CASE WHEN pp.revenue IS NOT NULL THEN
    (SELECT count(*) FROM pp q WHERE q.product_category IS NOT DISTINCT FROM pp.product_category
       AND q.revenue > pp.revenue) + 1 END AS INTEGER) AS category_rank,
  {duck_ratio('pp.revenue', 'ct.t', 100, 2, 2)} AS category_share_pct
FROM pp LEFT JOIN ct ON pp.product_category IS NOT DISTINCT FROM ct.product_category
""")

PRODUCT_PAIR_COUNTS_SQL = with_warehouse("""
, h AS (SELECT DISTINCT order_number, product_key FROM stg_sales
        WHERE order_number IS NOT NULL AND product_key IS NOT NULL),
n AS (SELECT product_key, count(*) AS o FROM h GROUP BY 1),
p AS (SELECT a.product_key AS product_a, b.product_key AS product_b, count(*) AS t
      FROM h a JOIN h b ON a.order_number = b.order_number AND a.product_key < b.product_key GROUP BY 1, 2)
SELECT p.product_a, p.product_b, CAST(p.t AS BIGINT) AS orders_together, CAST(na.o AS BIGINT) AS orders_a,
  CAST(nb.o AS BIGINT) AS orders_b
FROM p JOIN n na ON na.product_key = p.product_a JOIN n nb ON nb.product_key = p.product_b WHERE p.t >= 20
""")

NET_UNITS_BY_PRODUCT_SQL = with_warehouse("""
, s AS (SELECT product_key AS k, sum(order_quantity) AS s FROM stg_sales GROUP BY 1),
r AS (SELECT product_key AS k, sum(return_quantity) AS r FROM stg_return GROUP BY 1)
SELECT coalesce(s.k, r.k) AS product_key, CAST(coalesce(s.s, 0) AS BIGINT) AS units_sold,
  CAST(coalesce(r.r, 0) AS BIGINT) AS units_returned, CAST(coalesce(s.s, 0) - coalesce(r.r, 0) AS BIGINT) AS net_units
FROM s FULL JOIN r ON s.k IS NOT DISTINCT FROM r.k
""")

REVENUE_CUBE_SQL = with_warehouse("""
, x AS (SELECT d.product_category, f.territory_key, CAST(year(f.order_date) AS INTEGER) AS order_year,
          f.order_line_revenue FROM fct_sales f LEFT JOIN dim_product d ON f.product_key = d.product_key)
SELECT CAST(grouping(product_category, territory_key, order_year) AS INTEGER) AS grouping_id, product_category,
  territory_key, order_year, CAST(count(*) AS BIGINT) AS lines, CAST(sum(order_line_revenue) AS DECIMAL(38,2)) AS revenue
FROM x GROUP BY CUBE (product_category, territory_key, order_year)
""")

_PIVOT_COLS = ",\n  ".join(
    f"CAST(coalesce(sum(order_line_revenue) FILTER (WHERE territory_key = {k}), 0) AS DECIMAL(38,2)) AS territory_{k}"
    for k in range(1, 11))
TERRITORY_MONTH_PIVOT_SQL = with_warehouse(f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
  {_PIVOT_COLS},
  CAST(coalesce(sum(order_line_revenue) FILTER (WHERE territory_key IS NULL OR territory_key NOT BETWEEN 1 AND 10), 0)
       AS DECIMAL(38,2)) AS other_revenue,
  CAST(coalesce(sum(order_line_revenue), 0) AS DECIMAL(38,2)) AS total_revenue
FROM fct_sales GROUP BY 1
""")

WEEKLY_SALES_SQL = with_warehouse(f"""
SELECT CAST(year(order_date) AS INTEGER) AS order_year, {duck_week('order_date')} AS week_of_year,
  CAST(count(DISTINCT order_number) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS lines,
  CAST(sum(order_line_revenue) AS DECIMAL(38,2)) AS revenue
FROM fct_sales GROUP BY 1, 2
""")

STOCK_LAG_BY_CATEGORY_SQL = with_warehouse(f"""
, x AS (SELECT d.product_category, count(*) AS l, sum(f.order_date - f.stock_date) AS s,
          min(f.order_date - f.stock_date) AS mn, max(f.order_date - f.stock_date) AS mx
        FROM fct_sales f LEFT JOIN dim_product d ON f.product_key = d.product_key
        WHERE f.order_date IS NOT NULL AND f.stock_date IS NOT NULL GROUP BY 1)
SELECT product_category, CAST(l AS BIGINT) AS lines, {duck_ratio('s', 'l')} AS avg_lag_days,
  CAST(mn AS INTEGER) AS min_lag_days, CAST(mx AS INTEGER) AS max_lag_days FROM x
""")

DORMANT_PRODUCTS_SQL = with_warehouse("""
SELECT product_key, product_name, product_category, product_price FROM dim_product
WHERE product_key NOT IN (SELECT product_key FROM stg_sales WHERE product_key IS NOT NULL)
""")

MONTHLY_RETURNS_SQL = with_warehouse("""
SELECT CAST(date_trunc('month', r.return_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS returns,
  CAST(sum(r.return_quantity) AS BIGINT) AS units, CAST(sum(r.return_value) AS DECIMAL(38,2)) AS value,
  CAST(coalesce(sum(r.return_quantity) FILTER (WHERE d.product_key IS NULL), 0) AS BIGINT) AS unpriced_units
FROM fct_returns r LEFT JOIN dim_product d ON r.product_key = d.product_key GROUP BY 1
""")

RETURN_LAG_BY_PRODUCT_SQL = with_warehouse(f"""
, l AS (SELECT r.product_key, r.return_date - (SELECT max(s.order_date) FROM stg_sales s
          WHERE s.product_key = r.product_key AND s.order_date <= r.return_date) AS lag FROM stg_return r),
g AS (SELECT product_key, count(*) AS returns, count(lag) AS timed_returns, min(lag) AS lo, sum(lag) AS days, max(lag) AS hi
      FROM l GROUP BY 1)
SELECT product_key, returns, timed_returns, CAST(lo AS INT) AS min_lag_days, {duck_ratio('days', 'timed_returns')} AS avg_lag_days,
  CAST(hi AS INT) AS max_lag_days FROM g
""")
