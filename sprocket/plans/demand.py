"""Weekly demand per product subcategory, and what drives changes in margin."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sprocket.plans.marts import with_warehouse
from sprocket.plans.models import Models

WEEKS = 8
#: Weeks that set the level of all sales, each subcategory's share of them, and (twice as many) their growth.
LEVEL_WEEKS, SHARE_WEEKS, GROWTH_WEEKS = 4, 12, 8
#: Growth seldom lasts unchanged, so only this part of it is carried on.
DAMPING = 0.5


def subcategory_demand_forecast(sales: DataFrame) -> DataFrame:
    """Expected weekly units per subcategory for the next eight weeks, and for the last eight as a check.

    ``sales`` are fact lines with their product_subcategory. Single
    subcategories sell few units a week, so the forecast goes from the top
    down: all sales continue at the level of the last four weeks with half of
    their recent growth, and each subcategory keeps its share of the last
    twelve weeks. The held-out weeks are forecast from earlier lines alone.
    Weeks without sales count as zero.
    """
    last = sales.agg(F.max("order_date").alias("last_day"))
    weeks_ago = F.floor(F.datediff("last_day", "order_date") / 7)
    # one row per subcategory and week of business
    weekly = (sales.crossJoin(F.broadcast(last)).where("product_subcategory is not null")
              .groupBy("product_subcategory", "last_day", weeks_ago.alias("weeks_ago"))
              .agg(F.coalesce(F.sum("order_quantity"), F.lit(0)).alias("units")))
    phases = F.explode(F.array(F.struct(F.lit("future").alias("phase"), F.lit(0).alias("kept_back")),
                               F.struct(F.lit("held_out").alias("phase"), F.lit(WEEKS).alias("kept_back"))))
    aged = weekly.withColumn("p", phases).select("*", "p.*", (F.col("weeks_ago") - F.col("p.kept_back")).alias("age"))
    within = lambda first, end: F.coalesce(F.sum(F.when((F.col("age") >= first) & (F.col("age") < end), F.col("units"))), F.lit(0))
    history = aged.groupBy("phase", "kept_back", "product_subcategory", "last_day").agg(
        within(0, LEVEL_WEEKS).alias("level"), within(0, SHARE_WEEKS).alias("share"),
        within(0, GROWTH_WEEKS).alias("newer"), within(GROWTH_WEEKS, 2 * GROWTH_WEEKS).alias("older"),
        F.max("age").alias("oldest"), F.array(*[within(-k, 1 - k) for k in range(1, WEEKS + 1)]).alias("actual"),
    ).where("oldest >= 0")
    everything = Window.partitionBy("phase")  # one row per subcategory
    total = lambda c: F.sum(c).over(everything)
    growth = F.when(F.max("oldest").over(everything) >= 2 * GROWTH_WEEKS - 1, (total("newer") - total("older")) / GROWTH_WEEKS ** 2).otherwise(0.0)
    ahead = F.col("week") + 1 + (LEVEL_WEEKS - 1) / 2  # weeks from the middle of the level's weeks
    expected = F.greatest(F.col("all_level") + DAMPING * F.col("growth") * ahead, F.lit(0.0)) * F.col("part")
    return (history.withColumns({"growth": growth, "all_level": total("level") / LEVEL_WEEKS,
                                 "part": F.coalesce(F.try_divide("share", total("share")), F.lit(0.0))})
            .select("*", F.posexplode("actual").alias("week", "units"))
            .select("phase", "product_subcategory",
                    F.date_add("last_day", (1 + 7 * (F.col("week") - F.col("kept_back"))).cast("int")).alias("week_start"),
                    F.when(F.col("phase") == "held_out", F.col("units")).cast("bigint").alias("actual_units"),
                    expected.cast("double").alias("forecast_units")))


def margin_change_drivers(sales: DataFrame) -> DataFrame:
    """Each half-year's change in gross margin, split into a shift between categories and a change within them.

    ``sales`` are fact lines with their product_category; NULL is a category
    of its own. Half-years whose preceding one had no revenue are left out. A
    category that comes or goes takes its one margin for both half-years, so
    it counts as a shift alone.
    """
    half = F.year("order_date") * 2 + (F.month("order_date") > 6).cast("int")
    money = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("double")
    by_half = sales.where("order_date is not null").groupBy(half.alias("half"), "product_category").agg(
        money("order_line_revenue").alias("revenue"), money("order_line_profit").alias("profit"))
    zero = F.lit(0.0)
    # each half-year's figures serve twice: as its own and as the next one's comparison
    both = by_half.select("product_category", F.inline(F.array(
        F.struct(F.col("half"), F.col("revenue"), F.col("profit"), zero.alias("old_revenue"), zero.alias("old_profit")),
        F.struct((F.col("half") + 1).alias("half"), zero.alias("revenue"), zero.alias("profit"),
                 F.col("revenue").alias("old_revenue"), F.col("profit").alias("old_profit")))))
    names = ("revenue", "profit", "old_revenue", "old_profit")
    changes = both.groupBy("half", "product_category").agg(*[F.sum(c).alias(c) for c in names])
    in_half = Window.partitionBy("half")  # one row per category
    changes = changes.withColumns({f"all_{c}": F.sum(c).over(in_half) for c in names}).where("all_revenue != 0 and all_old_revenue != 0")
    margin = lambda profit, revenue: F.try_divide(100 * F.col(profit), F.nullif(F.col(revenue), zero))
    new, old = margin("profit", "revenue"), margin("old_profit", "old_revenue")
    shift = F.col("revenue") / F.col("all_revenue") - F.col("old_revenue") / F.col("all_old_revenue")
    total = changes.groupBy("half").agg(
        F.max(margin("all_profit", "all_revenue")).alias("margin_pct"), F.max(margin("all_old_profit", "all_old_revenue")).alias("previous_margin_pct"),
        F.coalesce(F.sum(shift * (F.coalesce(new, old) + F.coalesce(old, new)) / 2), zero).alias("mix"))
    settled = lambda effect: F.when(F.abs(effect) < 1e-6, 0.0).otherwise(effect)
    return total.select(
        F.concat(F.floor(F.col("half") / 2).cast("string"), F.lit("-H"), (F.col("half") % 2 + 1).cast("string")).alias("period"),
        "margin_pct", "previous_margin_pct", settled(F.col("mix")).alias("mix_effect"),
        settled(F.col("margin_pct") - F.col("previous_margin_pct") - F.col("mix")).alias("within_effect"))


def subcategory_demand_forecast_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return subcategory_demand_forecast(Models.at(spark, base_dir).sales_with("product_subcategory"))


def margin_change_drivers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return margin_change_drivers(Models.at(spark, base_dir).sales_with("product_category"))


MARGIN_CHANGE_DRIVERS_SQL = with_warehouse("""
, cells AS (
  SELECT year(order_date) * 2 + CAST(month(order_date) > 6 AS INTEGER) AS half, coalesce(product_category, '-') AS category,
    CAST(coalesce(sum(order_line_revenue), 0) AS DOUBLE) AS revenue, CAST(coalesce(sum(order_line_profit), 0) AS DOUBLE) AS profit
  FROM fct_sales LEFT JOIN dim_product USING (product_key) GROUP BY ALL),
halves AS (SELECT half, sum(revenue) AS revenue, sum(profit) AS profit FROM cells GROUP BY half HAVING sum(revenue) <> 0),
pairs AS (
  SELECT n.half, 100 * n.profit / n.revenue AS margin_pct, 100 * o.profit / o.revenue AS previous_margin_pct,
    n.revenue AS all_new, o.revenue AS all_old
  FROM halves n JOIN halves o ON o.half = n.half - 1),
parts AS (
  SELECT p.half, coalesce(n.revenue, 0) / all_new - coalesce(o.revenue, 0) / all_old AS shift,
    CASE WHEN n.revenue <> 0 THEN 100 * n.profit / n.revenue END AS new,
    CASE WHEN o.revenue <> 0 THEN 100 * o.profit / o.revenue END AS old
  FROM pairs p CROSS JOIN (SELECT DISTINCT category FROM cells) c
  LEFT JOIN cells n ON n.half = p.half AND n.category = c.category
  LEFT JOIN cells o ON o.half = p.half - 1 AND o.category = c.category),
effects AS (SELECT half, coalesce(sum(shift * (coalesce(new, old) + coalesce(old, new)) / 2), 0) AS mix FROM parts GROUP BY half)
SELECT (half // 2) || '-H' || (half % 2 + 1) AS period, margin_pct, previous_margin_pct,
  CASE WHEN abs(mix) < 1e-6 THEN 0 ELSE mix END AS mix_effect,
  CASE WHEN abs(margin_pct - previous_margin_pct - mix) < 1e-6 THEN 0 ELSE margin_pct - previous_margin_pct - mix END AS within_effect
FROM pairs JOIN effects USING (half)
""")
