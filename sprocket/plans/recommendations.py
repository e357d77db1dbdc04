"""Ten products for each buyer that they have not bought yet, likeliest next purchase first.

What similar customers bought counts by product subcategory: a product's
number of buyers is weighted by how much more often customers with this
buyer's subcategories also buy from the product's own. Subcategories are few,
so the weights are a small table, no customer can take part in more pairs than
it has, and buyers with the same subcategories share one ranking of popular
products, from which each takes the first that it has not bought.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprocket.operators.ordering import gapless_row_ids
from sprocket.operators.relational import lookup_join, repeat_rows
from sprocket.plans.models import Models
from sprocket.sources.publish import fresh_folder

#: Popular products weighed for a buyer, besides as many as the buyer has bought.
DEPTH = 50
#: Customers that a pair of subcategories is given on top, bought as expected by chance, so that rare pairs weigh little.
_PRIOR = 20.0
_JUDGED_DAYS = 29


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def subcategory_lifts(bought: DataFrame) -> DataFrame:
    """had, wants, lift: how much more often than by chance buyers of `had` also buy (another product) from `wants`.

    ``bought`` has one row per customer and product, with its subcategory in ``shelf``.
    """
    shelves = bought.groupBy("customer_key", "shelf").agg(F.count(F.lit(1)).alias("products"))
    buyers = shelves.groupBy("shelf").agg(F.count(F.lit(1)).alias("buyers"))
    total = shelves.agg(F.count_distinct("customer_key").alias("everyone"))
    pairs = (shelves.select("customer_key", F.col("shelf").alias("had"), "products")
             .join(shelves.select("customer_key", F.col("shelf").alias("wants")), "customer_key")
             .groupBy("had", "wants").agg(F.count_if((F.col("had") != F.col("wants")) | (F.col("products") > 1)).alias("both")))
    chance = F.col("had_buyers") * F.col("buyers") / F.col("everyone")
    return (buyers.select(F.col("shelf").alias("had"), F.col("buyers").alias("had_buyers"))
            .crossJoin(F.broadcast(buyers.withColumnRenamed("shelf", "wants"))).crossJoin(F.broadcast(total))
            .join(pairs, ["had", "wants"], "left")
            .select("had", "wants", ((F.coalesce("both", F.lit(0)) + _PRIOR) / (chance + _PRIOR)).alias("lift")))


def recommend_products(stg_sales: DataFrame, products: DataFrame, customers: DataFrame, cut_off: dt.date | None = None,
                       count: int = 10) -> DataFrame:
    """``count`` products per registered buyer, from lines before ``cut_off`` alone.

    By default the last 29 days before the last order are kept back, so they
    can judge the result. Buyers get fewer products only if fewer are left
    that they have not bought.
    """
    if cut_off is None:
        last = stg_sales.agg(F.max("order_date")).first()[0]
        cut_off = (last or dt.date.max) - dt.timedelta(days=_JUDGED_DAYS)
    registered = customers.select("customer_key").where("customer_key is not null").distinct()
    catalogue = products.select("product_key", F.coalesce("product_subcategory_key", F.lit(-1)).alias("shelf"), F.lit(True).alias("known"))
    lines = stg_sales.where(F.col("order_date") < F.lit(cut_off)).select("customer_key", "product_key").distinct()
    every = lookup_join(lines, catalogue, "product_key", ["shelf", "known"])
    bought = _stored(every.join(registered, "customer_key", "left_semi"), "purchases")
    known = bought.where("known")

    popular = every.where("known").groupBy("product_key", "shelf").agg(F.count("customer_key").alias("buyers"))
    places = gapless_row_ids(popular, [F.desc("buyers"), F.col("product_key").asc()], "place")
    buyers = bought.groupBy("customer_key").agg(
        F.sort_array(F.collect_set("shelf")).alias("shelves"), (F.count("known") + DEPTH).alias("wanted"))
    deepest = buyers.agg(F.max("wanted")).first()[0] or 0
    places = _stored(places.where(F.col("place") <= deepest), "popular-products")

    weights = (buyers.select("shelves").distinct().select("shelves", F.explode("shelves").alias("had"))
               .join(F.broadcast(subcategory_lifts(known)), "had")  # as many rows as there are pairs of subcategories
               .groupBy("shelves", "wants").agg(F.avg("lift").alias("lift"))
               .groupBy("shelves").agg(F.map_from_entries(F.collect_list(F.struct("wants", "lift"))).alias("weights")))
    # a ranking is at most twice as long as its buyers need
    depth = F.pow(F.lit(2), F.ceil(F.log2("wanted"))).cast("bigint")
    taken = (lookup_join(known.select("customer_key", "product_key"), places, "product_key", ["place"]).where("place is not null")
             .groupBy("customer_key").agg(F.collect_list("place").alias("taken")))
    buyers = buyers.withColumn("depth", depth).join(taken, "customer_key", "left")
    # joined and grouped by the same key, so that the ranked rows stay where they are
    tastes = buyers.select("shelves", "depth").distinct().join(weights, "shelves", "left").withColumn("repeats", F.col("depth"))
    score = F.col("buyers") * F.coalesce(F.col("weights")[F.col("shelf")], F.lit(1.0))
    ranked = (lookup_join(repeat_rows(tastes, "repeats").withColumnRenamed("copy", "place"), places, "place", ["shelf", "buyers"])
              .where("buyers is not null").select("shelves", "depth", F.struct((-score).alias("order"), "place").alias("offer"))
              .groupBy("shelves", "depth").agg(F.sort_array(F.collect_list("offer"))["place"].alias("offers")))
    left = F.array_except(F.filter("offers", lambda place: place <= F.col("wanted")), F.coalesce("taken", F.array().cast("array<bigint>")))
    best = buyers.join(ranked, ["shelves", "depth"]).select("customer_key", F.posexplode(F.slice(left, 1, count)).alias("before", "place"))
    return lookup_join(best, places, "place", ["product_key"]).select("customer_key", (F.col("before") + 1).alias("rank"), "product_key")


def product_recommendations_job(spark: SparkSession, base_dir: str, cut_off: dt.date | None = None) -> DataFrame:
    m = Models.at(spark, base_dir)
    return recommend_products(m.stg_sales, m.stg_product, m.stg_customer, cut_off)
