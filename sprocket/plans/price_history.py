"""What each product cost over time, and sales valued at the prices of their day.

Product lists arrive as full snapshots. The history is a stored table of
versions: the price and cost of a product from the list that brought them
until the next list that changes them or lacks the product. A list describes
the time from its own date to the next list's. Taking it in replaces exactly
that time, so a list may be repeated, corrected or arrive late.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sprocket.operators.relational import lookup_join
from sprocket.plans.marts import value_lines, with_margin
from sprocket.sources.publish import Warehouse

HISTORY, LISTS = "product_price_history", "product_lists"
_VALUES = ("product_cost", "product_price")
_VERSION = "product_key bigint, product_cost decimal(18,2), product_price decimal(18,2), valid_from date, valid_to date"


def merge_versions(pieces: DataFrame) -> DataFrame:
    """Join versions of a product that follow each other without a gap or a change (NULL equals NULL)."""
    by_product = Window.partitionBy("product_key").orderBy("valid_from")
    before = lambda c: F.lag(c).over(by_product)
    goes_on = F.col("valid_from").eqNullSafe(before("valid_to"))
    for value in _VALUES:
        goes_on &= F.col(value).eqNullSafe(before(value))
    numbered = pieces.withColumn("_begins", (~goes_on).cast("int")).withColumn("_version", F.sum("_begins").over(by_product))
    return numbered.groupBy("product_key", "_version", *_VALUES).agg(
        F.min("valid_from").alias("valid_from"), F.max_by("valid_to", "valid_from").alias("valid_to")
    ).select("product_key", *_VALUES, "valid_from", "valid_to")


def replace_period(history: DataFrame, products: DataFrame, start: dt.date, end: dt.date | None) -> DataFrame:
    """The history with the days from ``start`` up to ``end`` (None: open) as ``products`` has them.

    ``products`` has product_key, product_cost and product_price. Repeated rows
    count once; of different rows for one product the lowest cost, then price,
    counts, and rows without a key are left out.
    """
    start_, end_ = F.lit(start).cast("date"), F.lit(end).cast("date")
    earlier = history.where(F.col("valid_from") < start_).withColumn("valid_to", F.least("valid_to", start_))
    listed = (products.where(F.col("product_key").isNotNull()).groupBy("product_key").agg(F.min(F.struct(*_VALUES)).alias("v"))
              .select("product_key", "v.*", start_.alias("valid_from"), end_.alias("valid_to")))
    pieces = earlier.unionByName(listed)
    if end is not None:
        later = history.where(F.col("valid_to").isNull() | (F.col("valid_to") > end_))
        pieces = pieces.unionByName(later.withColumn("valid_from", F.greatest("valid_from", end_)))
    return merge_versions(pieces)


def take_in_product_list(wh: Warehouse, products: DataFrame, listed_on: dt.date) -> DataFrame:
    """Update the stored history with the product list of a day; returns the history."""
    spark = wh.spark
    known = set() if wh.current(LISTS) is None else {r.listed_on for r in wh.read(LISTS).collect()}  # one row per list
    history = spark.createDataFrame([], _VERSION) if wh.current(HISTORY) is None else wh.read(HISTORY)
    following = min((d for d in known if d > listed_on), default=None)
    # the day is noted first: if the update stops here, taking in the list again completes it
    if listed_on not in known:
        wh.publish(LISTS, spark.createDataFrame([(d,) for d in sorted(known | {listed_on})], "listed_on date").coalesce(1))
    wh.publish(HISTORY, replace_period(history, products, listed_on, following))
    return wh.read(HISTORY)


def sales_at_period_price(stg_sales: DataFrame, history: DataFrame) -> DataFrame:
    """The sales fact, each line valued at the price and cost its product had on the order date.

    Lines of a product that no list has on that day stay, with NULL measures.
    A product's versions travel as one row, so a line can't be multiplied, and
    the lookup spreads the lines of a hot product like that of the sales fact.
    """
    values = (*_VALUES, "product_margin_pct")
    versions = with_margin(history).groupBy("product_key").agg(F.collect_list(F.struct("valid_from", "valid_to", *values)).alias("versions"))
    day = F.col("order_date")
    valid = F.get(F.filter("versions", lambda v: (v.valid_from <= day) & (v.valid_to.isNull() | (v.valid_to > day))), F.lit(0))
    lines = lookup_join(stg_sales, versions, "product_key", ["versions"]).withColumn("version", valid)
    return value_lines(lines.withColumns({value: F.col("version")[value] for value in values}))
