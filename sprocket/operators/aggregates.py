"""Generic aggregate operators used to build scorecards and reports.

All are ordinary ``agg`` expressions, so Spark combines them map-side before
any shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sprocket.functions.measures import exact_ratio


def global_totals(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: the sum of each column (NULLs skipped) and the row count.

    Empty input still gives one row, with NULL sums and a count of 0.
    """
    return df.agg(*[F.sum(c).alias(f"sum_{c}") for c in cols], F.count(F.lit(1)).alias("rows"))


def distinct_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: the exact number of distinct non-NULL values of each column."""
    return df.agg(*[F.count_distinct(c).alias(f"distinct_{c}") for c in cols])


def conditional_distinct(key: str, condition: Column) -> Column:
    """Exact count of distinct keys among rows meeting ``condition``."""
    return F.count_distinct(F.when(condition, F.col(key)))


def value_range(df: DataFrame, col: str) -> DataFrame:
    """One row: the smallest and largest non-NULL value."""
    return df.agg(F.min(col).alias(f"min_{col}"), F.max(col).alias(f"max_{col}"))


def line_weighted_average(df: DataFrame, key: str, value: str, scale: int = 2) -> DataFrame:
    """Mean, over detail rows with a non-NULL key, of their group's total ``value``.

    Equal to joining each group's total back onto its rows and averaging,
    but computed from one row per group: sum(rows x total) / sum(rows) over
    groups whose total is not NULL, rounded exactly to 2 places.
    """
    groups = df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.sum(value).alias("_total"), F.count(F.lit(1)).alias("_rows"))
    known = F.col("_total").isNotNull()
    agg = groups.agg(F.sum(F.when(known, F.col("_total") * F.col("_rows"))).alias("_num"),
                     F.sum(F.when(known, F.col("_rows"))).alias("_den"))
    return agg.select(exact_ratio("_num", "_den", num_scale=scale).alias(f"weighted_avg_{value}"))


def ratio_of_aggregates(df: DataFrame, num: Column, den: Column, factor: int = 1,
                        num_scale: int = 0, den_scale: int = 0) -> DataFrame:
    """One row: factor x aggregate / aggregate, exact to 2 places (NULL on zero)."""
    return df.agg(num.alias("_n"), den.alias("_d")).select(
        exact_ratio("_n", "_d", factor, num_scale, den_scale).alias("ratio"))


def attach_group_stats(df: DataFrame, key: str, aggs: Mapping[str, Column]) -> DataFrame:
    """Join per-key aggregates back onto every row; a NULL key matches nothing."""
    stats = df.where(F.col(key).isNotNull()).groupBy(key).agg(*[c.alias(n) for n, c in aggs.items()])
    return df.join(stats, key, "left")
