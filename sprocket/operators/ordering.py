"""Distributed numbering: gapless row ids without a single-partition window.

``row_number()`` over a window with no partition moves every row into one
task. Here the rows are range-partitioned on the sort key instead (Spark
samples the key to pick balanced bounds), sorted within each partition, and
numbered by their position inside the partition. A tiny table with one row
per partition turns positions into global ids. A unique tie-breaker taken at
scan time lets the range partitioner split even a run of identical keys, so a
hot key cannot pile up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sprocket.sources.publish import fresh_folder

# monotonically_increasing_id keeps the partition index in the upper 31 bits
# and the row's position within the partition in the lower 33.
_POSITION_BITS = 33


def gapless_row_ids(df: DataFrame, order_by: Sequence[Column], id_col: str,
                    num_partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = 1..N in the order of ``order_by``; rows tied on the
    whole key get their ids in an unspecified but repeatable order."""
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tie = "_sprocket_scan_id"
    keys = list(order_by) + [F.col(tie)]
    ranged = (
        df.withColumn(tie, F.monotonically_increasing_id())
        .repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_sprocket_mid", F.monotonically_increasing_id())
        .withColumn("_sprocket_part", F.shiftright("_sprocket_mid", _POSITION_BITS))
        .withColumn("_sprocket_pos", F.col("_sprocket_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)))
    )
    # Places are stored before they are counted: counts and ids then come from
    # the same placement, however often the rows are read.
    path = fresh_folder(spark, "numbered")
    ranged.write.parquet(path)
    ranged = spark.read.schema(ranged.schema).parquet(path)
    # One row per partition: bounded by the partition count, so it is safe
    # to order without a partition key and to broadcast.
    offsets = (
        ranged.groupBy("_sprocket_part").agg(F.count(F.lit(1)).alias("_sprocket_rows"))
        .withColumn(
            "_sprocket_offset",
            F.coalesce(
                F.sum("_sprocket_rows").over(
                    Window.orderBy("_sprocket_part").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select("_sprocket_part", "_sprocket_offset")
    )
    out = ranged.join(F.broadcast(offsets), "_sprocket_part").withColumn(
        id_col, (F.col("_sprocket_offset") + F.col("_sprocket_pos") + F.lit(1)).cast("bigint")
    )
    return out.drop(tie, "_sprocket_mid", "_sprocket_part", "_sprocket_pos", "_sprocket_offset")


def rank_within_groups(df: DataFrame, group_cols: Sequence[str], value_col: str,
                       tie_col: str, rank_col: str,
                       num_partitions: int | None = None) -> DataFrame:
    """Competition rank (1 + rows in the group with a strictly higher value)
    of ``value_col`` descending within each group; NULL values get NULL.
    Without ``group_cols`` all rows are one group.

    Works when a group is far larger than one task: rows are numbered
    globally in (group, value desc, tie) order with ``gapless_row_ids``; a
    row's rank is the first id of its (group, value) run minus the first id
    of its group, plus one. Both "first id" tables come from partial
    (map-side combined) aggregation, so a huge group adds one row per task to
    the shuffle, not its whole size.
    """
    ranked_part = df.where(F.col(value_col).isNotNull())
    order = [F.col(c).asc_nulls_first() for c in group_cols] + [
        F.col(value_col).desc(), F.col(tie_col).asc_nulls_first()]
    numbered = gapless_row_ids(ranked_part, order, "_sprocket_gid", num_partitions)
    group_start = numbered.groupBy(*group_cols).agg(F.min("_sprocket_gid").alias("_sprocket_gstart"))
    run_start = numbered.groupBy(*group_cols, value_col).agg(F.min("_sprocket_gid").alias("_sprocket_rstart"))
    if group_cols:
        ranked = (
            numbered.join(group_start, [numbered[c].eqNullSafe(group_start[c]) for c in group_cols], "left")
            .select(numbered["*"], group_start["_sprocket_gstart"])
        )
    else:
        ranked = numbered.crossJoin(F.broadcast(group_start))  # one row
    cond = [ranked[c].eqNullSafe(run_start[c]) for c in group_cols] + [ranked[value_col] == run_start[value_col]]
    ranked = ranked.join(run_start, cond, "left").select(
        ranked["*"], run_start["_sprocket_rstart"])
    ranked = ranked.withColumn(
        rank_col, (F.col("_sprocket_rstart") - F.col("_sprocket_gstart") + F.lit(1)).cast("int")
    ).drop("_sprocket_gid", "_sprocket_gstart", "_sprocket_rstart")
    unranked = df.where(F.col(value_col).isNull()).withColumn(rank_col, F.lit(None).cast("int"))
    return ranked.unionByName(unranked)


def surrogate_key(df: DataFrame, order_by: Sequence[Column], name: str) -> DataFrame:
    """Gapless 1..N surrogate key in the given order (see ``gapless_row_ids``)."""
    return gapless_row_ids(df, order_by, name)
