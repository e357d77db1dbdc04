"""Reading raw source tables and staging views.

Every raw table is read with its declared schema (``schemas.py``); the
reader never infers types. Each table is one Parquet dataset under a base
folder, ``<base>/<name>.parquet``, which may be a single file or a folder of
part files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprocket.sources.schemas import SALES, SALES_SHARDS, schema_for


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def source_scan(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table by its logical name with the declared schema."""
    return spark.read.schema(schema_for(name)).parquet(table_path(base_dir, name))


def union_shards(*shards: DataFrame) -> DataFrame:
    """UNION ALL of tables that share one schema; duplicates are kept."""
    if not shards:
        raise ValueError("union_shards needs at least one table")
    return reduce(DataFrame.unionByName, shards)


def balance_input(df: DataFrame) -> DataFrame:
    """Spread an under-partitioned scan over all cores before per-row work.

    A scan yields one task per file split; a few large unsplittable files
    would leave most cores idle through the per-row cleaning that follows.
    Only when the scan has fewer partitions than the cluster's default
    parallelism are rows redistributed (round robin); a scan of many files
    is left alone, so there is no extra shuffle at scale.
    """
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (remote clients) keep the scan as is
        return df
    if current < target:
        return df.repartition(target)
    return df


def read_sales_shards(
    spark: SparkSession,
    base_dir: str,
    shards: tuple[str, ...] | list[str] = SALES_SHARDS,
    tag_column: str | None = None,
) -> DataFrame:
    """Scan and union the annual sales tables.

    With ``tag_column`` each line carries the name of the table it arrived in,
    which the shard-level reports need; the warehouse models never see it.
    """
    parts = []
    for name in shards:
        df = spark.read.schema(SALES).parquet(table_path(base_dir, name))
        if tag_column:
            df = df.withColumn(tag_column, F.lit(name))
        parts.append(df)
    return balance_input(union_shards(*parts))


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a relation as an unstored (temporary) view; no rows move."""
    df.createOrReplaceTempView(name)
    return df


class RawTables:
    """Lazy access to the raw tables under one base folder."""

    def __init__(self, spark: SparkSession, base_dir: str,
                 sales_shards: tuple[str, ...] | list[str] = SALES_SHARDS):
        self.spark = spark
        self.base_dir = base_dir
        self.sales_shards = tuple(sales_shards)

    def table(self, name: str) -> DataFrame:
        df = source_scan(self.spark, self.base_dir, name)
        # Customers and sales lines carry the heavy per-row cleaning.
        if name == "customers" or name.startswith("sales_"):
            df = balance_input(df)
        return df

    def sales(self, tag_column: str | None = None) -> DataFrame:
        return read_sales_shards(self.spark, self.base_dir, self.sales_shards, tag_column)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)
