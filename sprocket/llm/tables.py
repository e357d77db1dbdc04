"""Reading corpus tables and storing intermediate ones."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sprocket.sources.publish import fresh_folder


def corpus_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


@contextmanager
def _shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each statement as it ends, not when its plan is garbage collected."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a frame to the shared folder and read it back.

    Later steps then start from the stored rows: they are computed once, and
    a lost executor costs no more than the steps after this one. What was
    shuffled on the way is not needed again, so its disk space is freed.
    """
    path = fresh_folder(df.sparkSession, purpose)
    with _shuffles_freed(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remainder(doc_id: Column, divisor: int) -> Column:
    """crc32 of the id's decimal digits modulo `divisor`: a fixed way to hold documents out."""
    return F.crc32(doc_id.cast("string")) % divisor


def let(value: Column, body) -> Column:
    """`body(value)` with the value computed once per row, even where the body uses it in a loop."""
    return F.transform(F.array(value), body)[0]
