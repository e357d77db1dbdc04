"""Structured Streaming over arriving sales lines.

Sales lines are read as a file stream (each annual table, or any new file
matching the pattern, is a unit of arrival; tables of many part files arrive in
batches of about a table's size) with the declared raw schema.
Every query keeps its progress in a checkpoint folder, so a stopped query
restarts where it left off; sinks are written so that a replayed batch
replaces, never adds to, what it wrote before.

- ``stream_kpi_scorecard``: each batch appends its totals, and its priced
  lines reduced to one row per (customer, order), to two stores (one folder
  per batch id, overwritten on replay), then republishes the scorecard from
  them. Exact distinct counts of orders and customers need the whole history,
  so a store keeps it, at order rather than line granularity; sums do not, so
  they are never merged order by order.
- ``stream_daily_territory_revenue``: a stateful streaming aggregation by
  day and territory with no watermark, so lines however late update their
  day; the state is bounded by days x territories. Each batch republishes
  the complete table.
- ``stream_dedup_sales_lines``: ``dropDuplicates`` over every raw column
  keeps seen-line state in the checkpoint (so repeats are dropped across
  tables and restarts) and appends first-seen lines to a Parquet file sink,
  whose commit log makes the output exactly-once.
- ``stream_watermarked_daily_revenue``: daily revenue by event time with a
  lateness allowance; each day is emitted once, after the watermark passes
  it, and lines for closed days are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from fnmatch import fnmatch

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprocket.plans import marts, staging
from sprocket.plans.duck import duck_date
from sprocket.plans.marts import with_warehouse
from sprocket.plans.scorecard import (FCT_KPI_MASTER_SQL, KPI_TABLE_DESCRIPTION, line_totals, merge_order_partials,
                                      merge_totals, order_partials, scorecard_row)
from sprocket.sources.publish import Warehouse, fresh_folder
from sprocket.sources.schemas import SALES
from sprocket.sources.tables import RawTables

SALES_FILE_PATTERN = "sales_*.parquet"

# Columns of priced lines the scorecard reads.
_SCORECARD_LINE_COLUMNS = ("order_number", "customer_key", "order_date", "order_quantity",
                           "order_line_revenue", "order_line_cost", "order_line_profit")


def _files_per_table(spark: SparkSession, base_dir: str, pattern: str) -> int:
    """Part files that a table matching ``pattern`` has on average, rounded up; 1 if none has arrived yet."""
    try:
        files = spark.read.schema(SALES).parquet(f"{base_dir}/{pattern}").inputFiles()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 1
    tables = {next((part for part in file.split("/") if fnmatch(part, pattern)), file) for file in files}
    return max(1, -(-len(files) // max(1, len(tables))))


#: Partitions of the state of streams that keep a few rows per day. Each has a fixed cost in every batch.
DAY_STATE_PARTITIONS = 8

# State in RocksDB need not fit in the executors' memory.
_STORE = "spark.sql.streaming.stateStore"
_STATE_ON_DISK = {f"{_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
                  f"{_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
                  f"{_STORE}.rocksdb.boundedMemoryUsage": "true"}
_FEW_DAYS = {"spark.sql.shuffle.partitions": str(DAY_STATE_PARTITIONS)}


@contextmanager
def _started_with(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Give these settings to queries that start here; the session gets its own back."""
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _shuffle_partitions(spark: SparkSession) -> int:
    """The session's number, for lines that are joined in a query whose state has fewer partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def read_sales_stream(spark: SparkSession, base_dir: str, pattern: str = SALES_FILE_PATTERN,
                      files_per_batch: int | None = None) -> DataFrame:
    """Raw sales lines as a stream: all tables under ``base_dir`` matching
    ``pattern``, each a single file or a folder of part files.

    A batch takes as many files as a table has on average, unless
    ``files_per_batch`` is given. Each batch has a fixed cost, so their number
    must not grow with the number of part files.
    """
    return (spark.readStream.schema(SALES)
            .option("maxFilesPerTrigger", files_per_batch or _files_per_table(spark, base_dir, pattern))
            .parquet(f"{base_dir}/{pattern}"))


def _run(writer, checkpoint: str, stop_after_batches: int | None = None):
    """Start a query and run it until the available input is processed.

    ``stop_after_batches`` stops it early (used to exercise restarts).
    """
    if stop_after_batches is None:
        q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    q = writer.option("checkpointLocation", checkpoint).trigger(processingTime="0 seconds").start()
    while True:
        progress = q.recentProgress
        if len([p for p in progress if p.get("numInputRows", 0) > 0]) >= stop_after_batches:
            break
        q.awaitTermination(0.2)
    q.stop()
    return q


def stream_kpi_scorecard(spark: SparkSession, base_dir: str, root: str,
                         stop_after_batches: int | None = None) -> DataFrame:
    """Keep the all-time scorecard current while sales lines stream in.

    ``root`` holds the checkpoint, the line store and the published
    scorecard; rerunning with the same ``root`` resumes.
    """
    raw = RawTables(spark, base_dir)
    products = staging.stg_product(raw.table("products"))
    returns = marts.price_returns(staging.stg_return(raw.table("returns_data")), products)
    wh = Warehouse(spark, f"{root}/warehouse")
    store, totals = f"{root}/scorecard_order_partials", f"{root}/scorecard_totals"

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        priced = marts.fct_sales(staging.stage_sales_lines(batch), products).select(*_SCORECARD_LINE_COLUMNS)
        order_partials(priced).write.mode("overwrite").parquet(f"{store}/batch_id={batch_id}")
        line_totals(priced).write.mode("overwrite").parquet(f"{totals}/batch_id={batch_id}")
        seen = spark.read.parquet(store)
        row = scorecard_row(merge_totals(spark.read.parquet(totals)), seen, merge_order_partials(seen), returns)
        wh.publish("fct_kpi_master", row, description=KPI_TABLE_DESCRIPTION)

    writer = read_sales_stream(spark, base_dir).writeStream.foreachBatch(publish_batch)
    _run(writer, f"{root}/checkpoints/scorecard", stop_after_batches)
    return wh.read("fct_kpi_master")


def stream_daily_territory_revenue(spark: SparkSession, base_dir: str, root: str,
                                   stop_after_batches: int | None = None) -> DataFrame:
    """Daily lines, units and revenue per territory, updated by late lines."""
    raw = RawTables(spark, base_dir)
    products = raw.table("products").select(F.col("productkey").alias("product_key"),
                                            F.col("productprice").alias("product_price"),
                                            F.col("productcost").alias("product_cost"))
    lines = marts.price_lines(staging.stage_sales_lines(read_sales_stream(spark, base_dir)), products,
                              partitions=_shuffle_partitions(spark))
    daily = lines.groupBy("order_date", "territory_key").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("order_quantity").cast("bigint").alias("units"),
        F.sum("order_line_revenue").cast("decimal(38,2)").alias("revenue"))
    wh = Warehouse(spark, f"{root}/warehouse")

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        wh.publish("daily_territory_revenue", batch)

    writer = daily.writeStream.outputMode("complete").foreachBatch(publish_batch)
    with _started_with(spark, _FEW_DAYS):
        _run(writer, f"{root}/checkpoints/daily_territory", stop_after_batches)
    return wh.read("daily_territory_revenue")


_RAW_SALES_COLUMNS = [f.name for f in SALES.fields]


def stream_dedup_sales_lines(spark: SparkSession, base_dir: str, root: str,
                             stop_after_batches: int | None = None) -> DataFrame:
    """First-seen raw lines, typed by the staging rules, appended exactly once."""
    unique = read_sales_stream(spark, base_dir).dropDuplicates(_RAW_SALES_COLUMNS)
    out = f"{root}/unique_sales_lines"
    writer = staging.stage_sales_lines(unique).writeStream.format("parquet").option("path", out)
    with _started_with(spark, _STATE_ON_DISK):  # every line seen is kept
        _run(writer, f"{root}/checkpoints/dedup", stop_after_batches)
    return spark.read.parquet(out)


def stream_watermarked_daily_revenue(spark: SparkSession, base_dir: str, root: str,
                                     lateness: str = "7 days",
                                     stop_after_batches: int | None = None) -> DataFrame:
    """Daily revenue closed after ``lateness``; lines for closed days are dropped."""
    raw = RawTables(spark, base_dir)
    products = raw.table("products").select(F.col("productkey").alias("product_key"),
                                            F.col("productprice").alias("product_price"),
                                            F.col("productcost").alias("product_cost"))
    typed = staging.stage_sales_lines(read_sales_stream(spark, base_dir)).withColumn(
        "event_time", F.col("order_date").cast("timestamp")).withWatermark("event_time", lateness)
    lines = marts.price_lines(typed, products, partitions=_shuffle_partitions(spark))
    daily = lines.groupBy(F.window("event_time", "1 day")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("order_quantity").cast("bigint").alias("units"),
        F.sum("order_line_revenue").cast("decimal(38,2)").alias("revenue"))
    out = f"{root}/watermarked_daily_revenue"
    writer = daily.select(F.col("window.start").cast("date").alias("order_date"), "lines", "units", "revenue") \
        .writeStream.outputMode("append").format("parquet").option("path", out)
    with _started_with(spark, _FEW_DAYS):
        _run(writer, f"{root}/checkpoints/watermarked", stop_after_batches)
    return spark.read.parquet(out)


# Jobs over a folder of raw tables: each run starts a fresh stream state.

def stream_kpi_scorecard_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return stream_kpi_scorecard(spark, base_dir, fresh_folder(spark, "stream-scorecard"))


def stream_daily_territory_revenue_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return stream_daily_territory_revenue(spark, base_dir, fresh_folder(spark, "stream-daily"))


def stream_dedup_sales_lines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return stream_dedup_sales_lines(spark, base_dir, fresh_folder(spark, "stream-dedup"))


def stream_watermarked_daily_revenue_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return stream_watermarked_daily_revenue(spark, base_dir, fresh_folder(spark, "stream-watermark"))


# DuckDB statements (DuckDB) for the final state of each stream ----------------

STREAM_KPI_SCORECARD_SQL = FCT_KPI_MASTER_SQL

STREAM_DAILY_TERRITORY_REVENUE_SQL = with_warehouse("""
SELECT order_date, territory_key, CAST(count(*) AS BIGINT) AS lines, CAST(sum(order_quantity) AS BIGINT) AS units,
  CAST(sum(order_line_revenue) AS DECIMAL(38,2)) AS revenue
FROM fct_sales GROUP BY 1, 2
""")

STREAM_DEDUP_SALES_LINES_SQL = f"""
SELECT CAST(orderdate AS DATE) AS order_date, {duck_date('stockdate')} AS stock_date,
  trim(ordernumber) AS order_number, CAST(orderlineitem AS INTEGER) AS order_line_item,
  CAST(productkey AS BIGINT) AS product_key, CAST(customerkey AS BIGINT) AS customer_key,
  CAST(territorykey AS INTEGER) AS territory_key, CAST(orderquantity AS INTEGER) AS order_quantity
FROM (SELECT DISTINCT * FROM ({staging.RAW_SALES_UNION_SQL}) u) d
"""
