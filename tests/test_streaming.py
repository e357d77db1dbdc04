"""Streams reach the batch answer, also when stopped and restarted."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sprocket.plans.models import Models
from sprocket.plans.scorecard import fct_kpi_master
from sprocket.plans.staging import stage_sales_lines
from sprocket.streaming import sales_stream


def test_scorecard_stream_after_restart(spark, small_dir, scratch_dir):
    sales_stream.stream_kpi_scorecard(spark, small_dir, scratch_dir, stop_after_batches=1)
    got = sales_stream.stream_kpi_scorecard(spark, small_dir, scratch_dir).collect()
    m = Models.at(spark, small_dir)
    assert got == fct_kpi_master(m.fct_sales, m.fct_returns).collect()


def test_daily_territory_stream(spark, small_dir, scratch_dir):
    got = sales_stream.stream_daily_territory_revenue(spark, small_dir, scratch_dir)
    m = Models.at(spark, small_dir)
    want = m.fct_sales.groupBy("order_date", "territory_key").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("order_quantity").cast("bigint").alias("units"),
        F.sum("order_line_revenue").cast("decimal(38,2)").alias("revenue"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_dedup_stream_after_restart(spark, small_dir, scratch_dir):
    sales_stream.stream_dedup_sales_lines(spark, small_dir, scratch_dir, stop_after_batches=1)
    got = sales_stream.stream_dedup_sales_lines(spark, small_dir, scratch_dir)
    want = stage_sales_lines(Models.at(spark, small_dir).raw.sales().distinct())
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_watermarked_stream_counts_each_day_once(spark, small_dir, scratch_dir):
    got = sales_stream.stream_watermarked_daily_revenue(spark, small_dir, scratch_dir)
    assert got.count() == got.select("order_date").distinct().count()
    total = Models.at(spark, small_dir).fct_sales.count()
    assert 0 < got.agg(F.sum("lines")).first()[0] <= total


def test_stream_reads_tables_stored_as_folders(spark, small_dir, scratch_dir):
    raw = Models.at(spark, small_dir).raw
    for name in raw.sales_shards:
        raw.table(name).repartition(3).write.parquet(f"{scratch_dir}/in/{name}.parquet")
    stream = sales_stream.read_sales_stream(spark, f"{scratch_dir}/in")
    query = (stream.writeStream.format("parquet").option("path", f"{scratch_dir}/out")
             .option("checkpointLocation", f"{scratch_dir}/state").trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.read.parquet(f"{scratch_dir}/out").count() == raw.sales().count()


@pytest.fixture()
def parts_dir(spark, small_dir, scratch_dir) -> str:
    """The tables of sales streams, each sales table as a folder of four part files."""
    raw = Models.at(spark, small_dir).raw
    for name in raw.sales_shards:
        raw.table(name).repartition(4).write.parquet(f"{scratch_dir}/in/{name}.parquet")
    for name in ("products", "returns_data"):
        raw.table(name).write.parquet(f"{scratch_dir}/in/{name}.parquet")
    return f"{scratch_dir}/in"


def batches_with_lines(checkpoint: str) -> int:
    """Batches that took files; one more may only close what the watermark has passed."""
    return sum(not name.startswith(".") for name in os.listdir(f"{checkpoint}/sources/0"))


def test_daily_stream_takes_a_table_of_part_files_per_batch(spark, small_dir, parts_dir, scratch_dir):
    got = sales_stream.stream_daily_territory_revenue(spark, parts_dir, f"{scratch_dir}/out")
    assert batches_with_lines(f"{scratch_dir}/out/checkpoints/daily_territory") == 3
    assert got.agg(F.sum("lines")).first()[0] == Models.at(spark, small_dir).raw.sales().count()


def test_seen_lines_are_kept_on_disk(spark, small_dir, parts_dir, scratch_dir):
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    got = sales_stream.stream_dedup_sales_lines(spark, parts_dir, f"{scratch_dir}/out")
    with open(f"{scratch_dir}/out/checkpoints/dedup/offsets/0", encoding="utf-8") as offsets:
        assert "RocksDBStateStoreProvider" in offsets.read()
    assert batches_with_lines(f"{scratch_dir}/out/checkpoints/dedup") == 3
    assert got.count() == Models.at(spark, small_dir).raw.sales().distinct().count()
    assert spark.conf.get(name) == before


def test_scorecard_is_not_rebuilt_for_every_part_file(spark, small_dir, parts_dir, scratch_dir):
    got = sales_stream.stream_kpi_scorecard(spark, parts_dir, f"{scratch_dir}/out").collect()
    assert batches_with_lines(f"{scratch_dir}/out/checkpoints/scorecard") == 3
    m = Models.at(spark, small_dir)
    assert got == fct_kpi_master(m.fct_sales, m.fct_returns).collect()


def test_scorecard_sums_are_not_merged_order_by_order(spark, small_dir, parts_dir, scratch_dir):
    sales_stream.stream_kpi_scorecard(spark, parts_dir, f"{scratch_dir}/out")
    orders = spark.read.parquet(f"{scratch_dir}/out/scorecard_order_partials")
    assert set(orders.columns) == {"customer_key", "order_number", "lines", "revenue", "batch_id"}
    totals = spark.read.parquet(f"{scratch_dir}/out/scorecard_totals")
    assert totals.count() == 3
    assert totals.agg(F.sum("lines")).first()[0] == Models.at(spark, small_dir).raw.sales().count()


def test_watermarked_stream_takes_a_table_of_part_files_per_batch(spark, parts_dir, scratch_dir):
    got = sales_stream.stream_watermarked_daily_revenue(spark, parts_dir, f"{scratch_dir}/out")
    assert batches_with_lines(f"{scratch_dir}/out/checkpoints/watermarked") == 3
    assert 0 < got.count() == got.select("order_date").distinct().count()


@pytest.mark.parametrize("stream, checkpoint", [("stream_watermarked_daily_revenue", "watermarked"),
                                                ("stream_daily_territory_revenue", "daily_territory")])
def test_state_of_days_has_few_partitions(spark, small_dir, scratch_dir, stream, checkpoint):
    run = getattr(sales_stream, stream)
    want = run(spark, small_dir, f"{scratch_dir}/plain")
    changed = {"spark.sql.shuffle.partitions": "20", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        got = run(spark, small_dir, f"{scratch_dir}/joined")  # here the lines are shuffled to meet their prices
        assert spark.conf.get("spark.sql.shuffle.partitions") == "20"
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    stores = [name for name in os.listdir(f"{scratch_dir}/joined/checkpoints/{checkpoint}/state/0") if name.isdigit()]
    assert len(stores) == sales_stream.DAY_STATE_PARTITIONS
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)
