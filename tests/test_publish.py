"""Publishing: atomic versions, segments, builds, reruns and added years."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from sprocket.plans import build, marts, staging
from sprocket.plans.models import Models
from sprocket.sources.publish import Warehouse, new_version_id
from sprocket.sources.tables import RawTables


def test_publish_read_and_replace(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    wh.publish("t", spark.range(5), description="five rows")
    assert wh.read("t").count() == 5 and wh.description("t") == "five rows"
    wh.publish("t", spark.range(3))
    assert wh.read("t").count() == 3


def test_unreferenced_folder_is_never_read(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    wh.publish("t", spark.range(4))
    # a write that stopped before its commit leaves rows nobody resolves
    spark.range(100).write.parquet(f"{scratch_dir}/t/v={new_version_id()}/segment=all")
    assert wh.read("t").count() == 4


def test_segments_replace_by_name(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    wh.publish_segments("s", {"a": spark.range(2), "b": spark.range(3)})
    wh.put_segment("s", "c", spark.range(4))
    wh.put_segment("s", "c", spark.range(4))
    assert wh.read("s").count() == 9


def test_build_counts_and_rebuild(spark, small_dir, scratch_dir):
    raw = RawTables(spark, small_dir)
    wh = Warehouse(spark, scratch_dir)
    counts = {r.table_name: r.row_count for r in build.build_warehouse(raw, wh).collect()}
    m = Models(raw)
    assert counts["dim_customer"] == raw.table("customers").count()
    assert counts["fct_sales"] == raw.sales().count()
    assert counts["fct_kpi_master"] == 1
    first = wh.read("fct_sales").collect()
    build.build_warehouse(raw, wh)
    assert sorted(wh.read("fct_sales").collect()) == sorted(first)
    assert sorted(wh.read("fct_sales").collect()) == sorted(m.fct_sales.collect())
    assert wh.description("fct_kpi_master")


def test_add_sales_year_matches_full_build(spark, small_dir, scratch_dir):
    part = Warehouse(spark, os.path.join(scratch_dir, "part"))
    build.build_warehouse(RawTables(spark, small_dir, ("sales_2015", "sales_2016")), part)
    full_raw = RawTables(spark, small_dir)
    build.add_sales_table(full_raw, part, "sales_2017")
    build.add_sales_table(full_raw, part, "sales_2017")
    full = Warehouse(spark, os.path.join(scratch_dir, "full"))
    build.build_warehouse(full_raw, full)
    assert sorted(part.read("fct_sales").collect()) == sorted(full.read("fct_sales").collect())
    assert part.read("fct_kpi_master").collect() == full.read("fct_kpi_master").collect()


def test_return_ids_survive_repartitioning(spark, small_dir):
    raw = RawTables(spark, small_dir)
    products = staging.stg_product(raw.table("products"))
    a = marts.fct_returns(staging.stg_return(raw.table("returns_data")), products)
    b = marts.fct_returns(staging.stg_return(raw.table("returns_data").repartition(5)), products)
    cols = ["return_id", "return_date", "product_key", "territory_key", "return_quantity"]
    assert sorted(a.select(cols).collect()) == sorted(b.select(cols).collect())
    assert a.agg(F.min("return_id"), F.max("return_id"), F.count(F.lit(1))).first() == (1, a.count(), a.count())
