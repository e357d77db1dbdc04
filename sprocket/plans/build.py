"""Full and incremental warehouse builds that publish stored tables.

A build reads the ten raw tables with declared schemas, keeps staging lazy,
and publishes the dimensions, then the facts (priced from the published
product dimension), then the scorecard (from the published facts). Reading
published tables back cuts each stage's lineage, so a lost executor late in
the build recomputes from stored Parquet, not from the raw tables.

Each table is published atomically through the warehouse's version log
(``sources.publish``), which makes a rerun after a stop safe: the rerun
publishes complete new versions and the stopped attempt's folders are never
resolved by readers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sprocket.plans import marts, staging
from sprocket.plans.models import Models
from sprocket.plans.scorecard import KPI_TABLE_DESCRIPTION, fct_kpi_master
from sprocket.sources.publish import TableVersion, Warehouse, fresh_folder, new_version_id
from sprocket.sources.schemas import SALES_SHARDS
from sprocket.sources.tables import RawTables

PUBLISHED_TABLES = ("dim_customer", "dim_date", "dim_product", "dim_territory",
                    "fct_sales", "fct_returns", "fct_kpi_master")


def _sales_segment(raw: RawTables, shard: str, dim_product: DataFrame) -> DataFrame:
    return marts.fct_sales(staging.stage_sales_lines(raw.table(shard)), dim_product)


def publish_dimensions(raw: RawTables, wh: Warehouse, build_id: str) -> list[TableVersion]:
    """Publish the four dimensions of one build."""
    m = Models(raw)
    return [
        wh.publish("dim_customer", m.dim_customer, build_id=build_id),
        wh.publish("dim_date", m.dim_date, build_id=build_id),
        wh.publish("dim_product", m.dim_product, build_id=build_id),
        wh.publish("dim_territory", m.dim_territory, build_id=build_id),
    ]


def publish_sales(raw: RawTables, wh: Warehouse, build_id: str) -> TableVersion:
    """The sales fact, one segment per annual table, priced from the published products."""
    dim_product = wh.read("dim_product")
    return wh.publish_segments(
        "fct_sales", {s: _sales_segment(raw, s, dim_product) for s in raw.sales_shards}, build_id=build_id)


def publish_returns(raw: RawTables, wh: Warehouse, build_id: str) -> TableVersion:
    """The returns fact, priced from the published products."""
    returns = marts.fct_returns(staging.stg_return(raw.table("returns_data")), wh.read("dim_product"))
    return wh.publish("fct_returns", returns, build_id=build_id)


def publish_facts(raw: RawTables, wh: Warehouse, build_id: str) -> list[TableVersion]:
    """Sales fact in one segment per annual table, and the returns fact."""
    return [publish_sales(raw, wh, build_id), publish_returns(raw, wh, build_id)]


def publish_scorecard(wh: Warehouse, build_id: str) -> TableVersion:
    """Publish the scorecard from the published facts, with its table description."""
    kpis = fct_kpi_master(wh.read("fct_sales"), wh.read("fct_returns"))
    return wh.publish("fct_kpi_master", kpis, description=KPI_TABLE_DESCRIPTION, build_id=build_id)


def publish_missing(raw: RawTables, wh: Warehouse, names: Sequence[str]) -> None:
    """Publish those of the given dimensions and facts that the warehouse lacks."""
    build_id = new_version_id()
    missing = [n for n in PUBLISHED_TABLES if n in names and wh.current(n) is None]
    if {"fct_sales", "fct_returns"} & set(missing) and wh.current("dim_product") is None:
        missing = ["dim_product", *(n for n in missing if n != "dim_product")]
    for name in missing:
        if name == "fct_sales":
            publish_sales(raw, wh, build_id)
        elif name == "fct_returns":
            publish_returns(raw, wh, build_id)
        else:
            wh.publish(name, getattr(Models(raw), name), build_id=build_id)


def row_counts(spark: SparkSession, versions: list[TableVersion]) -> DataFrame:
    """(table_name, row_count) of the given published versions."""
    return spark.createDataFrame([(v.table_name, v.row_count) for v in versions],
                                 "table_name string, row_count bigint")


def build_warehouse(raw: RawTables, wh: Warehouse) -> DataFrame:
    """Dimensions before facts, facts before the scorecard; returns row counts."""
    build_id = new_version_id()
    versions = publish_dimensions(raw, wh, build_id)
    versions += publish_facts(raw, wh, build_id)
    versions.append(publish_scorecard(wh, build_id))
    return row_counts(raw.spark, versions)


def add_sales_table(raw: RawTables, wh: Warehouse, shard: str) -> DataFrame:
    """Add (or replace) one annual table's lines in the published sales fact,
    then recompute the scorecard over all lines. Returns the new sales fact."""
    build_id = new_version_id()
    wh.put_segment("fct_sales", shard, _sales_segment(raw, shard, wh.read("dim_product")), build_id=build_id)
    publish_scorecard(wh, build_id)
    return wh.read("fct_sales")


# Jobs over a folder of raw tables ----------------------------------------------

def build_warehouse_job(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    wh = Warehouse(spark, root or fresh_folder(spark, "warehouse"))
    return build_warehouse(RawTables(spark, base_dir), wh)


def add_sales_year_job(spark: SparkSession, base_dir: str, root: str | None = None,
                       new_shard: str = SALES_SHARDS[-1]) -> DataFrame:
    """Build from the earlier annual tables, then add the newest one (twice,
    which must not double it). Returns the published sales fact."""
    wh = Warehouse(spark, root or fresh_folder(spark, "warehouse"))
    earlier = tuple(s for s in SALES_SHARDS if s != new_shard)
    build_warehouse(RawTables(spark, base_dir, earlier), wh)
    full = RawTables(spark, base_dir)
    add_sales_table(full, wh, new_shard)
    return add_sales_table(full, wh, new_shard)


def _publish_one(spark: SparkSession, base_dir: str, name: str, root: str | None) -> DataFrame:
    wh = Warehouse(spark, root or fresh_folder(spark, "warehouse"))
    raw = RawTables(spark, base_dir)
    build_id = new_version_id()
    if name.startswith("dim_"):
        wh.publish(name, getattr(Models(raw), name), build_id=build_id)
    else:
        wh.publish("dim_product", Models(raw).dim_product, build_id=build_id)
        if name in ("fct_sales", "fct_kpi_master"):
            publish_sales(raw, wh, build_id)
        if name in ("fct_returns", "fct_kpi_master"):
            publish_returns(raw, wh, build_id)
        if name == "fct_kpi_master":
            publish_scorecard(wh, build_id)
    return wh.read(name)


def dim_customer_job(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    return _publish_one(spark, base_dir, "dim_customer", root)


def dim_date_job(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    return _publish_one(spark, base_dir, "dim_date", root)


def dim_product_job(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    return _publish_one(spark, base_dir, "dim_product", root)


def dim_territory_job(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    return _publish_one(spark, base_dir, "dim_territory", root)


def fct_sales_job(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    return _publish_one(spark, base_dir, "fct_sales", root)


def fct_returns_job(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    return _publish_one(spark, base_dir, "fct_returns", root)


def fct_kpi_master_job(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    return _publish_one(spark, base_dir, "fct_kpi_master", root)


# Staging views: published unstored, as temporary views.

def _view(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    df = getattr(Models(RawTables(spark, base_dir)), name)
    df.createOrReplaceTempView(name)
    return spark.table(name)


def stg_calendar_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _view(spark, base_dir, "stg_calendar")


def stg_customer_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _view(spark, base_dir, "stg_customer")


def stg_product_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _view(spark, base_dir, "stg_product")


def stg_return_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _view(spark, base_dir, "stg_return")


def stg_sales_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _view(spark, base_dir, "stg_sales")


BUILD_WAREHOUSE_SQL = marts.with_warehouse("""
SELECT 'dim_customer' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_customer
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_territory', count(*) FROM dim_territory
UNION ALL SELECT 'fct_sales', count(*) FROM fct_sales
UNION ALL SELECT 'fct_returns', count(*) FROM fct_returns
UNION ALL SELECT 'fct_kpi_master', 1
""")

# After the newest year is added, the sales fact equals a full build's.
ADD_SALES_YEAR_SQL = marts.FCT_SALES_SQL
