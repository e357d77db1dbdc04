"""Lazy access to every staging and mart model built from one set of raw tables.

Nothing here runs a Spark job: each property returns a DataFrame whose plan
Catalyst optimizes as a whole when an action runs, so a report that needs
three columns of the sales fact reads three columns of the raw tables.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprocket.operators.relational import lookup_join
from sprocket.plans import marts, staging
from sprocket.sources.publish import Warehouse
from sprocket.sources.schemas import SALES_SHARDS
from sprocket.sources.tables import RawTables


class Models:
    """Staging views and marts over the raw tables of one base folder."""

    def __init__(self, raw: RawTables, lookup_salt: int | None = None):
        """``lookup_salt`` sets the salts of the fact-to-product lookups; by
        default they are salted if the catalogue is too large to broadcast."""
        self.raw = raw
        self.lookup_salt = lookup_salt

    @classmethod
    def at(cls, spark: SparkSession, source: str | Warehouse, sales_shards=SALES_SHARDS) -> "Models":
        """Models over a folder of raw tables, or over a published warehouse."""
        if isinstance(source, Warehouse):
            return PublishedModels(source)
        return cls(RawTables(spark, source, sales_shards))

    @property
    def spark(self) -> SparkSession:
        return self.raw.spark

    # staging -------------------------------------------------------------
    @cached_property
    def stg_calendar(self) -> DataFrame:
        return staging.stg_calendar(self.raw.table("calendar"))

    @cached_property
    def stg_customer(self) -> DataFrame:
        return staging.stg_customer(self.raw.table("customers"))

    @cached_property
    def stg_product(self) -> DataFrame:
        return staging.stg_product(self.raw.table("products"))

    @cached_property
    def stg_return(self) -> DataFrame:
        return staging.stg_return(self.raw.table("returns_data"))

    @cached_property
    def stg_sales(self) -> DataFrame:
        return staging.stage_sales_lines(self.raw.sales())

    # marts ---------------------------------------------------------------
    @cached_property
    def dim_customer(self) -> DataFrame:
        return marts.dim_customer(self.stg_customer)

    @cached_property
    def dim_date(self) -> DataFrame:
        return marts.dim_date(self.stg_calendar)

    @cached_property
    def dim_product(self) -> DataFrame:
        return marts.attach_hierarchy(self.stg_product, self.product_hierarchy).select(
            "product_key", "product_sku", "product_name", "model_name", "product_description",
            "product_color", "product_size", "product_style", "product_cost", "product_price",
            "product_subcategory", "product_category")

    @cached_property
    def dim_territory(self) -> DataFrame:
        return marts.dim_territory(self.raw.table("territories"))

    @cached_property
    def product_hierarchy(self) -> DataFrame:
        return marts.product_hierarchy(self.raw.table("product_subcategory"), self.raw.table("product_category"))

    @cached_property
    def fct_sales(self) -> DataFrame:
        # Prices come from the cleaned products directly: a single scan whose
        # size Spark can estimate, so the lookup is broadcast while the
        # catalogue is small and shuffled (with skew splitting) once it is not.
        return marts.fct_sales(self.stg_sales, self.stg_product, salt_buckets=self.lookup_salt)

    def sales_with(self, *product_attrs: str) -> DataFrame:
        """The sales fact plus dim_product attributes, priced in the same join.

        Hierarchy names (product_subcategory, product_category) come from a
        second lookup on the small subcategory table. A ``product_known``
        flag tells lines of catalogued products from lines whose product key
        matches no product.
        """
        hier = {"product_subcategory", "product_category"}
        own = tuple(a for a in product_attrs if a not in hier)
        wanted = tuple(a for a in product_attrs if a in hier)
        lookup = self.stg_product.withColumn("product_known", F.lit(True))
        extra = own + ("product_known",) + (("product_subcategory_key",) if wanted else ())
        out = marts.fct_sales(self.stg_sales, lookup, extra, salt_buckets=self.lookup_salt)
        if wanted:
            out = marts.attach_hierarchy(out, self.product_hierarchy.select("_sub_key", *wanted))
            out = out.drop("product_subcategory_key")
        return out.withColumn("product_known", F.coalesce("product_known", F.lit(False)))

    @cached_property
    def customers_once(self) -> DataFrame:
        """dim_customer with one row per customer key (repeated rows are copies)."""
        return self.dim_customer.dropDuplicates(["customer_key"])

    @cached_property
    def fct_returns(self) -> DataFrame:
        return marts.fct_returns(self.stg_return, self.stg_product)

    @cached_property
    def returns_priced(self) -> DataFrame:
        """The returns fact without its surrogate id, for reports that only
        aggregate returns and so need no global numbering."""
        return marts.price_returns(self.stg_return, self.stg_product)


class PublishedModels(Models):
    """The same models from a published warehouse, so reports need not clean and price raw rows again.

    Jobs that inspect the raw tables themselves, such as the source profiles,
    still need their folder.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    @cached_property
    def dim_customer(self) -> DataFrame:
        return self.warehouse.read("dim_customer")

    @cached_property
    def dim_date(self) -> DataFrame:
        return self.warehouse.read("dim_date")

    @cached_property
    def dim_product(self) -> DataFrame:
        return self.warehouse.read("dim_product")

    @cached_property
    def dim_territory(self) -> DataFrame:
        return self.warehouse.read("dim_territory")

    @cached_property
    def fct_sales(self) -> DataFrame:
        return self.warehouse.read("fct_sales")

    @cached_property
    def fct_returns(self) -> DataFrame:
        return self.warehouse.read("fct_returns")

    @cached_property
    def returns_priced(self) -> DataFrame:
        return self.fct_returns.drop("return_id")

    @cached_property
    def stg_calendar(self) -> DataFrame:
        return self.dim_date.select("date_day")

    @cached_property
    def stg_customer(self) -> DataFrame:
        return self.dim_customer.drop("full_name")

    @cached_property
    def stg_product(self) -> DataFrame:
        return self.dim_product

    @cached_property
    def stg_sales(self) -> DataFrame:
        return self.fct_sales.select(*marts.STG_SALES_COLUMNS)

    @cached_property
    def stg_return(self) -> DataFrame:
        return self.fct_returns.select("return_date", "territory_key", "product_key", "return_quantity")

    def sales_with(self, *product_attrs: str) -> DataFrame:
        lookup = self.dim_product.withColumn("product_known", F.lit(True))
        out = lookup_join(self.fct_sales, lookup, "product_key", [*product_attrs, "product_known"])
        return out.withColumn("product_known", F.coalesce("product_known", F.lit(False)))
