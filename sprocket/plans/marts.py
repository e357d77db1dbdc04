"""Mart models: the four dimensions and two facts of the star schema.

Facts keep one row per staged row: lookups are left joins against unique
dimension keys, so no row is dropped or multiplied. The joins are plain
equi-joins; Spark chooses broadcast or shuffle by the dimension's estimated
size, which keeps the plan valid when the product catalogue itself grows
with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprocket.functions import dates, measures, text
from sprocket.operators.ordering import gapless_row_ids
from sprocket.operators.relational import lookup_join
from sprocket.plans import staging
from sprocket.plans.duck import duck_date_key, duck_ratio, duck_week

STG_CUSTOMER_COLUMNS = [
    "customer_key", "prefix", "first_name", "last_name", "gender", "birth_date", "marital_status",
    "total_children", "education_level", "occupation", "is_home_owner", "email_address", "annual_income",
]

STG_SALES_COLUMNS = [
    "order_date", "stock_date", "order_number", "order_line_item", "product_key", "customer_key", "territory_key",
    "order_quantity",
]

FCT_SALES_COLUMNS = [
    "order_number", "order_line_item", "product_key", "customer_key", "territory_key", "order_date",
    "order_date_key", "stock_date", "order_quantity", "product_price", "product_cost",
    "order_line_revenue", "order_line_cost", "order_line_profit", "profit_margin_pct",
]

FCT_RETURNS_COLUMNS = [
    "return_id", "product_key", "territory_key", "return_date", "return_date_key", "return_quantity",
    "product_price", "return_value",
]


def dim_customer(stg_customer: DataFrame) -> DataFrame:
    """Cleaned customers with ``full_name`` after ``last_name``."""
    cols = []
    for c in STG_CUSTOMER_COLUMNS:
        cols.append(F.col(c))
        if c == "last_name":
            cols.append(text.full_name("first_name", "last_name").alias("full_name"))
    return stg_customer.select(*cols)


def dim_date(stg_calendar: DataFrame) -> DataFrame:
    """One row per calendar row with an integer yyyymmdd key and calendar parts."""
    d = F.col("date_day")
    return stg_calendar.select(
        dates.date_key(d).cast("int").alias("date_key"),
        d.alias("date_day"),
        F.year(d).alias("year"),
        F.month(d).alias("month_number"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter"),
        dates.week_of_year(d).alias("week_of_year"),
        F.dayofweek(d).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        dates.weekend_flag(d).alias("is_weekend"),
    )


def product_hierarchy(subcategory: DataFrame, category: DataFrame) -> DataFrame:
    """Subcategory key -> subcategory and category names (a left join of two
    small fixed tables; a NULL or unknown category key gives a NULL name)."""
    sub = subcategory.select(
        F.col("productsubcategorykey").alias("_sub_key"),
        F.col("subcategoryname").alias("product_subcategory"),
        F.col("productcategorykey").alias("_cat_key"),
    )
    cat = category.select(F.col("productcategorykey").alias("_cat_key2"),
                          F.col("categoryname").alias("product_category"))
    return sub.join(cat, sub["_cat_key"] == cat["_cat_key2"], "left").select(
        "_sub_key", "product_subcategory", "product_category")


def attach_hierarchy(df: DataFrame, hierarchy: DataFrame, key: str = "product_subcategory_key") -> DataFrame:
    """Add product_subcategory and product_category by the subcategory key."""
    return df.join(hierarchy, df[key] == hierarchy["_sub_key"], "left").drop("_sub_key")


def dim_product(stg_product: DataFrame, subcategory: DataFrame, category: DataFrame) -> DataFrame:
    """Products with subcategory and category names flattened in (left joins).

    The two name tables are joined to each other first and then to the
    products, so the products meet one small lookup table.
    """
    joined = attach_hierarchy(stg_product, product_hierarchy(subcategory, category))
    return joined.select(
        "product_key", "product_sku", "product_name", "model_name", "product_description",
        "product_color", "product_size", "product_style", "product_cost", "product_price",
        "product_subcategory", "product_category",
    )


def dim_territory(territories: DataFrame) -> DataFrame:
    """Raw territories with the key renamed; territories without sales stay."""
    return territories.select(
        F.col("salesterritorykey").cast("int").alias("territory_key"), "region", "country", "continent")


def _with_measures(priced: DataFrame) -> DataFrame:
    revenue = measures.line_revenue("order_quantity", "product_price")
    cost = measures.line_revenue("order_quantity", "product_cost")
    return (
        priced.withColumn("order_line_revenue", revenue)
        .withColumn("order_line_cost", cost)
        .withColumn("order_line_profit", measures.line_profit("order_line_revenue", "order_line_cost"))
    )


def price_lines(stg_sales: DataFrame, products: DataFrame, partitions: int | None = None) -> DataFrame:
    """Attach the product's current price and cost and derive the line measures.

    ``partitions`` is that of ``lookup_join``.
    """
    return _with_measures(lookup_join(stg_sales, products, "product_key", ["product_price", "product_cost"],
                                      partitions=partitions))


def with_margin(prices: DataFrame) -> DataFrame:
    """Add ``product_margin_pct``, the margin that a price and a cost leave.

    It is that of every line at this price, whatever the quantity, so it is
    worked out once per price: exact rounding costs more than all else in a line.
    """
    return prices.withColumn("product_margin_pct", measures.line_margin_pct(F.lit(1), "product_price", "product_cost"))


def value_lines(priced: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The sales fact's columns from lines that carry a price, a cost and the
    margin of both (``with_margin``), and ``extra`` columns of theirs."""
    return _with_measures(priced).select(
        "order_number", "order_line_item", "product_key", "customer_key", "territory_key", "order_date",
        dates.date_key("order_date").cast("int").alias("order_date_key"),
        "stock_date", "order_quantity", "product_price", "product_cost",
        "order_line_revenue", "order_line_cost", "order_line_profit",
        F.when(F.col("order_quantity") != 0, F.col("product_margin_pct")).alias("profit_margin_pct"),
        *extra,
    )


def fct_sales(stg_sales: DataFrame, dim_product: DataFrame, extra: tuple[str, ...] = (),
              salt_buckets: int | None = None) -> DataFrame:
    """One row per order line with price, cost, revenue, cost, profit and margin.

    ``extra`` names dimension attributes to carry along (after the fact's own
    columns), so reports that need them do not join the dimension twice.
    ``salt_buckets`` salts the product lookup (see ``lookup_join``).
    """
    priced = lookup_join(stg_sales, with_margin(dim_product), "product_key", ["product_price", "product_cost", "product_margin_pct", *extra],
                         salt_buckets=salt_buckets)
    return value_lines(priced, extra)


def price_returns(stg_return: DataFrame, products: DataFrame) -> DataFrame:
    """Return events with date key, list price and value (no surrogate id)."""
    priced = lookup_join(stg_return, products, "product_key", ["product_price"])
    return priced.select(
        "product_key", "territory_key", "return_date",
        dates.date_key("return_date").cast("int").alias("return_date_key"),
        "return_quantity", "product_price",
        measures.line_revenue("return_quantity", "product_price").alias("return_value"),
    )


def fct_returns(stg_return: DataFrame, dim_product: DataFrame) -> DataFrame:
    """One row per return event with a gapless id, date key and list-price value.

    Ids follow return date (NULL first), product and territory (NULL first);
    the return quantity breaks remaining ties so that rows still tied are
    identical.
    """
    priced = lookup_join(stg_return, dim_product, "product_key", ["product_price"])
    numbered = gapless_row_ids(
        priced,
        [F.col("return_date").asc_nulls_first(), F.col("product_key").asc_nulls_first(),
         F.col("territory_key").asc_nulls_first(), F.col("return_quantity").asc_nulls_first(),
         F.col("product_price").asc_nulls_first()],
        "return_id",
    )
    return numbered.select(
        "return_id", "product_key", "territory_key", "return_date",
        dates.date_key("return_date").cast("int").alias("return_date_key"),
        "return_quantity", "product_price",
        measures.line_revenue("return_quantity", "product_price").alias("return_value"),
    )


# ---------------------------------------------------------------------------
# DuckDB statements of the marts, as CTEs over the staging statements.

WAREHOUSE_CTES = f"""
stg_calendar AS ({staging.STG_CALENDAR_SQL}),
stg_customer AS ({staging.STG_CUSTOMER_SQL}),
stg_product AS ({staging.STG_PRODUCT_SQL}),
stg_return AS ({staging.STG_RETURN_SQL}),
stg_sales AS ({staging.STG_SALES_SQL}),
dim_customer AS (
  SELECT customer_key, prefix, first_name, last_name,
    coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS full_name,
    gender, birth_date, marital_status, total_children, education_level, occupation,
    is_home_owner, email_address, annual_income
  FROM stg_customer),
dim_date AS (
  SELECT {duck_date_key('date_day')} AS date_key, date_day,
    CAST(year(date_day) AS INTEGER) AS year, CAST(month(date_day) AS INTEGER) AS month_number,
    strftime(date_day, '%B') AS month_name, CAST(quarter(date_day) AS INTEGER) AS quarter,
    {duck_week('date_day')} AS week_of_year,
    CAST(dayofweek(date_day) + 1 AS INTEGER) AS day_of_week,
    strftime(date_day, '%A') AS day_name,
    CASE WHEN dayofweek(date_day) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend
  FROM stg_calendar),
dim_product AS (
  SELECT p.product_key, p.product_sku, p.product_name, p.model_name, p.product_description,
    p.product_color, p.product_size, p.product_style, p.product_cost, p.product_price,
    s.subcategoryname AS product_subcategory, c.categoryname AS product_category
  FROM stg_product p
  LEFT JOIN product_subcategory s ON p.product_subcategory_key = s.productsubcategorykey
  LEFT JOIN product_category c ON s.productcategorykey = c.productcategorykey),
dim_territory AS (
  SELECT CAST(salesterritorykey AS INTEGER) AS territory_key, region, country, continent FROM territories),
fct_sales AS (
  SELECT order_number, order_line_item, product_key, customer_key, territory_key, order_date,
    order_date_key, stock_date, order_quantity, product_price, product_cost,
    order_line_revenue, order_line_cost, order_line_profit,
    CAST({duck_ratio('order_line_profit', 'order_line_revenue', 100, 2, 2)} AS DECIMAL(18,2))
      AS profit_margin_pct
  FROM (
    SELECT s.order_number, s.order_line_item, s.product_key, s.customer_key, s.territory_key, s.order_date,
      {duck_date_key('s.order_date')} AS order_date_key, s.stock_date, s.order_quantity,
      p.product_price, p.product_cost,
      CAST(CAST(s.order_quantity AS DECIMAL(10,0)) * p.product_price AS DECIMAL(29,2)) AS order_line_revenue,
      CAST(CAST(s.order_quantity AS DECIMAL(10,0)) * p.product_cost AS DECIMAL(29,2)) AS order_line_cost,
      CAST(CAST(s.order_quantity AS DECIMAL(10,0)) * p.product_price
           - CAST(s.order_quantity AS DECIMAL(10,0)) * p.product_cost AS DECIMAL(30,2)) AS order_line_profit
    FROM stg_sales s LEFT JOIN dim_product p ON s.product_key = p.product_key) priced),
fct_returns AS (
  SELECT CAST(row_number() OVER (ORDER BY r.return_date ASC NULLS FIRST, r.product_key ASC NULLS FIRST,
      r.territory_key ASC NULLS FIRST, r.return_quantity ASC NULLS FIRST) AS BIGINT) AS return_id,
    r.product_key, r.territory_key, r.return_date,
    {duck_date_key('r.return_date')} AS return_date_key,
    r.return_quantity, p.product_price,
    CAST(CAST(r.return_quantity AS DECIMAL(10,0)) * p.product_price AS DECIMAL(29,2)) AS return_value
  FROM stg_return r LEFT JOIN dim_product p ON r.product_key = p.product_key)
"""


def with_warehouse(select_sql: str) -> str:
    """A DuckDB statement that can read every staging and mart model by name."""
    return f"WITH {WAREHOUSE_CTES}\n{select_sql}"


DIM_CUSTOMER_SQL = with_warehouse("SELECT * FROM dim_customer")
DIM_DATE_SQL = with_warehouse("SELECT * FROM dim_date")
DIM_PRODUCT_SQL = with_warehouse("SELECT * FROM dim_product")
DIM_TERRITORY_SQL = with_warehouse("SELECT * FROM dim_territory")
FCT_SALES_SQL = with_warehouse("SELECT * FROM fct_sales")
FCT_RETURNS_SQL = with_warehouse("SELECT * FROM fct_returns")
