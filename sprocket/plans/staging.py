"""Staging models: row-preserving cleaning of the raw tables.

Each model is a pure function from raw DataFrames to a cleaned DataFrame and
keeps exactly one output row per input row. Staging results are lazy views;
Catalyst inlines them into the marts that read them, so no staging rows are
ever stored. Every expression is a built-in Column function: no Python runs
per row.

The ``*_SQL`` constants state the same models in DuckDB SQL over the raw
tables; tests compare the Spark models with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprocket.functions import dates, text
from sprocket.plans.duck import duck_capitalize, duck_date, duck_decode, duck_key
from sprocket.sources.tables import union_shards

# Marital status codes and their published labels.
MARITAL_LABELS = {"M": "Married", "S": "Single"}
# Product size codes: 0 means no size; frame sizes pass through.
SIZE_LABELS = {"0": None, "S": "Small", "M": "Medium", "L": "Large", "XL": "Extra Large"}
# Product style codes: 0 means no style.
STYLE_LABELS = {"0": None, "U": "Unisex", "M": "Men", "W": "Women"}


def stg_calendar(calendar: DataFrame) -> DataFrame:
    """One typed day per raw calendar row; unparsable text gives a NULL row."""
    return calendar.select(dates.parse_mixed_date("date").alias("date_day"))


def stg_customer(customers: DataFrame) -> DataFrame:
    """Clean customers: prefix, names, codes, birth date, income and flags."""
    return customers.select(
        F.col("customerkey").cast("bigint").alias("customer_key"),
        text.impute_prefix("prefix", "gender").alias("prefix"),
        text.capitalize_name("firstname").alias("first_name"),
        text.capitalize_name("lastname").alias("last_name"),
        text.sentinel_to_label("gender", "NA", "Unknown").alias("gender"),
        dates.parse_mixed_date("birthdate").alias("birth_date"),
        text.decode_codes("maritalstatus", MARITAL_LABELS).alias("marital_status"),
        F.col("totalchildren").cast("int").alias("total_children"),
        F.col("educationlevel").alias("education_level"),
        F.col("occupation"),
        text.flag_to_int("homeowner", "Y").alias("is_home_owner"),
        text.trim_text("emailaddress").alias("email_address"),
        text.parse_currency("annualincome").alias("annual_income"),
    )


def stg_product(products: DataFrame) -> DataFrame:
    """Clean products: trimmed text, colour sentinel to NULL, size and style labels."""
    return products.select(
        F.col("productkey").cast("bigint").alias("product_key"),
        F.col("productsubcategorykey").cast("int").alias("product_subcategory_key"),
        text.trim_text("productsku").alias("product_sku"),
        text.trim_text("productname").alias("product_name"),
        text.trim_text("modelname").alias("model_name"),
        text.trim_text("productdescription").alias("product_description"),
        text.sentinel_to_null("productcolor", "NA").alias("product_color"),
        text.decode_codes("productsize", SIZE_LABELS, trim=True).alias("product_size"),
        text.decode_codes("productstyle", STYLE_LABELS, trim=True).alias("product_style"),
        F.col("productcost").cast("decimal(18,2)").alias("product_cost"),
        F.col("productprice").cast("decimal(18,2)").alias("product_price"),
    )


def stg_return(returns: DataFrame) -> DataFrame:
    """Typed return events; identical rows stay separate returns."""
    return returns.select(
        dates.parse_mixed_date("returndate").alias("return_date"),
        F.col("territorykey").cast("int").alias("territory_key"),
        F.col("productkey").cast("bigint").alias("product_key"),
        F.col("returnquantity").cast("int").alias("return_quantity"),
    )


def stage_sales_lines(sales: DataFrame) -> DataFrame:
    """Type already-unioned raw sales lines; extra columns are dropped."""
    return sales.select(
        dates.to_day("orderdate").alias("order_date"),
        dates.parse_mixed_date("stockdate").alias("stock_date"),
        text.trim_text("ordernumber").alias("order_number"),
        F.col("orderlineitem").cast("int").alias("order_line_item"),
        F.col("productkey").cast("bigint").alias("product_key"),
        F.col("customerkey").cast("bigint").alias("customer_key"),
        F.col("territorykey").cast("int").alias("territory_key"),
        F.col("orderquantity").cast("int").alias("order_quantity"),
    )


def stg_sales(*shards: DataFrame) -> DataFrame:
    """Union the annual sales tables (all rows kept) and type the lines."""
    return stage_sales_lines(union_shards(*shards))


# ---------------------------------------------------------------------------
# DuckDB statements of the same models, over the raw tables as views.


STG_CALENDAR_SQL = f"SELECT {duck_date('date')} AS date_day FROM calendar"

STG_CUSTOMER_SQL = f"""
SELECT CAST(customerkey AS BIGINT) AS customer_key,
  CASE WHEN prefix IS NULL AND {duck_key('gender')} = 'M' THEN 'Mr.'
       WHEN prefix IS NULL AND {duck_key('gender')} = 'F' THEN 'Ms.'
       WHEN {duck_key('prefix')} = 'MR.' THEN 'Mr.'
       WHEN {duck_key('prefix')} = 'MRS.' THEN 'Mrs.'
       WHEN {duck_key('prefix')} = 'MS.' THEN 'Ms.'
       ELSE prefix END AS prefix,
  {duck_capitalize('firstname')} AS first_name,
  {duck_capitalize('lastname')} AS last_name,
  CASE WHEN {duck_key('gender')} = 'NA' THEN 'Unknown' ELSE gender END AS gender,
  {duck_date('birthdate')} AS birth_date,
  {duck_decode('maritalstatus', MARITAL_LABELS)} AS marital_status,
  CAST(totalchildren AS INTEGER) AS total_children,
  educationlevel AS education_level,
  occupation,
  CASE WHEN {duck_key('homeowner')} = 'Y' THEN 1 ELSE 0 END AS is_home_owner,
  trim(emailaddress) AS email_address,
  CASE WHEN regexp_full_match(trim(replace(replace(annualincome, '$', ''), ',', '')),
                              '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
       THEN TRY_CAST(trim(replace(replace(annualincome, '$', ''), ',', '')) AS DECIMAL(18,2)) END
    AS annual_income
FROM customers
"""

STG_PRODUCT_SQL = f"""
SELECT CAST(productkey AS BIGINT) AS product_key,
  CAST(productsubcategorykey AS INTEGER) AS product_subcategory_key,
  trim(productsku) AS product_sku, trim(productname) AS product_name,
  trim(modelname) AS model_name, trim(productdescription) AS product_description,
  CASE WHEN {duck_key('trim(productcolor)')} = 'NA' THEN NULL ELSE trim(productcolor) END AS product_color,
  {duck_decode('productsize', SIZE_LABELS, trim=True)} AS product_size,
  {duck_decode('productstyle', STYLE_LABELS, trim=True)} AS product_style,
  CAST(productcost AS DECIMAL(18,2)) AS product_cost,
  CAST(productprice AS DECIMAL(18,2)) AS product_price
FROM products
"""

STG_RETURN_SQL = f"""
SELECT {duck_date('returndate')} AS return_date, CAST(territorykey AS INTEGER) AS territory_key,
  CAST(productkey AS BIGINT) AS product_key, CAST(returnquantity AS INTEGER) AS return_quantity
FROM returns_data
"""

RAW_SALES_UNION_SQL = """
SELECT * FROM sales_2015 UNION ALL BY NAME SELECT * FROM sales_2016 UNION ALL BY NAME SELECT * FROM sales_2017
"""

STG_SALES_SQL = f"""
SELECT CAST(orderdate AS DATE) AS order_date, {duck_date('stockdate')} AS stock_date,
  trim(ordernumber) AS order_number, CAST(orderlineitem AS INTEGER) AS order_line_item,
  CAST(productkey AS BIGINT) AS product_key, CAST(customerkey AS BIGINT) AS customer_key,
  CAST(territorykey AS INTEGER) AS territory_key, CAST(orderquantity AS INTEGER) AS order_quantity
FROM ({RAW_SALES_UNION_SQL}) raw_sales
"""
