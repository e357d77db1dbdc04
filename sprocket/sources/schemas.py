"""Declared schemas of the ten raw source tables.

Schemas are declared, never inferred: dirty date and money columns must
arrive as text so that the cleaning rules, not the reader, decide what they
mean. Keys of growing tables are 64-bit.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_MONEY = T.DecimalType(18, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CUSTOMERS = _struct(
    ("customerkey", _L),
    ("prefix", _S),
    ("firstname", _S),
    ("lastname", _S),
    ("birthdate", _S),
    ("gender", _S),
    ("maritalstatus", _S),
    ("annualincome", _S),
    ("totalchildren", _I),
    ("educationlevel", _S),
    ("occupation", _S),
    ("homeowner", _S),
    ("emailaddress", _S),
)

CALENDAR = _struct(("date", _S))

TERRITORIES = _struct(
    ("salesterritorykey", _I),
    ("region", _S),
    ("country", _S),
    ("continent", _S),
)

PRODUCT_CATEGORY = _struct(("productcategorykey", _I), ("categoryname", _S))

PRODUCT_SUBCATEGORY = _struct(
    ("productsubcategorykey", _I),
    ("subcategoryname", _S),
    ("productcategorykey", _I),
)

PRODUCTS = _struct(
    ("productkey", _L),
    ("productsubcategorykey", _I),
    ("productsku", _S),
    ("productname", _S),
    ("modelname", _S),
    ("productdescription", _S),
    ("productcolor", _S),
    ("productsize", _S),
    ("productstyle", _S),
    ("productcost", _MONEY),
    ("productprice", _MONEY),
)

# One schema shared by every annual sales table.
SALES = _struct(
    ("ordernumber", _S),
    ("orderdate", T.TimestampNTZType()),
    ("stockdate", _S),
    ("productkey", _L),
    ("customerkey", _L),
    ("territorykey", _I),
    ("orderlineitem", _I),
    ("orderquantity", _I),
)

RETURNS = _struct(
    ("productkey", _L),
    ("returndate", _S),
    ("territorykey", _I),
    ("returnquantity", _I),
)

SALES_SHARDS = ("sales_2015", "sales_2016", "sales_2017")

RAW_SCHEMAS: dict[str, T.StructType] = {
    "customers": CUSTOMERS,
    "calendar": CALENDAR,
    "territories": TERRITORIES,
    "product_category": PRODUCT_CATEGORY,
    "product_subcategory": PRODUCT_SUBCATEGORY,
    "products": PRODUCTS,
    "sales_2015": SALES,
    "sales_2016": SALES,
    "sales_2017": SALES,
    "returns_data": RETURNS,
}

RAW_TABLES = tuple(RAW_SCHEMAS)


def schema_for(name: str) -> T.StructType:
    """Declared schema of a raw table; annual sales tables share one."""
    if name in RAW_SCHEMAS:
        return RAW_SCHEMAS[name]
    if name.startswith("sales_"):
        return SALES
    raise KeyError(f"no declared schema for raw table {name!r}")
