"""Data-quality checks and source profiling as Spark jobs.

The generic checks (unique, not-null, accepted values, relationships) are
DataFrame operators that return the offending values with counts, so a
failure can be inspected and not just counted. ``quality_suite`` runs the
warehouse's 21 recommended tests and reports one row per test. The
profiling jobs describe the raw tables: column statistics, value
frequencies, date-text formats and the catalogued source issues.

Every check is one aggregation per table (NULL counts of several columns
share a single pass), and relationship checks are anti-joins against the
parent's distinct keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sprocket.functions import dates, text
from sprocket.functions.measures import exact_ratio
from sprocket.operators.relational import attach_totals, deal_by_key, lookup_spreading_nulls
from sprocket.plans import staging
from sprocket.plans.duck import duck_capitalize, duck_iso, duck_key, duck_ratio, duck_us
from sprocket.plans.marts import with_warehouse
from sprocket.plans.models import Models
from sprocket.plans.scorecard import KPI_CTES, fct_kpi_master
from sprocket.sources.schemas import RAW_TABLES, SALES_SHARDS
from sprocket.sources.tables import RawTables


def _union(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


# Generic checks ------------------------------------------------------------------

def check_unique(df: DataFrame, cols: Sequence[str], model: str) -> DataFrame:
    """Key values on more than one row; NULL or partly NULL keys are skipped."""
    not_null = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    dup = deal_by_key(df.where(not_null).select(*cols)).groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences")).where(
        F.col("occurrences") > 1)
    value = F.concat_ws("|", *[F.col(c).cast("string") for c in cols])
    return dup.select(F.lit(model).alias("model"), F.lit(",".join(cols)).alias("key_columns"),
                      value.alias("key_value"), F.col("occurrences").cast("bigint"))


def check_not_null(df: DataFrame, cols: Sequence[str], model: str) -> DataFrame:
    """Row count and NULL count of each column, from one pass over the table."""
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(model).alias("model"), F.lit(c).alias("column_name"),
                 F.col("_rows").cast("bigint").alias("rows"), F.col(f"_n{i}").cast("bigint").alias("null_rows"))
        for i, c in enumerate(cols)])))


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str], model: str) -> DataFrame:
    """Non-NULL values outside the list (compared exactly), with row counts."""
    bad = df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))
    return bad.groupBy(col).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(model).alias("model"), F.lit(col).alias("column_name"), F.col(col).cast("string").alias("value"),
        F.col("rows").cast("bigint"))


def check_relationships(child: DataFrame, fk: str, parent: DataFrame, pk: str, name: str) -> DataFrame:
    """Non-NULL child keys with no parent row, with child row counts."""
    parents = parent.select(F.col(pk).alias(fk)).where(F.col(fk).isNotNull()).distinct()
    orphans = child.where(F.col(fk).isNotNull()).join(parents, fk, "left_anti")
    return orphans.groupBy(fk).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("relationship"), F.col(fk).cast("bigint").alias("key_value"), F.col("rows").cast("bigint"))


# Warehouse rules -----------------------------------------------------------------

NOT_NULL_RULES = (
    ("stg_customer", ("customer_key", "email_address", "annual_income")),
    ("stg_product", ("product_key", "product_cost", "product_price")),
    ("stg_sales", ("order_number", "order_date", "customer_key", "product_key")),
    ("fct_sales", ("order_line_revenue", "profit_margin_pct")),
    ("fct_kpi_master", ("gross_margin_pct", "return_rate_pct")),
)
UNIQUE_RULES = (("stg_customer", "customer_key"), ("stg_customer", "email_address"), ("stg_product", "product_key"))
ACCEPTED_RULES = (("stg_customer", "gender", ("M", "F", "Unknown")),
                  ("stg_customer", "marital_status", ("Married", "Single")))
RELATIONSHIP_RULES = (("stg_sales", "customer_key", "stg_customer", "customer_key"),
                      ("stg_sales", "product_key", "stg_product", "product_key"))


def _models(m: Models) -> dict[str, DataFrame]:
    return {
        "stg_customer": m.stg_customer, "stg_product": m.stg_product, "stg_sales": m.stg_sales,
        "fct_sales": m.fct_sales, "fct_kpi_master": fct_kpi_master(m.fct_sales, m.returns_priced),
        "stg_return": m.stg_return, "dim_territory": m.dim_territory, "dim_date": m.dim_date,
    }


def duplicate_keys(m: Models) -> DataFrame:
    """Key values found on more than one row where a key should be unique, with their counts."""
    return _union([
        check_unique(m.stg_customer, ["customer_key"], "stg_customer"),
        check_unique(m.stg_customer, ["email_address"], "stg_customer"),
        check_unique(m.stg_product, ["product_key"], "stg_product"),
        check_unique(m.dim_date, ["date_key"], "dim_date"),
        check_unique(m.stg_sales, ["order_number", "order_line_item"], "stg_sales"),
    ])


def null_counts(m: Models) -> DataFrame:
    """Rows and NULL rows of every column the warehouse rules require to be filled."""
    models = _models(m)
    return _union([check_not_null(models[name], cols, name) for name, cols in NOT_NULL_RULES])


def accepted_value_violations(m: Models) -> DataFrame:
    """Cleaned gender and marital-status values outside their code lists, with row counts."""
    return _union([check_accepted_values(m.stg_customer, col, vals, model) for model, col, vals in ACCEPTED_RULES])


def orphan_keys(m: Models) -> DataFrame:
    """Foreign keys of the sales and returns facts that match no customer, product or territory."""
    rels = [
        (m.stg_sales, "customer_key", m.stg_customer, "customer_key", "stg_sales.customer_key->stg_customer.customer_key"),
        (m.stg_sales, "product_key", m.stg_product, "product_key", "stg_sales.product_key->stg_product.product_key"),
        (m.stg_sales, "territory_key", m.dim_territory, "territory_key",
         "stg_sales.territory_key->dim_territory.territory_key"),
        (m.stg_return, "product_key", m.stg_product, "product_key", "stg_return.product_key->stg_product.product_key"),
        (m.stg_return, "territory_key", m.dim_territory, "territory_key",
         "stg_return.territory_key->dim_territory.territory_key"),
    ]
    return _union([check_relationships(c, fk, p, pk, name) for c, fk, p, pk, name in rels])


def _test_rows(agg: DataFrame, tests: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """Unpivot one aggregate row into (test_name, test_type, model, column_name, failures)."""
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(f"{kind}__{model}__{col}").alias("test_name"), F.lit(kind).alias("test_type"),
                 F.lit(model).alias("model"), F.lit(col).alias("column_name"),
                 F.col(f"`{alias}`").cast("bigint").alias("failures"))
        for alias, kind, model, col in tests])))


def quality_suite(m: Models) -> DataFrame:
    """The 21 recommended tests: one row per test with its failure count.

    Tests on one table share a pass: the customer NULL and accepted-value
    tests are one aggregate, and every sales-line test (NULLs in staging and
    fact columns, both relationships) runs over one pass of the lines, whose
    product lookup prices the line and tells known products apart in the
    same join. Only the unique tests need their own grouping by key.
    """
    nn = dict(NOT_NULL_RULES)
    cust = m.stg_customer
    cust_tests = [(f"nn_{c}", "not_null", "stg_customer", c) for c in nn["stg_customer"]]
    cust_aggs = [F.count_if(F.col(c).isNull()).alias(f"nn_{c}") for c in nn["stg_customer"]]
    for model, col, vals in ACCEPTED_RULES:
        cust_tests.append((f"av_{col}", "accepted_values", model, col))
        cust_aggs.append(F.count_distinct(F.when(~F.col(col).isin(*vals), F.col(col))).alias(f"av_{col}"))
    parts = [_test_rows(cust.agg(*cust_aggs), cust_tests)]

    prod_tests = [(f"nn_{c}", "not_null", "stg_product", c) for c in nn["stg_product"]]
    parts.append(_test_rows(
        m.stg_product.agg(*[F.count_if(F.col(c).isNull()).alias(f"nn_{c}") for c in nn["stg_product"]]), prod_tests))

    for model, col in UNIQUE_RULES:
        dups = check_unique(cust if model == "stg_customer" else m.stg_product, [col], model)
        parts.append(_test_rows(dups.agg(F.count(F.lit(1)).alias("dups")), [("dups", "unique", model, col)]))

    customers = cust.select(F.col("customer_key").alias("_ck")).where(F.col("_ck").isNotNull()).distinct() \
        .withColumn("_cust_known", F.lit(True))
    lines = m.sales_with()
    lines = lookup_spreading_nulls(lines, customers, "customer_key", "_ck")
    line_tests = [(f"nn_{c}", "not_null", "stg_sales", c) for c in nn["stg_sales"]]
    line_tests += [(f"nnf_{c}", "not_null", "fct_sales", c) for c in nn["fct_sales"]]
    line_tests += [("rel_customer_key", "relationships", "stg_sales", "customer_key"),
                   ("rel_product_key", "relationships", "stg_sales", "product_key")]
    line_aggs = [F.count_if(F.col(c).isNull()).alias(f"nn_{c}") for c in nn["stg_sales"]]
    line_aggs += [F.count_if(F.col(c).isNull()).alias(f"nnf_{c}") for c in nn["fct_sales"]]
    line_aggs += [
        F.count_if(F.col("customer_key").isNotNull() & F.col("_cust_known").isNull()).alias("rel_customer_key"),
        F.count_if(F.col("product_key").isNotNull() & ~F.col("product_known")).alias("rel_product_key"),
    ]
    parts.append(_test_rows(lines.agg(*line_aggs), line_tests))

    kpis = fct_kpi_master(m.fct_sales, m.returns_priced)
    parts.append(_test_rows(kpis.agg(*[F.count_if(F.col(c).isNull()).alias(f"nn_{c}") for c in nn["fct_kpi_master"]]),
                            [(f"nn_{c}", "not_null", "fct_kpi_master", c) for c in nn["fct_kpi_master"]]))
    return _union(parts).withColumn("passed", F.col("failures") == 0)


# Profiling ---------------------------------------------------------------------------

def _type_name(dt: T.DataType) -> str:
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return "timestamp"
    return dt.simpleString()


def _as_text(c: Column, dt: T.DataType) -> Column:
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")


def _column_stats(df: DataFrame, table_name: str) -> DataFrame:
    """Per column, from one ungrouped pass: type, rows, NULLs, min and max as text."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f.name)
        aggs += [F.count_if(c.isNull()).alias(f"_n{i}"), F.min(c).alias(f"_lo{i}"), F.max(c).alias(f"_hi{i}")]
    structs = [
        F.struct(
            F.lit(table_name).alias("table_name"), F.lit(f.name).alias("column_name"),
            F.lit(_type_name(f.dataType)).alias("data_type"), F.col("_rows").cast("bigint").alias("rows"),
            F.col(f"_n{i}").cast("bigint").alias("null_count"),
            F.when(F.col("_rows") > 0, F.col(f"_n{i}") / F.col("_rows")).cast("double").alias("null_share"),
            _as_text(F.col(f"_lo{i}"), f.dataType).alias("min_value"),
            _as_text(F.col(f"_hi{i}"), f.dataType).alias("max_value"),
        )
        for i, f in enumerate(fields)
    ]
    return df.agg(*aggs).select(F.inline(F.array(*structs)))


def _value_pairs(df: DataFrame, table_name: str) -> DataFrame:
    """(table, column, value as text) for every non-NULL cell; text keeps values distinct."""
    pairs = df.select(F.inline(F.array(*[
        F.struct(F.lit(table_name).alias("table_name"), F.lit(f.name).alias("column_name"),
                 F.col(f.name).cast("string").alias("_v")) for f in df.schema.fields])))
    return pairs.where(F.col("_v").isNotNull())


def _profile(stats: DataFrame, pairs: DataFrame) -> DataFrame:
    # Grouping on (table, column, value) combines map-side, so each distinct
    # value crosses the shuffle once per task; the result has one row per
    # column, a size fixed by the schemas, so it is broadcast to the stats.
    distinct = (pairs.groupBy("table_name", "column_name", "_v").agg(F.count(F.lit(1)).alias("_c"))
                .groupBy("table_name", "column_name").agg(F.count(F.lit(1)).alias("distinct_count")))
    out = stats.join(F.broadcast(distinct), ["table_name", "column_name"], "left")
    return out.select(
        "table_name", "column_name", "data_type", "rows", "null_count", "null_share",
        F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"), "min_value", "max_value")


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: type, NULL count and share, exact distinct count, min and max as text.

    Counts, minima and maxima come from one ungrouped pass; distinct counts
    from one grouping of (column, value) pairs, instead of expanding every
    row once per column as many COUNT(DISTINCT)s would.
    """
    return _profile(_column_stats(df, table_name), _value_pairs(df, table_name))


def column_profile(raw: RawTables) -> DataFrame:
    """Profiles of every raw table; the distinct counts of all tables share one shuffle."""
    tables = {t: raw.table(t) for t in RAW_TABLES}
    stats = _union([_column_stats(df, t) for t, df in tables.items()])
    pairs = _union([_value_pairs(df, t) for t, df in tables.items()])
    return _profile(stats, pairs)


# Coded raw columns whose value mix is reported.
FREQUENCY_COLUMNS = (
    ("customers", ("prefix", "gender", "maritalstatus", "homeowner", "educationlevel", "occupation")),
    ("products", ("productcolor", "productsize", "productstyle")),
)


def value_frequencies(raw: RawTables, columns=FREQUENCY_COLUMNS) -> DataFrame:
    """Rows and share of every raw value (NULL included) of the coded customer and product columns."""
    parts = []
    for table, cols in columns:
        df = raw.table(table)
        long = df.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])))
        counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
        total = df.agg(F.count(F.lit(1)).alias("_total"))
        parts.append(attach_totals(counts, total).select(
            F.lit(table).alias("table_name"), "column_name", "value", F.col("rows").cast("bigint"),
            (F.col("rows") / F.col("_total")).cast("double").alias("share")))
    return _union(parts)


DATE_TEXT_COLUMNS = (("customers", "birthdate"), ("calendar", "date"), ("sales_2015", "stockdate"),
                     ("sales_2016", "stockdate"), ("sales_2017", "stockdate"), ("returns_data", "returndate"))


def date_format_census(raw: RawTables, columns=DATE_TEXT_COLUMNS) -> DataFrame:
    """Raw date texts per column by class: iso, us, unparsable or null."""
    parts = []
    for table, col in columns:
        df = raw.table(table)
        counts = df.groupBy(dates.date_text_format(col).alias("format")).agg(F.count(F.lit(1)).alias("rows"))
        total = df.agg(F.count(F.lit(1)).alias("_total"))
        parts.append(attach_totals(counts, total).select(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "format",
            F.col("rows").cast("bigint"), (F.col("rows") / F.col("_total")).cast("double").alias("share")))
    return _union(parts)


def shard_shares(raw: RawTables) -> DataFrame:
    """Rows and share of all sales lines held by each annual sales table."""
    counts = _union([raw.table(s).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(s).alias("table_name"), "rows") for s in raw.sales_shards])
    total = counts.agg(F.sum("rows").alias("_total"))
    return attach_totals(counts, total).select(
        "table_name", F.col("rows").cast("bigint"), exact_ratio("rows", "_total", factor=100).alias("share_pct"))


def row_count_reconciliation(m: Models) -> DataFrame:
    """Row counts from each raw source through staging to its published table, with the difference."""
    raw = m.raw

    def count(df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("n"))

    def flow(name, source, staged, mart):
        s = count(source).select(F.col("n").alias("source_rows"))
        st = (count(staged).select(F.col("n").alias("staging_rows")) if staged is not None
              else s.select(F.lit(None).cast("bigint").alias("staging_rows")))
        mt = count(mart).select(F.col("n").alias("mart_rows"))
        return s.crossJoin(st).crossJoin(mt).select(
            F.lit(name).alias("flow"), F.col("source_rows").cast("bigint"), F.col("staging_rows").cast("bigint"),
            F.col("mart_rows").cast("bigint"), (F.col("mart_rows") - F.col("source_rows")).cast("bigint")
            .alias("difference"))

    return _union([
        flow("dim_customer", raw.table("customers"), m.stg_customer, m.dim_customer),
        flow("dim_date", raw.table("calendar"), m.stg_calendar, m.dim_date),
        flow("dim_product", raw.table("products"), m.stg_product, m.dim_product),
        flow("dim_territory", raw.table("territories"), None, m.dim_territory),
        flow("fct_sales", raw.sales(), m.stg_sales, m.fct_sales),
        flow("fct_returns", raw.table("returns_data"), m.stg_return, m.fct_returns),
    ])


def coverage_gaps(m: Models, max_lines: int = 1) -> DataFrame:
    """Territories and products with at most ``max_lines`` lines in an order year.

    Member-years with lines come straight from the grouped line counts.
    Member-years without lines are the years of the whole fact (one small
    array, bounded by the calendar) minus the years the member has lines in,
    so no member x year grid is ever joined.
    """
    fct = m.fct_sales.withColumn("order_year", F.year("order_date"))
    all_years = fct.where(F.col("order_year").isNotNull()).agg(
        F.array_sort(F.collect_set("order_year")).alias("all_years"))
    parts = []
    for dim, members, key in (
        ("territory", m.raw.table("territories").select(F.col("salesterritorykey").cast("bigint").alias("member_key")),
         "territory_key"),
        ("product", m.raw.table("products").select(F.col("productkey").cast("bigint").alias("member_key")),
         "product_key"),
    ):
        members = members.where(F.col("member_key").isNotNull()).distinct()
        counts = fct.where(F.col("order_year").isNotNull()).groupBy(
            F.col(key).cast("bigint").alias("member_key"), "order_year").agg(F.count(F.lit(1)).alias("lines"))
        few = counts.where(F.col("lines") <= max_lines).join(members, "member_key", "left_semi")
        present = counts.groupBy("member_key").agg(F.collect_set("order_year").alias("years_with_lines"))
        absent = attach_totals(members.join(present, "member_key", "left"), all_years).select(
            "member_key",
            F.explode(F.array_except("all_years", F.coalesce("years_with_lines", F.array().cast("array<int>"))))
            .alias("order_year"),
            F.lit(0).cast("bigint").alias("lines"))
        rows = few.select("member_key", "order_year", F.col("lines").cast("bigint"))
        if max_lines >= 0:
            rows = rows.unionByName(absent)
        parts.append(rows.select(F.lit(dim).alias("dimension"), "member_key", F.col("order_year").cast("int"),
                                 "lines"))
    return _union(parts)


# Severity of each catalogued source issue, as recorded in the issue catalogue.
DEFAULT_ISSUE_SEVERITY = {
    "CUST-01": "critical", "CUST-02": "critical", "CUST-03": "moderate", "CUST-04": "moderate",
    "CUST-05": "moderate", "CUST-06": "moderate", "CUST-07": "moderate", "SALES-01": "moderate",
    "SALES-02": "moderate", "RET-01": "moderate", "PROD-01": "moderate", "CAL-01": "moderate",
}
_SEVERITY_ORDER = {"low": 1, "moderate": 2, "high": 3, "critical": 4}


def issue_scorecard(raw: RawTables) -> DataFrame:
    """Raw rows touched by each of the twelve catalogued source issues."""
    def not_iso(c: str) -> Column:
        return F.col(c).isNotNull() & dates.parse_iso_date(c).isNull()

    def changed_name(c: str) -> Column:
        return F.col(c).isNotNull() & (F.col(c) != text.capitalize_name(c))

    key = text.code_key
    cust = raw.table("customers").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(not_iso("birthdate")).alias("CUST-01"),
        F.count_if(F.col("annualincome").contains("$") | F.col("annualincome").contains(",")).alias("CUST-02"),
        F.count_if(changed_name("firstname") | changed_name("lastname")).alias("CUST-03"),
        F.count_if(F.col("prefix").isNull() | key("prefix").isin("MR.", "MRS.", "MS.")).alias("CUST-04"),
        F.count_if(key("gender") == "NA").alias("CUST-05"),
        F.count_if(key("maritalstatus").isin("M", "S")).alias("CUST-06"),
        F.count_if(key("homeowner").isin("Y", "N")).alias("CUST-07"),
    )
    sales = raw.sales().agg(F.count(F.lit(1)).alias("_rows"), F.count_if(not_iso("stockdate")).alias("SALES-01"),
                            F.count(F.lit(1)).alias("SALES-02"))
    ret = raw.table("returns_data").agg(F.count(F.lit(1)).alias("_rows"), F.count_if(not_iso("returndate")).alias("RET-01"))
    prod = raw.table("products").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if((key(F.trim(F.col("productsize"))) == "0") | (key(F.trim(F.col("productstyle"))) == "0"))
        .alias("PROD-01"))
    cal = raw.table("calendar").agg(F.count(F.lit(1)).alias("_rows"), F.count_if(not_iso("date")).alias("CAL-01"))

    def rows(df: DataFrame, table: str, issues: Sequence[str]) -> DataFrame:
        return df.select(F.inline(F.array(*[
            F.struct(F.lit(i).alias("issue_id"), F.lit(table).alias("table_name"),
                     F.col(f"`{i}`").cast("bigint").alias("affected_rows"),
                     F.when(F.col("_rows") > 0, F.col(f"`{i}`") / F.col("_rows")).cast("double").alias("share"))
            for i in issues])))

    return _union([
        rows(cust, "customers", [f"CUST-0{i}" for i in range(1, 8)]),
        rows(sales, "sales_*", ["SALES-01", "SALES-02"]),
        rows(ret, "returns_data", ["RET-01"]),
        rows(prod, "products", ["PROD-01"]),
        rows(cal, "calendar", ["CAL-01"]),
    ])


def issue_table_summary(scorecard: DataFrame, severity: dict[str, str] = DEFAULT_ISSUE_SEVERITY) -> DataFrame:
    """Per raw table: issues with affected rows and the worst severity among them."""
    spark = scorecard.sparkSession
    sev = spark.createDataFrame([(k, v, _SEVERITY_ORDER.get(v, 0)) for k, v in severity.items()],
                                "issue_id string, severity string, rank int")
    hit = scorecard.where(F.col("affected_rows") > 0).join(F.broadcast(sev), "issue_id", "left")
    return hit.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("issues"),
        F.max(F.struct("rank", "severity")).getField("severity").alias("worst_severity"))


def misfiled_sales_lines(raw: RawTables) -> DataFrame:
    """Lines whose order year differs from the year of the table they arrived in."""
    lines = raw.sales(tag_column="table_name").where(F.col("orderdate").isNotNull())
    table_year = F.regexp_extract("table_name", r"([0-9]{4})$", 1).cast("int")
    mis = lines.withColumn("order_year", F.year("orderdate")).where(F.col("order_year") != table_year)
    return mis.groupBy("table_name", "order_year").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(F.trim("ordernumber")).alias("orders")).select(
        "table_name", F.col("order_year").cast("int"), F.col("rows").cast("bigint"), F.col("orders").cast("bigint"))


def date_key_coverage(m: Models) -> DataFrame:
    # one row per calendar day: bounded by the calendar, broadcast by size
    """Fact rows whose date key is NULL or missing from the date dimension, with the missing date range."""
    keys = m.dim_date.select(F.col("date_key").alias("_dk")).where(F.col("_dk").isNotNull()).distinct()

    def cover(fact: DataFrame, name: str, key: str, day: str) -> DataFrame:
        j = fact.join(keys, fact[key] == keys["_dk"], "left")
        missing = F.col(key).isNotNull() & F.col("_dk").isNull()
        return j.agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(F.col(key).isNull()).alias("null_keys"),
            F.count_if(missing).alias("missing_keys"), F.min(F.when(missing, F.col(day))).alias("min_missing_date"),
            F.max(F.when(missing, F.col(day))).alias("max_missing_date"),
        ).select(F.lit(name).alias("fact"), F.col("rows").cast("bigint"), F.col("null_keys").cast("bigint"),
                 F.col("missing_keys").cast("bigint"), "min_missing_date", "max_missing_date")

    return cover(m.fct_sales, "fct_sales", "order_date_key", "order_date").unionByName(
        cover(m.returns_priced, "fct_returns", "return_date_key", "return_date"))


ANOMALIES = ("unknown_product", "zero_price", "null_cost", "null_quantity", "zero_quantity", "null_customer",
             "unknown_customer", "null_territory", "unknown_territory")


def sales_line_anomalies(m: Models) -> DataFrame:
    """Lines with each KPI-distorting defect; only flagged lines reach the shuffle."""
    sales = m.sales_with()
    customers = m.raw.table("customers").select(F.col("customerkey").alias("_ck")).where(
        F.col("_ck").isNotNull()).distinct().withColumn("_cust_known", F.lit(True))
    territories = m.raw.table("territories").select(F.col("salesterritorykey").alias("_tk")).where(
        F.col("_tk").isNotNull()).distinct().withColumn("_terr_known", F.lit(True))
    lines = (lookup_spreading_nulls(sales, customers, "customer_key", "_ck")
             .join(territories, F.col("territory_key") == territories["_tk"], "left"))
    known = F.col("product_known")
    flags = {
        "unknown_product": ~known,
        "zero_price": known & (F.col("product_price") == 0),
        "null_cost": known & F.col("product_cost").isNull(),
        "null_quantity": F.col("order_quantity").isNull(),
        "zero_quantity": F.col("order_quantity") == 0,
        "null_customer": F.col("customer_key").isNull(),
        "unknown_customer": F.col("customer_key").isNotNull() & F.col("_cust_known").isNull(),
        "null_territory": F.col("territory_key").isNull(),
        "unknown_territory": F.col("territory_key").isNotNull() & F.col("_terr_known").isNull(),
    }
    tagged = lines.select("order_number", F.explode(F.filter(F.array(*[
        F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in flags.items()]),
        lambda x: x.isNotNull())).alias("anomaly"))
    counts = tagged.groupBy("anomaly").agg(F.count(F.lit(1)).alias("rows"),
                                           F.count_distinct("order_number").alias("orders"))
    names = m.spark.createDataFrame([(a,) for a in ANOMALIES], "anomaly string")
    return names.join(counts, "anomaly", "left").select(
        "anomaly", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"))


# Jobs over a folder of raw tables --------------------------------------------------

def _m(spark: SparkSession, base_dir: str) -> Models:
    return Models.at(spark, base_dir)


def duplicate_keys_job(spark, base_dir):
    return duplicate_keys(_m(spark, base_dir))


def null_counts_job(spark, base_dir):
    return null_counts(_m(spark, base_dir))


def accepted_value_violations_job(spark, base_dir):
    return accepted_value_violations(_m(spark, base_dir))


def orphan_keys_job(spark, base_dir):
    return orphan_keys(_m(spark, base_dir))


def quality_suite_job(spark, base_dir):
    return quality_suite(_m(spark, base_dir))


def column_profile_job(spark, base_dir):
    return column_profile(RawTables(spark, base_dir))


def value_frequencies_job(spark, base_dir):
    return value_frequencies(RawTables(spark, base_dir))


def date_format_census_job(spark, base_dir):
    return date_format_census(RawTables(spark, base_dir))


def shard_shares_job(spark, base_dir):
    return shard_shares(RawTables(spark, base_dir))


def row_count_reconciliation_job(spark, base_dir):
    return row_count_reconciliation(_m(spark, base_dir))


def coverage_gaps_job(spark, base_dir):
    return coverage_gaps(_m(spark, base_dir))


def issue_scorecard_job(spark, base_dir):
    return issue_scorecard(RawTables(spark, base_dir))


def issue_table_summary_job(spark, base_dir):
    return issue_table_summary(issue_scorecard(RawTables(spark, base_dir)))


def misfiled_sales_lines_job(spark, base_dir):
    return misfiled_sales_lines(RawTables(spark, base_dir))


def date_key_coverage_job(spark, base_dir):
    return date_key_coverage(_m(spark, base_dir))


def sales_line_anomalies_job(spark, base_dir):
    return sales_line_anomalies(_m(spark, base_dir))


# DuckDB statements (DuckDB) ---------------------------------------------------

DUPLICATE_KEYS_SQL = with_warehouse("""
SELECT 'stg_customer' AS model, 'customer_key' AS key_columns, CAST(customer_key AS VARCHAR) AS key_value,
  CAST(count(*) AS BIGINT) AS occurrences FROM stg_customer WHERE customer_key IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'stg_customer', 'email_address', email_address, count(*) FROM stg_customer
  WHERE email_address IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'stg_product', 'product_key', CAST(product_key AS VARCHAR), count(*) FROM stg_product
  WHERE product_key IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'dim_date', 'date_key', CAST(date_key AS VARCHAR), count(*) FROM dim_date
  WHERE date_key IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'stg_sales', 'order_number,order_line_item', order_number || '|' || CAST(order_line_item AS VARCHAR),
  count(*) FROM stg_sales WHERE order_number IS NOT NULL AND order_line_item IS NOT NULL GROUP BY 3 HAVING count(*) > 1
""")


def _duck_nulls(model: str, cols) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{model}' AS model, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
        f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_rows FROM {model}" for c in cols)


NULL_COUNTS_SQL = with_warehouse(
    KPI_CTES + "\n" + "\nUNION ALL ".join(_duck_nulls(model, cols) for model, cols in NOT_NULL_RULES))

ACCEPTED_VALUE_VIOLATIONS_SQL = with_warehouse("""
SELECT 'stg_customer' AS model, 'gender' AS column_name, gender AS value, CAST(count(*) AS BIGINT) AS rows
FROM stg_customer WHERE gender IS NOT NULL AND gender NOT IN ('M', 'F', 'Unknown') GROUP BY 3
UNION ALL SELECT 'stg_customer', 'marital_status', marital_status, count(*) FROM stg_customer
WHERE marital_status IS NOT NULL AND marital_status NOT IN ('Married', 'Single') GROUP BY 3
""")


def _duck_orphans(child: str, fk: str, parent: str, pk: str) -> str:
    return (f"SELECT '{child}.{fk}->{parent}.{pk}' AS relationship, CAST({fk} AS BIGINT) AS key_value, "
            f"CAST(count(*) AS BIGINT) AS rows FROM {child} WHERE {fk} IS NOT NULL AND {fk} NOT IN "
            f"(SELECT {pk} FROM {parent} WHERE {pk} IS NOT NULL) GROUP BY 2")


ORPHAN_KEYS_SQL = with_warehouse("\nUNION ALL ".join([
    _duck_orphans("stg_sales", "customer_key", "stg_customer", "customer_key"),
    _duck_orphans("stg_sales", "product_key", "stg_product", "product_key"),
    _duck_orphans("stg_sales", "territory_key", "dim_territory", "territory_key"),
    _duck_orphans("stg_return", "product_key", "stg_product", "product_key"),
    _duck_orphans("stg_return", "territory_key", "dim_territory", "territory_key"),
]))

DATE_FORMAT_CENSUS_SQL = "\nUNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name,
  CASE WHEN {duck_iso(f'"{c}"')} IS NOT NULL THEN 'iso' WHEN {duck_us(f'"{c}"')} IS NOT NULL THEN 'us'
       WHEN "{c}" IS NOT NULL THEN 'unparsable' ELSE 'null' END AS format,
  CAST(count(*) AS BIGINT) AS rows, count(*) / (SELECT count(*) FROM {t}) AS share FROM {t} GROUP BY 3"""
    for t, c in DATE_TEXT_COLUMNS)

SHARD_SHARES_SQL = f"""
WITH c AS (SELECT 'sales_2015' AS table_name, count(*) AS n FROM sales_2015
  UNION ALL SELECT 'sales_2016', count(*) FROM sales_2016 UNION ALL SELECT 'sales_2017', count(*) FROM sales_2017),
t AS (SELECT sum(n) AS total FROM c)
SELECT table_name, CAST(n AS BIGINT) AS rows, {duck_ratio('n', 'total', 100)} AS share_pct FROM c, t
"""

MISFILED_SALES_LINES_SQL = "\nUNION ALL ".join(
    f"""SELECT '{s}' AS table_name, CAST(year(orderdate) AS INTEGER) AS order_year, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT trim(ordernumber)) AS BIGINT) AS orders FROM {s}
  WHERE orderdate IS NOT NULL AND year(orderdate) <> {s[-4:]} GROUP BY 2""" for s in SALES_SHARDS)

COVERAGE_GAPS_SQL = with_warehouse("""
, y AS (SELECT DISTINCT CAST(year(order_date) AS INTEGER) AS order_year FROM fct_sales WHERE order_date IS NOT NULL),
tm AS (SELECT DISTINCT CAST(salesterritorykey AS BIGINT) AS member_key FROM territories WHERE salesterritorykey IS NOT NULL),
pm AS (SELECT DISTINCT CAST(productkey AS BIGINT) AS member_key FROM products WHERE productkey IS NOT NULL),
tc AS (SELECT CAST(territory_key AS BIGINT) AS k, year(order_date) AS y, count(*) AS n FROM fct_sales GROUP BY 1, 2),
pc AS (SELECT product_key AS k, year(order_date) AS y, count(*) AS n FROM fct_sales GROUP BY 1, 2),
g AS (SELECT 'territory' AS dimension, tm.member_key, y.order_year, coalesce(tc.n, 0) AS lines FROM tm CROSS JOIN y
        LEFT JOIN tc ON tc.k = tm.member_key AND tc.y = y.order_year
      UNION ALL SELECT 'product', pm.member_key, y.order_year, coalesce(pc.n, 0) FROM pm CROSS JOIN y
        LEFT JOIN pc ON pc.k = pm.member_key AND pc.y = y.order_year)
SELECT dimension, member_key, order_year, CAST(lines AS BIGINT) AS lines FROM g WHERE lines <= 1
""")

ROW_COUNT_RECONCILIATION_SQL = with_warehouse("""
, c AS (SELECT 'dim_customer' AS flow, (SELECT count(*) FROM customers) AS source_rows,
  (SELECT count(*) FROM stg_customer) AS staging_rows, (SELECT count(*) FROM dim_customer) AS mart_rows
UNION ALL SELECT 'dim_date', (SELECT count(*) FROM calendar), (SELECT count(*) FROM stg_calendar),
  (SELECT count(*) FROM dim_date)
UNION ALL SELECT 'dim_product', (SELECT count(*) FROM products), (SELECT count(*) FROM stg_product),
  (SELECT count(*) FROM dim_product)
UNION ALL SELECT 'dim_territory', (SELECT count(*) FROM territories), NULL, (SELECT count(*) FROM dim_territory)
UNION ALL SELECT 'fct_sales', (SELECT count(*) FROM sales_2015) + (SELECT count(*) FROM sales_2016)
  + (SELECT count(*) FROM sales_2017), (SELECT count(*) FROM stg_sales), (SELECT count(*) FROM fct_sales)
UNION ALL SELECT 'fct_returns', (SELECT count(*) FROM returns_data), (SELECT count(*) FROM stg_return),
  (SELECT count(*) FROM fct_returns))
SELECT flow, CAST(source_rows AS BIGINT) AS source_rows, CAST(staging_rows AS BIGINT) AS staging_rows,
  CAST(mart_rows AS BIGINT) AS mart_rows, CAST(mart_rows - source_rows AS BIGINT) AS difference FROM c
""")

DATE_KEY_COVERAGE_SQL = with_warehouse("""
, k AS (SELECT DISTINCT date_key FROM dim_date WHERE date_key IS NOT NULL)
SELECT 'fct_sales' AS fact, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE order_date_key IS NULL) AS BIGINT) AS null_keys,
  CAST(count(*) FILTER (WHERE order_date_key IS NOT NULL AND k.date_key IS NULL) AS BIGINT) AS missing_keys,
  min(order_date) FILTER (WHERE order_date_key IS NOT NULL AND k.date_key IS NULL) AS min_missing_date,
  max(order_date) FILTER (WHERE order_date_key IS NOT NULL AND k.date_key IS NULL) AS max_missing_date
FROM fct_sales f LEFT JOIN k ON f.order_date_key = k.date_key
UNION ALL
SELECT 'fct_returns', count(*), count(*) FILTER (WHERE return_date_key IS NULL),
  count(*) FILTER (WHERE return_date_key IS NOT NULL AND k.date_key IS NULL),
  min(return_date) FILTER (WHERE return_date_key IS NOT NULL AND k.date_key IS NULL),
  max(return_date) FILTER (WHERE return_date_key IS NOT NULL AND k.date_key IS NULL)
FROM fct_returns r LEFT JOIN k ON r.return_date_key = k.date_key
""")

_ANOMALY_FLAGS = {
    "unknown_product": "p.product_key IS NULL",
    "zero_price": "p.product_key IS NOT NULL AND p.product_price = 0",
    "null_cost": "p.product_key IS NOT NULL AND p.product_cost IS NULL",
    "null_quantity": "f.order_quantity IS NULL",
    "zero_quantity": "f.order_quantity = 0",
    "null_customer": "f.customer_key IS NULL",
    "unknown_customer": "f.customer_key IS NOT NULL AND f.customer_key NOT IN "
                        "(SELECT customerkey FROM customers WHERE customerkey IS NOT NULL)",
    "null_territory": "f.territory_key IS NULL",
    "unknown_territory": "f.territory_key IS NOT NULL AND f.territory_key NOT IN "
                         "(SELECT salesterritorykey FROM territories WHERE salesterritorykey IS NOT NULL)",
}
SALES_LINE_ANOMALIES_SQL = with_warehouse(
    ", x AS (SELECT f.order_number, " + ", ".join(f"coalesce({c}, false) AS {n}" for n, c in _ANOMALY_FLAGS.items())
    + " FROM fct_sales f LEFT JOIN dim_product p ON f.product_key = p.product_key)\n"
    + "\nUNION ALL ".join(f"SELECT '{n}' AS anomaly, CAST(count(*) FILTER (WHERE {n}) AS BIGINT) AS rows, "
                          f"CAST(count(DISTINCT order_number) FILTER (WHERE {n}) AS BIGINT) AS orders FROM x"
                          for n in _ANOMALY_FLAGS))

def _duck_not_iso(c: str) -> str:
    return f"{c} IS NOT NULL AND {duck_iso(c)} IS NULL"


ISSUE_SCORECARD_SQL = f"""
WITH c AS (SELECT count(*) AS n,
  count(*) FILTER (WHERE {_duck_not_iso('birthdate')}) AS c1,
  count(*) FILTER (WHERE contains(annualincome, '$') OR contains(annualincome, ',')) AS c2,
  count(*) FILTER (WHERE (firstname IS NOT NULL AND firstname <> {duck_capitalize('firstname')})
    OR (lastname IS NOT NULL AND lastname <> {duck_capitalize('lastname')})) AS c3,
  count(*) FILTER (WHERE prefix IS NULL OR {duck_key('prefix')} IN ('MR.', 'MRS.', 'MS.')) AS c4,
  count(*) FILTER (WHERE {duck_key('gender')} = 'NA') AS c5,
  count(*) FILTER (WHERE {duck_key('maritalstatus')} IN ('M', 'S')) AS c6,
  count(*) FILTER (WHERE {duck_key('homeowner')} IN ('Y', 'N')) AS c7 FROM customers),
s AS (SELECT count(*) AS n, count(*) FILTER (WHERE {_duck_not_iso('stockdate')}) AS s1
      FROM ({staging.RAW_SALES_UNION_SQL}) u),
r AS (SELECT count(*) AS n, count(*) FILTER (WHERE {_duck_not_iso('returndate')}) AS r1 FROM returns_data),
p AS (SELECT count(*) AS n, count(*) FILTER (WHERE {duck_key('trim(productsize)')} = '0'
        OR {duck_key('trim(productstyle)')} = '0') AS p1 FROM products),
k AS (SELECT count(*) AS n, count(*) FILTER (WHERE {_duck_not_iso('"date"')}) AS k1 FROM calendar)
SELECT 'CUST-01' AS issue_id, 'customers' AS table_name, CAST(c1 AS BIGINT) AS affected_rows,
  CAST(c1 AS DOUBLE) / n AS share FROM c
UNION ALL SELECT 'CUST-02', 'customers', c2, c2 / n FROM c
UNION ALL SELECT 'CUST-03', 'customers', c3, c3 / n FROM c
UNION ALL SELECT 'CUST-04', 'customers', c4, c4 / n FROM c
UNION ALL SELECT 'CUST-05', 'customers', c5, c5 / n FROM c
UNION ALL SELECT 'CUST-06', 'customers', c6, c6 / n FROM c
UNION ALL SELECT 'CUST-07', 'customers', c7, c7 / n FROM c
UNION ALL SELECT 'SALES-01', 'sales_*', s1, s1 / n FROM s
UNION ALL SELECT 'SALES-02', 'sales_*', n, n / n FROM s
UNION ALL SELECT 'RET-01', 'returns_data', r1, r1 / n FROM r
UNION ALL SELECT 'PROD-01', 'products', p1, p1 / n FROM p
UNION ALL SELECT 'CAL-01', 'calendar', k1, k1 / n FROM k
"""


def _duck_profile(table: str, schema) -> str:
    parts = []
    for f in schema.fields:
        c = f'"{f.name}"'
        ts = isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType))
        lo = f"strftime(min({c}), '%Y-%m-%d %H:%M:%S')" if ts else f"CAST(min({c}) AS VARCHAR)"
        hi = f"strftime(max({c}), '%Y-%m-%d %H:%M:%S')" if ts else f"CAST(max({c}) AS VARCHAR)"
        parts.append(
            f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, '{_type_name(f.dataType)}' AS data_type, "
            f"CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count, "
            f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) / nullif(count(*), 0) AS null_share, "
            f"CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_count, {lo} AS min_value, {hi} AS max_value "
            f"FROM {table}")
    return "\nUNION ALL ".join(parts)


def _profile_sql() -> str:
    from sprocket.sources.schemas import RAW_SCHEMAS
    return "\nUNION ALL ".join(_duck_profile(t, RAW_SCHEMAS[t]) for t in RAW_TABLES)


COLUMN_PROFILE_SQL = _profile_sql()

VALUE_FREQUENCIES_SQL = "\nUNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, "{c}" AS value, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM {t}) AS share FROM {t} GROUP BY 3"""
    for t, cols in FREQUENCY_COLUMNS for c in cols)

QUALITY_SUITE_SQL = with_warehouse(
    KPI_CTES
    + ", nn AS (" + "\nUNION ALL ".join(_duck_nulls(model, cols) for model, cols in NOT_NULL_RULES) + ")\n"
    + "SELECT 'not_null__' || model || '__' || column_name AS test_name, 'not_null' AS test_type, model, column_name, "
      "null_rows AS failures, null_rows = 0 AS passed FROM nn\n"
    + "".join(
        f"UNION ALL SELECT 'unique__{m}__{c}', 'unique', '{m}', '{c}', CAST(count(*) AS BIGINT), count(*) = 0 "
        f"FROM (SELECT {c} FROM {m} WHERE {c} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)\n"
        for m, c in UNIQUE_RULES)
    + "".join(
        f"UNION ALL SELECT 'accepted_values__{m}__{c}', 'accepted_values', '{m}', '{c}', CAST(count(*) AS BIGINT), "
        f"count(*) = 0 FROM (SELECT DISTINCT {c} FROM {m} WHERE {c} IS NOT NULL AND {c} NOT IN "
        f"({', '.join(repr(v) for v in vals)}))\n"
        for m, c, vals in ACCEPTED_RULES)
    + "".join(
        f"UNION ALL SELECT 'relationships__{ch}__{fk}', 'relationships', '{ch}', '{fk}', CAST(count(*) AS BIGINT), "
        f"count(*) = 0 FROM {ch} WHERE {fk} IS NOT NULL AND {fk} NOT IN (SELECT {pk} FROM {pa} WHERE {pk} IS NOT NULL)\n"
        for ch, fk, pa, pk in RELATIONSHIP_RULES))

ISSUE_TABLE_SUMMARY_SQL = (
    "WITH s AS (" + ISSUE_SCORECARD_SQL + "), sev(issue_id, severity, rnk) AS (VALUES "
    + ", ".join(f"('{k}', '{v}', {_SEVERITY_ORDER.get(v, 0)})" for k, v in DEFAULT_ISSUE_SEVERITY.items())
    + ")\nSELECT table_name, CAST(count(*) AS BIGINT) AS issues, arg_max(severity, rnk) AS worst_severity "
      "FROM s JOIN sev USING (issue_id) WHERE affected_rows > 0 GROUP BY table_name")
