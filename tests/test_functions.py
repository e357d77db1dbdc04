"""Edge cases of the cleaning, date and ratio expressions."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
from decimal import Decimal

from pyspark.sql import functions as F

from sprocket.functions import dates, measures, text


def _one_col(spark, values, expr, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(expr(F.col("v")).alias("out")).collect()]


def test_parse_mixed_date(spark):
    values = ["1966-08-04", "5/14/1965", "05/14/1965", " 5/14/1965 ", "2015-1-5",
              "2/30/2016", "14/5/1965", "5/14/65", "", None, "unknown", "2016-13-01"]
    got = _one_col(spark, values, dates.parse_mixed_date)
    d = dt.date
    assert got == [d(1966, 8, 4), d(1965, 5, 14), d(1965, 5, 14), d(1965, 5, 14), d(2015, 1, 5),
                   None, None, None, None, None, None, None]


def test_dates_are_cast_and_still_read_strictly(spark):
    values = ["2015-01-02\n", "1/2/2015\n", "2/29/2015", "2/29/2016", "2015-01-02T00:00", "epoch", "0/1/2015", "1/1/0001", "12/31/9999"]
    d = dt.date
    assert _one_col(spark, values, dates.parse_mixed_date) == [
        None, None, None, d(2016, 2, 29), None, None, None, d(1, 1, 1), d(9999, 12, 31)]
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        spark.range(1).select(dates.parse_mixed_date(F.col("id").cast("string"))).explain()
    assert "gettimestamp" not in out.getvalue()  # parsing by a pattern, which took much of the time of a build


def test_date_text_format(spark):
    got = _one_col(spark, ["2015-01-02", "1/13/2015", "2/30/2016", "", None], dates.date_text_format)
    assert got == ["iso", "us", "unparsable", "unparsable", "null"]


def test_parse_currency(spark):
    values = ["$90,000 ", "$1,234.565", "-$5", "($5)", "$", "abc", "", "60000", "$60,000.00", None, "n/a"]
    got = _one_col(spark, values, text.parse_currency)
    assert got == [Decimal("90000.00"), Decimal("1234.57"), Decimal("-5.00"), None, None, None, None,
                   Decimal("60000.00"), Decimal("60000.00"), None, None]


def test_capitalize_name(spark):
    got = _one_col(spark, [" JON ", "MARY ANN", "O'BRIEN", "ÉLODIE", "", None], text.capitalize_name)
    assert got == ["Jon", "Mary ann", "O'brien", "Élodie", "", None]


def test_full_name(spark):
    df = spark.createDataFrame([("Jon", None), (None, None), ("A", "B")], "f string, l string")
    got = [r[0] for r in df.select(text.full_name("f", "l")).collect()]
    assert got == ["Jon ", " ", "A B"]


def test_decode_codes_and_sentinels(spark):
    size = {"0": None, "S": "Small", "M": "Medium", "L": "Large", "XL": "Extra Large"}
    got = _one_col(spark, ["0", " XL ", "62", None, "m"], lambda c: text.decode_codes(c, size, trim=True))
    assert got == [None, "Extra Large", "62", None, "Medium"]
    marital = {"M": "Married", "S": "Single"}
    got = _one_col(spark, ["M", "m ", " M", "D", None], lambda c: text.decode_codes(c, marital))
    assert got == ["Married", "Married", " M", "D", None]
    assert _one_col(spark, [" NA ", "Red", None], lambda c: text.sentinel_to_null(c, "NA")) == [None, "Red", None]
    assert _one_col(spark, ["NA", None, "M"], lambda c: text.sentinel_to_label(c, "NA", "Unknown")) == [
        "Unknown", None, "M"]
    assert _one_col(spark, ["Y", "N", "", None, "y "], text.flag_to_int) == [1, 0, 0, 0, 1]


def test_impute_prefix(spark):
    rows = [(None, "M"), (None, "F"), (None, "NA"), ("MRS.", "M"), ("DR.", "F"), ("", "M"), ("mr. ", "F")]
    df = spark.createDataFrame(rows, "p string, g string")
    got = [r[0] for r in df.select(text.impute_prefix("p", "g")).collect()]
    assert got == ["Mr.", "Ms.", None, "Mrs.", "DR.", "", "Mr."]


def test_week_and_date_parts(spark):
    d = dt.date
    days = [d(2015, 1, 1), d(2015, 1, 4), d(2016, 1, 1), d(2016, 12, 31), d(2017, 1, 1), d(2000, 12, 31), None]
    got = _one_col(spark, days, dates.week_of_year, "date")
    assert got == [1, 2, 1, 53, 1, 54, None]
    assert _one_col(spark, [d(2016, 7, 15), None], dates.date_key, "date") == [20160715, None]
    assert _one_col(spark, [d(2016, 7, 16), d(2016, 7, 15), None], dates.weekend_flag, "date") == [1, 0, 0]


def test_exact_ratio(spark):
    rows = [(201, 200), (-201, 200), (100, 20001), (5, 0), (None, 3), (1, 3), (2, 3), (-1, -8), (1, 8)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r[0] for r in df.select(measures.exact_ratio("n", "d")).collect()]
    assert got == [Decimal("1.01"), Decimal("-1.01"), Decimal("0.00"), None, None, Decimal("0.33"),
                   Decimal("0.67"), Decimal("0.13"), Decimal("0.13")]
    money = spark.createDataFrame([(Decimal("46.875"), Decimal("1"))], "n decimal(38,3), d decimal(38,2)")
    assert money.select(measures.exact_ratio("n", "d", num_scale=3, den_scale=2)).first()[0] == Decimal("46.88")
    pct = spark.createDataFrame([(Decimal("75.00"), Decimal("160.00"))], "n decimal(38,2), d decimal(38,2)")
    assert pct.select(measures.margin_pct("n", "d")).first()[0] == Decimal("46.88")


def test_completed_years_and_bands(spark):
    df = spark.createDataFrame([(dt.date(1990, 6, 30), dt.date(2017, 6, 30)),
                                (dt.date(1990, 7, 1), dt.date(2017, 6, 30)),
                                (None, dt.date(2017, 6, 30)),
                                (dt.date(2020, 1, 1), dt.date(2017, 6, 30))], "b date, o date")
    out = df.select(dates.completed_years("b", "o").alias("age"))
    ages = [r[0] for r in out.collect()]
    assert ages == [27, 26, None, -3]
    bands = [r[0] for r in out.select(dates.age_band("age")).collect()]
    assert bands == ["25-34", "25-34", "unknown", "under 25"]


def test_generic_aggregates(spark):
    from sprocket.operators import aggregates, relational
    df = spark.createDataFrame([(1, Decimal("10.00")), (1, Decimal("5.00")), (2, None), (None, Decimal("7.00"))],
                               "k long, v decimal(18,2)")
    assert aggregates.global_totals(df, ["v"]).first() == (Decimal("22.00"), 4)
    assert aggregates.global_totals(df.limit(0), ["v"]).first() == (None, 0)
    assert aggregates.distinct_counts(df, ["k"]).first()[0] == 2
    # group 1 totals 15.00 over two rows; group 2 has no known total
    assert aggregates.line_weighted_average(df, "k", "v").first()[0] == Decimal("15.00")
    stats = aggregates.attach_group_stats(df, "k", {"n": F.count(F.lit(1))})
    assert sorted((r.k, r.n) for r in stats.collect() if r.k is not None) == [(1, 2), (1, 2), (2, 1)]
    assert relational.project_rename(df, {"v": "value", "k": "key"}).columns == ["value", "key"]


def test_salted_lookup_matches_plain_lookup(spark):
    from sprocket.operators.relational import lookup_join
    # one hot key on most rows, one unknown key, one NULL key
    fact = spark.createDataFrame([(1, i) for i in range(50)] + [(2, 0), (9, 0), (None, 0)], "k int, n int")
    dim = spark.createDataFrame([(1, "a"), (2, "b")], "k int, name string")
    plain = lookup_join(fact, dim, "k", ["name"]).collect()
    salted = lookup_join(fact, dim, "k", ["name"], salt_buckets=4)
    assert salted.columns == ["k", "n", "name"]
    assert sorted(salted.collect(), key=str) == sorted(plain, key=str)
