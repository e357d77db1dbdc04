"""Distributed numbering and ranking against brute-force answers."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sprocket.operators.ordering import gapless_row_ids, rank_within_groups
from sprocket.plans.customer_reports import _worse_by_value


def _rows(seed: int, n: int):
    rnd = random.Random(seed)
    # keys with NULLs and many ties, so runs of equal keys cross partitions
    return [(rnd.choice([None, 1, 2, 3]), rnd.choice([None, 10, 20]), rnd.randint(0, 3)) for _ in range(n)]


def test_gapless_ids_follow_the_order(spark):
    rows = _rows(1, 500)
    df = spark.createDataFrame(rows, "a int, b int, c int")
    out = gapless_row_ids(df, [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first(),
                               F.col("c").asc_nulls_first()], "rid", num_partitions=7).collect()
    ids = sorted(r.rid for r in out)
    assert ids == list(range(1, len(rows) + 1))

    def key(r):
        return (r.a is not None, r.a or 0, r.b is not None, r.b or 0, r.c)

    by_id = [key(r) for r in sorted(out, key=lambda r: r.rid)]
    assert by_id == sorted(by_id)


def test_gapless_ids_on_one_hot_key(spark):
    # a third of the rows share one key: the range split still balances them
    rows = [(1,)] * 300 + [(k,) for k in range(600)]
    df = spark.createDataFrame(rows, "a int")
    out = gapless_row_ids(df, [F.col("a")], "rid", num_partitions=8)
    sizes = out.groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in sizes) < 400
    assert sorted(r.rid for r in out.collect()) == list(range(1, 901))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["x", "y", None]), st.one_of(st.none(), st.integers(0, 4))),
                min_size=1, max_size=60))
def test_rank_within_groups_is_competition_rank(spark, rows):
    data = [(i, g, v) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k int, g string, v int")
    got = {r.k: r.rnk for r in rank_within_groups(df, ["g"], "v", "k", "rnk", num_partitions=3).collect()}
    for k, g, v in data:
        want = None if v is None else 1 + sum(1 for _, g2, v2 in data if g2 == g and v2 is not None and v2 > v)
        assert got[k] == want


def test_ids_are_gapless_with_columns_outside_the_key(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        n = 400_000
        df = spark.range(n).select((F.col("id") % 1000).alias("k"), F.concat(F.lit("row "), "id").alias("other"))
        ids = gapless_row_ids(df.repartition(6), [F.col("k")], "row_id")
        assert tuple(ids.agg(F.count_distinct("row_id"), F.min("row_id"), F.max("row_id")).first()) == (n, 1, n)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_rank_over_all_rows_gathers_them_nowhere(spark):
    values = {k: k % 7 for k in range(100)} | {100: None}
    df = spark.createDataFrame(list(values.items()), "k long, v long")
    ranked = rank_within_groups(df, [], "v", "k", "rnk", num_partitions=3)
    known = [v for v in values.values() if v is not None]
    assert {r.k: r.rnk for r in ranked.collect()} == {
        k: None if v is None else 1 + sum(x > v for x in known) for k, v in values.items()}


def test_customers_are_not_gathered_by_value(spark):
    buyers = spark.range(50).selectExpr("id AS customer_key", "1L AS frequency").repartition(4)
    got = _worse_by_value(buyers, "frequency", "worse", False)
    assert "ResolvedHint (strategy=broadcast)" in got._jdf.queryExecution().analyzed().toString()
    assert [r.worse for r in got.collect()] == [0] * 50
