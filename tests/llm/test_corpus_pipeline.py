"""Stages of the corpus pipeline on rows whose ids are repeated or missing."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def words(name: str, n: int) -> str:
    return " ".join(f"{name}{k}" for k in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "made up", len(t)) for i, t in rows], COLUMNS).repartition(3)


def ids(docs) -> Counter:
    return Counter(r.doc_id for r in docs.collect())


def test_row_keys_differ_and_follow_the_ids(spark):
    docs = table(spark, [(i, "x") for i in (5, 3, None, 3, None, 9, 1)])
    rows = sorted(corpus_pipeline.with_row_keys(docs).collect(), key=lambda r: r.row_key)
    assert [r.doc_id for r in rows] == [1, 3, 3, 5, 9, None, None] and len({r.row_key for r in rows}) == 7


def test_one_of_near_copies_stays(spark, small_dir):
    # made up for the test: repeated rows, copies without ids, and different texts under one id
    docs = table(spark, [(7, words("a", 50)), (7, words("a", 50)), (9, words("a", 50)), (None, words("b", 50)), (None, words("b", 50)),
                         (4, words("c", 50)), (4, words("d", 50)), (None, words("e", 50))])
    assert ids(corpus_pipeline.keep_one_of_near_copies(spark, docs, small_dir)) == {7: 1, None: 2, 4: 2}


def test_repeated_passages_are_cut_without_regard_to_ids(spark, small_dir):
    # made up for the test: one passage in rows of the same id and in rows without one
    docs = table(spark, [(2, words("p", 30)), (2, words("p", 30)), (None, words("p", 30) + " end"), (None, words("q", 30))])
    kept = corpus_pipeline.cut_repeated_passages(spark, docs, small_dir).collect()
    assert Counter((r.doc_id, r.text, r.n_chars) for r in kept) == Counter(
        (i, t, len(t)) for i, t in [(2, words("p", 30)), (None, "end"), (None, words("q", 30))])


def test_contaminated_rows_without_ids_go(spark, small_dir):
    item = max((r.text for r in spark.read.parquet(f"{small_dir}/benchmark.parquet").collect() if r.text), key=len)
    docs = table(spark, [(None, item), (None, words("f", 30)), (3, item), (3, words("g", 30))])
    assert ids(corpus_pipeline.drop_benchmark_passages(spark, docs, small_dir)) == {None: 1, 3: 1}
