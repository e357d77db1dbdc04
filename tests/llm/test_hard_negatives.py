"""Hard negatives against all inner products, on vectors made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sprocket.llm.hard_negatives import Bucket, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, codes string"


def brute_force(rows, anchor_every: int) -> list[tuple]:
    kept = {}
    for vec_id, vector, label, _ in rows:
        if None in (vec_id, vector, label) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        codes = [math.floor(256 * float(np.float32(x))) for x in vector]
        if sum(c * c for c in codes) < 1 << 62:
            kept[vec_id] = min(kept.get(vec_id, (label, codes)), (label, codes))
    out = []
    for anchor, (label, q) in kept.items():
        if anchor % anchor_every:
            continue
        scores = sorted((-sum(a * b for a, b in zip(q, c)), i, other) for i, (other, c) in kept.items() if i != anchor)
        for ps, positive, _ in [s for s in scores if s[2] == label][:5]:
            band = [(s, i) for s, i, other in scores if other != label and 30 * -ps <= 100 * -s <= 90 * -ps]
            out += [(anchor, positive, rank, i, -ps, -s) for rank, (s, i) in enumerate(band[:10], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(5)
    centres = random.normal(size=(6, 12))
    vectors = (centres[random.integers(0, 6, 600)] + random.normal(size=(600, 12))) * random.choice([0.1, 0.3, 2], (600, 1))
    rows = [(i, v.tolist(), int(random.integers(0, 4)), "x") for i, v in enumerate(vectors)]
    rows += [(600 + i, rows[20][1], i % 3, "x") for i in range(30)]  # ties
    rows += [rows[20], rows[40], (40, [9.0] * 12, 0, "x")]  # repeated rows and a repeated id
    rows += [(700, None, 1, "x"), (720, [1.0] * 12, None, "x"), (None, [1.0] * 12, 1, "x"), (740, [1.0, None] * 6, 1, "x"),
             (760, [math.nan] * 12, 1, "x"), (780, [math.inf] * 12, 1, "x"), (800, [1e30] * 12, 1, "x"),
             (820, [], 1, "x"), (840, [0.0] * 12, 1, "x"), (860, [1.0, 2.0], 1, "x")]
    return rows


def test_matches_brute_force(spark, rows):
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 20)


def test_bucket_keeps_every_vector_that_reaches_a_score():
    random = np.random.default_rng(7)
    codes = random.integers(-300, 300, (2000, 8))
    lengths = np.sqrt((codes ** 2.0).sum(axis=1))
    bucket = Bucket(np.arange(2000), np.zeros(2000), codes, lengths)
    for anchor in codes[:20]:
        scores = codes @ anchor
        for least in np.quantile(scores, [0.3, 0.9, 0.99, 1.0]).astype(int).tolist():
            found = bucket.reaching(anchor, float(np.linalg.norm(anchor)), least)
            assert set(np.flatnonzero(scores >= least)) <= set(found.tolist())
    assert len(found) < 1000  # the highest score leaves less than half of all vectors to compare


def test_no_vectors(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 20 == 0).count() == 0
