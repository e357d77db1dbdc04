"""Hard negatives for contrastive training: vectors of other labels that score nearly as high as true partners.

Every anchor has to be held against all vectors, but most of them need no
inner product. Vectors lie in buckets of similar length, and a bucket keeps
sorted lists of its coordinates, scaled to length one. For a score that is still of use
to an anchor, each of the anchor's largest coordinates (its focus) leaves a
range of feasible values. Only vectors within all of these ranges are scored
exactly. The score still of use rises as better vectors are found.

Vectors are dealt to shards by a hash of their id and anchors to blocks, so no
task holds more than a bounded part of either.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sprocket.llm.tables import stored

SHARD_ROWS, ANCHOR_ROWS, BUCKET_ROWS = 1 << 17, 1 << 16, 1 << 12
FOCUS = 4
#: Covers the rounding of scaled coordinates; it only lets more vectors through to the exact score.
_SLACK = 1e-9
#: A vector this long could have inner products beyond 64 bits.
_LONGEST_SQUARED = float(1 << 62)


class Bucket:
    """Vectors of similar length with sorted lists of their scaled coordinates."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, codes: np.ndarray, lengths: np.ndarray):
        self.ids, self.labels, self.codes = ids, labels, codes
        self.longest = float(lengths.max(initial=0))
        self._unit = codes / np.maximum(lengths, 1)[:, None]
        self._lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _list(self, coordinate: int) -> tuple[np.ndarray, np.ndarray]:
        if coordinate not in self._lists:
            order = np.argsort(self._unit[:, coordinate])
            self._lists[coordinate] = self._unit[order, coordinate], order
        return self._lists[coordinate]

    def reaching(self, anchor: np.ndarray, length: float, least: int | None) -> np.ndarray:
        """Places of all vectors that may score `least` or more with the anchor."""
        if least is None or least <= 0:  # a bound on length says nothing here
            return np.arange(len(self.ids))
        cosine = least / (length * self.longest) if length and self.longest else math.inf
        if cosine > 1 + _SLACK:
            return np.empty(0, np.int64)
        cosine = min(cosine, 1.0)
        ranges = []
        for f in np.argsort(-np.abs(anchor))[:FOCUS].tolist():
            a = float(anchor[f]) / length
            spread = math.sqrt(max(0.0, (1 - a * a) * (1 - cosine * cosine)))
            low = -1.0 if -a >= cosine else a * cosine - spread
            high = 1.0 if a >= cosine else a * cosine + spread
            values, order = self._list(f)
            i, j = np.searchsorted(values, low - _SLACK), np.searchsorted(values, high + _SLACK, side="right")
            ranges.append((j - i, f, low - _SLACK, high + _SLACK, order[i:j]))
        ranges.sort(key=lambda r: r[0])
        found = ranges[0][4]
        for _, f, low, high, _ in ranges[1:]:
            value = self._unit[found, f]
            found = found[(value >= low) & (value <= high)]
        return found


def _matrix(codes: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones end in zeros."""
    lists = codes.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(sizes), int(sizes.max(initial=0))), np.int64)
    values = lists.flatten().to_numpy()
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return out


def _buckets(vectors: pa.Table, width: int) -> list[Bucket]:
    """The shard's vectors, longest first, cut into buckets."""
    codes = _matrix(vectors["codes"])
    codes = np.pad(codes, ((0, 0), (0, max(0, width - codes.shape[1]))))
    lengths = np.sqrt((codes.astype(float) ** 2).sum(axis=1))
    order = np.argsort(-lengths, kind="stable")
    ids, labels = vectors["vec_id"].to_numpy(), vectors["label"].to_numpy()
    return [Bucket(ids[o], labels[o], codes[o], lengths[o]) for o in (order[k:k + BUCKET_ROWS] for k in range(0, len(order), BUCKET_ROWS))]


class Best:
    """The k best (score, id) so far: higher scores first, then smaller ids."""

    def __init__(self, k: int, low: int | None = None, high: int | None = None):
        self.k, self.low, self.high = k, low, high
        self.scores, self.ids = np.empty(0, np.int64), np.empty(0, np.int64)

    def least(self) -> int | None:
        """The smallest score that can still enter."""
        return int(self.scores[-1]) if len(self.scores) == self.k else self.low

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        least = self.least()
        fits = np.ones(len(scores), bool) if least is None else scores >= least
        if self.high is not None:
            fits &= scores <= self.high
        if fits.any():
            scores, ids = np.r_[self.scores, scores[fits]], np.r_[self.ids, ids[fits]]
            order = np.lexsort((ids, -scores))[:self.k]
            self.scores, self.ids = scores[order], ids[order]


def _anchors(anchors: pa.Table) -> tuple[np.ndarray, Iterator[tuple[dict, np.ndarray, float]]]:
    codes = _matrix(anchors["codes"])
    rows = anchors.drop_columns(["codes"]).to_pylist()
    return codes, ((row, code, math.sqrt(float((code.astype(float) ** 2).sum()))) for row, code in zip(rows, codes))


def _search(vectors: pa.Table, anchors: pa.Table, wanted, same_label: bool) -> Iterator[tuple[dict, list[Best]]]:
    """Fill each anchor's lists of best vectors, made by `wanted`, from one shard."""
    codes, rows = _anchors(anchors)
    buckets = _buckets(vectors, codes.shape[1])
    for anchor, code, length in rows:
        lists = wanted(anchor)
        for bucket in buckets:
            bounds = [best.least() for best in lists]
            found = bucket.reaching(code, length, None if None in bounds else min(bounds))
            found = found[(bucket.labels[found] == anchor["label"]) == same_label]
            found = found[bucket.ids[found] != anchor["vec_id"]]
            scores = bucket.codes[found, :len(code)] @ code
            for best in lists:
                best.add(scores, bucket.ids[found])
        yield anchor, lists


_POSITIVES = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("positive_score", pa.int64())])
_NEGATIVES = pa.schema([*_POSITIVES, ("negative_id", pa.int64()), ("negative_score", pa.int64())])


def _find_positives(k: int):
    def find(vectors: pa.Table, anchors: pa.Table) -> pa.Table:
        return pa.Table.from_pylist([
            {"anchor_id": anchor["vec_id"], "positive_id": i, "positive_score": s}
            for anchor, (best,) in _search(vectors, anchors, lambda _: [Best(k)], True)
            for s, i in zip(best.scores.tolist(), best.ids.tolist())], _POSITIVES)
    return find


def _find_negatives(k: int, low_percent: int, high_percent: int):
    def wanted(anchor: dict) -> list[Best]:
        scores = [p["positive_score"] for p in anchor["positives"]]
        return [Best(k, -(-low_percent * s // 100), high_percent * s // 100) for s in scores]

    def find(vectors: pa.Table, anchors: pa.Table) -> pa.Table:
        return pa.Table.from_pylist([
            {"anchor_id": anchor["vec_id"], **positive, "negative_id": i, "negative_score": s}
            for anchor, lists in _search(vectors, anchors, wanted, False)
            for positive, best in zip(anchor["positives"], lists)
            for s, i in zip(best.scores.tolist(), best.ids.tolist())], _NEGATIVES)
    return find


def integer_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id, label and codes, each component x as floor(scale * x); see `mine_hard_negatives` for rows left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    codes = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    squared = F.aggregate("codes", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
            .select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), codes.alias("codes")).where(squared < _LONGEST_SQUARED)
            .groupBy("vec_id").agg(F.min(F.struct("label", "codes")).alias("row")).select("vec_id", "row.label", "row.codes"))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        low_percent: int = 30, high_percent: int = 90, scale: int = 256) -> DataFrame:
    """For each anchor and each of its best vectors of the same label, the best ones of other labels within a band.

    `vectors` has vec_id, label and embedding; `is_anchor` is a condition on
    vec_id. Scores are inner products of components floor(scale * x). A
    negative's score lies between `low_percent` and `high_percent` of the
    positive's; ranks count from 1, and ties go to the smaller id. Positives
    with a negative score have an empty band.

    Rows without an id, label or vector, or with a null or non-finite
    component, take no part, nor do vectors so long that scores would not fit
    64 bits. Shorter vectors end in zeros. If rows share an id, the one with
    the smallest label, then vector, counts. Further columns are not used.
    """
    spark = vectors.sparkSession
    rows = stored(integer_vectors(vectors, scale), "integer-vectors")
    n, n_anchors = rows.agg(F.count(F.lit(1)), F.count(F.when(is_anchor, 1))).first()
    shards = max(4 * spark.sparkContext.defaultParallelism, -(-n // SHARD_ROWS))
    blocks = max(1, -(-n_anchors // ANCHOR_ROWS))
    numbers = lambda k: F.explode(F.sequence(F.lit(0), F.lit(k - 1)))
    place = lambda k: F.pmod(F.xxhash64("vec_id"), F.lit(k)).cast("int")
    sharded = rows.select("*", place(shards).alias("shard"), numbers(blocks).alias("block")).groupBy("shard", "block")

    def search(anchors: DataFrame, find, schema: str) -> DataFrame:
        """All anchors against all shards, block by block."""
        dealt = anchors.select("*", place(blocks).alias("block"), numbers(shards).alias("shard"))
        return sharded.cogroup(dealt.groupBy("shard", "block")).applyInArrow(find, schema)

    first = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    anchors = rows.where(is_anchor)
    best = (search(anchors, _find_positives(positives), "anchor_id long, positive_id long, positive_score long")
            .withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= positives)
            .groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
    anchors = stored(anchors.join(best, anchors.vec_id == best.anchor_id).drop("anchor_id"), "anchors-with-positives")
    first = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (search(anchors, _find_negatives(negatives, low_percent, high_percent),
                   "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
            .withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
