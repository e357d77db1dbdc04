"""Find benchmark passages in a corpus with a positional inverted index.

The index is cut by documents: each row covers a few megabytes of text and
holds, for every word of that text, the list of its positions. A search takes
a phrase's words from the rarest to the most frequent, shifts each position
list by the word's place in the phrase and keeps the positions that all lists
share. With a slack above 0 a word may stand up to that many places from
where the phrase has it, which finds near matches too.

Queries are searched in blocks of bounded size, each sent to all tasks and
matched against the whole index.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from sprocket.llm.tables import corpus_table, stored
from sprocket.llm.words import ALPHANUMERIC, WordReader, in_slices, text_buffer

WINDOW_WORDS = 13
#: Phrases searched at once; about 110 bytes each.
PHRASES_PER_BLOCK = 200_000

_INDEX = ("piece long, doc_ids array<long>, n_words array<long>, "
          "terms binary, list_starts binary, positions binary")
_MATCH = "piece long, row int, item_id string, start long, end long"
_PHRASE = "item_id string, words binary"


def _index_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    reader = WordReader(ALPHANUMERIC, lower=True)
    piece = TaskContext.get().partitionId() << 32
    for batch in in_slices(batches):
        words = reader.read(*text_buffer(batch.column("text")))
        order = np.argsort(words.hashes, kind="stable")
        ranked = words.hashes[order]
        starts = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]]) if len(ranked) else np.empty(0, np.int64)
        yield pa.RecordBatch.from_pydict({
            "piece": pa.array([piece], pa.int64()),
            "doc_ids": pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())),
            "n_words": pa.array([words.counts()], pa.list_(pa.int64())),
            "terms": [ranked[starts].tobytes()],
            "list_starts": [np.append(starts, len(order)).astype(np.uint32).tobytes()],
            "positions": [order.astype(np.uint32).tobytes()]})
        piece += 1


def build_index(documents: DataFrame) -> DataFrame:
    """Positional index of the words of all documents, stored in the shared folder."""
    rows = documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(_index_rows, _INDEX)
    return stored(rows, "phrase-index")


def _phrase_rows(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(ALPHANUMERIC, lower=True)
        for batch in in_slices(batches):
            words = reader.read(*text_buffer(batch.column("text")))
            ids, phrases = [], []
            for item, a, b in zip(batch.column("item_id").to_pylist(), words.first[:-1], words.first[1:]):
                found = {words.hashes[s:min(s + length, b)].tobytes() for s in range(a, max(b - length, a) + 1)} if b > a else set()
                ids += [item] * len(found)
                phrases += found
            yield pa.RecordBatch.from_pydict({"item_id": pa.array(ids, pa.string()), "words": pa.array(phrases, pa.binary())})
    return rows


def item_phrases(items: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """Distinct runs of `length` words of each item; a shorter item is one phrase, one without words none."""
    texts = items.select(F.col("item_id").cast("string"), "text").where("item_id is not null")
    return texts.mapInArrow(_phrase_rows(length), _PHRASE).distinct()


def match_phrases(terms: np.ndarray, list_starts: np.ndarray, positions: np.ndarray, first: np.ndarray,
                  phrases: np.ndarray, lengths: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Matches of many phrases in one piece of the index: phrase, first and last position.

    `phrases` has a row of word hashes per phrase, filled up with zeros after
    its length; `first` has each document's first position and the total.
    """
    none = np.empty(0, np.int64)
    if not len(terms) or not len(phrases):
        return none, none, none
    width = phrases.shape[1]
    term = np.minimum(np.searchsorted(terms, phrases), len(terms) - 1)
    used = np.arange(width) < lengths[:, None]
    possible = np.flatnonzero(((terms[term] == phrases) | ~used).all(axis=1))
    term, lengths = term[possible], lengths[possible]
    listed = np.where(used[possible], list_starts[term + 1] - list_starts[term], np.iinfo(np.int64).max)
    rarest = np.argsort(listed, axis=1, kind="stable")
    # every position of each phrase's rarest word, as the start it would give the phrase
    anchor = rarest[:, 0] if width else none
    row = np.arange(len(possible))
    sizes = listed[row, anchor] if len(row) else none
    which = np.repeat(row, sizes)
    nth = np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    start = positions[list_starts[term[which, anchor[which]]] + nth] - anchor[which]
    low = high = start + anchor[which]
    lists = np.repeat(np.arange(len(terms)), np.diff(list_starts)) << 32 | positions
    for k in range(1, width):
        place = rarest[which, k]
        done = k >= lengths[which]
        wanted = term[which, place] << 32 | np.maximum(start + place - slack, 0)
        at = np.minimum(np.searchsorted(lists, wanted), len(lists) - 1)
        found = lists[at]
        near = (found >= wanted) & (found <= (term[which, place] << 32) + start + place + slack) & (start + place + slack >= 0)
        keep = done | near
        spot = np.where(done, low, found & 0xFFFFFFFF)
        which, start = which[keep], start[keep]
        low, high = np.minimum(low, spot)[keep], np.maximum(high, spot)[keep]
    inside = np.searchsorted(first, low, side="right") == np.searchsorted(first, high, side="right")
    return possible[which[inside]], low[inside], high[inside]


def _merged(doc: np.ndarray, item: np.ndarray, low: np.ndarray, high: np.ndarray) -> list[np.ndarray]:
    """Join overlapping and touching spans of the same document and item."""
    order = np.lexsort((low, item, doc))
    doc, item, low, high = doc[order], item[order], low[order], high[order]
    group = np.cumsum(np.r_[True, (doc[1:] != doc[:-1]) | (item[1:] != item[:-1])]) if len(doc) else doc
    shift = group * (int(high.max(initial=0)) + 2)
    reach = np.maximum.accumulate(high + shift) if len(doc) else high
    fresh = np.flatnonzero(np.r_[True, (low + shift)[1:] > reach[:-1] + 1]) if len(doc) else doc
    return [doc[fresh], item[fresh], low[fresh], (reach - shift)[np.append(fresh[1:], len(doc)) - 1] if len(doc) else high]


def _search_rows(block: list, slack: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, item = np.unique(np.array([r[0] for r in block], dtype=object), return_inverse=True)
        lengths = np.array([len(r[1]) // 8 for r in block])
        phrases = np.zeros((len(block), lengths.max()), np.uint64)
        for k, (_, words) in enumerate(block):
            phrases[k, :len(words) // 8] = np.frombuffer(words, np.uint64)
        for batch in batches:
            for r in batch.to_pylist():
                first = np.r_[0, np.cumsum(r["n_words"], dtype=np.int64)]
                which, low, high = match_phrases(
                    np.frombuffer(r["terms"], np.uint64), np.frombuffer(r["list_starts"], np.uint32).astype(np.int64),
                    np.frombuffer(r["positions"], np.uint32).astype(np.int64), first, phrases, lengths, slack)
                doc = np.searchsorted(first, low, side="right") - 1
                doc, found, low, high = _merged(doc, item[which], low, high)
                yield pa.RecordBatch.from_pydict({
                    "piece": pa.array(np.full(len(doc), r["piece"]), pa.int64()), "row": pa.array(doc, pa.int32()),
                    "item_id": pa.array(names[found], pa.string()),
                    "start": pa.array(low - first[doc], pa.int64()), "end": pa.array(high + 1 - first[doc], pa.int64())})
    return rows


def find_phrases(index: DataFrame, phrases: DataFrame, slack: int = 0) -> DataFrame:
    """Where phrases occur: piece and row of the document, item, and span of words.

    Overlapping spans of one item in one document are joined.
    """
    spark = index.sparkSession
    phrases = stored(phrases, "phrases")
    blocks = math.ceil(phrases.count() / PHRASES_PER_BLOCK)
    found = spark.createDataFrame([], _MATCH)
    for k in range(blocks):
        block = [tuple(r) for r in phrases.where(F.pmod(F.xxhash64("item_id", "words"), F.lit(blocks)) == k).collect()]
        if block:
            found = found.unionByName(index.mapInArrow(_search_rows(block, slack), _MATCH))
    return found


def contamination(documents: DataFrame, items: DataFrame, length: int = WINDOW_WORDS, share: int = 20,
                  slack: int = 0) -> DataFrame:
    """How much of each document stands in passages of benchmark items.

    A word is hit if it lies in an occurrence of `length` consecutive words of
    an item, or of a whole shorter item. A document is contaminated if one
    word in `share` or more is hit. Null and empty texts have no words and
    are never hit; repeated documents each keep their row; items without an
    id are ignored; further columns are not used.
    """
    index = build_index(documents)
    spans = find_phrases(index, item_phrases(items, length), slack)
    before = Window.partitionBy("piece", "row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    hits = (
        spans.withColumn("reached", F.coalesce(F.max("end").over(before), F.lit(0)))
        .groupBy("piece", "row")
        .agg(F.sum(F.greatest(F.col("end") - F.greatest("start", "reached"), F.lit(0))).alias("n_hit"),
             F.sort_array(F.collect_set("item_id")).alias("items"))
    )
    docs = index.select("piece", F.posexplode(F.arrays_zip("doc_ids", "n_words")).alias("row", "doc")).select(
        "piece", "row", F.col("doc.doc_ids").alias("doc_id"), F.col("doc.n_words").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0))
    return docs.join(hits, ["piece", "row"], "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (share * n_hit >= F.col("n_words"))).alias("contaminated"))


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contamination of every document by the benchmark, with a digest of the items found in it."""
    found = contamination(corpus_table(spark, base_dir, "documents"), corpus_table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
