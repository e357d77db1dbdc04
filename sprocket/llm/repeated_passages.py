"""Remove passages that repeat earlier text, anywhere in the corpus.

A word goes if it lies in a run of `WINDOW_WORDS` words that also starts
earlier: in a document with a smaller id, or earlier in the same document.
The steps keep what is exchanged small:

1. Every window is represented by the smallest hash among its ten-word
   phrases. Equal windows share it, and neighbouring windows mostly do too, so
   about one phrase in six words is counted over the corpus. Phrases that
   recur mark where recurring passages can be.
2. The recurring phrases known to be in a shard of documents are compiled into
   an Aho-Corasick automaton over words. All documents are streamed through
   their shard's automaton, which locates every occurrence.
3. Windows around located phrases are compared exactly, first within the
   shard, then between shards, where each shard sends a window once however
   often it holds it.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sprocket.llm.tables import corpus_table, stored
from sprocket.llm.words import SPACED, WordReader, Words, in_slices, text_buffer, window_hashes

WINDOW_WORDS = 20
PHRASE_WORDS = 10
#: Bytes of text that spans are cut out of at once.
CUT_BYTES = 1 << 20

_NO_PHRASE = np.uint64(2**64 - 1)


def _running(pick, values: np.ndarray, length: int) -> np.ndarray:
    """Smallest or largest of each `length` neighbours, doubling the reach with every step."""
    reach = 1
    while 2 * reach <= length:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    return pick(values[:len(values) - (length - reach)], values[length - reach:])


def _phrases(words: Words) -> np.ndarray:
    """Hash of the phrase that starts at each word, if one does."""
    out = np.full(len(words.hashes), _NO_PHRASE)
    hashes, starts = window_hashes(words, PHRASE_WORDS)
    out[starts] = hashes
    return out


def _window_starts(words: Words) -> np.ndarray:
    """Whether a whole window starts at each word."""
    left = np.repeat(words.first[1:], words.counts()) - np.arange(len(words.hashes))
    return left >= WINDOW_WORDS


def representative_phrases(words: Words) -> np.ndarray:
    """Positions of all phrases that have the smallest hash of some window."""
    n, reach = len(words.hashes), WINDOW_WORDS - PHRASE_WORDS + 1
    if n < WINDOW_WORDS:
        return np.empty(0, np.int64)
    phrases = _phrases(words)
    smallest = np.zeros(n + reach - 1, np.uint64)
    smallest[reach - 1:n] = _running(np.minimum, phrases, reach)
    smallest[reach - 1:][~_window_starts(words)] = 0
    return np.flatnonzero(_running(np.maximum, smallest, reach) == phrases)


def _phrase_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    reader = WordReader(SPACED)
    for batch in in_slices(batches):
        words = reader.read(*text_buffer(batch.column("text")))
        at = representative_phrases(words)
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        yield pa.RecordBatch.from_pydict({"phrase": _phrases(words)[at].view(np.int64),
                                          "doc_id": ids[words.text_of_word()[at]].astype(np.int64)})


def locate(words: Words, wanted: np.ndarray) -> np.ndarray:
    """Positions of all occurrences of the wanted phrases, found by an automaton over words."""
    phrases = _phrases(words)
    known = np.minimum(np.searchsorted(wanted, phrases), len(wanted) - 1)
    examples = np.flatnonzero(wanted[known] == phrases)
    _, one = np.unique(phrases[examples], return_index=True)
    letters = (words.hashes & np.uint64(0x7FFFFFFF)).tolist()
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    for at in examples[one].tolist():
        automaton.add_word(tuple(letters[at:at + PHRASE_WORDS]), at)
    if not len(automaton):
        return np.empty(0, np.int64)
    automaton.make_automaton()
    found = np.array(list(automaton.iter(tuple(letters))), np.int64).reshape(-1, 2)
    start = found[:, 0] - PHRASE_WORDS + 1
    return start[phrases[start] == phrases[found[:, 1]]]  # letters are short hashes, phrases whole ones


def _runs(doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join neighbouring window starts of a document: document, first start, number of starts."""
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    new = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1)]) if len(doc) else doc
    return doc[new], start[new], np.diff(np.append(new, len(doc)))


_WINDOW_ROWS = "window long, doc_id long, variant int, start int, windows int, repeated boolean"


def _numbered(ids: np.ndarray, variants: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's number in the order of documents, equal for copies, and a row for every number."""
    order = np.lexsort((variants, ids))
    ids, variants = ids[order], variants[order]
    new = np.r_[True, (ids[1:] != ids[:-1]) | (variants[1:] != variants[:-1])][:len(ids)]
    numbers = np.empty(len(ids), np.int64)
    numbers[order] = np.cumsum(new) - 1
    return numbers, order[new]


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows around recurring phrases: each one's first occurrence in the slice, and runs of later ones."""
    reader = WordReader(SPACED)
    for batch in in_slices(batches):
        batch = batch.filter(batch.column("phrases").is_valid())
        wanted = np.unique(batch.column("phrases").flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64))
        if not len(wanted):
            continue
        words = reader.read(*text_buffer(batch.column("text")))
        at = locate(words, wanted)
        near = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(near, np.maximum(at - (WINDOW_WORDS - PHRASE_WORDS), 0), 1)
        np.add.at(near, at + 1, -1)
        windows, starts = window_hashes(words, WINDOW_WORDS)
        chosen = np.cumsum(near)[starts] > 0
        windows, starts = windows[chosen], starts[chosen]
        text = words.text_of_word()[starts]
        ids, variants = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("doc_id", "variant"))
        numbers, example = _numbered(ids, variants)
        doc = numbers[text]
        start = starts - words.first[text]
        order = np.lexsort((start, doc, windows))
        windows, doc, start = windows[order], doc[order], start[order]
        group = np.flatnonzero(np.r_[True, windows[1:] != windows[:-1]]) if len(windows) else order
        lead = np.repeat(group, np.diff(np.append(group, len(windows))))
        later = (doc != doc[lead]) | (start != start[lead])
        run_doc, run_start, run_length = _runs(doc[later], start[later])
        first, run_doc, doc = group, example[run_doc], example[doc]
        yield pa.RecordBatch.from_pydict({
            "window": np.r_[windows[first].view(np.int64), ids[run_doc] * 1_000_003 + run_start],
            "doc_id": np.r_[ids[doc[first]], ids[run_doc]],
            "variant": np.r_[variants[doc[first]], variants[run_doc]].astype(np.int32),
            "start": np.r_[start[first], run_start].astype(np.int32),
            "windows": np.r_[np.ones(len(first)), run_length].astype(np.int32),
            "repeated": np.r_[np.zeros(len(first), bool), np.ones(len(run_doc), bool)]})


_RESULTS = ("n_words", "n_removed", "kept")
_HELPERS = ("phrases", "variant", "variants", "spans")


def _kept_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count and cut out the spans of every document; its own columns stay."""
    reader = WordReader(SPACED)
    for batch in in_slices(batches, size=CUT_BYTES):
        data, offsets = text_buffer(batch.column("text"))
        words = reader.read(data, offsets)
        change = np.zeros(len(words.hashes) + 1, np.int64)
        spans = batch.column("spans")
        sizes = spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        flat = spans.flatten()
        begin = np.repeat(words.first[:-1], sizes) + flat.field("start").to_numpy(zero_copy_only=False).astype(np.int64)
        end = begin + flat.field("windows").to_numpy(zero_copy_only=False).astype(np.int64) + WINDOW_WORDS - 1
        np.add.at(change, begin, 1)
        np.add.at(change, end, -1)
        kept = np.cumsum(change)[:-1] == 0
        text = words.text_of_word()
        n_kept = np.bincount(text[kept], minlength=batch.num_rows)
        # bytes of kept words, each with the gap byte behind it but for a text's last
        starts, stops = words.starts[kept], words.ends[kept].copy()
        last = np.cumsum(n_kept)[n_kept > 0] - 1
        stops += 1
        stops[last] -= 1
        low = int(offsets[0])
        edge = np.zeros(int(offsets[-1]) - low + 2, np.int8)
        edge[starts - low] += 1
        np.subtract.at(edge, stops - low, 1)
        chosen = np.cumsum(edge, dtype=np.int8)[:-2] > 0
        source = data[low:int(offsets[-1])]
        joined = np.where(SPACED[source], source, np.uint8(32))[chosen]
        bounds = np.r_[0, np.cumsum(np.bincount(text[kept], stops - starts, minlength=batch.num_rows).astype(np.int64))]
        texts = pa.Array.from_buffers(pa.large_string(), batch.num_rows, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(joined)])
        own = [name for name in batch.schema.names if name != "spans"]
        yield pa.RecordBatch.from_arrays(
            [*map(batch.column, own), pa.array(words.counts().astype(np.int64)), pa.array((words.counts() - n_kept).astype(np.int64)),
             texts.cast(pa.string())], [*own, *_RESULTS])


def without_repeats(documents: DataFrame) -> DataFrame:
    """Add n_words, n_removed and `kept` to documents: the words that stay, joined by spaces.

    Null and empty texts have no words. A document without an id is compared
    with nothing and keeps all words. Exact repeats of a row, id included,
    count as one document; different texts that share an id are documents of
    their own, in a fixed order. Columns that have the names of results,
    `phrases`, `variant`, `variants` or `spans` are replaced or dropped; other
    columns stay as they are.
    """
    documents = documents.drop(*_RESULTS, *_HELPERS).withColumn("doc_id", F.col("doc_id").cast("bigint"))
    # an id usually has one text, and then no row here
    digest = F.xxhash64("text")
    several = (documents.where("doc_id is not null and text is not null").groupBy("doc_id")
               .agg(F.min(digest).alias("low"), F.max(digest).alias("high")).where("low != high").select("doc_id"))
    variants = (documents.where("text is not null").select("doc_id", digest.alias("digest")).join(several, "doc_id").groupBy("doc_id")
                .agg(F.sort_array(F.collect_set("digest")).alias("variants")))
    documents = documents.join(stored(variants, "texts-of-shared-ids"), "doc_id", "left").withColumn(
        "variant", F.coalesce(F.array_position("variants", digest), F.lit(0)).cast("int")).drop("variants")
    phrases = documents.where("doc_id is not null and text is not null").select("doc_id", "text").mapInArrow(_phrase_rows, "phrase long, doc_id long")
    recurring = stored(phrases.groupBy("phrase").count().where("count > 1").select("phrase"), "recurring-phrases")
    by_document = phrases.join(recurring, "phrase").groupBy("doc_id").agg(F.collect_set("phrase").alias("phrases"))
    windows = documents.join(by_document, "doc_id", "left").mapInArrow(_window_rows, _WINDOW_ROWS)
    place = F.struct("doc_id", "variant", "start")
    first = F.min(F.when(~F.col("repeated"), place)).over(Window.partitionBy("window"))
    spans = (
        windows.withColumn("first", first).where(F.col("repeated") | (place != F.col("first")))
        .groupBy("doc_id").agg(F.collect_list(F.struct("variant", "start", "windows")).alias("spans"))
    )
    found = documents.join(spans, "doc_id", "left").withColumn("spans", F.filter("spans", lambda s: s.variant == F.col("variant"))).drop("variant")
    results = T.StructType.fromDDL("n_words long, n_removed long, kept string").fields
    return found.mapInArrow(_kept_rows, T.StructType([f for f in found.schema.fields if f.name != "spans"] + results))


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of what is left."""
    return without_repeats(corpus_table(spark, base_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
