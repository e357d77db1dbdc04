"""Token ids of a corpus in files that give access to any token directly.

Ids are stored as directly addressable codes. The lowest eight bits of all ids
form the first level; a bitmap marks the ids with more bits, whose next eight
bits form the second level, and so on. A directory counts the marks before
every 512th bit, so the place of an id in the next level takes one lookup and
one short count: no block has to be decoded to read a token.

Files hold documents in ascending id order, and the files themselves are in
order too; each has its documents' ids and starts.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from sprocket.llm.shared_files import map_arrays, write_arrays
from sprocket.llm.tables import corpus_table, stored
from sprocket.llm.words import SPACED, WordReader, in_slices, text_buffer
from sprocket.sources.publish import fresh_folder

END_ID = 2
_RANK_BITS = 512
_NO_ID = -(1 << 63)


def encode_ids(ids: np.ndarray) -> dict[str, np.ndarray]:
    """Levels, continuation bitmaps and rank directories of unsigned ids."""
    out, rest, level = {}, ids.astype(np.uint32), 0
    while level == 0 or len(rest):
        more = rest > 255
        marks = np.add.reduceat(more, np.arange(0, len(more), _RANK_BITS), dtype=np.int64) if len(more) else np.empty(0, np.int64)
        out[f"codes{level}"] = rest.astype(np.uint8)
        out[f"more{level}"] = np.packbits(more, bitorder="little")
        out[f"ranks{level}"] = np.cumsum(marks) - marks
        rest, level = rest[more] >> np.uint32(8), level + 1
    return out


def read_ids(arrays: dict[str, np.ndarray], start: int, end: int) -> np.ndarray:
    """Ids start to end - 1, reading only their own codes."""
    out, place, level = np.zeros(end - start, np.uint32), np.arange(end - start), 0
    while end > start:
        out[place] |= arrays[f"codes{level}"][start:end].astype(np.uint32) << np.uint32(8 * level)
        block = start // _RANK_BITS
        marks = np.unpackbits(arrays[f"more{level}"][block * _RANK_BITS // 8:-(-end // 8)], bitorder="little")
        skipped = start - block * _RANK_BITS
        more = marks[skipped:skipped + end - start].astype(bool)
        before = int(arrays[f"ranks{level}"][block]) + int(marks[:skipped].sum())
        place, start, end, level = place[more], before, before + int(more.sum()), level + 1
    return out


class WordEncoder:
    """Encodes many texts with a tokenizer that never joins what white space parts.

    Each distinct word is encoded once. Latin letters alone are a single unit
    to the tokenizer, and so is a full stop or comma behind them; such words
    skip its normaliser and splitting and go to its merges directly.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._whole = Tokenizer.from_str(tokenizer_json)
        self._merges = Tokenizer.from_str(tokenizer_json)
        self._merges.normalizer = normalizers.Sequence([])
        self._merges.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self._whole.get_vocab(with_added_tokens=True)
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[i for word, i in vocabulary.items() if word.endswith("</w>")]] = True
        self._reader = WordReader(SPACED)

    @staticmethod
    def _units(word: str) -> str:
        """The word's units with a space between, in lower case; empty if the tokenizer has to split it."""
        stem, end = (word[:-1], " " + word[-1]) if word[-1] in ".," else (word, "")
        # beyond Latin letters, lower case and composed forms depend on more than the character
        return stem.lower() + end if stem.isalpha() and max(stem) < "\u0180" and "\u0130" not in stem else ""

    def _encode_units(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words and how many each has; a unit's last id is marked as such in the vocabulary."""
        text = [" ".join(words[k:k + 1000]) for k in range(0, len(words), 1000)]
        ids = np.array([i for e in self._merges.encode_batch_fast(text, add_special_tokens=False) for i in e.ids], np.int64)
        units = np.array([1 + (" " in w) for w in words], np.int64)
        return ids, np.diff(np.r_[-1, np.flatnonzero(self._ends_word[ids])[np.cumsum(units) - 1]]) if len(ids) else ids

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and the number of ids of each text."""
        words = self._reader.read(*text_buffer(column))
        _, example, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        data = words.data.data
        distinct = [str(data[a:b], "utf-8") for a, b in zip(words.starts[example].tolist(), words.ends[example].tolist())]
        units = [self._units(w) for w in distinct]
        plain = np.array([u != "" for u in units], bool)
        simple, sizes = self._encode_units([u for u in units if u])
        others = [e.ids for e in self._whole.encode_batch_fast([w for w, p in zip(distinct, plain) if not p], add_special_tokens=False)]
        length = np.zeros(len(distinct), np.int64)
        length[plain], length[~plain] = sizes, [len(x) for x in others]
        at = np.zeros(len(distinct), np.int64)
        at[plain] = np.cumsum(sizes) - sizes
        at[~plain] = len(simple) + np.cumsum(length[~plain]) - length[~plain]
        table = np.r_[simple, np.array([i for x in others for i in x], np.int64)].astype(np.uint32)
        n = length[which]
        before = np.cumsum(n) - n
        ids = table[np.repeat(at[which] - before, n) + np.arange(int(n.sum()))]
        return ids, np.bincount(words.text_of_word(), n, minlength=len(column)).astype(np.int64)


_FILE = "place long, file string, documents long, tokens long"


def _file_rows(tokenizer_json: str, folder: str):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, place = WordEncoder(tokenizer_json), TaskContext.get().partitionId() << 32
        for batch in in_slices(batches, size=1 << 24):
            ids, sizes = encoder.encode(batch.column("text"))
            ids = np.insert(ids, np.cumsum(sizes), END_ID)
            starts = np.r_[0, np.cumsum(sizes + 1)]
            doc_ids = batch.column("doc_id").fill_null(_NO_ID).to_numpy(zero_copy_only=False)
            file = write_arrays(folder, {"doc_ids": doc_ids, "starts": starts} | encode_ids(ids))
            yield pa.RecordBatch.from_pydict({"place": [place], "file": [file], "documents": [len(doc_ids)], "tokens": [len(ids)]})
            place += 1
    return rows


def write_token_files(documents: DataFrame, tokenizer_file: str, folder: str | None = None) -> DataFrame:
    """Encode all documents, each with an end id, into token files; returns the list of files.

    Columns: file, documents, tokens, start (tokens in the files before it).
    Null texts count as empty and have the end id alone. Documents without an
    id come first; rows that share an id are ordered by text. Columns other
    than doc_id and text are not used.
    """
    spark = documents.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    folder = folder or fresh_folder(spark, "tokens")
    pieces = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (documents.select(F.col("doc_id").cast("bigint"), "text")
               .repartitionByRange(pieces, "doc_id").sortWithinPartitions("doc_id", "text"))
    files = stored(ordered.mapInArrow(_file_rows(tokenizer_json, folder), _FILE), "token-file-list")
    # one row per file of many documents, so a single ordered window is small
    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("file", "documents", "tokens", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))


def _document_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file in batch.to_pylist():
            arrays = map_arrays(file["file"])
            starts, ids = arrays["starts"], arrays["doc_ids"]
            sums = [zlib.crc32(read_ids(arrays, a, b).astype("<u4")) for a, b in zip(starts[:-1].tolist(), starts[1:].tolist())]
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(ids, mask=ids == _NO_ID), "start": file["start"] + starts[:-1],
                "n_tokens": np.diff(starts), "ids_crc32": pa.array(sums, pa.int64())})


def token_file_documents(files: DataFrame) -> DataFrame:
    """Read token files back: each document's start, number of tokens and checksum of its ids."""
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(tasks, "file").mapInArrow(_document_rows, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents written as token files and read back."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_file_documents(write_token_files(corpus_table(spark, base_dir, "documents"), tokenizer_file))
