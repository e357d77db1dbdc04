"""Words and word hashes of many texts at once, on Arrow buffers.

Both word rules used in this package split on single ASCII bytes, so words
can be found on UTF-8 bytes without decoding: every byte of a non-ASCII
character belongs to a word. A word's 64-bit hash is a polynomial over its
bytes, taken from running sums, so the work is a few vector operations per
block of text whatever the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 21
_STEP = np.uint64(0x9E3779B97F4A7C15)
_WINDOW_STEP = np.uint64(0xD6E8FEB86659FD93)


def _inverse(odd: np.uint64) -> np.uint64:
    """The number that gives 1 when multiplied by `odd` modulo 2^64."""
    return np.uint64(pow(int(odd), -1, 1 << 64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_table(is_word: np.ndarray, lower: bool) -> np.ndarray:
    """Per byte: 0 outside words, else a random odd-looking 64-bit value."""
    byte = np.arange(256, dtype=np.uint64)
    if lower:
        byte[65:91] += np.uint64(32)
    values = mix(byte + np.uint64(1)) | np.uint64(1)
    return np.where(is_word, values, np.uint64(0))


_ALL = np.arange(256)
#: Words end at a space or at tab, line feed, vertical tab, form feed or return.
SPACED = ~((_ALL == 32) | ((_ALL >= 9) & (_ALL <= 13)))
#: Words are runs of digits, ASCII letters and non-ASCII characters.
ALPHANUMERIC = ((_ALL >= 48) & (_ALL <= 57)) | ((_ALL >= 65) & (_ALL <= 90)) | ((_ALL >= 97) & (_ALL <= 122)) | (_ALL >= 128)


@dataclass
class Words:
    """Words of consecutive texts: hashes, byte spans within `data`, and each text's first word."""

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # one more entry than texts; text i has words first[i]:first[i+1]

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


class WordReader:
    """Finds words by one rule; keeps the power tables between blocks."""

    def __init__(self, is_word: np.ndarray = SPACED, lower: bool = False):
        self._word = is_word
        self._value = _byte_table(is_word, lower)
        self._up = self._down = np.empty(0, dtype=np.uint64)

    def _tables(self, n: int) -> None:
        if len(self._up) < n:
            self._up, self._down = _powers(_STEP, n), _powers(_inverse(_STEP), n)

    def _block(self, data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes and spans of the words of `data`; no word runs over a position in `cuts`."""
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = self._word[data]
        begins = inside[1:-1] & ~inside[:-2]
        finishes = inside[1:-1] & ~inside[2:]
        cuts = cuts[(cuts > 0) & (cuts < len(data))]
        begins[cuts] = inside[cuts + 1]
        finishes[cuts - 1] = inside[cuts]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
        return self.span_hashes(self.running_sums(data), starts, ends), starts, ends

    def running_sums(self, data: np.ndarray) -> np.ndarray:
        """Sums over the bytes before each position, from which any span's hash follows."""
        self._tables(len(data) + 1)
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self._value[data] * self._up[: len(data)], out=sums[1:])
        return sums

    def span_hashes(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((sums[ends] - sums[starts]) * self._down[starts])

    def read(self, data: np.ndarray, offsets: np.ndarray) -> Words:
        """Words of the texts data[offsets[i]:offsets[i+1]], in blocks of bounded size."""
        found, at, size = [], int(offsets[0]), BLOCK_BYTES
        while at < offsets[-1]:
            end = min(at + size, int(offsets[-1]))
            if end < offsets[-1]:  # stop at a gap between words or texts, else take a larger block
                gaps = np.flatnonzero(~self._word[data[at:end]])
                text_end = int(offsets[np.searchsorted(offsets, end, side="right") - 1])
                stop = max(at + int(gaps[-1]) + 1 if len(gaps) else at, text_end)
                if stop <= at:
                    size *= 2
                    continue
                end = stop
            inner = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, end)]
            hashes, starts, ends = self._block(data[at:end], inner - at)
            found.append((hashes, starts + at, ends + at))
            at, size = end, BLOCK_BYTES
        if found:
            hashes, starts, ends = (np.concatenate(x) for x in zip(*found))
        else:
            hashes, starts, ends = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        return Words(data, hashes, starts, ends, np.searchsorted(starts, offsets))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and offsets of a string column; a null is an empty text."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8), offsets


def in_slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 2 * BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that one holds about `size` bytes of text, or a single longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_buffer(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
            end = min(end, batch.num_rows)
            yield batch.slice(at, end - at)
            at = end


def window_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of `length` words within one text, and the index of its first word."""
    n = len(words.hashes)
    if n < length:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    out = np.zeros(n - length + 1, dtype=np.uint64)
    for k in range(length):  # Horner's rule, one vector step per word of the window
        out *= _WINDOW_STEP
        out += words.hashes[k:n - length + 1 + k]
    starts = np.arange(n - length + 1)
    text_end = np.repeat(words.first[1:], words.counts())[:len(starts)]
    whole = starts + length <= text_end
    return mix(out[whole]), starts[whole]
