"""Sample distinct segmentations of texts into pieces of a SentencePiece vocabulary.

Every way to cut a text into pieces is a path through a lattice, with a
probability. The operator draws the k paths that come first when each path's
log-probability is perturbed by Gumbel noise: a sample of k distinct
segmentations without replacement. It never lists the paths. As in A* search,
sets of paths wait in a queue under the largest perturbed value in them, which
can be drawn for a whole set because the set's total probability is known from
a backward pass. Taking the best set yields one path; what remains of the set
is split by the piece at which a path first differs from it.

A text is first cut wherever no piece of the vocabulary could span the cut.
Lattices are built once per distinct word between such cuts, and most words of
a slice are known from slices before it. All texts of a slice are searched
side by side. Noise comes
from a hash of the document's id, so a document always has the same samples.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprocket.llm.tables import corpus_table
from sprocket.llm.words import WordReader, Words, in_slices, mix, text_buffer

SAMPLES = 2
#: Below 1, unlikely pieces are drawn more often.
SHARPNESS = 0.5
#: Text searched at once; larger slices take more memory and no less time.
SLICE_BYTES = 1 << 19
#: Words whose lattices are kept from slice to slice; each byte takes about 120 bytes of memory.
KEPT_BYTES = 1 << 20
_ANY_BYTE = np.ones(256, bool)


class Pieces:
    """Bytes, ids and log-probabilities of a vocabulary; in the bytes a word starts with a space.

    A merge vocabulary has ranks in place of probabilities; piece r then gets
    a probability in proportion to 1 / (r + 10), as word frequencies fall.
    Log-probabilities are multiplied by `sharpness`.
    """

    def __init__(self, model: bytes, sharpness: float = 1.0):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(sp.get_piece_size())
        self.bytes = [b""] * len(ids)
        self.byte_ids = np.zeros(256, np.int64)
        texts, normal = [], []
        for i in ids:
            piece = sp.id_to_piece(i)
            if sp.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.bytes[i] = bytes([int(piece[3:5], 16)])
            elif not (sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i)):
                self.bytes[i] = piece.replace("▁", " ").encode()
                texts.append(self.bytes[i])
                normal.append(i)
        rank = np.argsort(np.argsort([-sp.get_score(i) for i in normal], kind="stable"))
        chance = 1 / (rank + 10.0)
        weight = sharpness * np.log(chance / chance.sum())
        self.rare = float(weight.min())
        self.reader = WordReader(_ANY_BYTE)
        lengths = np.array([len(t) for t in texts])
        hashes = self.reader.read(np.frombuffer(b"".join(texts), np.uint8), np.r_[0, np.cumsum(lengths)]).hashes
        self.by_length, self.first_bits = {}, {}
        for n in np.unique(lengths).tolist():
            own = np.flatnonzero(lengths == n)
            own = own[np.argsort(hashes[own])]
            self.by_length[n] = (hashes[own], np.array(normal)[own], weight[own])
            self.first_bits[n] = np.zeros(1 << 16, bool)
            self.first_bits[n][hashes[own] >> np.uint64(48)] = True
        self.sizes = np.array([len(b) for b in self.bytes])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(self.bytes), np.uint8)
        inside = np.delete(np.arange(len(self.data)), self.starts[self.sizes > 0])
        self.neighbours = np.zeros((256, 256), bool)
        self.neighbours[self.data[inside - 1], self.data[inside]] = True

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Whether each byte starts a character that no piece joins to what is before it."""
        return np.r_[True, ~self.neighbours[data[:-1], data[1:]] & ((data[1:] & 0xC0) != 0x80)][:len(data)]

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """Bytes of the pieces, one after another."""
        n = self.sizes[ids]
        return self.data[np.repeat(self.starts[ids] - (np.cumsum(n) - n), n) + np.arange(int(n.sum()))]


class Lattice:
    """Edges of all pieces within distinct words, and the chance to take each edge from its position."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, pieces: Pieces):
        end = np.repeat(bounds[1:], np.diff(bounds))
        sums = pieces.reader.running_sums(data)
        source, target, ids, weight = [], [], [], []
        covered = np.zeros(len(data), bool)
        begins = (data & 0xC0) != 0x80
        character = 1 + (data >= 0xC0).astype(np.int64) + (data >= 0xE0) + (data >= 0xF0)
        left = np.flatnonzero(begins)
        for n, (hashes, own, chance) in pieces.by_length.items():  # from short to long
            left = left[left + n <= end[left]]
            wanted = pieces.reader.span_hashes(sums, left, left + n)
            likely = np.flatnonzero(pieces.first_bits[n][wanted >> np.uint64(48)])  # spares most searches
            at, wanted = left[likely], wanted[likely]
            place = np.minimum(np.searchsorted(hashes, wanted), len(hashes) - 1)
            hit = hashes[place] == wanted
            at, place = at[hit], place[hit]
            covered[at[character[at] == n]] = True
            for found, values in ((source, at), (target, at + n), (ids, own[place]), (weight, chance[place])):
                found.append(values)
        # characters that are no piece are spelled in bytes
        first = np.repeat(np.flatnonzero(begins), np.diff(np.append(np.flatnonzero(begins), len(data))))
        spelled = np.flatnonzero(~covered[first])
        for found, values in ((source, spelled), (target, spelled + 1), (ids, pieces.byte_ids[data[spelled]]),
                              (weight, np.full(len(spelled), pieces.rare))):
            found.append(values)
        source, target, ids = (np.concatenate([x.astype(np.int32) for x in parts]) for parts in (source, target, ids))
        weight = np.concatenate(weight)
        after = np.where(target == end[source], np.int32(len(data)), target)  # the last entry of `total` stays 0

        # log of all ways from a position to the end of its word, from the last characters to the first
        total = np.zeros(len(data) + 1)
        left = (end[source] - source).astype(np.int32)
        order = np.argsort(left.astype(np.int64) << 32 | source)
        own, left, cost, onward = source[order], left[order], weight[order], after[order]
        new = np.flatnonzero(np.r_[True, own[1:] != own[:-1]]) if len(own) else own
        filled = own[new]
        steps = np.flatnonzero(np.r_[True, left[new][1:] != left[new][:-1]]).tolist() if len(own) else []
        edges = [*new[steps].tolist(), len(own)]
        for a, b, low, high in zip(steps, [*steps[1:], len(new)], edges[:-1], edges[1:]):
            total[filled[a:b]] = np.logaddexp.reduceat(cost[low:high] + total[onward[low:high]], new[a:b] - low)
        chance = weight + total[after] - total[source]
        # likely edges first, as most draws end there; edges of equal chance by length
        likely = np.maximum(-chance, 0).astype(np.float32).view(np.int32) & ~0xFF | np.minimum(target - source, 0xFF)
        order = np.argsort(source.astype(np.int64) << 32 | likely)
        self.source, self.target, self.ids = source[order], target[order], ids[order]
        self.done, self.log_chance = after[order] == len(data), chance[order]
        self.chance = np.exp(self.log_chance)
        self.first = np.searchsorted(self.source, np.arange(len(data) + 1))
        run = np.cumsum(self.chance) - self.chance
        self.before = run - run[self.first[self.source]]

    def extend(self, other: Lattice) -> None:
        """Append the words of another lattice."""
        size, edges = len(self.first) - 1, len(self.source)
        other.source, other.target, other.first = other.source + np.int32(size), other.target + np.int32(size), other.first + edges
        self.first = self.first[:-1]
        for name in vars(self):
            setattr(self, name, np.concatenate([getattr(self, name), getattr(other, name)]))

    def take(self, at: np.ndarray, draw: np.ndarray) -> np.ndarray:
        """The edge from each position that a number from 0 to 1 falls on."""
        edge, open_ = self.first[at], np.arange(len(at))
        last = self.first[at + 1] - 1
        while len(open_):
            open_ = open_[edge[open_] < last[open_]]
            open_ = open_[draw[open_] >= self.before[edge[open_] + 1]]
            edge[open_] += 1
        return edge


class KnownWords:
    """One lattice with all words met so far; it starts anew once it holds more than `most` bytes of words."""

    def __init__(self, pieces: Pieces, most: int = KEPT_BYTES):
        self.pieces, self.most = pieces, most
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.starts = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.lattice = Lattice(np.empty(0, np.uint8), np.zeros(1, np.int64), self.pieces)

    def find(self, data: np.ndarray, words: Words) -> np.ndarray:
        """Where each word starts in the lattice, after adding those that are new."""
        if len(self.lattice.first) > self.most:
            self._forget()
        distinct, example, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        new = ~np.isin(distinct, self.hashes, assume_unique=True)
        if new.any():
            begin, size = words.starts[example[new]], len(self.lattice.first) - 1
            bounds = np.r_[0, np.cumsum(words.ends[example[new]] - begin)]
            own = np.repeat(begin - bounds[:-1], np.diff(bounds)) + np.arange(bounds[-1])
            self.lattice.extend(Lattice(data[own], bounds, self.pieces))
            hashes, starts = np.r_[self.hashes, distinct[new]], np.r_[self.starts, bounds[:-1] + size]
            order = np.argsort(hashes)
            self.hashes, self.starts = hashes[order], starts[order]
        return self.starts[np.searchsorted(self.hashes, distinct)][which]


def _uniform(*parts: np.ndarray | int) -> np.ndarray:
    """Numbers strictly between 0 and 1, from a hash of the parts."""
    h = np.uint64(0x2545F4914F6CDD1D)
    for part in parts:
        h = mix(np.atleast_1d(np.asarray(part)).astype(np.int64).view(np.uint64) ^ h)
    return ((h >> np.uint64(12)).astype(np.float64) + 0.5) / 2.0**52


def _walk(lattice: Lattice, word: np.ndarray, at: np.ndarray, noise: np.ndarray, sample: int) -> tuple[np.ndarray, np.ndarray]:
    """Draw a path to the end of each word, from a position in it; all edges with their words, in order."""
    words, edges = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    while len(word):
        edge = lattice.take(at, _uniform(noise[word], len(words), sample))
        words.append(word)
        edges.append(edge)
        more = ~lattice.done[edge]
        word, at = word[more], lattice.target[edge[more]]
    words, edges = np.concatenate(words), np.concatenate(edges)
    order = np.argsort(words, kind="stable")
    return words[order], edges[order]


def _other_edge(lattice: Lattice, edge: np.ndarray, excluded: np.ndarray, draw: np.ndarray) -> np.ndarray:
    """An edge from the same position as `edge`, none of the excluded ones (-1 stands for no edge)."""
    excluded = np.sort(excluded, axis=1)
    chance = np.where(excluded >= 0, lattice.chance[excluded], 0.0)
    draw = draw * (1 - chance.sum(axis=1))
    for k in range(excluded.shape[1]):  # step over the excluded stretches, from the lowest
        draw = draw + np.where((excluded[:, k] >= 0) & (draw >= lattice.before[excluded[:, k]]), chance[:, k], 0.0)
    return lattice.take(lattice.source[edge], draw)


def _best_first(doc: np.ndarray, value: np.ndarray, most: int) -> np.ndarray:
    """Indices of the `most` highest values of each document."""
    order = np.lexsort((-value, doc))
    new = np.flatnonzero(np.r_[True, doc[order][1:] != doc[order][:-1]]) if len(order) else order
    return order[np.arange(len(order)) - np.repeat(new, np.diff(np.append(new, len(order)))) < most]


def _highest(doc: np.ndarray, value: np.ndarray, most: int) -> np.ndarray:
    """The same where the entries of each document stand together."""
    new = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]]) if len(doc) else doc
    group = np.repeat(np.arange(len(new)), np.diff(np.append(new, len(doc))))
    value, found = value.copy(), [np.empty(0, np.int64)]
    for _ in range(most if len(doc) else 0):
        top = np.flatnonzero((value == np.maximum.reduceat(value, new)[group]) & (value > -np.inf))
        found.append(top)
        value[top] = -np.inf
    return np.sort(np.concatenate(found))


def sample_paths(lattice: Lattice, start: np.ndarray, first: np.ndarray, seeds: np.ndarray, k: int):
    """Up to `k` distinct paths for each document, by perturbed best-first search.

    `start` is every word's position in the lattice and `first` each
    document's first word. Yields, for each sample, the documents that have
    one, their edges and how many, log-probabilities, and log inclusion
    probabilities. A document with fewer than `k` segmentations gets them all.
    """
    n = len(seeds)
    doc_of = np.repeat(np.arange(n), np.diff(first))
    noise = mix(seeds[doc_of] + mix(np.arange(len(start)) - first[doc_of]))

    def label(word: np.ndarray, edge: np.ndarray) -> np.ndarray:
        """Names an edge within its word, whatever other words the lattice has."""
        return lattice.ids[edge].astype(np.int64) << 32 | (lattice.source[edge] - start[word])

    active, level = np.arange(n), -np.log(-np.log(_uniform(seeds, -1)))
    word, edge = _walk(lattice, np.arange(len(start)), start, noise, 0)
    fresh, barred = np.ones(len(word), bool), np.full((len(word), k), -1)
    paths, found = [], []
    queue = {"doc": np.empty(0, np.int64), "value": np.empty(0), "path": np.empty(0, np.int64),
             "index": np.empty(0, np.int64), "barred": np.empty((0, k), np.int64)}
    for sample in range(k):
        doc = doc_of[word]
        taken = lattice.log_chance[edge]
        sums = np.cumsum(taken)
        bounds = np.searchsorted(doc, np.arange(n + 1))
        base = np.r_[0.0, sums][bounds[:-1]]
        total = np.r_[0.0, sums][bounds[1:]] - base
        paths.append((word, edge, doc))
        found.append((active, np.diff(bounds)[active], total[active]))
        # what else could follow each prefix of the path, as sets that wait under their best value
        barred[:, sample] = edge
        rest = 1 - np.where(barred >= 0, lattice.chance[barred], 0.0).sum(axis=1)
        split = np.flatnonzero(fresh & (rest > 1e-9))
        place = (sums - taken - base[doc])[split] + np.log(rest[split])
        highest = np.zeros(n)
        highest[active] = level
        value = place - np.log(np.exp(np.minimum(place - highest[doc[split]], 700)) - np.log(_uniform(noise[word[split]], label(word[split], edge[split]), -2 - sample)))
        high = _highest(doc[split], value, k - sample)
        split, value = split[high], value[high]
        joined = {name: np.concatenate([queue[name], new]) for name, new in (
            ("doc", doc[split]), ("value", value), ("path", np.full(len(split), sample)), ("index", split), ("barred", barred[split]))}
        kept = _best_first(joined["doc"], joined["value"], k - sample)
        queue = {name: values[kept] for name, values in joined.items()}
        top = _best_first(queue["doc"], queue["value"], 1)
        best = {name: values[top] for name, values in queue.items()}
        if sample == k - 1:
            break
        queue = {name: np.delete(values, top, axis=0) for name, values in queue.items()}
        active, level = best["doc"], best["value"]
        words, edges, isnew = [], [], []
        for number, (word, edge, doc) in enumerate(paths):  # the part before the split
            limit = np.zeros(n, np.int64)
            own = best["path"] == number
            limit[active[own]] = best["index"][own]
            before = np.flatnonzero(np.arange(len(word)) < limit[doc])
            words.append(word[before])
            edges.append(edge[before])
            isnew.append(np.zeros(len(before), bool))
        old_word, old_edge = np.zeros((2, len(active)), np.int64)
        for number, (word, edge, _) in enumerate(paths):
            own = best["path"] == number
            old_word[own], old_edge[own] = word[best["index"][own]], edge[best["index"][own]]
        turn = _other_edge(lattice, old_edge, best["barred"], _uniform(noise[old_word], label(old_word, old_edge), -100 - sample))
        open_ = ~lattice.done[turn]
        last = np.full(n, len(start))
        last[active] = old_word
        later = np.flatnonzero(np.arange(len(start)) > last[doc_of])
        rest_word, rest_edge = _walk(lattice, np.r_[old_word[open_], later], np.r_[lattice.target[turn[open_]], start[later]], noise, sample + 1)
        bars = np.concatenate([np.full((sum(map(len, words)), k), -1), best["barred"], np.full((len(rest_word), k), -1)])
        word, edge = np.concatenate([*words, old_word, rest_word]), np.concatenate([*edges, turn, rest_edge])
        fresh = np.concatenate([*isnew, np.ones(len(old_word) + len(rest_word), bool)])
        order = np.argsort(word, kind="stable")
        word, edge, fresh, barred = word[order], edge[order], fresh[order], bars[order]
    threshold = np.full(n, -np.inf)
    threshold[best["doc"]] = best["value"]
    for (active, sizes, total), (_, edge, _) in zip(found, paths):
        above = total - threshold[active]
        inclusion = np.where(above < -30, above, np.log(-np.expm1(-np.exp(np.clip(above, -30, 30)))))
        yield active, edge, sizes, total, inclusion


_SAMPLE = "doc_id long, sample int, ids array<int>, log_probability double, log_inclusion double, restored boolean"


def _sample_rows(model: bytes, k: int, sharpness: float):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model, sharpness)
        known = KnownWords(pieces)
        for batch in in_slices(batches, size=SLICE_BYTES):
            data, offsets = text_buffer(batch.column("text"))
            filled = np.flatnonzero(np.diff(offsets))
            low = int(offsets[0])
            # a text starts like a word after a space
            data = np.insert(data[low:int(offsets[-1])], offsets[filled] - low, 32)
            sizes = np.diff(offsets) + (np.diff(offsets) > 0)
            offsets = np.r_[0, np.cumsum(sizes)]
            begins = pieces.cuts(data)
            begins[offsets[filled]] = True
            spans = np.append(np.flatnonzero(begins), len(data))
            words = pieces.reader.read(data, spans)
            start = known.find(data, words)
            first = np.searchsorted(spans[:-1], offsets)
            ids = batch.column("doc_id").fill_null(0).to_numpy(zero_copy_only=False)
            for number, (doc, edge, count, total, inclusion) in enumerate(
                    sample_paths(known.lattice, start, first, mix(ids), k)):
                if number:
                    has = count > 0
                    doc, count, total, inclusion = doc[has], count[has], total[has], inclusion[has]
                taken = known.lattice.ids[edge]
                decoded = pieces.decode(taken)
                length = np.diff(np.r_[0, np.cumsum(pieces.sizes[taken])][np.r_[0, np.cumsum(count)]])
                source = data if len(doc) == batch.num_rows else data[np.repeat(np.isin(np.arange(batch.num_rows), doc), sizes)]
                same = length == sizes[doc]
                if same.all() and len(doc):
                    differs = np.r_[0, np.cumsum(decoded != source)][np.r_[0, np.cumsum(length)]]
                    same = np.diff(differs) == 0
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").take(pa.array(doc)), "sample": pa.array(np.full(len(doc), number + 1), pa.int32()),
                    "ids": pa.ListArray.from_arrays(np.r_[0, np.cumsum(count)].astype(np.int32), taken.astype(np.int32)),
                    "log_probability": total, "log_inclusion": inclusion, "restored": same})
    return rows


def sample_segmentations(documents: DataFrame, model_file: str, k: int = SAMPLES,
                         sharpness: float = SHARPNESS) -> DataFrame:
    """Up to `k` distinct segmentations of each document, one row each.

    Columns: doc_id, sample (1 is drawn first), ids, log_probability,
    log_inclusion (the log of the chance to be among k samples), and restored
    (whether the pieces spell the text). A text with fewer segmentations has
    fewer rows; a null or empty text has one row without ids. Where what is
    left to draw at a position has a chance below 1e-9, it is never drawn, so a
    text of very few likely segmentations may have fewer rows too. Repeated rows
    get equal samples. Columns other than doc_id and text are not used.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(_sample_rows(model, k, sharpness), _SAMPLE)


def _text_rows(model: bytes):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model)
        for batch in batches:
            texts = [pieces.decode(np.array(ids or [], np.int64)).tobytes()[1:].decode() for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "sample": batch.column("sample"), "text": pa.array(texts, pa.string())})
    return rows


def decode_segmentations(samples: DataFrame, model_file: str) -> DataFrame:
    """The text that each sample's ids spell: columns doc_id, sample, text."""
    with open(model_file, "rb") as file:
        model = file.read()
    return samples.select("doc_id", "sample", "ids").mapInArrow(_text_rows(model), "doc_id long, sample int, text string")


def document_segmentations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sampled segmentations of all documents."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sample_segmentations(corpus_table(spark, base_dir, "documents"), model_file)
