"""Groups of documents whose word shingles overlap almost completely.

Two documents are linked if their shingle sets have a Jaccard similarity of
`percent` / 100 or more; linked documents form groups. Equal sets are handled
as one. The rest works on points: shingles are hashed into groups, and a set
becomes the vector of its group counts.

1. Similar sets share most shingles, so they share one even among the rarest
   few of each. Each set is listed under those, once for every class of sizes
   in which a partner can be. Listing rare shingles first keeps documents
   apart that only quote the same passage. How common a shingle is comes from
   a table of fixed size over all documents; it sets the order and nothing else.
2. Sets that meet under some shingle form clusters of candidates. Each set has
   a sketch of a few bytes: whether an odd or even number of its shingles fall
   into each of many slots. Sketches differ in no more slots than sets differ
   in shingles, so sets whose sketches are too far apart are told apart without
   their texts. Only what is left forms the clusters whose texts are read.
3. A cluster is searched with a packed R-tree over count vectors: the summed
   coordinate minima of two points, or of a point and the upper corner of a tree
   node, bound the overlap from above. Pairs that survive are verified exactly.

A search emits a spanning set of links, never all pairs of a group. Large
clusters are cut into blocks, and all pairs of blocks are searched in separate
tasks, so no link is lost and no task holds more than two blocks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sprocket.llm.components import components
from sprocket.llm.tables import corpus_table, stored
from sprocket.llm.words import SPACED, WordReader, Words, in_slices, mix, text_buffer, window_hashes
from sprocket.operators.relational import lookup_join

#: Coordinates of the vectors in the R-tree, and entries of a tree node.
GROUPS = 32
FANOUT = 16
#: Slots of the table of common shingles, and of the parts in which it is added up.
SLOTS = 1 << 24
PART = 1 << 14
#: Bytes of text whose shingles a task holds at once.
SLICE_BYTES = 1 << 19
#: Shingles of the sets, and bytes of their sketches, in one block of a large cluster.
BLOCK_SHINGLES = 600_000
BLOCK_SKETCH_BYTES = 1 << 18


def shingle_sets(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes with the text each belongs to, ordered by text; a short text is one shingle."""
    hashes, starts = window_hashes(words, length)
    hashes, text = [hashes], [words.text_of_word()[starts]]
    for n in range(1, length):
        short = np.flatnonzero(words.counts() == n)
        whole = np.full(len(short), n, np.uint64)
        for k in range(n):
            whole = mix(whole) + words.hashes[words.first[short] + k]
        hashes.append(mix(whole))
        text.append(short)
    hashes, text = np.concatenate(hashes), np.concatenate(text)
    _, one = np.unique(hashes + mix(text), return_index=True)
    one = one[np.argsort(text[one], kind="stable")]
    return hashes[one], text[one]


def signatures(hashes: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """One number for each text's shingle set, whatever the order; 0 if it is empty."""
    out = np.zeros(n, np.uint64)
    np.add.at(out, text, mix(hashes))
    return out


def sketches(hashes: np.ndarray, text: np.ndarray, n: int) -> pa.Array:
    """For each text's shingle set, the parity of the number of shingles in each slot, as bits.

    The number of slots is a power of two, 64 or more, and no less than the number of shingles.
    """
    sizes = np.maximum(np.bincount(text, minlength=n), 64)
    slots = 1 << np.ceil(np.log2(sizes)).astype(np.int64)
    begin = np.r_[0, np.cumsum(slots)]
    slot = mix(hashes).view(np.int64) & (slots - 1)[text]
    bits = np.packbits(np.bincount(begin[text] + slot, minlength=begin[-1]).astype(np.uint8) & 1)
    return pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer((begin >> 3).astype(np.int32)), pa.py_buffer(bits)])


_SET = pa.schema([("part", pa.int32()), ("counts", pa.binary()), ("doc_id", pa.int64()), ("digest", pa.int64()),
                  ("n_shingles", pa.int64()), ("node", pa.int64()), ("sketch", pa.binary())])
_SET_COLUMNS = "part int, counts binary, doc_id long, digest long, n_shingles long, node long, sketch binary"


def _sets_and_counts(length: int):
    """Each document's shingle set as a number, and per partition how many sets have a shingle in each slot, in parts of the table."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, counts = WordReader(SPACED, lower=True), np.zeros(SLOTS, np.uint8)
        for batch in in_slices(batches, size=SLICE_BYTES):
            hashes, text = shingle_sets(reader.read(*text_buffer(batch.column("text"))), length)
            slots, more = np.unique((hashes % np.uint64(SLOTS)).astype(np.int64), return_counts=True)
            counts[slots] = np.minimum(counts[slots] + more, 255)  # one byte a slot: many tasks hold such a table at once
            n = batch.num_rows
            sizes = np.bincount(text, minlength=n)
            yield pa.RecordBatch.from_arrays([
                pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary()), batch.column("doc_id"), batch.column("digest"), pa.array(sizes, pa.int64()),
                pa.array(signatures(hashes, text, n).view(np.int64), mask=sizes == 0),
                sketches(hashes, text, n)], schema=_SET)
        filled = np.flatnonzero(counts.reshape(-1, PART).any(axis=1))
        yield _parts(filled, [zlib.compress(counts[at:at + PART], 1) for at in filled * PART])  # most slots are empty
    return rows


def _parts(parts: np.ndarray | list[int], counts: list[bytes]) -> pa.RecordBatch:
    none = [pa.nulls(len(counts), field.type) for field in list(_SET)[2:]]
    return pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array(counts, pa.binary()), *none], schema=_SET)


def _levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counts of each part and put them on a scale of bytes, by deviations from the mean; sets pass through."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        yield batch.filter(batch.column("part").is_null())
        counted = batch.filter(batch.column("part").is_valid())
        for part, counts in zip(counted.column("part").to_pylist(), counted.column("counts")):
            sums.setdefault(part, np.zeros(PART, np.int64))
            sums[part] += np.frombuffer(zlib.decompress(counts.as_buffer()), np.uint8)
    yield _parts(list(sums), [np.clip(64 + 8 * (n - n.mean()) / np.sqrt(n.mean() + 1), 0, 255).astype(np.uint8).tobytes() for n in sums.values()])


def sets_and_commonness(documents: DataFrame, length: int) -> tuple[DataFrame, np.ndarray]:
    """doc_id, digest, n_shingles, node (equal for equal sets) and sketch of every document, and how common shingles are.

    The latter is by slots of their hashes: a table of SLOTS bytes, whatever the number of documents.
    """
    rows = documents.mapInArrow(_sets_and_counts(length), _SET_COLUMNS)
    dealt = rows.repartition(F.coalesce("part", F.monotonically_increasing_id()))
    found = stored(dealt.mapInArrow(_levels, _SET_COLUMNS), "shingle-sets")
    table = np.zeros((SLOTS // PART, PART), np.uint8)
    for part, levels in found.where("part is not null").select("part", "counts").collect():
        table[part] = np.frombuffer(levels, np.uint8)
    return found.where("part is null").drop("part", "counts"), table.ravel()


def size_edges() -> np.ndarray:
    """Smallest set size of each class; a class reaches a quarter further than its start."""
    edges = [1]
    while edges[-1] < 1 << 40:
        edges.append(max(edges[-1] + 1, edges[-1] * 5 // 4))
    return np.array(edges)


def rarest_shingles(hashes: np.ndarray, text: np.ndarray, sizes: np.ndarray, percent: int,
                    common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """So many of each set's rarest shingles that similar sets share one of them, with the text of each."""
    order = np.lexsort((hashes, common[(hashes % np.uint64(SLOTS)).astype(np.int64)], text))
    owner = text[order]
    rank = np.arange(len(order)) - (np.cumsum(sizes) - sizes)[owner]
    listed = rank <= (sizes - -(-sizes * percent // 100))[owner]
    return hashes[order[listed]], owner[listed]


def _key_rows(length: int, percent: int, common: np.ndarray):
    """Rows (key, size_class, node): sets with a key in common may be similar.

    A key comes from a rare shingle and a class of sizes. Sets of a slice that
    share one are tied together by keys of their own, and only one of them
    keeps the key, so no key has more rows than there are slices.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, edges = WordReader(SPACED, lower=True), size_edges()
        for batch in in_slices(batches, size=SLICE_BYTES):
            hashes, text = shingle_sets(reader.read(*text_buffer(batch.column("text"))), length)
            sizes = np.bincount(text, minlength=batch.num_rows)
            nodes = signatures(hashes, text, batch.num_rows)
            _, first = np.unique(nodes, return_index=True)  # equal sets of a slice are listed once
            once = np.zeros(batch.num_rows, bool)
            once[first] = True
            rare, owner = rarest_shingles(hashes[once[text]], text[once[text]], np.where(once, sizes, 0), percent, common)
            least = np.searchsorted(edges, -(-sizes * percent // 100), side="right")[owner]
            classes = np.searchsorted(edges, sizes, side="right")[owner] - least + 1
            begin = np.repeat(np.cumsum(classes) - classes, classes)
            size_class = np.repeat(least, classes) + np.arange(len(begin)) - begin
            keys, node = mix(np.repeat(rare, classes) + mix(size_class)), nodes[np.repeat(owner, classes)]
            order = np.argsort(keys)
            keys, node, size_class = keys[order], node[order], size_class[order]
            new = np.r_[True, keys[1:] != keys[:-1]][:len(keys)]
            keeper = np.flatnonzero(new)[np.cumsum(new) - 1] if len(keys) else order
            others = np.flatnonzero(~new)
            ties = mix(keys[others] + mix(node[others]))
            yield pa.RecordBatch.from_pydict({
                "key": np.r_[keys[new], ties, ties].view(np.int64),
                "size_class": np.r_[size_class[new], size_class[others], size_class[others]].astype(np.int32),
                "node": np.r_[node[new], node[others], node[keeper[others]]].view(np.int64)})
    return rows


def sketch_links(marks: list[bytes], sizes: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets joined by chains of pairs that may be similar, as far as sketches tell."""
    width = min(map(len, marks), default=8)  # longer sketches are folded: slots that fall together add up
    marks = np.array([np.bitwise_xor.reduce(np.frombuffer(m, np.uint64).reshape(-1, width // 8)) for m in marks])
    links = []
    waiting = np.arange(len(sizes))
    while len(waiting):
        reached, waiting = [int(waiting[0])], waiting[1:]
        while reached and len(waiting):
            at = reached.pop()
            apart = np.bitwise_count(marks[waiting] ^ marks[at]).sum(axis=1, dtype=np.int64)
            apart = np.maximum(apart, np.abs(sizes[waiting] - sizes[at]))
            near = apart * (100 + percent) <= (100 - percent) * (sizes[waiting] + sizes[at])
            found, waiting = waiting[near].tolist(), waiting[~near]
            reached += found
            links += [(at, other) for other in found]
    return links


class CountTree:
    """Packed R-tree over count vectors; finds the points that may overlap a query enough."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray, percent: int):
        self.percent = percent
        self.order = np.lexsort((counts[:, 1], counts[:, 0], sizes))
        self.levels = [(counts[self.order], sizes[self.order])]
        while len(self.levels[-1][1]) > FANOUT:
            corner, least = self.levels[-1]
            cuts = np.arange(0, len(least), FANOUT)
            self.levels.append((np.maximum.reduceat(corner, cuts), np.minimum.reduceat(least, cuts)))

    def search(self, counts: np.ndarray, size: int) -> np.ndarray:
        """Points whose summed coordinate minima with the query reach the overlap that similarity asks for."""
        at = np.arange(len(self.levels[-1][1]))
        for depth, (corner, least) in enumerate(reversed(self.levels)):
            if depth:
                at = (at[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                at = at[at < len(least)]
            bound = np.minimum(corner[at], counts).sum(axis=1)
            at = at[bound * (100 + self.percent) >= self.percent * (size + least[at])]
        return self.order[at]


def spanning_links(hashes: np.ndarray, text: np.ndarray, n: int, percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets joined by chains of similar pairs: at most one per set."""
    sizes = np.bincount(text, minlength=n)
    _, element = np.unique(hashes, return_inverse=True)
    bounds = np.r_[0, np.cumsum(sizes)]
    counts = np.zeros((n, GROUPS), np.int32)
    np.add.at(counts, (text, (hashes % np.uint64(GROUPS)).astype(np.int64)), 1)
    tree = CountTree(counts, sizes, percent)
    marked = np.zeros(int(element.max(initial=-1)) + 1, np.int32)
    waiting, links = np.ones(n, bool), []
    for seed in range(n):
        if not waiting[seed]:
            continue
        waiting[seed] = False
        reached = [seed]
        while reached and waiting.any():
            at = reached.pop()
            near = tree.search(counts[at], sizes[at])
            near = near[waiting[near] & (sizes[near] > 0)]
            if not len(near):
                continue
            own = element[bounds[at]:bounds[at + 1]]
            marked[own] = 1
            edge = np.cumsum(sizes[near]) - sizes[near]
            flat = np.arange(int(sizes[near].sum())) + np.repeat(bounds[near] - edge, sizes[near])
            shared = np.add.reduceat(marked[element[flat]], edge)
            marked[own] = 0
            linked = near[100 * shared >= percent * (sizes[at] + sizes[near] - shared)]
            waiting[linked] = False
            reached += linked.tolist()
            links += [(at, other) for other in linked.tolist()]
    return links


def _node_links(nodes: np.ndarray, links: list[tuple[int, int]]) -> pa.Table:
    ends = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"a": nodes[ends[:, 0]], "b": nodes[ends[:, 1]]})


def _sketch_link_rows(percent: int):
    def rows(table: pa.Table) -> pa.Table:
        links = sketch_links(table.column("sketch").to_pylist(), table.column("size").to_numpy(), percent)
        return _node_links(table.column("node").to_numpy(), links)
    return rows


def _link_rows(length: int, percent: int):
    readers = []

    def rows(table: pa.Table) -> pa.Table:
        if not readers:
            readers.append(WordReader(SPACED, lower=True))
        table = table.combine_chunks()
        words = readers[0].read(*text_buffer(table.column("text").chunk(0)))
        links = spanning_links(*shingle_sets(words, length), table.num_rows, percent)
        return _node_links(table.column("node").to_numpy(), links)
    return rows


def _with_digest_in(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """Leave out most documents whose digest is not among the wanted ones, by a table of SLOTS bits."""
    slot = F.pmod("digest", F.lit(SLOTS)) + 1
    parts = wanted.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()
    table = np.zeros(SLOTS // 8, np.uint8)
    for part, bits in parts:
        table[(part - 1) * len(bits):part * len(bits)] = np.frombuffer(bits, np.uint8)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("digest").to_numpy() % SLOTS
            yield batch.filter(pa.array((table[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1))

    return documents.mapInArrow(rows, documents.schema)


def _in_blocks(members: DataFrame, blocks: Column) -> DataFrame:
    """Deal the members of each component to blocks, and repeat each for all pairs (low, high) of blocks that have its own.

    `blocks` is an aggregate: the number of blocks of a component.
    """
    i, k = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"), F.col("k")
    return (members.join(members.groupBy("component").agg(blocks.cast("int").alias("blocks")), "component")
            .withColumn("i", i).withColumn("k", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("low", F.least("i", k)).withColumn("high", F.greatest("i", k)).drop("i", "k", "blocks"))


def near_copy_groups(documents: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    component_id is the smallest doc_id that links lead to. A text with fewer
    than `length` words is one shingle. A null text or one without words has
    no shingles and is linked with nothing. Repeated rows have equal sets and
    so fall into one group; a document without an id takes its group's id.
    Columns other than doc_id and text are not used.
    """
    # ids may be repeated with different texts, so a text is found again by its id and digest
    documents = documents.select(F.col("doc_id").cast("bigint"), "text", F.xxhash64("text").alias("digest"))
    sets, common = sets_and_commonness(documents, length)
    keys = documents.select("text").mapInArrow(_key_rows(length, percent, common), "key long, size_class int, node long")
    # a set is a separate member of each class of sizes, so that chains of candidates do not run through all sizes
    member = lambda node: F.xxhash64(node, "size_class")
    hub = F.min("node").over(Window.partitionBy("key"))
    clusters = components(keys.withColumn("hub", hub).where("node != hub").select(
        member("node").alias("a"), member("hub").alias("b"))).withColumnRenamed("node", "member")

    example = sets.where("node is not null and doc_id is not null").groupBy("node").agg(
        F.min(F.struct("doc_id", "digest")).alias("text"), F.max("n_shingles").alias("size")).select("node", "text.*", "size")
    edges = F.array(*map(F.lit, size_edges().tolist()))
    size_class = lambda n: F.size(F.filter(edges, lambda e: e <= n))
    smallest_partner = F.ceil(F.col("size") * percent / 100)
    candidates = stored(
        example.select("node", "size", F.explode(F.sequence(size_class(smallest_partner), size_class(F.col("size")))).alias("size_class"))
        .withColumn("member", member("node")).join(clusters, "member").select("node", "size", "component")
        .join(sets.where("node is not null").groupBy("node").agg(F.first("sketch").alias("sketch")), "node"), "candidates")
    near = _in_blocks(candidates, F.ceil(F.sum(F.length("sketch")) / BLOCK_SKETCH_BYTES)).groupBy("component", "low", "high").applyInArrow(
        _sketch_link_rows(percent), "a long, b long")
    # where each set is searched is settled on rows without texts; a text then travels only if it has a place
    placed = stored(example.join(components(near), "node"), "cluster-members")
    places = _in_blocks(placed, F.ceil(F.sum("size") / BLOCK_SHINGLES)).groupBy("doc_id", "digest", "node").agg(
        F.collect_list(F.struct("component", "low", "high")).alias("places"))
    searched = (_with_digest_in(documents, placed).join(places, ["doc_id", "digest"])
                .dropDuplicates(["doc_id", "digest"]).select("node", "text", F.inline("places")))
    links = searched.groupBy("component", "low", "high").applyInArrow(_link_rows(length, percent), "a long, b long")
    linked = components(links)
    smallest = linked.join(example.select("node", "doc_id"), "node").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    group = linked.join(smallest, "component").select("node", "component_id")
    named = example.select("node", "doc_id").join(group, "node", "left").select("node", F.coalesce("component_id", "doc_id").alias("component_id"))
    return lookup_join(sets.drop("sketch"), named, "node", ["component_id"]).select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near copies among all documents, by three-word shingles and a similarity of 0.9."""
    return near_copy_groups(corpus_table(spark, base_dir, "documents"), length=3, percent=90)
