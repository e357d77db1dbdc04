"""Sampled segmentations against a list of all of them, for short texts."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sprocket.llm import segmentations


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def samples(model: bytes, ids: list[int], texts: list[str], k: int) -> list[dict]:
    batch = pa.RecordBatch.from_pydict({"doc_id": pa.array(ids, pa.int64()), "text": texts})
    return [row for out in segmentations._sample_rows(model, k, 1.0)(iter([batch])) for row in out.to_pylist()]


def all_segmentations(model: bytes, text: str) -> dict[tuple[int, ...], float]:
    """Every way to spell the text in pieces, with its probability."""
    pieces = segmentations.Pieces(model)
    weight = {}
    for _, own, weights in pieces.by_length.values():
        weight |= {pieces.bytes[i]: (i, w) for i, w in zip(own.tolist(), weights.tolist())}
    data, found = b" " + text.encode(), {}

    def extend(at: int, ids: tuple[int, ...], total: float) -> None:
        if at == len(data):
            found[ids] = total
        for end in range(at + 1, len(data) + 1):
            if data[at:end] in weight:
                piece, w = weight[data[at:end]]
                extend(end, (*ids, piece), total + w)

    extend(0, (), 0.0)
    whole = sum(math.exp(w) for w in found.values())
    return {ids: math.exp(w) / whole for ids, w in found.items()}


def test_samples_follow_the_chances_of_all_segmentations(model):
    chances = all_segmentations(model, "these")
    assert len(chances) > 5
    n = 20_000
    rows = samples(model, list(range(n)), ["these"] * n, 2)
    first = Counter(tuple(r["ids"]) for r in rows if r["sample"] == 1)
    assert set(first) <= set(chances)
    for ids, chance in chances.items():
        assert abs(first[ids] / n - chance) < 5 * math.sqrt(chance / n) + 1e-3
    both: dict[int, set] = {}
    for r in rows:
        both.setdefault(r["doc_id"], set()).add(tuple(r["ids"]))
        assert math.isclose(math.exp(r["log_probability"]), chances[tuple(r["ids"])], rel_tol=1e-6)
    assert all(len(x) == 2 for x in both.values())
    # weighting each sample by its inclusion chance gives unbiased totals
    totals = np.array([0.0] * n)
    for r in rows:
        totals[r["doc_id"]] += math.exp(r["log_probability"] - r["log_inclusion"])
    assert abs(totals.mean() - 1) < 0.05


def test_short_texts_give_all_their_segmentations(model):
    chances = all_segmentations(model, "the")
    rows = samples(model, [7], ["the"], len(chances) + 3)
    assert Counter(tuple(r["ids"]) for r in rows) == Counter(list(chances))


def test_a_document_has_the_same_samples_beside_any_others(model):
    texts = ["some words to cut", "others to cut, été", "quite another text"]
    together = {(r["doc_id"], r["sample"]): r["ids"] for r in samples(model, [1, 2, 3], texts, 3)}
    apart = {(r["doc_id"], r["sample"]): r["ids"] for i, t in enumerate(texts) for r in samples(model, [i + 1], [t], 3)}
    assert together == apart


def test_texts_are_cut_only_where_no_piece_could_stand(model):
    pieces = segmentations.Pieces(model)
    text = " two  words.\nThen (été) 漢字, and www.a-b.org".encode()
    cuts = set(np.flatnonzero(pieces.cuts(np.frombuffer(text, np.uint8))).tolist())
    assert 0 in cuts and len(cuts) > 5
    for piece in filter(None, pieces.bytes):
        at = text.find(piece)
        while at >= 0:
            assert not cuts & set(range(at + 1, at + len(piece)))
            at = text.find(piece, at + 1)


def test_forgetting_words_changes_no_lattice(model):
    pieces = segmentations.Pieces(model)
    texts = [b" some words to keep", b" to forget words", b" some other words to keep"]
    totals = {}
    for most in (0, 1 << 20):
        known, found = segmentations.KnownWords(pieces, most), []
        for text in texts:
            data = np.frombuffer(text, np.uint8)
            bounds = np.append(np.flatnonzero(pieces.cuts(data)), len(data))
            start, lattice = known.find(data, pieces.reader.read(data, bounds)), known.lattice
            spans = [slice(lattice.first[s], lattice.first[s + 1]) for s in start]
            found.append(([lattice.ids[s].tolist() for s in spans], np.concatenate([lattice.chance[s] for s in spans])))
        totals[most] = found
    for (ids, chance), (same_ids, same_chance) in zip(totals[0], totals[1 << 20]):
        assert ids == same_ids
        assert np.allclose(chance, same_chance, rtol=1e-9)
