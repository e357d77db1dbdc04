"""Corpus operators against brute force, on small texts made up for the tests and on a small corpus."""

from __future__ import annotations

import hashlib
import os
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sprocket.llm import (language, licenses, minhash, near_copies, phrase_index, repeated_passages,
                          segmentations, token_files, url_rules)
from sprocket.llm.components import components
from sprocket.llm.tables import stored
from sprocket.llm.words import SPACED, WordReader, text_buffer

SPACED_WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# made up for the tests: nulls, empty and odd texts, repeated rows, and a column whose name results use
ODD = [(1, "a b A", "x"), (2, None, None), (3, "", "x"), (4, "  A\tb ", "x"), (5, "b " * 19 + "c", "x"),
       (6, "q " + "b " * 19 + "c z", "x"), (7, "é" * 5 + " " + "a " * 60, "x"), (8, "a b A", "x"), (8, "a b A", "x"),
       (9, "It's 12ab foo_bar É é. word, l'été<|endoftext|>b", "x"), (10, "w" * 5000, "x")]


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, "doc_id long, text string, score string")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")


@pytest.fixture(scope="module", params=["odd", "corpus"])
def documents(request, spark, odd, small_dir):
    return odd if request.param == "odd" else spark.read.parquet(f"{small_dir}/documents.parquet")


def texts(documents) -> list[tuple[int, str]]:
    return [(i, t or "") for i, t in documents.select("doc_id", "text").collect()]


def test_words_keep_to_their_texts():
    import pyarrow as pa
    column = pa.array(["ab c", "", None, "c", "d\n é"])
    words = WordReader(SPACED).read(*text_buffer(column.slice(0)))
    assert words.first.tolist() == [0, 2, 2, 2, 3, 5]
    assert words.hashes[1] == words.hashes[2] and len(set(words.hashes.tolist())) == 4


def test_licenses(spark):
    # sentences of public licences in made-up texts
    rows = [(1, "Some text\nReleased under the MIT License.", ["MIT"]), (2, None, []), (3, "", []),
            (4, "Licensed under the Apache License, Version 2.0. You may obtain a copy of the License at x.", ["Apache-2.0"]),
            (5, "A. Licensed under CC BY-NC 4.0.", ["CC-BY-NC"]), (6, "No license is named.", [])]
    df = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    found = {r.doc_id: r for r in licenses.declared_licenses(df).collect()}
    assert {i: found[i].licenses for i, *_ in rows} == {i: names for i, _, names in rows}
    assert found[6].sentence_ids == ["Unknown"] and found[6].unmatched_sentences == 1


def test_short_notices_and_denials(spark):
    # made-up notices
    rows = [(1, "Licensed under the GNU General Public License v3.0", ["GPL-3.0-only"], 0),
            (2, "SPDX-License-Identifier: Apache-2.0", ["Apache-2.0"], 0), (3, "Licensed under GPLv3", ["GPL-3.0-only"], 0),
            (4, "SPDX-License-Identifier: GPL-2.0-or-later", ["GPL-2.0-or-later"], 0), (5, "SPDX-License-Identifier: MIT", ["MIT"], 0),
            (6, "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.", ["MIT"], 0),
            (7, "This file is not released under the MIT License.", [], 1), (8, "It isn't licensed under GPLv3.", [], 1),
            (9, "Released under the MIT License. Released under the MIT License.", ["MIT"], 0)]
    found = licenses.declared_licenses(spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")).collect()
    assert {r.doc_id: (r.licenses, r.unmatched_sentences) for r in found} == {i: (names, n) for i, _, names, n in rows}


def test_every_known_license_sentence_is_found_alone(spark):
    # the shortest wording of each known sentence
    wordings = {
        "ApacheLic2": "Licensed under the Apache License, Version 2.0", "ApacheCopyAt": "You may obtain a copy of the License at",
        "ApacheNoUse": "you may not use this file except in compliance with the License",
        "ApacheAsIs": 'distributed under the License is distributed on an "AS IS" BASIS',
        "ApacheSeeLic": "See the License for the specific language governing permissions", "MITName": "Released under the MIT License",
        "MITPermission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "MITNotice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions",
        "MITAsIs": 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND',
        "MITLiability": "IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE",
        "ISCPermission": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "BSDName2": "Released under the 2-clause BSD license", "BSDName3": "Released under the BSD license",
        "BSDPermission": "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "BSDSource": "Redistributions of source code must retain the above copyright notice",
        "BSDBinary": "Redistributions in binary form must reproduce the above copyright notice",
        "BSDEndorse": "may be used to endorse or promote products derived from this software",
        "BSDAsIs": 'THIS SOFTWARE IS PROVIDED BY THE AUTHOR "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES',
        "BSDLiability": "IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL",
        "AGPL3": "GNU Affero General Public License", "LGPL3Later": "GNU Lesser General Public License, version 3 or any later version",
        "LGPL3": "GNU Lesser General Public License, version 3", "LGPL21": "GNU Lesser General Public License, version 2.1",
        "LGPL21Later": "GNU Lesser General Public License, version 2.1 or any later version",
        "GPL3Later": "GNU General Public License, version 3 or any later version", "GPL3": "GNU General Public License version 3",
        "GPL2Later": "GNU General Public License, version 2 or any later version", "GPL2": "GNU General Public License version 2",
        "GPLNoWarranty": "WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY",
        "GPLCopy": "You should have received a copy of the GNU General Public License",
        "MPL2": "subject to the terms of the Mozilla Public License, v. 2.0", "CCBYNCSA": "CC BY-NC-SA 4.0", "CCBYNCND": "CC BY-NC-ND 4.0",
        "CCBYNC": "Creative Commons Attribution-NonCommercial", "CCBYSA": "CC\nBY-SA", "CCBY": "under Creative Commons Attribution 4.0",
        "CC0": "available under CC0 1.0", "Unlicense": "This is free and unencumbered software released into the public\ndomain",
        "AllRights": "All rights reserved"}
    assert set(wordings) == {name for name, _ in licenses.LICENSE_SENTENCES}
    df = spark.createDataFrame([(k, t + ".") for k, t in enumerate(wordings.values())], "doc_id long, text string")
    rows = sorted(licenses.declared_licenses(df).collect())
    assert {name: r.sentence_ids for name, r in zip(wordings, rows)} == {name: [name] for name in wordings}
    assert rows[-1].licenses == ["All-Rights-Reserved"] and rows[-1].unmatched_sentences == 0
    colour = spark.createDataFrame([(1, "color: #cc0000; border: #cc0")], "doc_id long, text string")
    assert licenses.declared_licenses(colour).first().sentence_ids == []


def test_url_rules(spark, small_dir):
    con = duckdb.connect()
    con.execute(f"create view pages as select * from '{small_dir}/pages.parquet'")
    expected = Counter(con.execute(url_rules.PAGE_VERDICTS_SQL).fetchall())
    assert Counter(map(tuple, url_rules.page_verdicts(spark, small_dir).collect())) == expected
    # made-up urls: subdomains, a host that only ends alike, nulls and texts without a scheme
    pages = spark.createDataFrame([(1, "http://A.b.NET/es/x?q"), (2, "http://bnet/es/"), (3, None), (4, "net/es/"), (5, "x://net/es")],
                                  "page_id long, url string")
    rules = spark.createDataFrame([("net", "/es/", "block"), ("net", "/es", "allow"), (None, "/", "block")], "host string, path string, verdict string")
    got = {r.page_id: (r.host, r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules, default="ask").collect()}
    assert got == {1: ("a.b.net", "net/es/", "block"), 2: ("bnet", None, "ask"), 3: ("", None, "ask"), 4: ("", None, "ask"), 5: ("net", "net/es", "allow")}


def test_contamination(spark, documents, small_dir):
    items = spark.read.parquet(f"{small_dir}/benchmark.parquet").select(F.col("item_id").cast("string"), "text").union(
        spark.createDataFrame([("short", "A b."), ("none", None)], "item_id string, text string"))
    windows = defaultdict(set)
    for i, t in items.collect():
        words = PLAIN_WORD.findall(lower(t))
        for k in range(max(1, len(words) - 12)) if words else ():
            windows[tuple(words[k:k + 13])].add(i)
    expected = Counter()
    for i, t in texts(documents):
        words, hit, found = PLAIN_WORD.findall(lower(t)), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if (names := windows.get(tuple(words[k:k + n]))):
                    hit.update(range(k, k + n))
                    found |= names
        expected[i, len(words), len(hit), tuple(sorted(found)), bool(hit) and 20 * len(hit) >= len(words)] += 1
    got = Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"]), r.contaminated)
                  for r in phrase_index.contamination(documents, items).collect())
    assert got == expected


def test_phrases_with_slack(spark):
    docs = spark.createDataFrame([(1, "one two x three four"), (2, "one two three four")], "doc_id long, text string")
    items = spark.createDataFrame([("i", "one two three four")], "item_id string, text string")
    hit = lambda slack: {r.doc_id: r.n_hit for r in phrase_index.contamination(docs, items, slack=slack).collect()}
    assert hit(0) == {1: 0, 2: 4} and hit(1) == {1: 5, 2: 4}


def test_segmentations_restore_texts_and_differ(spark, documents):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    samples = segmentations.sample_segmentations(documents, model, k=3)
    rows = samples.collect()
    assert all(r.restored for r in rows)
    ids = defaultdict(set)
    for r in rows:
        ids[r.doc_id].add((r.sample, tuple(r.ids)))
    assert all(len({i for _, i in s}) == len(s) for s in ids.values())
    assert {i for i, _ in texts(documents)} == set(ids)
    decoded = {(r.doc_id, r.text) for r in segmentations.decode_segmentations(samples, model).collect()}
    assert decoded == set(texts(documents))


def test_segmentations_follow_their_probabilities(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    n = 4000
    docs = spark.range(n).select(F.col("id").alias("doc_id"), F.lit("the cat").alias("text"))
    rows = segmentations.sample_segmentations(docs, model, k=2, sharpness=0.3).collect()
    chance = {tuple(r.ids): np.exp(r.log_probability) for r in rows}
    first = Counter(tuple(r.ids) for r in rows if r.sample == 1)
    either = Counter(tuple(r.ids) for r in rows)
    for path, p in chance.items():
        assert abs(first[path] / n - p) < 0.04
        second = sum(q * p / (1 - q) for other, q in chance.items() if other != path)
        assert abs(either[path] / n - p - second) < 0.05


def test_token_files(spark, documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, at, expected = Tokenizer.from_file(path), 0, Counter()
    for i, t in sorted(texts(documents)):
        ids = tokenizer.encode(t, add_special_tokens=False).ids + [token_files.END_ID]
        expected[i, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())] += 1
        at += len(ids)
    assert Counter(map(tuple, token_files.token_file_documents(token_files.write_token_files(documents, path)).collect())) == expected


def test_token_codes_give_any_token():
    ids = np.array([0, 1, 255, 256, 49407, 2**31, 5] * 400, np.uint32)
    codes = token_files.encode_ids(ids)
    assert all(token_files.read_ids(codes, k, k + 1)[0] == ids[k] for k in range(len(ids)))
    assert (token_files.read_ids(codes, 511, 1300) == ids[511:1300]).all()


def test_languages_of_held_out_documents(spark, mid_dir):
    known = {r.doc_id: r.lang for r in spark.read.parquet(f"{mid_dir}/documents.parquet").collect()}
    rows = [r for r in language.document_languages(spark, mid_dir).collect() if r.held_out and r.lang_pred != "und"]
    assert len(rows) > 100 and np.mean([known[r.doc_id] == r.lang_pred for r in rows]) > 0.97


def test_languages_of_odd_texts(spark, odd, empty):
    model = language.train(spark.createDataFrame([("the cat", "en"), ("le chat", "fr"), (None, "de"), ("x", None)], "text string, lang string"))
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.predict_languages(odd, model).collect()}
    assert got[2] == got[3] == ("und", 0.0) and got[1][0] in ("en", "fr")
    assert language.predict_languages(odd, language.train(empty)).where("lang_pred != 'und'").count() == 0


def test_repeated_passages(documents):
    distinct = sorted(set(texts(documents)))
    first, expected = {}, {}
    words = {i: SPACED_WORD.findall(t) for i, t in distinct}
    for i, own in words.items():
        for k in range(len(own) - 19):
            first.setdefault(tuple(own[k:k + 20]), (i, k))
    for i, own in words.items():
        gone = {p for k in range(len(own) - 19) if first[tuple(own[k:k + 20])] != (i, k) for p in range(k, k + 20)}
        expected[i] = (len(own), len(gone), " ".join(w for p, w in enumerate(own) if p not in gone))
    rows = repeated_passages.without_repeats(documents).collect()
    assert len(rows) == len(texts(documents))
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in rows} == expected


def test_fingerprints(documents):
    rows = {r.doc_id: r for r in minhash.edited_fingerprints(documents).collect()}
    order = sorted(texts(documents), key=lambda r: (-r[0], r[1]))
    sets = lambda t: {tuple(w[k:k + 5]) for w in [t.lower().split()] if w for k in range(max(1, len(w) - 4))}
    errors = []
    for k, (i, t) in enumerate(order):
        after = order[(k + 1) % len(order)][1]
        cut = len(t) // 3
        edited = t[:len(t) - cut] + after[:cut]
        if i != 8:  # the repeated row stands next to itself once
            assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
            a, b = sets(t), sets(edited)
            errors.append(abs(rows[i].near_edited - (len(a & b) / len(a | b) if a | b else 1)))
    assert np.mean(errors) < 0.06


@pytest.mark.parametrize("length, percent", [(3, 90), (5, 80)])
def test_near_copies(documents, length, percent):
    sets = {}
    for i, t in texts(documents):
        w = SPACED_WORD.findall(lower(t))
        sets[i] = {tuple(w[k:k + length]) for k in range(max(1, len(w) - length + 1))} if w else set()
    group = {i: i for i in sets}
    for i in sorted(sets):
        for k in sorted(sets):
            both = len(sets[i] & sets[k]) if k < i else 0
            if both and 100 * both >= percent * len(sets[i] | sets[k]) and group[i] != group[k]:
                low, high = sorted((group[i], group[k]))
                group = {n: low if g == high else g for n, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copy_groups(documents, length, percent).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_near_copies_of_texts_that_share_an_id(spark):
    # made up for the test: each id has two different texts, and each text a near copy under another id
    text = lambda name, end: " ".join(f"{name}{k}" for k in range(100)) + end
    rows = [(i, text(f"{name}{n}_", end)) for n in range(6) for i, name, end in
            [(10 * n, "a", ""), (10 * n, "b", ""), (10 * n + 1, "a", " x"), (10 * n + 2, "b", " y")]]
    groups = near_copies.near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(groups) == 24 and all(r.component_id == r.doc_id // 10 * 10 for r in groups)


def test_texts_that_share_one_passage_are_not_searched(spark, monkeypatch):
    # made up for the test: all texts quote one passage, and only the last two are near copies
    quote = " ".join(f"quoted{k}" for k in range(40))
    rows = [(n, f"{quote} " + " ".join(f"own{min(n, 28)}_{k}" for k in range(60)) + " end" * (n == 29)) for n in range(30)]
    kept = {}
    monkeypatch.setattr(near_copies, "stored", lambda df, purpose: kept.setdefault(purpose, stored(df, purpose)))
    groups = near_copies.near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in groups} == {n: min(n, 28) for n in range(30)}
    assert sorted(r.doc_id for r in kept["cluster-members"].collect()) == [28, 29]


def test_sketches_never_part_similar_sets():
    draw = np.random.default_rng(3)
    for size in (1, 10, 19, 200, 3000):
        shared, gone = draw.integers(0, 1 << 60, size).astype(np.uint64), size // 10
        other = shared[gone:]  # nine tenths are in common, no more
        marks = near_copies.sketches(np.r_[shared, other], np.repeat([0, 1], [size, size - gone]), 2).to_pylist()
        assert near_copies.sketch_links(marks, np.array([size, size - gone]), 90) == [(0, 1)]


@pytest.mark.parametrize("size", [70, 1000, 20_000])
def test_sketches_part_sets_of_any_size(size):
    hashes = np.random.default_rng(4).integers(0, 1 << 60, 6 * size).astype(np.uint64)
    marks = near_copies.sketches(hashes, np.repeat(np.arange(6), size), 6).to_pylist()
    assert near_copies.sketch_links(marks, np.full(6, size), 80) == []


def test_spanning_links_join_a_chain_in_any_tree():
    base = np.random.default_rng(5).integers(0, 1 << 60, 400).astype(np.uint64)
    sets = [base[4 * k:4 * k + 200] for k in range(40)]
    links = near_copies.spanning_links(np.concatenate(sets), np.repeat(np.arange(40), 200), 40, 90)
    assert len(links) == 39


def test_components_of_a_path_and_a_star(spark):
    links = [(k, k + 1) for k in range(1, 30)] + [(100, 100 + k) for k in range(40)]
    got = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {k: 1 for k in range(1, 31)} | {100 + k: 100 for k in range(40)}


def test_repeats_stay_with_their_text_where_ids_are_shared(spark):
    """One id with several texts: only the text that repeats an earlier passage loses it."""
    passage, other, third = (" ".join(f"{c}{k}" for k in range(60)) for c in "abc")
    rows = [(1, passage), (2, "x " + passage), (2, other), (2, other), (3, third), (3, third + " y"), (4, other)]
    found = repeated_passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert found.columns == ["doc_id", "text", "n_words", "n_removed", "kept"]
    got = sorted((r.doc_id, r.n_words, r.n_removed) for r in found.collect())
    assert got[:4] == [(1, 60, 0), (2, 60, 0), (2, 60, 0), (2, 61, 60)] and got[6] == (4, 60, 60)
    assert sorted(n for _, _, n in got[4:6]) == [0, 60]  # of two texts with one id, one counts as the earlier


def peak_megabytes(rows, texts: list[str]) -> float:
    """Memory that a task function takes for one batch of texts, without the batch."""
    batch = pa.RecordBatch.from_pydict({"text": texts})
    tracemalloc.start()
    for _ in rows(iter([batch])):
        pass
    peak = tracemalloc.get_traced_memory()[1] / 1e6
    tracemalloc.stop()
    return peak


def test_ngrams_of_many_texts_are_not_held_at_once():
    assert peak_megabytes(language._frequency_rows, ["some words to count " * 100] * 2000) < 150


def test_common_shingles_are_counted_in_one_byte_a_slot():
    texts = pa.array([f"w{k} w{k * 7919} the very same words" for k in range(5000)])
    ids = pa.array(range(5000), pa.int64())
    batch = pa.record_batch({"doc_id": ids, "text": texts, "digest": ids})
    tracemalloc.start()
    rows = list(near_copies._sets_and_counts(3)(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 3 * near_copies.SLOTS
    table = b"".join(zlib.decompress(part) for part in rows[-1].column("counts").to_pylist())
    assert max(table) == 255 and sum(table) == 2 * 255 + 2 * 5000  # two shingles are in all texts, two in one text each
