"""Spelling variants against a comparison of all words, on words made up for the tests."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

from sprocket.llm.spelling_variants import choose_pivots, count_words, letter_runs, near_words, spelling_variants


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)):] == b[k + 1:]


def made_up_words() -> dict[str, int]:
    """Words of few letters, so that letter pairs repeat, with all kinds of single edits between them."""
    choose = random.Random(11)
    words = {"".join(choose.choices("abcé", k=choose.randint(5, 9))) for _ in range(250)} | {"aaaaa", "aaaaaa", "aaaaaaa", "ababab", "babab"}
    for word in sorted(words)[:120]:
        k = choose.randrange(len(word) + 1)
        words |= {word[:k] + "ü" + word[k:], word[:k] + word[k + 1:], word[:k] + "b" + word[k + 1:]}
    return {w: choose.choice([3, 4, 7, 9, 20, 50, 400]) for w in words if len(w) >= 5}


def test_variants_match_brute_force(spark):
    words = made_up_words()
    around = {w: [x for x in words if near(w, x)] for w in words}
    form = {}
    for word, others in around.items():
        best = min(others, key=lambda x: (-words[x], x), default=None)
        form[word] = best if best and words[best] >= 2 * words[word] else None
    expected = []
    for word in words:
        root = word
        while form[root]:
            root = form[root]
        expected.append((word, form[word], root, words[word], len(around[word]), words.get(form[word])))
    frame = spark.createDataFrame(list(words.items()), "word string, n long")
    assert sorted(map(tuple, spelling_variants(frame).collect()), key=repr) == sorted(expected, key=repr)
    assert sum(f is not None for f in form.values()) > 50
    assert near_words(frame).count() == sum(map(len, around.values()))


def test_pivots_are_the_cheapest_disjoint_pairs():
    choose = random.Random(3)
    for _ in range(200):
        positions = sorted(choose.sample(range(12), 4))
        weights = [choose.randint(0, 9) for _ in positions]
        chosen = choose_pivots(weights, positions)
        cost = dict(zip(positions, weights))
        pairs = [p for p in itertools.combinations(positions, 2) if p[1] - p[0] >= 2]
        assert tuple(chosen) in pairs and sum(cost[p] for p in chosen) == min(cost[a] + cost[b] for a, b in pairs)


def test_words_of_documents(spark):
    texts = [(1, "Hello hello, ÀLÀ-hello's", "x"), (1, None, "x"), (2, "", "x"), (2, "x" * 300_000 + " ÿÿÿÿÿ ÿÿÿÿÿ\nÿÿÿÿÿ", "x"), (None, "hello", "x")]
    runs = letter_runs(spark.createDataFrame(texts, "doc_id long, text string, word string"))
    expected = Counter((i, re.sub("[A-Z]+", lambda m: m[0].lower(), w)) for i, t, _ in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    assert Counter(map(tuple, runs.collect())) == expected
    assert sorted(map(tuple, count_words(runs).collect())) == [("hello", 4), ("ÿÿÿÿÿ", 3)]


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_meeting_keys_are_never_broadcast(spark):
    frame = spark.createDataFrame(list(made_up_words().items()), "word string, n long")
    assert "BroadcastHashJoin" not in near_words(frame)._jdf.queryExecution().toString()
