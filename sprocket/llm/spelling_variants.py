"""Group spelling variants: link each word to a far more frequent word one code point away.

Two words one edit apart share one of any two disjoint letter pairs, because
an edit touches one of them at most. Pairs are ordered from rare to frequent.
A word's gram prefix holds its three rarest pairs; its two pivots are the
disjoint ones among them with the smallest total frequency, found by dynamic
programming. Of two near words, one has a pivot in the other's prefix, at a
position that the edit can have moved by one at most.

Common pairs would still bring very many words together. The edit lies to one
side of the shared pair and in one half of that side, so the rest of the word
is the same in both. That rest is part of the key on which words meet, which
keeps groups small. The exact distance then confirms each pair.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sprocket.llm.tables import stored

LEAST_LENGTH, LEAST_COUNT = 5, 3
PREFIX_GRAMS, PIVOTS = 3, 2
#: Letter pairs are counted by hash; a shared place only makes a pair look more frequent.
_PLACES = 1 << 16


def letter_runs(documents: DataFrame) -> DataFrame:
    """doc_id and word for every run of Latin letters, A-Z in lower case; a null text has none."""
    run = F.explode(F.regexp_extract_all("text", F.lit("([A-Za-zÀ-ÿ]+)"), F.lit(1)))
    lower = F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return documents.select("doc_id", run.alias("word")).withColumn("word", F.when(F.col("word").rlike("[A-Z]"), lower).otherwise(F.col("word")))


def count_words(words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """Distinct words (one row per occurrence in `words`) with their number n, short and rare ones left out."""
    return (words.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= least_count))


def choose_pivots(weights: list[int], positions: list[int], count: int = PIVOTS) -> list[int]:
    """Positions of `count` disjoint letter pairs with the smallest total weight; `positions` ascend."""
    # best[k][i]: cheapest choice of k disjoint pairs among the first i
    best = [[(0, ())] * (len(positions) + 1)]
    for _ in range(count):
        row = [None]
        for i, (weight, at) in enumerate(zip(weights, positions)):
            apart = i
            while apart and positions[apart - 1] > at - 2:
                apart -= 1
            before = best[-1][apart]
            taken = before and (before[0] + weight, (*before[1], at))
            row.append(min((x for x in (row[-1], taken) if x), default=None))
        best.append(row)
    return list(best[-1][-1][1])


def _choose_grams(counts: np.ndarray):
    """Adds each word's prefix and pivot positions, given how many words have a letter pair."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[int, str]] = {}
        for batch in batches:
            prefixes, pivots = [], []
            for word in batch.column("word").to_pylist():
                grams = [word[i:i + 2] for i in range(len(word) - 1)]
                for gram in grams:
                    if gram not in known:
                        known[gram] = int(counts[zlib.crc32(gram.encode()) % _PLACES]), gram
                order = [known[gram] for gram in grams]
                last = sorted(order)[PREFIX_GRAMS - 1]
                prefix = [i for i, gram in enumerate(order) if gram <= last]  # all places of a repeated pair
                prefixes.append(prefix)
                pivots.append(choose_pivots([order[i][0] for i in prefix], prefix))
            places = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(prefixes, places), pa.array(pivots, places)],
                                             [*batch.schema.names, "prefix", "pivots"])
    return rows


def _meeting_keys(word: Column, at: Column, length: Column, other_at: Column, right: bool) -> list[Column]:
    """What is left untouched by an edit to the right (or left) of the pair at `at`, if in the far or the near half.

    `length` and `other_at` are those of the word whose prefix is met, so both words cut at the same place.
    """
    start = lambda n: F.substring(word, F.lit(1), n)
    end = lambda n: F.when(n > 0, F.substring(word, -n, n)).otherwise("")
    if right:
        cut = at + 2 + F.floor((length - at - 2) / 2).cast("int")
        parts = [(start(cut), F.lit("")), (start(at + 2), end(length - cut))]
    else:
        cut = F.floor(other_at / 2).cast("int")
        parts = [(F.lit(""), end(length - cut)), (start(cut), end(length - other_at))]
    return [F.xxhash64(F.lit(2 * right + k), length, other_at, *part) for k, part in enumerate(parts)]


def near_words(words: DataFrame) -> DataFrame:
    """word, near, near_n: every ordered pair of `words` (word, n) that one inserted, deleted or replaced code point parts.

    Words are distinct and have at least four code points.
    """
    grams = words.select(F.explode(F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.char_length("word") - 1), lambda i: F.substring("word", i, F.lit(2))))).alias("gram"))
    counts = np.zeros(_PLACES, np.int64)
    for place, n in grams.groupBy((F.crc32("gram") % _PLACES).alias("place")).count().collect():  # _PLACES rows at most
        counts[place] = n
    chosen = stored(words.mapInArrow(_choose_grams(counts), "word string, n long, prefix array<int>, pivots array<int>"), "letter-pairs")
    word, at, length, shift = F.col("word"), F.col("at"), F.char_length("word"), F.col("shift")
    keys = F.array(*_meeting_keys(word, at, length, at, True), *_meeting_keys(word, at, length, at, False))
    met = chosen.select("word", "n", F.explode("prefix").alias("at")).select(F.explode(keys).alias("key"), "word", "n")
    sides = F.concat(F.when(at + 2 <= length + shift, F.array(*_meeting_keys(word, at, length + shift, at, True))).otherwise(F.array()),
                     F.when(at + shift >= 0, F.array(*_meeting_keys(word, at, length + shift, at + shift, False))).otherwise(F.array()))
    pivots = (chosen.select("word", "n", F.explode("pivots").alias("at"))
              .select("*", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))).alias("shift"))
              .select(F.explode(sides).alias("key"), F.col("word").alias("pivot_word"), F.col("n").alias("pivot_n")))
    # the stored words take little room, but their keys are many times more rows: too many to broadcast
    pairs = pivots.join(met.hint("merge"), (pivots.key == met.key) & (F.levenshtein("pivot_word", "word", 1) == 1))
    both = F.explode(F.array(F.struct(F.col("word"), F.col("pivot_word").alias("near"), F.col("pivot_n").alias("near_n")),
                             F.struct(F.col("pivot_word").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))))
    return pairs.select(both.alias("pair")).select("pair.*").distinct()


def follow_forms(forms: DataFrame) -> DataFrame:
    """word and root: where a chain of forms ends. `forms` has word and form, null at the end of a chain.

    Every step at least doubles the word's number, so chains are short; each pass doubles the steps taken.
    """
    links = stored(forms.select("word", F.coalesce("form", "word").alias("root")), "word-roots")
    while True:
        onward = links.where("root != word").select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = stored(links.join(onward.hint("merge"), "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                                  F.col("further").isNotNull().alias("moved")), "word-roots")
        links = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return links


def spelling_variants(words: DataFrame, least_ratio: int = 2) -> DataFrame:
    """One row per word of `words` (word, n): its form, the root of its chain of forms, and its near words.

    A word's form is its most frequent near word (ties: the first in code-point
    order), if that occurs at least `least_ratio` times as often; else null, and
    the word is its own root. Use `count_words` to get distinct words.
    An empty table gives an empty result.
    """
    if least_ratio < 2:
        raise ValueError("least_ratio must be 2 or more, or chains of forms could be long or closed")
    words = stored(words.select("word", "n"), "counted-words")
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    close = -F.col("best.order") >= least_ratio * F.col("n")
    variants = stored(words.join(best.hint("merge"), "word", "left").select(
        "word", F.when(close, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(close, -F.col("best.order")).alias("form_n")), "word-forms")
    return variants.join(follow_forms(variants).hint("merge"), "word").select("word", "form", "root", "n", "n_near", "form_n")
