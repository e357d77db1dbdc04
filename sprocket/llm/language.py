"""Tell a text's language with logistic regression on its character n-grams.

Runs of one to three characters are hashed to features and weighted by their
share of the text and by their inverse document frequency, which is counted
over all training documents. The multinomial model is fitted with
follow-the-regularised-leader steps and elastic-net penalties on a bounded
sample of labelled documents. A temperature, fitted on a part of the sample
that training leaves out, makes the scores honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sprocket.llm.tables import corpus_table, remainder
from sprocket.llm.words import in_slices, text_buffer

FEATURES = 1 << 16
LONGEST = 3
#: Labelled documents per language that the model is fitted on, about.
SAMPLE_PER_LANGUAGE = 500
UNDETERMINED = "und"
#: Bytes of text whose n-grams are held at once; they take over 100 times as much memory.
SLICE_BYTES = 1 << 19


@lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """For every code point: whether it is a letter, and its lower-case form or a space."""
    letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    lower = np.where(letter, np.arange(0x110000), 32).astype(np.uint32)
    for c in np.flatnonzero(letter).tolist():
        small = chr(c).lower()
        if len(small) == 1:
            lower[c] = ord(small)
    return letter, lower


def text_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all n-grams, the text of each, and whether each text has a letter."""
    letter, lower = _letters()
    data, offsets = text_buffer(column)
    low = int(offsets[0])
    data = data[low:int(offsets[-1])]
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    begins = np.r_[0, np.cumsum((data & 0xC0) != 0x80)][offsets - low]  # each text's first character
    text = np.repeat(np.arange(len(column)), np.diff(begins))
    lettered = np.bincount(text, letter[points], minlength=len(column)) > 0
    points = lower[points]
    end = np.repeat(begins[1:], np.diff(begins))
    features, owners, mixed = [], [], np.zeros(len(points), np.uint32)
    for n in range(1, LONGEST + 1):
        size = max(len(points) - n + 1, 0)
        mixed = (mixed[:size] + points[n - 1:n - 1 + size]) * np.uint32(0x9E3779B1)
        mixed ^= mixed >> np.uint32(15)
        whole = np.arange(size) + n <= end[:size]
        features.append((mixed[whole] % FEATURES).astype(np.int32))
        owners.append(text[:size][whole])
    return np.concatenate(features), np.concatenate(owners), lettered


def _frequency_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of the partition each feature occurs."""
    total, seen = np.zeros(FEATURES, np.int64), 0
    for batch in in_slices(batches, size=SLICE_BYTES):
        features, text, _ = text_features(batch.column("text"))
        pairs = np.unique(text * FEATURES + features)
        total += np.bincount(pairs % FEATURES, minlength=FEATURES)
        seen += batch.num_rows
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"feature": np.r_[-1, used].astype(np.int32), "documents": np.r_[seen, total[used]]})


def _example_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches, size=SLICE_BYTES):
        features, text, _ = text_features(batch.column("text"))
        pairs, counts = np.unique(text * FEATURES + features, return_counts=True)
        bounds = np.searchsorted(pairs, np.arange(batch.num_rows + 1) * FEATURES).astype(np.int32)
        yield pa.RecordBatch.from_pydict({
            "lang": batch.column("lang"), "features": pa.ListArray.from_arrays(bounds, (pairs % FEATURES).astype(np.int32)),
            "counts": pa.ListArray.from_arrays(bounds, counts.astype(np.int32))})


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_leader(examples: list[tuple[np.ndarray, np.ndarray, int]], classes: int, rate: float = 0.5, beta: float = 1.0,
               lasso: float = 0.01, ridge: float = 0.01, passes: int = 5) -> np.ndarray:
    """Weights of a multinomial model by follow-the-regularised-leader with elastic-net penalties."""
    z, n = np.zeros((FEATURES, classes)), np.zeros((FEATURES, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > lasso, (np.sign(z) * lasso - z) / ((beta + np.sqrt(n)) / rate + ridge), 0.0)

    order = np.random.default_rng(7)
    for _ in range(passes):
        for k in order.permutation(len(examples)):
            at, x, label = examples[k]
            w = weights(z[at], n[at])
            error = _softmax(x @ w)
            error[label] -= 1
            slope = x[:, None] * error
            step = (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / rate
            z[at] += slope - step * w
            n[at] += slope**2
    return weights(z, n)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits that makes the labels most likely."""
    choices = np.geomspace(0.05, 20, 200)
    loss = [-np.log(np.maximum(_softmax(logits / t)[np.arange(len(labels)), labels], 1e-12)).mean() for t in choices]
    return float(choices[int(np.argmin(loss))])


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # per feature and language, with document frequency and temperature worked in

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and probability of each text; undetermined with 0 for texts without letters."""
        features, text, lettered = text_features(column)
        if not self.languages:
            return [UNDETERMINED] * len(column), np.zeros(len(column))
        total = np.maximum(np.bincount(text, minlength=len(column)), 1)
        logits = np.stack([np.bincount(text, w[features], minlength=len(column)) for w in self.weights.T], axis=1) / total[:, None]
        chance = _softmax(logits)
        best = chance.argmax(axis=1)
        return ([self.languages[b] if known else UNDETERMINED for b, known in zip(best.tolist(), lettered.tolist())],
                np.where(lettered, chance[np.arange(len(best)), best], 0.0))


#: Shares of n-grams are small numbers; this brings them to the scale that the penalties expect.
_SCALE = 100.0


def train(documents: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit a model to the documents that have both a text and a language.

    Document frequencies cover all of them; the weights are fitted on about
    `per_language` documents of each language, chosen by a hash of the text.
    """
    labelled = documents.select("text", "lang").where("text is not null and lang is not null")
    sizes = dict(map(tuple, labelled.groupBy("lang").count().collect()))
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((FEATURES, 0)))
    counted = labelled.select("text").mapInArrow(_frequency_rows, "feature int, documents long").groupBy("feature").sum("documents")
    frequency = dict(map(tuple, counted.collect()))  # one number per feature
    rarity = np.array([np.log((1 + frequency[-1]) / (1 + frequency.get(f, 0))) + 1 for f in range(FEATURES)])
    share = F.create_map(*(F.lit(x) for lang in languages for x in (lang, min(1.0, per_language / sizes[lang]))))
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < 1_000_000 * F.element_at(share, F.col("lang")))
    examples = []
    for r in chosen.mapInArrow(_example_rows, "lang string, features array<int>, counts array<int>").toLocalIterator():
        at, counts = np.array(r.features, np.int64), np.array(r.counts, float)
        if len(at):
            examples.append((at, _SCALE * counts / counts.sum() * rarity[at], languages.index(r.lang)))
    left_out, fitted = examples[::5], [e for k, e in enumerate(examples) if k % 5] or examples
    weights = fit_leader(fitted, len(languages))
    logits = np.array([x @ weights[at] for at, x, _ in left_out]).reshape(-1, len(languages))
    temperature = fit_temperature(logits, np.array([label for *_, label in left_out], int)) if len(left_out) else 1.0
    return LanguageModel(languages, (_SCALE * rarity[:, None] * weights / temperature).astype(np.float32))


def _language_rows(model: LanguageModel, names: list[str]):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, size=SLICE_BYTES):
            languages, chance = model.predict(batch.column("text"))
            kept = [batch.column(n) for n in names]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(languages, pa.string()), pa.array(chance)], [*names, "lang_pred", "score"])
    return rows


def predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred and score to documents; columns of these names are replaced.

    A text that is null, empty or without letters is `und` with score 0.
    Predictions look at the text alone, so repeated texts get equal ones.
    """
    documents = documents.drop("lang_pred", "score")
    schema = T.StructType(documents.schema.fields + [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return documents.mapInArrow(_language_rows(model, documents.columns), schema)


def held_out(doc_id: Column) -> Column:
    """Documents that training never sees; those without an id are among the others."""
    return F.coalesce(remainder(doc_id, 3) == 1, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, from a model of the documents that are not held out."""
    documents = corpus_table(spark, base_dir, "documents")
    model = train(documents.where(~held_out(F.col("doc_id"))))
    return predict_languages(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
