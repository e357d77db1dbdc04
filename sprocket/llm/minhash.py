"""One-permutation MinHash fingerprints of texts, from SQL functions alone.

Every word shingle is hashed once. The top bits of the hash choose one of
`BINS` bins and each bin keeps its smallest hash. A bin without a shingle
borrows from a filled one: of all filled bins it takes the one that comes
first in its own random order, which is optimal densification with each
empty bin probing the others without repeats. The fingerprint stores four
low-order bits of each bin, one hexadecimal digit per bin. Equal digits also
arise by chance, once in sixteen, and the likeness estimate corrects for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sprocket.llm.tables import corpus_table, let

BINS = 128
SHINGLE_WORDS = 5
_BIN_SHIFT = 64 - BINS.bit_length() + 1
_CHANCE = 1 / 16


def _bin(h: Column) -> Column:
    return F.shiftrightunsigned(h, _BIN_SHIFT).cast("int")


def _shingle_hashes(text: Column, length: int) -> Column:
    """Hashes of all runs of `length` words; a shorter text is one run. Null without words."""
    words = F.array_remove(F.split(F.lower(text), "[\\x20\\x09-\\x0D]+"), "")
    hashed = F.transform(words, lambda w: F.xxhash64(w))
    return let(hashed, lambda h: F.when(F.size(h) > 0, F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(h) - length, F.lit(0))),
        lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(length))))))


def _smallest_per_bin(hashes: Column) -> Column:
    """The smallest hash of each filled bin; sorting puts a bin's hashes next to each other."""
    return let(F.sort_array(hashes), lambda s: F.filter(
        s, lambda h, i: (i == 0) | (_bin(h) != _bin(F.get(s, i - 1)))))


def _digits(filled: Column) -> Column:
    """One hexadecimal digit per bin, with empty bins densified."""
    by_bin = F.map_from_arrays(F.transform(filled, _bin), filled)
    # 16 bits of the borrowed hash ride in the low bits of the number that orders the filled bins;
    # hashing them with the bin keeps the digits of bins that borrow from the same one independent
    borrowed = lambda k: F.xxhash64(k, F.array_min(F.transform(
        filled, lambda h: F.shiftleft(F.xxhash64(k, _bin(h)), 16).bitwiseOR(h.bitwiseAND(F.lit(65535))))).bitwiseAND(F.lit(65535)))
    return let(by_bin, lambda m: F.array_join(F.transform(
        F.sequence(F.lit(0), F.lit(BINS - 1)),
        lambda k: F.hex(F.coalesce(F.element_at(m, k), borrowed(k)).bitwiseAND(F.lit(15)))), ""))


def fingerprint(text: Column, length: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of a text: `BINS` hexadecimal digits, or an empty string if it has no words or is null."""
    filled = let(_shingle_hashes(text, length), _smallest_per_bin)
    return F.coalesce(let(filled, lambda f: F.when(f.isNotNull(), _digits(f))), F.lit(""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity, 0 to 1, of the shingle sets behind two fingerprints.

    Equal fingerprints, empty ones included, have 1; an empty and a filled one have 0.
    """
    same = F.size(F.filter(F.arrays_zip(F.split(a, "").alias("x"), F.split(b, "").alias("y")),
                           lambda p: (p["x"] == p["y"]) & (p["x"] != "")))
    corrected = (same / F.lit(float(BINS)) - _CHANCE) / (1 - _CHANCE)
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(F.greatest(corrected, F.lit(0.0)))


def with_next_text(documents: DataFrame, pieces: int | None = None) -> DataFrame:
    """Add to each document the text and fingerprint of the next one in descending id order.

    After the last document comes the first. Ids are cut into ranges at ids
    that exist; the document at a cut is also copied to the range before it,
    so each range can look up its neighbours alone. Null ids come last; rows
    that share an id are ordered by text.
    """
    pieces = pieces or int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = F.coalesce("doc_id", F.lit(-(1 << 63)))
    shares = F.array(*(F.lit(k / pieces) for k in range(1, pieces)) if pieces > 1 else (F.lit(0.5),))
    cuts, top = documents.select(ids.alias("i")).agg(
        F.percentile_approx("i", shares, F.lit(10 * pieces + 100)), F.max("i")).first()
    cuts = sorted(set(cuts or []))
    bounds = F.array(*map(F.lit, cuts)).cast("array<bigint>")
    home = F.size(F.filter(bounds, lambda c: c < F.col("i")))
    placed = documents.withColumn("i", ids).withColumn("home", home).withColumn("places", F.concat(
        F.array(F.struct(F.col("home").alias("range"), F.lit(False).alias("copy"))),
        F.when(F.array_contains(bounds, F.col("i")), F.array(F.struct((F.col("home") + 1).alias("range"), F.lit(True).alias("copy"))))
        .otherwise(F.array().cast("array<struct<range:int,copy:boolean>>")),
        F.when(F.col("i") == F.lit(top), F.array(F.struct(F.lit(0).alias("range"), F.lit(True).alias("copy"))))
        .otherwise(F.array().cast("array<struct<range:int,copy:boolean>>")))
    ).withColumn("place", F.explode("places")).select("doc_id", "text", "fingerprint", "i", "place.range", "place.copy")
    # in range 0 the copy of the highest id stands after everything else
    wraps = F.col("copy") & (F.col("range") == 0)

    order = Window.partitionBy("range").orderBy(wraps, F.col("i").desc(), "copy", "text")
    return placed.select("*", F.lead("text").over(order).alias("next_text"),
                         F.lead("fingerprint").over(order).alias("next_fingerprint")).where("not copy").drop("i", "range", "copy")


def edited_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprints of each document and of an edited version, and how alike they look.

    The edit replaces the last third of a text by the beginning of the next
    document's (descending ids). A null text counts as empty; a single
    document is its own successor; repeated rows each keep their row; columns
    other than doc_id and text are not used.
    """
    own = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("fingerprint", fingerprint(F.col("text")))
    n = F.length("text")
    third = F.floor(n / 3).cast("int")
    edited = F.concat(F.expr("substring(text, 1, length(text) - cast(floor(length(text) / 3) as int))"),
                      F.substring(F.col("next_text"), F.lit(1), third))
    return (
        with_next_text(own)
        .select("doc_id", n.cast("bigint").alias("n_chars"), edited.alias("edited"), "fingerprint", "next_fingerprint")
        .select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                fingerprint(F.col("edited")).alias("edited_fingerprint"), "next_fingerprint")
        .select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
    )


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of all documents, tried against an edited version and a neighbour."""
    return edited_fingerprints(corpus_table(spark, base_dir, "documents"))
