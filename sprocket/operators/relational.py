"""Relational building blocks shared by the models and analyses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import PySparkAttributeError
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Copies of a lookup table too large to broadcast, so that a hot key's rows are joined by as many tasks.
LOOKUP_SALTS = 16


#: Estimated bytes of keys that are counted in one task.
KEY_BYTES = 2 << 20


def estimated_bytes(df: DataFrame) -> int:
    """Spark's own size estimate of ``df``."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcastable(df: DataFrame) -> bool:
    """Whether Spark's own size estimate of ``df`` is within its broadcast limit."""
    try:
        limit = df.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
        return estimated_bytes(df) <= limit
    except PySparkAttributeError:  # remote sessions do not show plans; Spark then chooses alone
        return True


def deal_by_key(keys: DataFrame) -> DataFrame:
    """Bring equal rows together, in as many partitions as keep each one small whatever the size of the input.

    For keys of which few repeat. Counting them where they are read would hold
    nearly every key of a file split in memory and leave as many to be moved.
    """
    try:
        tasks = keys.sparkSession.sparkContext.defaultParallelism
        return keys.repartition(max(tasks, -(-estimated_bytes(keys) // KEY_BYTES)), *keys.columns)
    except PySparkAttributeError:  # remote sessions do not show plans
        return keys.repartition(*keys.columns)


def lookup_join(fact: DataFrame, dim: DataFrame, key: str, cols: Sequence[str],
                dim_key: str | None = None, salt_buckets: int | None = None,
                partitions: int | None = None) -> DataFrame:
    """Left equi-join that attaches ``cols`` of a dimension to each fact row.

    Unmatched fact rows stay, with NULL attributes. Only the key and the
    requested columns of the dimension are read. Spark broadcasts the
    dimension when its estimated size is under the broadcast threshold.

    A larger dimension is joined by shuffling both sides, and one key may hold
    much of the fact. So each fact row gets a salt from a hash of its own
    values, the dimension is repeated once per salt, and a hot key's rows
    spread over that many tasks. ``salt_buckets`` sets the number of salts; 0
    joins without. ``partitions`` sets how many the salted join has, where the
    session's number is meant for another step of the query.
    """
    dk = dim_key or key
    narrowed = dim.select(F.col(dk).alias(f"_lk_{key}"), *cols)
    if salt_buckets is None:
        salt_buckets = 0 if broadcastable(narrowed) else LOOKUP_SALTS
    if salt_buckets > 1:
        salted_fact = fact.withColumn("_lk_salt", F.pmod(F.xxhash64(*fact.columns), F.lit(salt_buckets)))
        salted_dim = narrowed.withColumn("_lk_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
        if partitions:
            salted_fact = salted_fact.repartition(partitions, key, "_lk_salt")
            salted_dim = salted_dim.repartition(partitions, f"_lk_{key}", "_lk_salt")
        cond = (salted_fact[key] == salted_dim[f"_lk_{key}"]) & (salted_fact["_lk_salt"] == salted_dim["_lk_salt"])
        joined = salted_fact.join(salted_dim, cond, "left")
        return joined.drop(f"_lk_{key}", salted_fact["_lk_salt"], salted_dim["_lk_salt"])
    joined = fact.join(narrowed, fact[key] == narrowed[f"_lk_{key}"], "left")
    return joined.drop(f"_lk_{key}")


def project_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Select, order and rename columns: ``{source_name: output_name}``."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def lateral_derive(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column computed from the row's own values (a correlated one-row
    select); the row count never changes."""
    return df.withColumn(name, expr)


def flatten_hierarchy(leaf: DataFrame, levels: Sequence[tuple[DataFrame, str, str]]) -> DataFrame:
    """Chained left joins from a leaf table up a fixed hierarchy.

    Each level is (parent table, foreign key column in the rows so far,
    parent key column); a missing level leaves NULL attributes, and the leaf
    row always stays.
    """
    out = leaf
    for parent, fk, pk in levels:
        p = parent.withColumnRenamed(pk, f"_pk_{pk}")
        out = out.join(p, out[fk] == p[f"_pk_{pk}"], "left").drop(f"_pk_{pk}")
    return out


def attach_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row.

    ``totals`` must be an ungrouped aggregate (exactly one row), so
    broadcasting it is always safe.
    """
    return df.crossJoin(F.broadcast(totals))


def count_distinct_nonnull(c: str | Column) -> Column:
    """Exact distinct count; NULL is not counted."""
    return F.count_distinct(F.col(c) if isinstance(c, str) else c)


def null_safe_full_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join on keys where NULL matches NULL; the keys are coalesced."""
    lr = left.alias("l")
    rr = right.alias("r")
    cond = [F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys]
    joined = lr.join(rr, cond, "full")
    key_cols = [F.coalesce(F.col(f"l.{k}"), F.col(f"r.{k}")).alias(k) for k in keys]
    others = [F.col(f"l.{c}") for c in left.columns if c not in keys] + [
        F.col(f"r.{c}") for c in right.columns if c not in keys]
    return joined.select(*key_cols, *others)


def lookup_spreading_nulls(rows: DataFrame, lookup: DataFrame, key: str, lookup_key: str) -> DataFrame:
    """Left join on a key that many rows may lack.

    Rows without a key match nothing, but a plain join sends all of them to
    one task. Here each gets a join value from its own contents instead, and
    the condition keeps these values from matching.
    """
    spread = F.coalesce(F.col(key), F.xxhash64(*rows.columns))
    return (rows.withColumn("_spread_key", spread)
            .join(lookup, (F.col("_spread_key") == lookup[lookup_key]) & F.col(key).isNotNull(), "left")
            .drop("_spread_key"))


def repeat_rows(rows: DataFrame, times: str) -> DataFrame:
    """Each row as often as its column ``times`` says, with its number from 1 in ``copy`` in place of it.

    Numbers are made block by block, so a row repeated very often needs little memory.
    """
    block = 1 << 16
    blocks = F.explode(F.sequence(F.lit(0), F.floor((F.col(times) - 1) / block)))
    last = F.least(F.lit(block).cast("bigint"), F.col(times) - F.col("_block") * block)
    return (rows.withColumn("_block", blocks).withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), last)))
            .withColumn("copy", F.col("copy") + F.col("_block") * block).drop("_block", times))
