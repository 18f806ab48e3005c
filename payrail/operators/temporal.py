"""Domain-neutral operators over versioned and time-ordered rows.

All of them are built from grouped aggregates or windows partitioned by a key, so no
operator sorts or gathers the whole input in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """The one row per key that sorts last by ``order`` (ascending columns; ties keep the
    row that is last by all of them). A ``row_number`` filter that Spark plans as a
    per-partition group limit."""
    ordering = [F.col(c).desc() if isinstance(c, str) else c.desc() for c in order]
    w = Window.partitionBy(*keys).orderBy(*ordering)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def previous_matching(keys: Sequence[str], order: Sequence[str], condition: Column,
                      value: Column) -> Column:
    """For each row, ``value`` of the last earlier row of its key (by ``order``) for which
    ``condition`` holds; NULL when there is none (a backward as-of lookup)."""
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.last(F.when(condition, value), ignorenulls=True).over(w)


def not_superseded(rows: DataFrame, candidates: DataFrame, keys: Sequence[str],
                   id_col: str = "outbox_id") -> DataFrame:
    """Rows of ``rows`` with no candidate of a higher id sharing all ``keys``.

    Keys compare with plain equality, so a row with a NULL key part is never superseded.
    The highest candidate id per key is a grouped aggregate (partial, map-side) joined
    back to the rows; a key holding a third of the candidates costs one partial maximum
    per map task.
    """
    latest = candidates.groupBy(*keys).agg(F.max(id_col).alias("_latest"))
    cond = [rows[k] == latest[k] for k in keys]
    joined = rows.join(latest, cond, "left")
    return (joined.where(F.col("_latest").isNull() | (F.col("_latest") <= rows[id_col]))
            .select(*[rows[c] for c in rows.columns]))


def flag_group(df: DataFrame, keys: Sequence[str], total: Column, predicate) -> DataFrame:
    """Rows of the groups whose aggregate ``total`` satisfies ``predicate``, with the total
    as ``group_total``. The total is a grouped aggregate joined back, not a window."""
    totals = df.groupBy(*keys).agg(total.alias("group_total"))
    return df.join(totals.where(predicate(F.col("group_total"))), list(keys), "inner")


def ordered_join(values: Column, order: Column, sep: str, distinct: bool = False) -> Column:
    """An aggregate: the group's non-NULL ``values`` concatenated in ``order`` (then value),
    optionally each distinct value once, at its first position."""
    pairs = F.array_sort(F.collect_list(F.struct(order.alias("o"), values.alias("v"))))
    texts = F.transform(F.filter(pairs, lambda p: p["v"].isNotNull()), lambda p: p["v"])
    return F.array_join(F.array_distinct(texts) if distinct else texts, sep)


def number_within_key(df: DataFrame, keys: Sequence[str], bucket: Column,
                      order: Sequence[Column], name: str = "seq") -> DataFrame:
    """``row_number()`` over each key in ``order``, without putting a key in one task.

    ``bucket`` must follow the ordering (a coarser prefix of it, such as the hour of the
    first order column), so a key's rows split into buckets that sort like its rows.
    Rows are numbered inside each (key, bucket); each bucket is then offset by the number
    of the key's rows in earlier buckets, from a small per-(key, bucket) count table. A key
    holding a third of all rows spreads over as many tasks as it has buckets. Keys and
    buckets match NULL to NULL.
    """
    b = df.withColumn("_bucket", bucket)
    local = b.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(*order)))
    counts = b.groupBy(*keys, "_bucket").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*[F.col(k).alias(f"_o_{k}") for k in keys],
                            F.col("_bucket").alias("_o_bucket"),
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    cond = [local[k].eqNullSafe(offsets[f"_o_{k}"]) for k in keys] + \
        [local["_bucket"].eqNullSafe(offsets["_o_bucket"])]
    out = local.join(offsets, cond, "inner")
    return (out.withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
            .drop("_bucket", "_local", "_offset", "_o_bucket", *[f"_o_{k}" for k in keys]))
