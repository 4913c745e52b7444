"""Counting, averaging and top-k reports over a ratings fact and its dimensions.

The operators take column names, so one set serves book ratings (text ids)
and song ratings (integer ids).  Joins are exact equi-joins; aggregations are
hash aggregations that Spark runs in two phases (partial per task, final after
the shuffle), so a hot key costs one partial row per task rather than one
oversized group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.functions.numeric import round_ratio_half_up


def explicit(ratings: DataFrame, rating: str = "rating") -> DataFrame:
    """Ratings that are neither null nor 0 (0 marks an implicit rating)."""
    return ratings.where(F.col(rating).isNotNull() & (F.col(rating) != 0))


def count_rows(df: DataFrame, name: str = "n_rows") -> DataFrame:
    """One row holding the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_by(df: DataFrame, keys: Sequence[str] | str, name: str = "n") -> DataFrame:
    """Rows per distinct key value; a null key is its own group."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def distinct_count_by(df: DataFrame, key: str, counted: str, name: str) -> DataFrame:
    """Distinct values of ``counted`` per ``key``, dropping null keys."""
    return (df.where(F.col(key).isNotNull())
              .select(key, counted).distinct()
              .groupBy(key).agg(F.count(F.lit(1)).alias(name)))


def top_k(df: DataFrame, score: str, key: str, k: int) -> DataFrame:
    """The ``k`` rows with the highest ``score``; ties go to the smaller ``key``.

    Planned as a bounded top-k (TakeOrderedAndProject): each task keeps k rows
    and the final merge sees at most k rows per task.
    """
    return df.orderBy(F.col(score).desc(), F.col(key).asc()).limit(k)


def first_k_by(df: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` rows with the smallest ``key`` in code-point order, ascending."""
    return df.orderBy(F.col(key).asc()).limit(k)


def with_dimension(facts: DataFrame, dims: DataFrame, key: str, attrs: Sequence[str]) -> DataFrame:
    """Inner join of facts to a dimension on ``key`` (exact equality).

    Dimension rows with a null attribute are dropped first, since every report
    that uses them leaves null groups out.  The planner broadcasts the
    dimension when its measured size is under the broadcast threshold and
    falls back to a sort-merge join (with skew splitting) otherwise.
    """
    cond: Column = F.lit(True)
    for a in attrs:
        cond = cond & F.col(a).isNotNull()
    return facts.join(dims.select(key, *attrs).where(cond), key, "inner")


def sums_by(df: DataFrame, key: str, value: str) -> DataFrame:
    """Per ``key``: ``_rows`` (all rows), ``_n`` (non-null values) and ``_sum`` (their sum as a long).

    These partial sums re-aggregate exactly, so a fact table can be reduced
    per join key before it meets a dimension and regrouped afterwards.
    """
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"),
                               F.count(F.col(value)).alias("_n"),
                               F.sum(F.col(value).cast("long")).alias("_sum"))


def regroup_sums(df: DataFrame, key: str) -> DataFrame:
    """Re-aggregates partial sums from :func:`sums_by` to a coarser ``key``."""
    return df.groupBy(key).agg(F.sum("_rows").alias("_rows"), F.sum("_n").alias("_n"),
                               F.sum("_sum").alias("_sum"))


def mean_half_up(sums: DataFrame, key: str, places: int = 3, name: str = "avg_rating") -> DataFrame:
    """Mean per ``key`` from partial sums, exact halves rounded up; keys without values drop out."""
    return (sums.where(F.col("_n") > 0)
                .select(key, round_ratio_half_up(F.col("_sum"), F.col("_n"), places).alias(name)))


def orphans(facts: DataFrame, checks: Sequence[tuple[DataFrame, str, str]]) -> DataFrame:
    """Fact rows whose key matches no row of one or more dimension tables.

    ``checks`` holds ``(dimension_table, key, flag_name)``; each flag is true
    where the fact row's key is absent from that table.  Dimension keys are
    de-duplicated before the left join so they never multiply fact rows.
    """
    out = facts
    any_missing: Column = F.lit(False)
    for ref, key, flag in checks:
        present = ref.select(F.col(key)).distinct().withColumn(f"_has_{flag}", F.lit(True))
        out = out.join(present, key, "left")
        out = out.withColumn(flag, F.col(f"_has_{flag}").isNull()).drop(f"_has_{flag}")
        any_missing = any_missing | F.col(flag)
    return out.where(any_missing)


def rebalance_count(df: DataFrame, partitions: int = 8) -> DataFrame:
    """Spreads ``df`` evenly over ``partitions`` partitions and counts its rows (one row, ``n_rows``)."""
    return df.repartition(partitions).agg(F.count(F.lit(1)).alias("n_rows"))
