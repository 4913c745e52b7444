"""Sketch-based and pre-aggregated estimates.

* Distinct counts use HyperLogLog sketches (Apache DataSketches HLL, built
  into Spark).  Sketches are built per fine key before a join and merged per
  coarse key after it, so the join moves one small sketch per key rather than
  every row.
* Quantiles of a small value domain (ratings) are taken from exact counts per
  (group, value) with a cumulative sum, which is exact and needs only one row
  per distinct value in each group.
* Heavy hitters come from exact per-key counts, a two-phase aggregate whose
  result has one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_LG_K = 14  # 2^14 HLL registers: about 0.8% relative standard error


def distinct_by_group(facts: DataFrame, fine_key: str, counted: str, mapping: DataFrame, group: str,
                      lg_k: int = DEFAULT_LG_K, name: str = "n_distinct") -> DataFrame:
    """Estimated distinct ``counted`` per ``group``, where ``mapping`` maps ``fine_key`` to ``group``.

    One HLL sketch per ``fine_key`` is built with partial aggregation, joined
    to ``mapping``, and sketches are unioned per ``group``.
    """
    sketches = facts.groupBy(fine_key).agg(F.hll_sketch_agg(F.col(counted), lg_k).alias("_sk"))
    return (sketches.join(mapping.select(fine_key, group), fine_key)
                    .groupBy(group).agg(F.hll_union_agg("_sk").alias("_sk"))
                    .select(group, F.hll_sketch_estimate("_sk").cast("long").alias(name)))


def heavy_hitters(facts: DataFrame, key: str, share: float, name: str = "est_n") -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their row counts."""
    per_key = facts.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    total = per_key.agg(F.sum(name)).scalar()
    return per_key.where(F.col(name) >= F.lit(share) * total).select(key, name)


def quantiles_from_counts(value_counts: DataFrame, group: str, value: str, qs: dict[str, float]) -> DataFrame:
    """Per ``group``: ``n`` and, for each named ``q``, the value at 1-based rank ``ceil(q * n)``.

    ``value_counts`` holds ``(group, value, c)`` with one row per distinct
    value of a group; the window runs over those rows only.
    """
    w = Window.partitionBy(group).orderBy(F.col(value).asc())
    cum = (value_counts.withColumn("_cum", F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
                       .withColumn("_n", F.sum("c").over(Window.partitionBy(group))))
    aggs = [F.count(F.lit(1)).alias("_rows"), F.max("_n").alias("n")]
    for name, q in qs.items():
        rank = F.greatest(F.lit(1), F.ceil(F.lit(q) * F.col("_n")))
        aggs.append(F.min(F.when(F.col("_cum") >= rank, F.col(value))).alias(name))
    return cum.groupBy(group).agg(*aggs).drop("_rows")
