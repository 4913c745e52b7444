"""Random shards of equal size by a two-pass external shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.llm.storage import stored

#: Bytes of text in a bucket: one is shuffled in the memory of one task.
BUCKET_BYTES = 8 << 20
#: Buckets that one task shuffles, one after another.
TASK_BUCKETS = 8


def shuffled_shards(docs: DataFrame, shards: int, *, seed: int = 0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Deals all rows to ``shards`` shards in random order, with counts at most one apart.

    The first pass scatters rows into memory-sized buckets by a seeded hash of
    the id, the text and the row's place in the table, so that repeated rows do
    not meet in one bucket; the second shuffles each bucket (Fisher-Yates) and numbers its
    rows from where the bucket before it ended. A shard is a run of these
    numbers, so a bucket goes to one shard or to two neighbours. The same files
    and seed give the same buckets, also when a lost task is repeated, so
    ``docs`` should be a stored table; the order inside them also depends on the
    order in which their rows arrive, so the result is written once and read
    back.

    Returns all columns of ``docs`` with ``shard`` (int, from 0) and ``slot``
    (long, gapless from 0 in the shard) in place of columns of these names.
    Rows with null or repeated ids are kept. An empty table gives an empty one.
    """
    docs = docs.drop("shard", "slot")
    columns, size = docs.columns, F.coalesce(F.octet_length(text_column), F.lit(0)) + 1
    buckets = max(1, -(-(docs.agg(F.sum(size)).first()[0] or 0) // BUCKET_BYTES))
    bucket = F.pmod(F.xxhash64(F.lit(seed), id_column, text_column, F.monotonically_increasing_id()), F.lit(buckets))
    record = F.struct(*(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(columns)))
    dealt = docs.select(bucket.alias("bucket"), record.alias("record")).repartition(-(-buckets // TASK_BUCKETS), "bucket").groupBy("bucket").agg(F.shuffle(F.collect_list("record"), seed).alias("records"))
    dealt = stored(dealt.select("bucket", F.posexplode("records").alias("place", "record")), "shuffled-buckets")
    counts = dealt.groupBy("bucket").count()
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    begins = counts.select("bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("begin"), F.sum("count").over(Window.partitionBy()).alias("rows"))
    number, whole, longer = F.col("begin") + F.col("place"), F.expr(f"rows div {shards}"), F.expr(f"rows % {shards}")
    split = longer * (whole + 1)
    shard = F.when(number < split, F.floor(number / (whole + 1))).otherwise(longer + F.floor((number - split) / F.greatest(whole, F.lit(1))))
    first = F.col("shard") * whole + F.least("shard", longer)
    numbered = dealt.join(begins, "bucket").withColumn("number", number).withColumn("shard", shard.cast("int"))
    return numbered.select(*(F.col(f"record.c{i}").alias(c) for i, c in enumerate(columns)), "shard", (F.col("number") - first).cast("long").alias("slot"))
