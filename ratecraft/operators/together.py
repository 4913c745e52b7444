"""Which items users of certain other items also have, from all frequent sets of items."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.session import write_once


def found_together(pairs: DataFrame, user: str, item: str, least_users: int = 10, least_share: float = 1 / 200) -> DataFrame:
    """``(given, item, n_users, confidence, lift)`` for each frequent set of two or more items and each item in it.

    A set is frequent if at least ``least_users`` users, and at least
    ``least_share`` of all users, have all of it.  ``given`` holds the set's
    other items in order; ``confidence`` is the share of their users who also
    have the item, and ``lift`` that share over the item's share of all users.
    Repeated rows of ``pairs`` count once.

    Rare items are left out before users' lists are built: they are in no
    frequent set, and without them no list is longer than the few frequent items.
    """
    pairs = write_once(pairs.select(user, item).distinct(), "distinct-pairs")
    users = pairs.select(user).distinct().count()
    least = max(least_users, -int(-users * least_share // 1))
    frequent = pairs.groupBy(item).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= least).select(item)
    lists = write_once(pairs.join(write_once(frequent, "frequent-items"), item).groupBy(user).agg(F.collect_list(item).alias("items")), "item-lists")
    baskets = max(lists.count(), 1)
    # Half a user less keeps rounding from raising the limit.
    model = FPGrowth(itemsCol="items", minSupport=min((least - 0.5) / baskets, 1.0)).fit(lists)
    sets = write_once(model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").alias("n_users")), "frequent-sets")
    rules = sets.where(F.size("items") > 1).select("items", "n_users", F.explode("items").alias(item)).withColumn("given", F.array_remove("items", F.col(item)))
    given = sets.select(F.col("items").alias("given"), F.col("n_users").alias("_given"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias(item), F.col("n_users").alias("_single"))
    confidence = F.col("n_users") / F.col("_given")
    return rules.join(given, "given").join(single, item).select("given", item, "n_users", confidence.alias("confidence"), (confidence / (F.col("_single") / users)).alias("lift"))
