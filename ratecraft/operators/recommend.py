"""Recommendations and rating predictions from item-to-item similarity.

Both follow the same idea: a user who rated an item above its mean tends to
like the items most similar to it.  A rating's distance from the item's mean,
weighted by the similarity, is therefore a vote for each similar item.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.operators import similarity as S
from ratecraft.session import write_once

# Decimal places of similarities and scores that count for their order and sign.
SCORE_DECIMALS = 9
# Ratings whose votes one task adds up, on average.
RATINGS_PER_TASK = 400_000
# Smaller similarities, positive or negative, say nothing about a rating.
LEAST_SIMILARITY = 1e-6


def centred(ratings: DataFrame, moments: DataFrame, item: str = "song_id",
            value: str = "rating") -> DataFrame:
    """Adds ``deviation``, the distance of each rating from its item's mean."""
    joined = ratings.join(moments.select(item, "mean_rating"), item)
    return joined.withColumn("deviation", F.col(value) - F.col("mean_rating"))


def recommend(ratings: DataFrame, user: str = "user_id", item: str = "song_id",
              value: str = "rating", neighbours: int = 10, k: int = 10) -> DataFrame:
    """``(user, rank, item, score)``: up to ``k`` items for each user that they have not rated.

    An item's neighbours are its ``neighbours`` most similar items with a
    positive similarity.  An item's score for a user sums, over the user's
    ratings of items it is a neighbour of, the similarity times the rating's
    distance from that item's mean.  Only positive scores are recommended;
    ties go to the smaller item.

    The bounded neighbour lists keep the work at ``neighbours`` votes a rating.
    Users are dealt into parts, and each part gets the neighbour lists of the
    items that its users rated, so votes are added up and ranked where they
    form.  ``ratings`` is read several times and should be a stored table.
    """
    similar = S.item_similarity(ratings, user, item, value)
    positive = similar.where(F.round("similarity", SCORE_DECIMALS) > 0)
    near = write_once(S.top_partners(positive, item, neighbours, SCORE_DECIMALS), "neighbours")
    moments = write_once(S.item_moments(ratings, item, value), "item-moments")
    parts = max(math.ceil(ratings.count() / RATINGS_PER_TASK), ratings.sparkSession.sparkContext.defaultParallelism)
    part = F.pmod(F.xxhash64(user), F.lit(parts)).cast("int").alias("_part")
    lists = near.groupBy(item).agg(F.collect_list(F.struct(F.col(f"other_{item}").alias("other"), "similarity")).alias("_near"))
    needed = ratings.select(part, item).distinct().join(lists, item).select("_part", item, "_near")
    rated = centred(ratings, moments, item, value).select(part, item, F.struct(user, "deviation").alias("_by"))
    met = (rated.unionByName(needed, allowMissingColumns=True).repartitionById(parts, "_part").groupBy("_part", item)
           .agg(F.collect_list("_by").alias("_by"), F.first("_near", ignorenulls=True).alias("_near"))
           .select("_part", item, "_near", F.inline("_by")))
    known = F.array(F.struct(F.col(item), F.lit(0.0).alias("vote"), F.lit(True).alias("rated")))
    votes = F.transform("_near", lambda n: F.struct(n["other"].alias(item), (n["similarity"] * F.col("deviation")).alias("vote"),
                                                    F.lit(False).alias("rated")))
    cast = F.when(F.col("_near").isNotNull() & (F.col("deviation") != 0), F.concat(known, votes)).otherwise(known)
    scores = (met.select("_part", user, F.inline(cast)).groupBy("_part", user, item)
              .agg(F.sum("vote").alias("score"), F.max("rated").alias("rated"))
              .where(~F.col("rated") & (F.round("score", SCORE_DECIMALS) > 0)))
    best = Window.partitionBy("_part", user).orderBy(F.round("score", SCORE_DECIMALS).desc(), F.col(item).asc())
    return (scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
                  .select(user, F.col("rank").cast("int").alias("rank"), item, "score"))


def predict_ratings(train: DataFrame, test: DataFrame, user: str = "user_id", item: str = "song_id",
                    value: str = "rating") -> DataFrame:
    """``(user, item, value, mean_rating, predicted)`` for each test rating whose item was rated in training.

    The prediction is the item's training mean plus the weighted mean distance
    of the user's other training ratings from their items' means, weighted by
    the similarity to the item; without such ratings it is the mean alone.
    Ratings to predict travel with the training ratings to the tasks that sum
    the similarities, so neither these nor the pairs are shuffled again.
    ``test`` holds one row per user and item.  Both tables are read several
    times and should be stored.
    """
    moments = write_once(S.item_moments(train, item, value), "item-moments")
    known = write_once(test.join(moments.select(item, "mean_rating"), item)
                           .select(user, item, value, "mean_rating"), "known-items")
    z = F.when(F.col("norm") > 0, F.col("deviation") / F.col("norm")).otherwise(0.0)
    seen = centred(train, moments, item, value).join(moments.select(item, "norm"), item).select(user, item, z.alias("z"), "deviation")
    asked = known.join(train.select(user).distinct(), user, "left_semi").select(user, item)
    both = write_once(seen.unionByName(asked, allowMissingColumns=True), "seen-and-asked")

    def pair(x: Column, y: Column) -> list[Column]:
        """The product of two training ratings, or the item to predict and the distance of the training rating beside it."""
        to_y, to_x = x["z"].isNotNull() & y["z"].isNull(), x["z"].isNull() & y["z"].isNotNull()
        return [(x["z"] * y["z"]).alias("_xy"), F.when(to_y, y[item]).when(to_x, x[item]).alias("_to"),
                F.when(to_y, x["deviation"]).when(to_x, y["deviation"]).alias("_by")]

    pairs = S.grouped_pairs(both, S.pair_groups(both, user), ["z", "deviation"], pair, user, item)
    asking = F.when(F.col("_to").isNotNull(), F.struct(user, F.col("_to").alias(item), "_by"))
    # Pairs that nobody rated in training have no similarity; their sum is null.
    similarity = F.when(F.count("_xy") > 0, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.sum("_xy")))).alias("similarity")
    weighted = (S.by_pair(pairs.where("_xy IS NOT NULL OR _to IS NOT NULL"), item).agg(similarity, F.collect_list(asking).alias("_asking"))
                .where(F.abs("similarity") >= LEAST_SIMILARITY).select("similarity", F.inline("_asking"))
                .select(user, item, (F.col("similarity") * F.col("_by")).alias("_sum"), F.abs("similarity").alias("_weight")))
    sums = (weighted.unionByName(known, allowMissingColumns=True).groupBy(user, item)
            .agg(F.max(value).alias(value), F.max("mean_rating").alias("mean_rating"), F.sum("_sum").alias("_sum"), F.sum("_weight").alias("_weight")))
    shift = F.when(F.col("_weight") > 0, F.col("_sum") / F.col("_weight")).otherwise(0.0)
    return sums.select(*known.columns, (F.col("mean_rating") + shift).alias("predicted"))


def root_mean_square(error: Column) -> Column:
    """Aggregate: the root of the mean squared ``error``; null without rows."""
    return F.sqrt(F.avg(error * error))
