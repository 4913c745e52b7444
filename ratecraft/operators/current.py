"""Reducing a ratings log to one current rating per user and item.

A log holds exact repeats, re-ratings and unusable rows.  The current rating
of a (user, item) is its usable row that is greatest by (rated_at, with null
earliest; logged_at; rating).  Because that choice is a maximum, it does not
depend on arrival order, repeats never change it, and partial results merge:
Spark aggregates per task before the shuffle, and a stream can fold batches
into a stored table with the same rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.operators.reports import explicit


def recency_key(rated_at: str = "rated_at", logged_at: str = "logged_at",
                rating: str = "rating") -> Column:
    """Ordering key of a rating row; the greatest key is the current one."""
    return F.struct(
        F.col(rated_at).isNotNull().alias("has_rated_at"),
        F.col(rated_at).alias("rated_at"),
        F.col(logged_at).alias("logged_at"),
        F.col(rating).alias("rating"),
    )


def latest_per_key(log: DataFrame, user: str = "user_id", item: str = "song_id") -> DataFrame:
    """Keeps the greatest row by :func:`recency_key` per (user, item), without filtering.

    Output columns: user, item, rating, rated_at, logged_at.
    """
    best = (log.groupBy(user, item)
               .agg(F.max(recency_key()).alias("_best")))
    return best.select(user, item,
                       F.col("_best.rating").alias("rating"),
                       F.col("_best.rated_at").alias("rated_at"),
                       F.col("_best.logged_at").alias("logged_at"))


def current_ratings(log: DataFrame, user: str = "user_id", item: str = "song_id",
                    keep_logged_at: bool = False) -> DataFrame:
    """One current usable rating per (user, item).

    Rows with a null or 0 rating are dropped first; among the rest the
    greatest by (rated_at, null earliest; logged_at; rating) wins.  Rows
    without a user or item are dropped too; stating that filter here (rather
    than leaving joins to infer it) gives every consumer of the result the
    same plan, so Spark reuses one shuffle for all of them.
    """
    keyed = explicit(log).where(F.col(user).isNotNull() & F.col(item).isNotNull())
    cur = latest_per_key(keyed, user, item)
    cols = [user, item, "rating", "rated_at"] + (["logged_at"] if keep_logged_at else [])
    return cur.select(*cols)


def best_rating_per_key(ratings: DataFrame, user: str = "user_id", item: str = "isbn",
                        rating: str = "rating") -> DataFrame:
    """One explicit rating per (user, item): the highest, for logs without timestamps."""
    return (explicit(ratings, rating).groupBy(user, item)
            .agg(F.max(rating).alias(rating)))
