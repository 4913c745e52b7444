"""Estimates for sizing and monitoring: distinct listeners, heavy songs, rating quantiles, pair counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.operators import approx as A
from ratecraft.operators import reports as R
from ratecraft.plans.similarity import approx_similarity_pair_count as _pair_count
from ratecraft.plans.songs import catalogue_genres
from ratecraft.sources.tables import read_table


def approx_distinct_listeners_per_genre(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct listeners per genre (HLL, about 0.8% standard error)."""
    ratings = read_table(spark, root, "song_ratings").select("song_id", "user_id")
    return A.distinct_by_group(ratings, "song_id", "user_id", catalogue_genres(spark, root), "genre_id",
                               name="n_listeners")


APPROX_DISTINCT_LISTENERS_PER_GENRE_SQL = """
SELECT c.genre_id, count(DISTINCT r.user_id)::BIGINT AS n_listeners
FROM song_ratings r
JOIN (SELECT DISTINCT song_id, genre_id FROM song_attributes WHERE genre_id IS NOT NULL) c USING (song_id)
GROUP BY c.genre_id
"""


def approx_top_songs(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Songs holding at least ``share`` of all rating rows, with their row counts."""
    return A.heavy_hitters(read_table(spark, root, "song_ratings").select("song_id"), "song_id", share)


APPROX_TOP_SONGS_SQL = """
WITH c AS (SELECT song_id, count(*) AS est_n FROM song_ratings GROUP BY song_id)
SELECT song_id, est_n::BIGINT AS est_n FROM c WHERE est_n >= 0.01 * (SELECT count(*) FROM song_ratings)
"""


def approx_rating_quantiles_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th percentile of explicit ratings per reader location.

    Ratings are counted per (reader, value) before the join to readers and per
    (location, value) after it, so each location contributes one row per
    rating value to the quantile window.
    """
    ratings = R.explicit(read_table(spark, root, "book_ratings")).select("user_id", "rating")
    per_user = ratings.groupBy("user_id", "rating").agg(F.count(F.lit(1)).alias("c"))
    joined = R.with_dimension(per_user, read_table(spark, root, "book_users"), "user_id", ["location"])
    per_loc = joined.groupBy("location", "rating").agg(F.sum("c").alias("c"))
    q = A.quantiles_from_counts(per_loc, "location", "rating", {"p50": 0.5, "p90": 0.9})
    return q.select("location", F.col("n").cast("long").alias("n_ratings"),
                    F.col("p50").cast("int").alias("p50"), F.col("p90").cast("int").alias("p90"))


APPROX_RATING_QUANTILES_BY_LOCATION_SQL = """
WITH j AS (SELECT u.location, r.rating FROM book_ratings r JOIN book_users u ON r.user_id = u.user_id
           WHERE u.location IS NOT NULL AND r.rating IS NOT NULL AND r.rating <> 0),
o AS (SELECT location, rating, row_number() OVER (PARTITION BY location ORDER BY rating) AS rk,
             count(*) OVER (PARTITION BY location) AS n FROM j)
SELECT location, any_value(n)::BIGINT AS n_ratings,
       min(rating) FILTER (WHERE rk = greatest(1, ceil(0.5 * n)))::INTEGER AS p50,
       min(rating) FILTER (WHERE rk = greatest(1, ceil(0.9 * n)))::INTEGER AS p90
FROM o GROUP BY location
"""


def approx_similarity_pair_count(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of co-rated song pairs (HLL over pair hashes, no pair shuffle)."""
    return _pair_count(spark, root)
