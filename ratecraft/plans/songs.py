"""Song-rating reports: counts, histogram, genres and most-rated songs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.operators import reports as R
from ratecraft.sources.tables import read_table


def _ratings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "song_ratings")


def catalogue_genres(spark: SparkSession, root: str) -> DataFrame:
    """``(song_id, genre_id)`` once per song, null genres left out (repeated lines collapse)."""
    attrs = read_table(spark, root, "song_attributes")
    return attrs.where(F.col("genre_id").isNotNull()).select("song_id", "genre_id").distinct()


def song_rating_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of song rating rows as delivered."""
    return R.count_rows(_ratings(spark, root), "n_rows")


SONG_RATING_COUNT_SQL = "SELECT count(*)::BIGINT AS n_rows FROM song_ratings"


def song_rating_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Rows per rating value, null and 0 included."""
    return R.count_by(_ratings(spark, root).select("rating"), "rating", "n")


SONG_RATING_HISTOGRAM_SQL = "SELECT rating, count(*)::BIGINT AS n FROM song_ratings GROUP BY rating"


def songs_per_genre(spark: SparkSession, root: str) -> DataFrame:
    """Distinct catalogue songs per non-null genre, rated or not."""
    return R.count_by(catalogue_genres(spark, root).select("genre_id"), "genre_id", "n_songs")


SONGS_PER_GENRE_SQL = """
SELECT genre_id, count(DISTINCT song_id)::BIGINT AS n_songs
FROM song_attributes WHERE genre_id IS NOT NULL GROUP BY genre_id
"""


def top_genres_by_songs(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` genres with the most catalogue songs, ties to the smaller genre."""
    return R.top_k(songs_per_genre(spark, root), "n_songs", "genre_id", k)


TOP_GENRES_BY_SONGS_SQL = f"""
SELECT * FROM ({SONGS_PER_GENRE_SQL}) ORDER BY n_songs DESC, genre_id LIMIT 10
"""


def ratings_per_song(spark: SparkSession, root: str) -> DataFrame:
    """Rating rows per song, including songs missing from the catalogue."""
    return R.count_by(_ratings(spark, root).select("song_id"), "song_id", "n_ratings")


RATINGS_PER_SONG_SQL = "SELECT song_id, count(*)::BIGINT AS n_ratings FROM song_ratings GROUP BY song_id"


def top_songs_by_ratings(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` most-rated songs by row count, ties to the smaller song id."""
    return R.top_k(ratings_per_song(spark, root), "n_ratings", "song_id", k)


TOP_SONGS_BY_RATINGS_SQL = f"""
SELECT * FROM ({RATINGS_PER_SONG_SQL}) ORDER BY n_ratings DESC, song_id LIMIT 5
"""


def ratings_per_genre(spark: SparkSession, root: str) -> DataFrame:
    """Rating rows per genre of the rated song.

    Ratings are first counted per song (a two-phase aggregate that absorbs a
    hot song), so the join to the catalogue sees one row per rated song.
    """
    per_song = ratings_per_song(spark, root)
    return (per_song.join(catalogue_genres(spark, root), "song_id")
                    .groupBy("genre_id").agg(F.sum("n_ratings").alias("n_ratings")))


RATINGS_PER_GENRE_SQL = """
SELECT c.genre_id, count(*)::BIGINT AS n_ratings
FROM song_ratings r
JOIN (SELECT DISTINCT song_id, genre_id FROM song_attributes WHERE genre_id IS NOT NULL) c
  ON r.song_id = c.song_id
GROUP BY c.genre_id
"""


def top_genres_by_ratings(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` genres with the most rating rows, ties to the smaller genre."""
    return R.top_k(ratings_per_genre(spark, root), "n_ratings", "genre_id", k)


TOP_GENRES_BY_RATINGS_SQL = f"""
SELECT * FROM ({RATINGS_PER_GENRE_SQL}) ORDER BY n_ratings DESC, genre_id LIMIT 5
"""
