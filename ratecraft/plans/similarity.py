"""Song and book similarity jobs and their intermediate tables.

All song jobs start from the current ratings (one usable rating per listener
and song, see :mod:`ratecraft.operators.current`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.operators import recommend as R
from ratecraft.operators import similarity as S
from ratecraft.operators.current import best_rating_per_key, current_ratings
from ratecraft.session import materialize
from ratecraft.sources.tables import read_table


def current_song_ratings(spark: SparkSession, root: str) -> DataFrame:
    """One current rating per (user_id, song_id), with its rated_at."""
    return current_ratings(read_table(spark, root, "song_ratings"))


def _current_once(spark: SparkSession, root: str) -> DataFrame:
    """Current ratings written once, for jobs that read them in several branches."""
    return materialize(current_song_ratings(spark, root).select("user_id", "song_id", "rating"))


# Current ratings as SQL; the other song statements build on it.
CURRENT_SONG_RATINGS_SQL = """
SELECT user_id, song_id, rating, rated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, song_id
                               ORDER BY rated_at DESC NULLS LAST, logged_at DESC, rating DESC) AS rn
  FROM song_ratings WHERE rating IS NOT NULL AND rating <> 0)
WHERE rn = 1
"""

_NORMALIZED_SQL = f"""
WITH cur AS ({CURRENT_SONG_RATINGS_SQL}),
m AS (SELECT song_id, avg(rating) AS mu FROM cur GROUP BY song_id),
s AS (SELECT c.song_id, sqrt(sum((c.rating - m.mu) * (c.rating - m.mu))) AS norm
      FROM cur c JOIN m USING (song_id) GROUP BY c.song_id)
SELECT c.user_id, c.song_id,
       CASE WHEN s.norm > 0 THEN (c.rating - m.mu) / s.norm ELSE 0.0 END AS z
FROM cur c JOIN m USING (song_id) JOIN s USING (song_id)
"""


def multi_song_users(spark: SparkSession, root: str) -> DataFrame:
    """Listeners with current ratings of at least two songs."""
    return S.items_per_user(current_song_ratings(spark, root), "user_id", 2, "n_songs")


MULTI_SONG_USERS_SQL = f"""
SELECT user_id, count(*)::BIGINT AS n_songs FROM ({CURRENT_SONG_RATINGS_SQL})
GROUP BY user_id HAVING count(*) >= 2
"""


def song_rating_moments(spark: SparkSession, root: str) -> DataFrame:
    """Per song: current raters, mean rating and centred norm."""
    return S.item_moments(current_song_ratings(spark, root), "song_id", "rating")


SONG_RATING_MOMENTS_SQL = f"""
WITH cur AS ({CURRENT_SONG_RATINGS_SQL}),
m AS (SELECT song_id, count(*)::BIGINT AS n_raters, avg(rating) AS mean_rating FROM cur GROUP BY song_id)
SELECT m.song_id, m.n_raters, m.mean_rating,
       sqrt(sum((c.rating - m.mean_rating) * (c.rating - m.mean_rating))) AS norm
FROM cur c JOIN m USING (song_id) GROUP BY m.song_id, m.n_raters, m.mean_rating
"""


def normalized_song_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Current ratings centred and scaled to unit length per song."""
    return S.normalize(_current_once(spark, root))


NORMALIZED_SONG_RATINGS_SQL = _NORMALIZED_SQL


def song_rating_lists(spark: SparkSession, root: str) -> DataFrame:
    """Each song's (user_id, rating) list, sorted by user_id."""
    return S.sorted_list(current_song_ratings(spark, root), "song_id", ["user_id", "rating"], "raters")


SONG_RATING_LISTS_SQL = f"""
SELECT song_id, list({{'user_id': user_id, 'rating': rating}} ORDER BY user_id) AS raters
FROM ({CURRENT_SONG_RATINGS_SQL}) GROUP BY song_id
"""


def user_rating_lists(spark: SparkSession, root: str) -> DataFrame:
    """Each listener's (song_id, z) list, sorted by song_id."""
    return S.sorted_list(normalized_song_ratings(spark, root), "user_id", ["song_id", "z"], "songs")


def song_rating_list_pieces(spark: SparkSession, root: str, rows_per_piece: int = S.LIST_PIECE_ROWS) -> DataFrame:
    """Each song's (user_id, rating) list in pieces of bounded length, for songs that very many listeners rated."""
    return S.list_pieces(_current_once(spark, root), ["song_id"], ["user_id", "rating"], "raters", rows_per_piece)


def user_rating_list_pieces(spark: SparkSession, root: str, rows_per_piece: int = S.LIST_PIECE_ROWS) -> DataFrame:
    """Each listener's (song_id, z) list in pieces of bounded length."""
    return S.list_pieces(normalized_song_ratings(spark, root), ["user_id"], ["song_id", "z"], "songs", rows_per_piece)


USER_RATING_LISTS_SQL = f"""
SELECT user_id, list({{'song_id': song_id, 'z': z}} ORDER BY song_id) AS songs
FROM ({_NORMALIZED_SQL}) GROUP BY user_id
"""


def _pairs_named(pairs: DataFrame) -> DataFrame:
    return pairs.withColumnRenamed("song_id_a", "song_a").withColumnRenamed("song_id_b", "song_b")


def co_rated_song_pairs(spark: SparkSession, root: str,
                        block_items: int = S.DEFAULT_BLOCK_ITEMS) -> DataFrame:
    """Every pair of songs a listener rated, with both normalised ratings."""
    pairs = S.co_rated_pairs(normalized_song_ratings(spark, root), block_items=block_items)
    return _pairs_named(pairs).select("user_id", "song_a", "song_b", "z_a", "z_b")


CO_RATED_SONG_PAIRS_SQL = f"""
WITH z AS ({_NORMALIZED_SQL})
SELECT a.user_id, a.song_id AS song_a, b.song_id AS song_b, a.z AS z_a, b.z AS z_b
FROM z a JOIN z b ON a.user_id = b.user_id AND a.song_id < b.song_id
"""


def pair_rating_lists(spark: SparkSession, root: str) -> DataFrame:
    """Per co-rated song pair, its listeners' (user_id, z_a, z_b), sorted by user_id."""
    norm = materialize(normalized_song_ratings(spark, root))
    return _pairs_named(S.pair_lists(norm, S.pair_groups(norm)))


PAIR_RATING_LISTS_SQL = f"""
SELECT song_a, song_b, list({{'user_id': user_id, 'z_a': z_a, 'z_b': z_b}} ORDER BY user_id) AS ratings
FROM ({CO_RATED_SONG_PAIRS_SQL}) GROUP BY song_a, song_b
"""


def song_item_similarity(spark: SparkSession, root: str,
                         block_items: int = S.DEFAULT_BLOCK_ITEMS) -> DataFrame:
    """Mean-centred cosine similarity of every co-rated song pair."""
    sim = S.item_similarity(_current_once(spark, root), block_items=block_items)
    return _pairs_named(sim)


SONG_ITEM_SIMILARITY_SQL = f"""
WITH p AS ({CO_RATED_SONG_PAIRS_SQL})
SELECT song_a, song_b, count(*)::BIGINT AS n_users, sum(z_a * z_b) AS similarity
FROM p GROUP BY song_a, song_b
"""


def song_similarity_min_co_raters(spark: SparkSession, root: str, min_users: int = 2) -> DataFrame:
    """Song similarity over pairs with at least ``min_users`` common listeners.

    A pair seen through one listener only carries little evidence; dropping
    such pairs shrinks the table that recommendation look-ups read.
    """
    sim = S.item_similarity(_current_once(spark, root), min_users=min_users)
    return _pairs_named(sim)


SONG_SIMILARITY_MIN_CO_RATERS_SQL = f"SELECT * FROM ({SONG_ITEM_SIMILARITY_SQL}) WHERE n_users >= 2"


def similarity_pair_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of song pairs that receive a similarity score."""
    return song_item_similarity(spark, root).agg(F.count(F.lit(1)).alias("n_pairs"))


SIMILARITY_PAIR_COUNT_SQL = f"""
WITH cur AS ({CURRENT_SONG_RATINGS_SQL})
SELECT count(*)::BIGINT AS n_pairs FROM (
  SELECT DISTINCT a.song_id, b.song_id FROM cur a JOIN cur b
  ON a.user_id = b.user_id AND a.song_id < b.song_id)
"""


def song_similarity_first_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Similarity where each listener contributes only their two smallest song ids."""
    pairs = S.first_pair_per_user(normalized_song_ratings(spark, root))
    return _pairs_named(S.pair_similarity(pairs, "song_id", "z"))


SONG_SIMILARITY_FIRST_PAIRS_SQL = f"""
WITH z AS ({_NORMALIZED_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY song_id) AS rn FROM z),
p AS (SELECT a.user_id, a.song_id AS song_a, b.song_id AS song_b, a.z AS z_a, b.z AS z_b
      FROM r a JOIN r b ON a.user_id = b.user_id AND a.rn = 1 AND b.rn = 2)
SELECT song_a, song_b, count(*)::BIGINT AS n_users, sum(z_a * z_b) AS similarity
FROM p GROUP BY song_a, song_b
"""


def top_similar_songs(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For each song its ``k`` most similar songs, ranked 1 to k."""
    sim = S.item_similarity(_current_once(spark, root))
    return S.top_partners(sim, "song_id", k)


TOP_SIMILAR_SONGS_SQL = f"""
WITH s AS ({SONG_ITEM_SIMILARITY_SQL}),
b AS (SELECT song_a AS song_id, song_b AS other_song_id, similarity, n_users FROM s
      UNION ALL SELECT song_b, song_a, similarity, n_users FROM s),
r AS (SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY round(similarity, 12) DESC, other_song_id) AS rank FROM b)
SELECT song_id, rank::INTEGER AS rank, other_song_id, similarity, n_users FROM r WHERE rank <= 10
"""


def song_recommendations(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Up to ``k`` songs for each listener that they have not rated, best first."""
    return R.recommend(_current_once(spark, root), k=k)


SONG_RECOMMENDATIONS_SQL = f"""
WITH cur AS MATERIALIZED ({CURRENT_SONG_RATINGS_SQL}),
s AS MATERIALIZED ({SONG_ITEM_SIMILARITY_SQL}),
b AS (SELECT song_a AS i, song_b AS j, similarity FROM s UNION ALL SELECT song_b, song_a, similarity FROM s),
near AS (SELECT * FROM b WHERE round(similarity, 9) > 0
         QUALIFY row_number() OVER (PARTITION BY i ORDER BY round(similarity, 9) DESC, j) <= 10),
m AS (SELECT song_id, avg(rating) AS mu FROM cur GROUP BY song_id),
score AS (SELECT c.user_id, near.j AS song_id, sum(near.similarity * (c.rating - m.mu)) AS score
          FROM cur c JOIN m USING (song_id) JOIN near ON near.i = c.song_id GROUP BY c.user_id, near.j),
unrated AS (SELECT * FROM score ANTI JOIN cur USING (user_id, song_id) WHERE round(score, 9) > 0)
SELECT user_id, (row_number() OVER w)::INTEGER AS rank, song_id, score FROM unrated
WINDOW w AS (PARTITION BY user_id ORDER BY round(score, 9) DESC, song_id) QUALIFY row_number() OVER w <= 10
"""

# Ratings from here on test what earlier ones predict.
TEST_FROM = dt.datetime(2026, 6, 1)


def song_rating_prediction_error(spark: SparkSession, root: str, test_from: dt.datetime = TEST_FROM) -> DataFrame:
    """How far predictions from earlier ratings are from the ratings since ``test_from``, beside those of the songs' means."""
    dated = read_table(spark, root, "song_ratings").where(F.col("rated_at").isNotNull())
    later = F.col("rated_at") >= F.lit(test_from).cast("timestamp_ntz")
    train, test = (materialize(current_ratings(dated.where(part)).drop("rated_at")) for part in (~later, later))
    error = R.predict_ratings(train, test).agg(
        F.count(F.lit(1)).alias("n_predicted"),
        R.root_mean_square(F.col("predicted") - F.col("rating")).alias("rmse"),
        R.root_mean_square(F.col("mean_rating") - F.col("rating")).alias("rmse_mean"))
    return error.select(F.lit(test.count()).cast("long").alias("n_test"), "n_predicted", "rmse", "rmse_mean")


SONG_RATING_PREDICTION_ERROR_SQL = """
WITH cur AS MATERIALIZED (
  SELECT user_id, song_id, rating, rated_at >= TIMESTAMP '2026-06-01' AS later FROM song_ratings
  WHERE rating <> 0 AND rated_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, song_id, later ORDER BY rated_at DESC, logged_at DESC, rating DESC) = 1),
train AS (SELECT *, rating - avg(rating) OVER (PARTITION BY song_id) AS d FROM cur WHERE NOT later),
test AS (SELECT * FROM cur WHERE later),
m AS (SELECT song_id, avg(rating) AS mu, sqrt(sum(d * d)) AS s FROM train GROUP BY song_id),
sim AS (SELECT a.song_id AS i, b.song_id AS j, sum(a.d * b.d) / (any_value(ma.s) * any_value(mb.s)) AS sim
        FROM train a JOIN train b ON a.user_id = b.user_id AND a.song_id <> b.song_id
        JOIN m ma ON ma.song_id = a.song_id JOIN m mb ON mb.song_id = b.song_id
        WHERE ma.s > 0 AND mb.s > 0 GROUP BY a.song_id, b.song_id),
shift AS (SELECT t.user_id, t.song_id, sum(sim.sim * o.d) / sum(abs(sim.sim)) AS shift
          FROM test t JOIN train o ON o.user_id = t.user_id JOIN sim ON sim.i = o.song_id AND sim.j = t.song_id
          WHERE abs(sim.sim) >= 0.000001 GROUP BY t.user_id, t.song_id),
p AS (SELECT t.rating, m.mu, m.mu + coalesce(shift.shift, 0) AS p
      FROM test t JOIN m USING (song_id) LEFT JOIN shift USING (user_id, song_id))
SELECT (SELECT count(*) FROM test) AS n_test, count(*) AS n_predicted,
       sqrt(avg((p - rating) * (p - rating))) AS rmse, sqrt(avg((mu - rating) * (mu - rating))) AS rmse_mean FROM p
"""


def book_item_similarity(spark: SparkSession, root: str,
                         block_items: int = S.DEFAULT_BLOCK_ITEMS) -> DataFrame:
    """Mean-centred cosine similarity of books rated explicitly by common readers."""
    best = materialize(best_rating_per_key(read_table(spark, root, "book_ratings"), "user_id", "isbn"))
    sim = S.item_similarity(best, "user_id", "isbn", "rating", block_items)
    return sim


BOOK_ITEM_SIMILARITY_SQL = """
WITH cur AS (SELECT user_id, isbn, max(rating) AS rating FROM book_ratings
             WHERE rating IS NOT NULL AND rating <> 0 GROUP BY user_id, isbn),
m AS (SELECT isbn, avg(rating) AS mu FROM cur GROUP BY isbn),
s AS (SELECT c.isbn, sqrt(sum((c.rating - m.mu) * (c.rating - m.mu))) AS norm
      FROM cur c JOIN m USING (isbn) GROUP BY c.isbn),
z AS (SELECT c.user_id, c.isbn, CASE WHEN s.norm > 0 THEN (c.rating - m.mu) / s.norm ELSE 0.0 END AS z
      FROM cur c JOIN m USING (isbn) JOIN s USING (isbn))
SELECT a.isbn AS isbn_a, b.isbn AS isbn_b, count(*)::BIGINT AS n_users, sum(a.z * b.z) AS similarity
FROM z a JOIN z b ON a.user_id = b.user_id AND a.isbn < b.isbn
GROUP BY a.isbn, b.isbn
"""


def sampled_song_similarity(spark: SparkSession, root: str, pair_budget: int = 1024,
                            seed: int = 17) -> DataFrame:
    """Estimated song similarity from hash-sampled co-rating pairs (see ``sampled_similarity``)."""
    est = S.sampled_similarity(normalized_song_ratings(spark, root), pair_budget=pair_budget, seed=seed)
    return _pairs_named(est)


def approx_similarity_pair_count(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of co-rated song pairs, for sizing the similarity job."""
    cur = current_song_ratings(spark, root).select("user_id", "song_id")
    return S.approx_pair_count(cur)
