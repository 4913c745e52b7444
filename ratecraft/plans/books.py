"""Book-rating reports: counts, histogram, location, author and reader reports.

Joins compare ids as exact text.  Facts are reduced per join key before they
meet a dimension (ratings per reader, ratings per book), so the join moves one
row per key instead of one row per rating, and the reduction's shuffle already
partitions the facts by the join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.functions.fields import plain_isbn
from ratecraft.operators import reports as R
from ratecraft.operators.together import found_together
from ratecraft.session import write_once
from ratecraft.sources.tables import read_table


def _ratings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "book_ratings")


def _users(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "book_users")


def _books(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "books")


def book_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """All rating rows and the explicit (non-null, non-zero) ones."""
    r = _ratings(spark, root)
    return r.agg(F.count(F.lit(1)).alias("n_ratings"),
                 F.count_if(F.col("rating").isNotNull() & (F.col("rating") != 0)).alias("n_explicit"))


BOOK_RATING_SUMMARY_SQL = """
SELECT count(*)::BIGINT AS n_ratings,
       count(*) FILTER (WHERE rating IS NOT NULL AND rating <> 0)::BIGINT AS n_explicit
FROM book_ratings
"""


def book_explicit_rating_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Rows per explicit rating value."""
    return R.count_by(R.explicit(_ratings(spark, root)).select("rating"), "rating", "n")


BOOK_EXPLICIT_RATING_HISTOGRAM_SQL = """
SELECT rating, count(*)::BIGINT AS n FROM book_ratings
WHERE rating IS NOT NULL AND rating <> 0 GROUP BY rating
"""


def _location_sums(spark: SparkSession, root: str, explicit_only: bool) -> DataFrame:
    r = _ratings(spark, root)
    if explicit_only:
        r = R.explicit(r)
    per_user = R.sums_by(r.select("user_id", "rating"), "user_id", "rating")
    joined = R.with_dimension(per_user, _users(spark, root), "user_id", ["location"])
    return R.regroup_sums(joined, "location")


def avg_rating_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating per reader location, zeros included, halves rounded up to 3 places."""
    return R.mean_half_up(_location_sums(spark, root, explicit_only=False), "location")


AVG_RATING_BY_LOCATION_SQL = """
SELECT u.location,
       ((2000 * sum(r.rating)::BIGINT + count(r.rating)) // (2 * count(r.rating))) / 1000.0 AS avg_rating
FROM book_ratings r JOIN book_users u ON r.user_id = u.user_id
WHERE u.location IS NOT NULL AND r.rating IS NOT NULL
GROUP BY u.location
"""


def explicit_avg_rating_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Mean explicit rating per reader location, halves rounded up to 3 places."""
    return R.mean_half_up(_location_sums(spark, root, explicit_only=True), "location")


EXPLICIT_AVG_RATING_BY_LOCATION_SQL = """
SELECT u.location,
       ((2000 * sum(r.rating)::BIGINT + count(r.rating)) // (2 * count(r.rating))) / 1000.0 AS avg_rating
FROM book_ratings r JOIN book_users u ON r.user_id = u.user_id
WHERE u.location IS NOT NULL AND r.rating IS NOT NULL AND r.rating <> 0
GROUP BY u.location
"""


def ratings_per_location(spark: SparkSession, root: str) -> DataFrame:
    """Rating rows per reader location (null and zero ratings counted)."""
    sums = _location_sums(spark, root, explicit_only=False)
    return sums.select("location", F.col("_rows").alias("n_ratings"))


RATINGS_PER_LOCATION_SQL = """
SELECT u.location, count(*)::BIGINT AS n_ratings
FROM book_ratings r JOIN book_users u ON r.user_id = u.user_id
WHERE u.location IS NOT NULL
GROUP BY u.location
"""


def top_location_by_ratings(spark: SparkSession, root: str, k: int = 1) -> DataFrame:
    """The ``k`` locations with the most ratings, ties to the first in code-point order."""
    return R.top_k(ratings_per_location(spark, root), "n_ratings", "location", k)


TOP_LOCATION_BY_RATINGS_SQL = f"""
SELECT * FROM ({RATINGS_PER_LOCATION_SQL}) ORDER BY n_ratings DESC, location LIMIT 1
"""


def location_average_preview(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The mean-rating rows of the ``k`` first locations in code-point order."""
    return R.first_k_by(avg_rating_by_location(spark, root), "location", k)


LOCATION_AVERAGE_PREVIEW_SQL = f"""
SELECT * FROM ({AVG_RATING_BY_LOCATION_SQL}) ORDER BY location LIMIT 5
"""


def ratings_per_author_sorted(spark: SparkSession, root: str) -> DataFrame:
    """Rating rows per author (not books per author), ordered by author."""
    per_book = R.count_by(_ratings(spark, root).select("isbn"), "isbn", "n")
    joined = R.with_dimension(per_book, _books(spark, root), "isbn", ["author"])
    return (joined.groupBy("author").agg(F.sum("n").alias("n_ratings"))
                  .orderBy(F.col("author").asc()))


RATINGS_PER_AUTHOR_SORTED_SQL = """
SELECT b.author, count(*)::BIGINT AS n_ratings
FROM book_ratings r JOIN books b ON r.isbn = b.isbn
WHERE b.author IS NOT NULL
GROUP BY b.author ORDER BY b.author
"""


def ratings_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Rating rows per reader id, unknown readers included."""
    return R.count_by(_ratings(spark, root).select("user_id"), "user_id", "n_ratings")


RATINGS_PER_USER_SQL = "SELECT user_id, count(*)::BIGINT AS n_ratings FROM book_ratings GROUP BY user_id"


def first_users_by_id_text(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Counts of the ``k`` reader ids that come first in text order ('10' before '2')."""
    return R.first_k_by(ratings_per_user(spark, root), "user_id", k)


FIRST_USERS_BY_ID_TEXT_SQL = f"SELECT * FROM ({RATINGS_PER_USER_SQL}) ORDER BY user_id LIMIT 5"


def book_rating_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Rating rows whose reader or book is missing, flagged by which match failed."""
    out = R.orphans(_ratings(spark, root).select("user_id", "isbn", "rating"),
                    [(_users(spark, root), "user_id", "missing_user"),
                     (_books(spark, root), "isbn", "missing_book")])
    return out.select("user_id", "isbn", "rating", "missing_user", "missing_book")


BOOK_RATING_ORPHANS_SQL = """
SELECT r.user_id, r.isbn, r.rating,
       NOT EXISTS (SELECT 1 FROM book_users u WHERE u.user_id = r.user_id) AS missing_user,
       NOT EXISTS (SELECT 1 FROM books b WHERE b.isbn = r.isbn) AS missing_book
FROM book_ratings r
WHERE NOT EXISTS (SELECT 1 FROM book_users u WHERE u.user_id = r.user_id)
   OR NOT EXISTS (SELECT 1 FROM books b WHERE b.isbn = r.isbn)
"""


def resolved_book_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Every rating row with the plain ISBN of its catalogue book, however either of them is typed; null for unknown books.

    The catalogue's plain ISBNs are distinct, so a book that it lists several
    times never multiplies a rating, and stored, so a book with very many
    ratings is joined by several tasks.
    """
    known = write_once(_books(spark, root).select(plain_isbn(F.col("isbn")).alias("book_isbn"))
                       .where("book_isbn IS NOT NULL").distinct(), "plain-isbns")
    ratings = _ratings(spark, root).select("user_id", "isbn", "rating")
    return ratings.join(known, plain_isbn(F.col("isbn")) == F.col("book_isbn"), "left")


RESOLVED_BOOK_RATINGS_SQL = r"""
WITH plain AS (SELECT DISTINCT isbn, regexp_replace(upper(regexp_replace(isbn,
                 '[\s\x0B\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}-]', '', 'g')), '^ISBN', '') AS plain
               FROM (SELECT isbn FROM books UNION ALL SELECT isbn FROM book_ratings)),
known AS (SELECT DISTINCT plain FROM plain JOIN books USING (isbn) WHERE plain <> '')
SELECT r.user_id, r.isbn, r.rating, known.plain AS book_isbn
FROM book_ratings r LEFT JOIN plain ON plain.isbn = r.isbn LEFT JOIN known ON known.plain = plain.plain
"""


def top_books_by_ratings(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` most-rated ISBNs by row count (not by score), ties to the first ISBN in code-point order.

    Every rating row counts, zeros and unknown books included, as in the
    per-reader counts.
    """
    per_book = R.count_by(_ratings(spark, root).select("isbn"), "isbn", "n_ratings")
    return R.top_k(per_book, "n_ratings", "isbn", k)


TOP_BOOKS_BY_RATINGS_SQL = """
SELECT isbn, count(*)::BIGINT AS n_ratings FROM book_ratings GROUP BY isbn ORDER BY n_ratings DESC, isbn LIMIT 5
"""


def books_read_together(spark: SparkSession, root: str) -> DataFrame:
    """Which books readers of certain other books also read, with how much likelier that makes them."""
    found = found_together(_ratings(spark, root), "user_id", "isbn")
    return found.select(F.col("given").alias("given_isbns"), "isbn", F.col("n_users").alias("n_readers"), "confidence", "lift")
