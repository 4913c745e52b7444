"""Declared schemas and readers for the raw tables.

Every job reads its input through :func:`read_table`, which applies the schema
declared here instead of trusting whatever the files carry.  Tables live as
``<root>/<name>.parquet`` (a file or a folder of part files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SONG_RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("song_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.TimestampNTZType()),
    T.StructField("logged_at", T.TimestampNTZType()),
])

SONG_ATTRIBUTES = T.StructType([
    T.StructField("song_id", T.LongType()),
    T.StructField("album_id", T.LongType()),
    T.StructField("artist_id", T.LongType()),
    T.StructField("genre_id", T.IntegerType()),
])

BOOK_USERS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("age", T.IntegerType()),
])

BOOKS = T.StructType([
    T.StructField("isbn", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("year_published", T.IntegerType()),
    T.StructField("publisher", T.StringType()),
])

BOOK_RATINGS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("isbn", T.StringType()),
    T.StructField("rating", T.IntegerType()),
])

REVIEWS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("split", T.StringType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("text", T.StringType()),
])

LANDING_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

REVIEW_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("content", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "song_ratings": SONG_RATINGS,
    "song_attributes": SONG_ATTRIBUTES,
    "book_users": BOOK_USERS,
    "books": BOOKS,
    "book_ratings": BOOK_RATINGS,
    "reviews": REVIEWS,
    "landing_lines": LANDING_LINES,
    "review_files": REVIEW_FILES,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads table ``name`` from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
