"""Small hand-built tables with known answers.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from ratecraft.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 1, 1)

BOOK_RATINGS = [("1", "0001", 0), ("1", "000X", 8), ("2", "0001", 5), ("2", "0003", 0), ("3", "0001", 10),
                ("3", "9999", 8), ("3", "0003", 1), ("4", "000X", 7), ("10", "0003", 5)]
BOOK_USERS = [("1", "avon, north, utopia", None), ("2", "avon, north, utopia", 31),
              ("3", "avon, south, utopia", 45), ("4", "brook; east, utopia", None), ("5", "cove, west, utopia", 22)]
BOOKS = [("0001", "Plain Title", "Ada", 1999, "P"), ("000X", "Salt &amp; Stone", "Bo", 2001, "Q"),
         ("0003", "The ISBN Handbook", "Ada", 0, None)]

# (user, song, rating); each row is rated and logged at a distinct time.
SONG_RATING_ROWS = [(1, 10, 5.0), (1, 20, 3.0), (1, 30, 4.0), (2, 10, 3.0), (2, 20, 1.0), (2, 30, 4.0),
                    (3, 10, 1.0), (3, 20, 5.0), (3, 40, 2.0), (4, 10, 3.0), (4, 40, 4.0), (5, 50, 1.0)]
SONG_ATTRIBUTES = [(10, 100, 7, 1), (20, 100, 7, 1), (30, 101, 8, 2), (40, 102, 9, 3), (60, 101, 8, 2)]

REVIEWS = [(1, "train/pos/1_9.txt", 1, "train", 1, "Great film, great cast."),
           (2, "train/pos/2_8.txt", 1, "train", 1, "A well-made story"),
           (3, "train/neg/3_2.txt", 1, "train", 0, "Dull film. Bad, bad plot"),
           (4, "test/pos/4_9.txt", 1, "test", 1, "The great story!"),
           (5, "test/neg/5_1.txt", 1, "test", 0, "bad dull cast"),
           (6, "test/neg/6_3.txt", 1, "test", 0, "it is"),
           (7, "test/pos/7_7.txt", 1, "test", 1, "great great zebra")]


def song_ratings():
    return [(u, s, r, T0 + dt.timedelta(minutes=i), T0 + dt.timedelta(minutes=i, seconds=5))
            for i, (u, s, r) in enumerate(SONG_RATING_ROWS)]


def write_tables(spark: SparkSession, root: str, tables: dict[str, list]) -> str:
    """Writes the given tables as ``<root>/<name>.parquet`` with their declared schemas."""
    os.makedirs(root, exist_ok=True)
    for name, data in tables.items():
        spark.createDataFrame(data, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            f"{root}/{name}.parquet")
    return root
