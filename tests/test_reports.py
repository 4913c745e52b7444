"""Book and song reports on hand-built tables with known answers."""

from __future__ import annotations

import pytest

from ratecraft.plans import books as B
from ratecraft.plans import songs as SG

import fixtures as FX


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return FX.write_tables(spark, str(tmp_path_factory.mktemp("reports")), {
        "book_ratings": FX.BOOK_RATINGS, "book_users": FX.BOOK_USERS, "books": FX.BOOKS,
        "song_ratings": FX.song_ratings(), "song_attributes": FX.SONG_ATTRIBUTES})


def test_book_counts(spark, root):
    assert [tuple(r) for r in B.book_rating_summary(spark, root).collect()] == [(9, 7)]
    hist = dict(tuple(r) for r in B.book_explicit_rating_histogram(spark, root).collect())
    assert hist == {1: 1, 5: 2, 7: 1, 8: 2, 10: 1}
    assert sum(hist.values()) == 7


def test_location_means_round_half_up(spark, root):
    got = dict(tuple(r) for r in B.avg_rating_by_location(spark, root).collect())
    assert got == {"avon, north, utopia": 3.25, "avon, south, utopia": 6.333, "brook; east, utopia": 7.0}
    top = [tuple(r) for r in B.top_location_by_ratings(spark, root).collect()]
    assert top == [("avon, north, utopia", 4)]


def test_half_up_on_exact_halves(spark):
    from pyspark.sql import functions as F
    from ratecraft.functions.numeric import round_ratio_half_up
    df = spark.createDataFrame([(323, 80), (1, 8), (5, 2000), (2, 3)], "s long, n long")
    got = [r[0] for r in df.select(round_ratio_half_up(F.col("s"), F.col("n"))).collect()]
    assert got == [4.038, 0.125, 0.003, 0.667]


def test_author_and_user_order(spark, root):
    assert [tuple(r) for r in B.ratings_per_author_sorted(spark, root).collect()] == [("Ada", 6), ("Bo", 2)]
    assert [tuple(r) for r in B.first_users_by_id_text(spark, root).collect()] == \
        [("1", 2), ("10", 1), ("2", 2), ("3", 3), ("4", 1)]


def test_orphans(spark, root):
    got = sorted(tuple(r) for r in B.book_rating_orphans(spark, root).collect())
    assert got == [("10", "0003", 5, True, False), ("3", "9999", 8, False, True)]


def test_song_reports(spark, root):
    assert dict(tuple(r) for r in SG.song_rating_histogram(spark, root).collect()) == \
        {1.0: 3, 2.0: 1, 3.0: 3, 4.0: 3, 5.0: 2}
    assert [tuple(r) for r in SG.top_genres_by_songs(spark, root).collect()] == [(1, 2), (2, 2), (3, 1)]
    assert [tuple(r) for r in SG.top_genres_by_ratings(spark, root).collect()] == [(1, 7), (2, 2), (3, 2)]
    assert [tuple(r) for r in SG.top_songs_by_ratings(spark, root).collect()] == \
        [(10, 4), (20, 3), (30, 2), (40, 2), (50, 1)]


def test_isbns_meet_however_they_are_typed(spark, tmp_dir):
    """Made-up ISBNs in several spellings; a book listed twice must not double its ratings."""
    typed = ["0-306-40615-x", " 030640615X\u3000", "isbn 030640615X", "ISBN\u00a0030640615x", "30640615X", "ISBNISBN030640615X", "", " - ", "ISBN", "030640615\u0131", "030640615X", "030640615X"]
    FX.write_tables(spark, tmp_dir, {"books": [(i, None, None, None, None) for i in ["030640615X", "03064-0615x", "isbn", " "]], "book_ratings": [("1", i, None) for i in typed]})
    got = B.resolved_book_ratings(spark, tmp_dir).collect()
    found = {0, 1, 2, 3, 10, 11}
    assert sorted((r.isbn, r.book_isbn or "") for r in got) == sorted((t, "030640615X" if i in found else "") for i, t in enumerate(typed))
