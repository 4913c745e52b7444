"""Smaller operators: positional zip, list round trips, grouped idf, rebalancing, whole-file corpus."""

from __future__ import annotations

import os

import pytest

from ratecraft.operators import multinomial as MN
from ratecraft.operators import reports as R
from ratecraft.operators import similarity as S
from ratecraft.plans import similarity as SIM
from ratecraft.sources import corpus as C
from ratecraft.sources.tables import read_table

from helpers import rows, rows_close


def test_lists_explode_back_to_rows(spark, tables):
    lists = SIM.song_rating_lists(spark, tables)
    flat = S.explode_lists(lists, "song_id", "raters").select("user_id", "song_id", "rating")
    assert rows(flat) == rows(SIM.current_song_ratings(spark, tables).select("user_id", "song_id", "rating"))


@pytest.mark.parametrize("rows_per_piece", [1, 7, 100_000])
def test_list_pieces_keep_every_element(spark, rows_per_piece):
    """Made-up rows: 500 of one key, repeated ones among them, and one of another."""
    df = spark.createDataFrame([(1, i % 490, i / 7) for i in range(500)] + [(2, 5, 0.5)], "song_id long, user_id long, z double")
    lists = S.list_pieces(df, ["song_id"], ["user_id", "z"], "raters", rows_per_piece)
    assert rows(S.explode_lists(lists, "song_id", "raters")) == rows(df.select("song_id", "user_id", "z"))
    assert lists.selectExpr("max(size(raters))").first()[0] <= max(500 if rows_per_piece > 500 else 0, 4 * rows_per_piece + 4)


def test_grouped_idf(spark, tables):
    docs = read_table(spark, tables, "reviews")
    grouped = MN.idf_weights(docs, "raw", group=("split", "label"))
    one = MN.idf_weights(docs.where("split = 'train' AND label = 1"), "raw")
    mine = grouped.where("split = 'train' AND label = 1").select("term", "df", "idf")
    assert rows(mine) == rows(one)
    weights = MN.tfidf(docs, grouped, "raw", group=("split", "label"))
    assert weights.where("tfidf < 0").count() == 0


def test_rebalance_count(spark, tables):
    df = read_table(spark, tables, "song_ratings")
    assert R.rebalance_count(df, 8).first()["n_rows"] == df.count()


def test_whole_file_documents(spark, tmp_dir):
    os.makedirs(os.path.join(tmp_dir, "test", "pos"))
    with open(os.path.join(tmp_dir, "test", "pos", "1_9.txt"), "w") as fh:
        fh.write("line one\nline two\n")
    with open(os.path.join(tmp_dir, "test", "pos", "2_8.txt"), "w") as fh:
        fh.write("")
    docs = C.read_text_corpus(spark, tmp_dir, unit="file").collect()
    assert [r["text"] for r in docs] == ["line one\nline two\n"]
    assert C.read_lines(spark, os.path.join(tmp_dir, "test", "pos")).count() == 2


def test_results_do_not_depend_on_partitioning(spark, tables):
    from ratecraft.plans import books, reviews
    jobs = [books.avg_rating_by_location, SIM.song_item_similarity, SIM.top_similar_songs,
            reviews.nb_count_test_predictions, reviews.ml_nb_tfidf_vocab_predictions]
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    results = []
    try:
        for n in ("1", "7"):
            spark.conf.set(key, n)
            results.append([job(spark, tables).collect() for job in jobs])
    finally:
        spark.conf.set(key, previous)
    for job, one, seven in zip(jobs, *results):
        assert rows_close(one, seven), job.__name__


def test_heavy_hitters_threshold(spark):
    from ratecraft.operators.approx import heavy_hitters
    # Made-up counts: 1000 rows; song 1 holds exactly 1%, song 2 just under, song 3 a third.
    keys = [1] * 10 + [2] * 9 + [3] * 333 + list(range(100, 748))
    df = spark.createDataFrame([(k,) for k in keys], "song_id long")
    got = sorted(tuple(r) for r in heavy_hitters(df, "song_id", 0.01).collect())
    assert got == [(1, 10), (3, 333)]
