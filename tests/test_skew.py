"""Hot keys: one listener with a third of all rows and one song rated by everyone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ratecraft.operators import similarity as S
from ratecraft.operators.current import current_ratings
from ratecraft.sources.tables import SONG_RATINGS

from helpers import rows
from test_similarity import brute_force


def skewed_log(spark):
    # Made-up log: listener 1 rates 150 songs; 100 other listeners rate three songs each,
    # and every listener rates song 7.
    t0 = dt.datetime(2026, 2, 1)
    data = [(1, s, float(1 + s % 5), t0, t0) for s in range(1, 151)]
    for u in range(2, 102):
        for s in (7, 150 + u, 151 + u):
            data.append((u, s, float(1 + (u * s) % 5), t0, t0))
    return spark.createDataFrame(data, SONG_RATINGS)


def test_hot_listener_is_split_and_exact(spark):
    cur = current_ratings(skewed_log(spark))
    local = [(r["user_id"], r["song_id"], r["rating"]) for r in cur.collect()]
    _, expected = brute_force(local)
    for block in (8, 2048):
        got = S.item_similarity(cur, block_items=block)
        assert rows(got, 9) == rows([(a, b, n, s) for (a, b), (n, s) in expected.items()], 9)


def test_salted_join_meets_every_combination_once(spark):
    cur = current_ratings(skewed_log(spark)).select("user_id", "song_id")
    counts = S.items_per_user(cur, "user_id", 1, "_n")
    left = cur.select("user_id", F.col("song_id").alias("a"))
    right = cur.select("user_id", F.col("song_id").alias("b"))
    joined = S.salted_user_join(left, right, counts, "user_id", "a", "b", block_items=8)
    per_user = {r["user_id"]: r["n"] for r in counts.select("user_id", F.col("_n").alias("n")).collect()}
    got = {r["user_id"]: r["c"] for r in joined.groupBy("user_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    assert got == {u: n * n for u, n in per_user.items()}
    assert joined.groupBy("user_id", "a", "b").count().where("count > 1").count() == 0


def test_top_partners_of_a_hub_song(spark):
    cur = current_ratings(skewed_log(spark))
    sim = S.item_similarity(cur)
    top = S.top_partners(sim, "song_id", 10).where("song_id = 7")
    assert top.count() == 10
    assert [r["rank"] for r in top.orderBy("rank").collect()] == list(range(1, 11))


def test_a_user_join_gets_more_tasks_for_more_pairs(spark, monkeypatch):
    ratings = spark.range(400).selectExpr("id % 10 AS user_id", "id AS song_id", "1.0D AS z")
    monkeypatch.setattr(S, "PAIRS_PER_TASK", 500)
    pairs = S.co_rated_pairs(ratings)
    assert pairs.rdd.getNumPartitions() == 16  # ten users of 40 songs: 8,000 combinations
    assert pairs.count() == 10 * 40 * 39 // 2


def test_pairs_are_summed_where_their_lists_arrive(spark):
    ratings = spark.range(1200).selectExpr("id % 4 AS user_id", "id DIV 4 AS song_id", "1.0D + (id * id) % 5 AS rating")
    sim = S.item_similarity(ratings)
    assert sim.count() == 300 * 299 // 2
    assert sim.where("n_users <> 4").isEmpty()
    plan = sim._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(song_id_a" not in plan  # no shuffle with a row per pair


def test_rare_pairs_are_dropped_where_they_are_summed(spark):
    ratings = spark.sql("SELECT u AS user_id, s AS song_id, 1.0D + (u * s) % 5 AS rating FROM (SELECT explode(sequence(1, 3)) AS u) "
                        "LATERAL VIEW explode(sequence(1, 10 * u)) AS s")
    sim = S.item_similarity(ratings, min_users=2)
    assert sim.count() == 20 * 19 // 2  # two or more users have the first twenty songs
    assert "hashpartitioning(song_id_a" not in sim._jdf.queryExecution().executedPlan().toString()


def test_pairs_of_text_ids_are_summed_in_code_point_order(spark):
    ratings = spark.range(60).selectExpr("id % 2 AS user_id", "concat(if(id % 3 = 0, 'x', 'X'), id DIV 2) AS isbn", "1 + id % 5 AS rating")
    ratings = ratings.unionByName(ratings.selectExpr("user_id + 2 AS user_id", "isbn", "rating"))
    sim = S.item_similarity(ratings, "user_id", "isbn")
    assert sim.count() == sim.where("isbn_a < isbn_b AND n_users >= 2").count() > 0
    assert "hashpartitioning(isbn_a" not in sim._jdf.queryExecution().executedPlan().toString()


def test_lists_of_pairs_form_where_their_users_arrive(spark):
    norm = spark.range(60).selectExpr("id % 3 AS user_id", "id DIV 3 AS song_id", "id + 0.5D AS z")
    lists = S.pair_lists(norm, 3)
    assert lists.count() == 20 * 19 // 2
    for row in lists.collect():
        assert [tuple(r) for r in row["ratings"]] == [(u, 3 * row["song_id_a"] + u + 0.5, 3 * row["song_id_b"] + u + 0.5) for u in range(3)]
        assert row["song_id_a"] < row["song_id_b"]
    assert "hashpartitioning(song_id_a" not in lists._jdf.queryExecution().executedPlan().toString()


def test_sampled_pairs_are_summed_where_their_lists_arrive(spark):
    norm = spark.range(60).selectExpr("id % 3 AS user_id", "id DIV 3 AS song_id", "0.5D AS z")
    sampled = S.sampled_similarity(norm)
    assert {tuple(r)[2:] for r in sampled.collect()} == {(3, 3.0, 0.75)}
    assert sampled.count() == 20 * 19 // 2
    assert "hashpartitioning(song_id_a" not in sampled._jdf.queryExecution().executedPlan().toString()


def test_only_pairs_with_a_changed_item_form(spark):
    # Made-up ratings: every fifth song of each listener has changed.
    data = [(u, s, s % 5 == 0) for u in range(1, 5) for s in range(u, 12 * u)]
    expected = [(u, a, b) for u, a, x in data for v, b, y in data if u == v and a < b and (x or y)]
    ratings = spark.createDataFrame(data, "user_id long, song_id long, new boolean")
    for groups in (1, 4):
        pairs = S.grouped_pairs(ratings, groups, ["new"], lambda x, y: [], changed="new")
        assert rows(pairs.select("user_id", F.least("_x", "_y"), F.greatest("_x", "_y"))) == rows(expected)
