"""Similarity on hand-built ratings, against brute force, and under salting and sampling."""

from __future__ import annotations

import itertools
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ratecraft.operators import similarity as S
from ratecraft.plans import similarity as SIM

import fixtures as FX
from helpers import rows


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return FX.write_tables(spark, str(tmp_path_factory.mktemp("sim")), {"song_ratings": FX.song_ratings()})


def brute_force(ratings):
    """Mean-centred cosine similarity computed directly in Python."""
    by_item = defaultdict(dict)
    for u, i, r in ratings:
        by_item[i][u] = r
    z = {}
    for i, us in by_item.items():
        m = sum(us.values()) / len(us)
        s = math.sqrt(sum((r - m) ** 2 for r in us.values()))
        for u, r in us.items():
            z[(u, i)] = (r - m) / s if s > 0 else 0.0
    by_user = defaultdict(list)
    for u, i, _ in ratings:
        by_user[u].append(i)
    out = defaultdict(lambda: [0, 0.0])
    for u, items in by_user.items():
        for a, b in itertools.combinations(sorted(items), 2):
            out[(a, b)][0] += 1
            out[(a, b)][1] += z[(u, a)] * z[(u, b)]
    return z, {k: (n, s) for k, (n, s) in out.items()}


def test_known_values(spark, root):
    sim = {(r[0], r[1]): (r[2], round(r[3], 6)) for r in SIM.song_item_similarity(spark, root).collect()}
    assert sim[(10, 20)] == (3, -0.5)
    assert sim[(10, 30)] == (2, 0.0)
    assert sim[(10, 40)] == (2, 0.5)
    assert sim[(20, 40)] == (1, -0.5)
    z = {(r[0], r[1]): round(r[2], 6) for r in SIM.normalized_song_ratings(spark, root).collect()}
    assert [z[(u, 10)] for u in (1, 2, 3, 4)] == [0.707107, 0.0, -0.707107, 0.0]
    assert z[(1, 30)] == z[(2, 30)] == z[(5, 50)] == 0.0
    first = {(r[0], r[1]): (r[2], round(r[3], 6)) for r in SIM.song_similarity_first_pairs(spark, root).collect()}
    assert first == {(10, 20): (3, -0.5), (10, 40): (1, 0.0)}


def test_matches_brute_force_and_laws(spark, tables):
    cur = SIM.current_song_ratings(spark, tables)
    local = [(r[0], r[1], r[2]) for r in cur.collect()]
    z_exp, sim_exp = brute_force(local)
    z = SIM.normalized_song_ratings(spark, tables)
    assert rows(z, 9) == rows([(u, i, v) for (u, i), v in z_exp.items()], 9)
    per_song = z.groupBy("song_id").agg(F.sum("z").alias("s"), F.sum(F.col("z") * F.col("z")).alias("q")).collect()
    for r in per_song:
        assert abs(r["s"]) < 1e-9 and (abs(r["q"] - 1) < 1e-9 or abs(r["q"]) < 1e-12)
    sim = SIM.song_item_similarity(spark, tables)
    assert rows(sim, 9) == rows([(a, b, n, s) for (a, b), (n, s) in sim_exp.items()], 9)
    assert sim.where("similarity < -1 OR similarity > 1").count() == 0


def test_salted_blocks_give_the_same_pairs(spark, tables):
    norm = SIM.normalized_song_ratings(spark, tables)
    plain = S.co_rated_pairs(norm)
    salted = S.co_rated_pairs(norm, block_items=3)
    assert rows(salted) == rows(plain)


def test_top_partners(spark, root):
    top = [tuple(r) for r in SIM.top_similar_songs(spark, root, k=2).where("song_id = 10").orderBy("rank").collect()]
    assert [(t[1], t[2]) for t in top] == [(1, 40), (2, 30)]


def test_sampling_with_room_for_all_pairs_is_exact(spark, tables):
    norm = SIM.normalized_song_ratings(spark, tables)
    est = S.sampled_similarity(norm, pair_budget=10 ** 6).select(
        "song_id_a", "song_id_b", F.col("n_sampled"), "est_n_users", "est_similarity")
    exact = SIM.song_item_similarity(spark, tables)
    assert rows(est.select("song_id_a", "song_id_b", "n_sampled", "est_similarity"), 9) == rows(exact.select(
        "song_a", "song_b", "n_users", "similarity"), 9)


def test_sampling_keeps_heavy_users_linear(spark, tables):
    norm = SIM.normalized_song_ratings(spark, tables)
    budget = 4
    est = S.sampled_similarity(norm, pair_budget=budget)
    sampled_rows = est.agg(F.sum("n_sampled")).first()[0]
    exact_rows = S.co_rated_pairs(norm).count()
    assert sampled_rows < exact_rows
    # Every estimate is a pair that really shares a listener.
    exact_keys = SIM.song_item_similarity(spark, tables).select(
        F.col("song_a").alias("song_id_a"), F.col("song_b").alias("song_id_b"))
    assert est.join(exact_keys, ["song_id_a", "song_id_b"], "left_anti").count() == 0


def test_book_similarity_uses_text_ids(spark, tables):
    sim = SIM.book_item_similarity(spark, tables)
    assert sim.schema["isbn_a"].dataType.simpleString() == "string"
    assert sim.where("isbn_a >= isbn_b").count() == 0


def test_sampled_estimates_are_unbiased_on_average(spark, tables):
    norm = SIM.normalized_song_ratings(spark, tables)
    exact = S.co_rated_pairs(norm).count()
    ratios = []
    for seed in range(6):
        est = S.sampled_similarity(norm, pair_budget=16, seed=seed)
        total, sampled = est.agg(F.sum("est_n_users"), F.sum("n_sampled")).first()
        assert sampled < exact
        ratios.append(total / exact)
    # Sampling is decided by a seeded hash, so these ratios are reproducible.
    assert abs(sum(ratios) / len(ratios) - 1) < 0.03
    assert all(abs(r - 1) < 0.1 for r in ratios)
