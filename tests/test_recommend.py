"""Recommendations and predicted ratings against plain Python, and joins whose busiest key holds half of all rows."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ratecraft.operators import recommend as R
from ratecraft.operators import similarity as S
from ratecraft.session import materialize

from helpers import rows

RANDOM = random.Random(4)


def plain_model(rows):
    """Item means, norms and similarities of (user, item, rating) rows."""
    by_item = defaultdict(dict)
    for user, item, rating in rows:
        by_item[item][user] = rating
    mean = {i: sum(r.values()) / len(r) for i, r in by_item.items()}
    norm = {i: math.sqrt(sum((x - mean[i]) ** 2 for x in r.values())) for i, r in by_item.items()}
    sim = {(i, j): sum((by_item[i][u] - mean[i]) * (by_item[j][u] - mean[j]) for u in by_item[i].keys() & by_item[j].keys()) / norm[i] / norm[j]
           for i in by_item for j in by_item if i != j and norm[i] and norm[j]}
    return mean, sim


@pytest.fixture(scope="module")
def ratings():
    """Made-up ratings: 60 users, 25 items, and one item that everybody rated."""
    pairs = {(u, RANDOM.randrange(25)) for u in range(60) for _ in range(6)} | {(u, 3) for u in range(60)}
    return [(u, i, float(RANDOM.randint(1, 5))) for u, i in sorted(pairs)]


def test_recommendations_equal_a_plain_version(spark, ratings):
    df = materialize(spark.createDataFrame(ratings, "user_id long, song_id long, rating double"))
    mean, sim = plain_model(ratings)
    near = {i: sorted((-round(s, 9), j) for (a, j), s in sim.items() if a == i and round(s, 9) > 0)[:4] for i in mean}
    score = defaultdict(float)
    for user, item, rating in ratings:
        for _, other in near[item]:
            score[user, other] += sim[item, other] * (rating - mean[item])
    rated = {(u, i) for u, i, _ in ratings}
    expected = []
    for user in range(60):
        mine = sorted((-round(s, 9), i) for (u, i), s in score.items() if u == user and (u, i) not in rated and round(s, 9) > 0)
        expected += [(user, rank, i, -s) for rank, (s, i) in enumerate(mine[:3], 1)]
    got = sorted((*r[:3], round(r[3], 9)) for r in R.recommend(df, neighbours=4, k=3).collect())
    assert len(got) > 60 and got == expected


def test_predictions_equal_a_plain_version(spark, ratings):
    test = [r for i, r in enumerate(ratings) if i % 5 == 0] + [(1, 99, 4.0), (77, 3, 2.0)]
    train = [r for i, r in enumerate(ratings) if i % 5]
    schema = "user_id long, song_id long, rating double"
    got = R.predict_ratings(materialize(spark.createDataFrame(train, schema)), materialize(spark.createDataFrame(test, schema)))
    mean, sim = plain_model(train)
    expected = {}
    for user, item, _ in test:
        if item in mean:
            votes = [(sim[i, item], r - mean[i]) for u, i, r in train if u == user and abs(sim.get((i, item), 0)) >= 1e-6]
            expected[user, item] = mean[item] + (sum(s * d for s, d in votes) / sum(abs(s) for s, _ in votes) if votes else 0)
    assert {(r.user_id, r.song_id): pytest.approx(r.predicted, abs=1e-9) for r in got.collect()} == expected
    assert (77, 3) in expected and (1, 99) not in expected


@pytest.fixture
def small_splits(spark):
    """No broadcasts, and partitions that count as skewed from a few kilobytes on."""
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    before = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def largest_share(df) -> float:
    """Share of the rows that the busiest partition holds, with all columns read."""
    sizes = [r["n"] for r in df.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n"), F.max(F.struct("*"))).collect()]
    return max(sizes) / sum(sizes)


def test_a_hot_item_is_normalised_by_several_tasks(spark, small_splits):
    ids = spark.range(0, 60_000, numPartitions=16)
    hot = F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id") % 999)
    df = materialize(ids.select(F.col("id").alias("user_id"), hot.cast("long").alias("song_id"), (F.col("id") % 5 + 1.0).alias("rating")))
    assert largest_share(S.normalize(df)) < 0.3


def test_a_hot_user_is_paired_by_several_tasks(spark, small_splits):
    ids = spark.range(0, 20_000, numPartitions=16)
    hot = F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id") % 4999)
    norm = materialize(ids.select(hot.cast("long").alias("user_id"), F.col("id").alias("song_id"), F.rand(1).alias("z")))
    pairs = S.co_rated_pairs(norm.where("user_id <> 7 or song_id < 600"), block_items=50)
    assert largest_share(pairs) < 0.3


def test_votes_are_added_up_where_they_form(spark, monkeypatch):
    ratings = spark.range(300).selectExpr("id % 30 AS user_id", "(id % 30 + 3 * (id DIV 30)) % 40 AS song_id", "1.0D + id * id % 7 AS rating")
    found = R.recommend(ratings)
    expected = rows(found)
    assert expected and "hashpartitioning(user_id#" not in found._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(R, "RATINGS_PER_TASK", 10)
    assert rows(R.recommend(ratings)) == expected


def test_predictions_are_made_where_similarities_are_summed(spark):
    # Pairs that only later ratings form, as of songs 5 and 6, have no similarity.
    train = spark.createDataFrame([(1, 5, 4.0), (1, 7, 2.0), (2, 5, 2.0), (2, 7, 5.0), (3, 7, 1.0), (4, 6, 3.0), (4, 8, 1.0)], "user_id long, song_id long, rating double")
    test = spark.createDataFrame([(3, 5, 1.0), (3, 6, 2.0), (9, 5, 3.0)], "user_id long, song_id long, rating double")
    found = R.predict_ratings(train, test)
    got = {(r["user_id"], r["song_id"]): r["predicted"] for r in found.collect()}
    # The similarity of songs 5 and 7 is negative, and listener 3 rated song 7 by 5/3 below its mean.
    assert got == {(3, 5): pytest.approx(3 + 5 / 3), (3, 6): 3.0, (9, 5): 3.0}
    assert "hashpartitioning(song_id_a" not in found._jdf.queryExecution().executedPlan().toString()
