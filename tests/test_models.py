"""Fitted models and frequent sets against plain Python versions over the same rows."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ratecraft.functions.text import STOP_WORDS
from ratecraft.operators.smoothing import SMOOTHINGS, smoothing_choice
from ratecraft.operators.together import found_together
from ratecraft.plans import books, reviews
from ratecraft.sources.tables import read_table

RATINGS = "user_id long, song_id long, rating double"


def exact_scores(ratings, penalty=5.0):
    """Overall mean plus item effect at the minimum, by one linear system over all effects."""
    users, songs = ({x: i for i, x in enumerate(sorted({r[k] for r in ratings}))} for k in (0, 1))
    u, s, v = np.array([users[r[0]] for r in ratings]), np.array([songs[r[1]] for r in ratings]), np.array([r[2] for r in ratings])
    n, mean = len(users), v.mean()
    met = np.zeros((n, len(songs)))
    met[u, s] = 1
    system = np.block([[np.diag(met.sum(1)), met], [met.T, np.diag(met.sum(0))]]) + penalty * np.eye(n + len(songs))
    right = np.concatenate([np.bincount(u, v - mean, n), np.bincount(s, v - mean, len(songs))])
    return {x: mean + e for x, e in zip(songs, np.linalg.solve(system, right)[n:])}


def loss(u, s, v, p, q, penalty=0.1):
    return float((((v - (p[u] * q[s]).sum(1)) ** 2) + penalty * ((p[u] ** 2).sum(1) + (q[s] ** 2).sum(1))).sum())


def best_loss(u, s, v, rank=10, penalty=0.1, rounds=300):
    """Lowest loss of alternating least squares from three random starts."""
    def solved(own, other, factors, count):
        met = defaultdict(list)
        for i, o in enumerate(own):
            met[o].append(i)
        out = np.zeros((count, rank))
        for o, at in met.items():
            x = factors[other[at]]
            out[o] = np.linalg.solve(x.T @ x + penalty * len(at) * np.eye(rank), x.T @ v[at])
        return out

    found = []
    for seed in range(3):
        q = np.abs(np.random.default_rng(seed).normal(size=(s.max() + 1, rank)))
        for _ in range(rounds):
            p = solved(u, s, q, u.max() + 1)
            q = solved(s, u, p, s.max() + 1)
        found.append(loss(u, s, v, p, q))
    return min(found)


def rules(pairs, least_users=10, least_share=1 / 200):
    """Every frequent set, found by joining smaller ones."""
    readers = defaultdict(set)
    for user, item in pairs:
        readers[item].add(user)
    users = len({u for u, _ in pairs})
    enough = lambda who: len(who) >= least_users and len(who) >= users * least_share
    single = {(i,): who for i, who in readers.items() if enough(who)}
    found, sets = dict(single), single
    while sets:
        sets = {(*a, b): both for a, who in sets.items() for (b,), more in single.items() if a[-1] < b and enough(both := who & more)}
        found |= sets
    return {(rest, i): (len(who), len(who) / len(found[rest]), len(who) / len(found[rest]) / (len(readers[i]) / users))
            for items, who in found.items() if len(items) > 1 for i in items for rest in [tuple(x for x in items if x != i)]}


def test_books_read_together_are_all_frequent_sets(spark, tables):
    expected = rules([(r.user_id, r.isbn) for r in read_table(spark, tables, "book_ratings").collect()])
    got = {(tuple(r.given_isbns), r.isbn): (r.n_readers, r.confidence, r.lift) for r in books.books_read_together(spark, tables).collect()}
    assert got.keys() == expected.keys() and all(got[k] == pytest.approx(expected[k]) for k in got)


def test_sets_of_three_and_the_least_number_of_users(spark):
    """Made-up readers: exactly ten read a, b and c, nine of them d; rows repeat."""
    pairs = [(u, i) for u in range(10) for i in "abc"] * 2 + [(u, "d") for u in range(9)] + [(u, "a") for u in range(20, 50)] + [(99, "z")]
    data = spark.createDataFrame(pairs, "user long, item string")
    got = {(tuple(r.given), r.item): (r.n_users, r.confidence, r.lift) for r in found_together(data, "user", "item").collect()}
    expected = rules(pairs)
    assert len(got) == 9 and got.keys() == expected.keys() and all(got[k] == pytest.approx(expected[k]) for k in got)
    assert found_together(data.limit(0), "user", "item").count() == found_together(data.where("user > 90"), "user", "item").count() == 0


def validated(train, test):
    words = lambda text: [w for w in re.sub("[^A-Za-z]+", " ", text or "").lower().split() if len(w) > 2 and w not in STOP_WORDS]
    train, test = ([(i, c, words(t)) for i, c, t in rows] for rows in (train, test))

    def right(fit, rows, s):
        docs, counts = Counter(c for _, c, _ in fit), [Counter(w for _, c, t in fit if c == k for w in t) for k in (0, 1)]
        terms = set(counts[0]) | set(counts[1])
        score = lambda t, c: math.log((docs[c] + s) / (len(fit) + 2 * s)) + sum(math.log((counts[c][w] + s) / (counts[c].total() + s * len(terms))) for w in t if w in terms)
        return sum((score(t, 1) - score(t, 0) > 1e-9) == c for _, c, t in rows)

    correct = {s: sum(right([x for x in train if x[0] % 5 != f], [x for x in train if x[0] % 5 == f], s) for f in range(5)) for s in SMOOTHINGS}
    best = max(SMOOTHINGS, key=lambda s: (correct[s], -s))
    return [(s, correct[s], s == best, right(train, test, s) / len(test) if s == best and test else None) for s in SMOOTHINGS]


def test_smoothing_is_chosen_by_cross_validation(spark, tables):
    rows = read_table(spark, tables, "reviews").collect()
    of = lambda split: [(r.doc_id, r.label, r.text) for r in rows if r.split == split]
    assert [tuple(r) for r in reviews.nb_smoothing_choice(spark, tables).orderBy("smoothing").collect()] == validated(of("train"), of("test"))


def test_smoothing_of_few_lines(spark):
    """Made-up lines: blank ones, a class that one fold alone holds, and no test lines."""
    lines = [(0, 1, "good film"), (1, 0, ""), (2, 0, None), (3, 0, "bad film"), (-4, 1, "film")]
    data = spark.createDataFrame(lines, "doc_id long, label int, text string")
    assert [tuple(r) for r in smoothing_choice(data, data.limit(0)).orderBy("smoothing").collect()] == validated(lines, [])
