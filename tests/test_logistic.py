"""The logistic classifier against the exact minimum, found by Newton's method over the training lines."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from ratecraft.functions.text import STOP_WORDS
from ratecraft.operators import logistic
from ratecraft.plans import reviews
from ratecraft.sources.tables import read_table


def words(text):
    return Counter(w for w in re.sub("[^A-Za-z]+", " ", text or "").lower().split() if len(w) > 2 and w not in STOP_WORDS)


def exact(train, test, penalty=0.01):
    """Probabilities at the minimum: the weights are a sum of training vectors, so a Newton step solves one equation a line."""
    terms = {t: i for i, t in enumerate(sorted({t for _, text in train for t in words(text)}))}

    def matrix(rows):
        x = np.zeros((len(rows), len(terms)))
        for i, (_, text) in enumerate(rows):
            for t, n in words(text).items():
                if t in terms:
                    x[i, terms[t]] = n
        return x

    x, y, n = matrix(train), np.array([label for label, _ in train]), len(train)
    gram, a = x @ x.T, np.zeros(len(train))  # w = x.T @ a
    loss = lambda a: np.logaddexp(0, (1 - 2 * y) * (gram @ a)).mean() + penalty / 2 * a @ gram @ a
    for _ in range(100):
        p = 1 / (1 + np.exp(-gram @ a))
        residual = (p - y) / n + penalty * a
        step = np.linalg.solve(np.diag(p * (1 - p) / n) @ gram + penalty * np.eye(n), residual)
        size = 1.0
        while loss(a - size * step) > loss(a) and size > 1e-9:
            size /= 2
        a = a - size * step
    return 1 / (1 + np.exp(-matrix(test) @ (x.T @ a)))


def test_probabilities_are_those_of_the_minimum(spark, tables):
    rows = read_table(spark, tables, "reviews").collect()
    test = {r.doc_id: r for r in rows if r.split == "test"}
    expected = exact([(r.label, r.text) for r in rows if r.split == "train"], [(r.label, r.text) for r in test.values()])
    got = {r.doc_id: r for r in reviews.review_logistic_predictions(spark, tables).collect()}
    assert got.keys() == test.keys()
    for (i, row), p in zip(test.items(), expected):
        assert abs(got[i].probability - p) < 0.01 and got[i].label == row.label
        assert got[i].prediction == (got[i].probability > 0.5)
        assert words(row.text) or got[i].probability == 0.5


def test_few_and_constant_training_lines(spark):
    """Made-up lines: a term in every line still counts, and one class alone can be learned."""
    schema = "doc_id long, label int, text string"
    test = spark.createDataFrame([(1, 0, "good film"), (2, 1, None), (3, 1, "unheard"), (4, 1, "bad bad")], schema)
    for lines in ([(1, "good film")], [(0, "good")] * 3, [(1, "good film"), (0, "good bad")], [(1, "good film"), (1, "good film"), (0, "film bad bad")]):
        train = spark.createDataFrame([(i, *line) for i, line in enumerate(lines)], schema)
        got = [r.probability for r in logistic.classify(train, test).orderBy("doc_id").collect()]
        assert np.allclose(got, exact(lines, [(0, "good film"), (1, None), (1, "unheard"), (1, "bad bad")]), atol=0.01)
    for none in (test.limit(0), test.where("doc_id = 2")):
        assert {tuple(r)[2:] for r in logistic.classify(none, test).collect()} == {(0.5, 0)}
