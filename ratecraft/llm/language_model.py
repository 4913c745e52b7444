"""Scores texts by masked pseudo-likelihood under a small bidirectional window network.

The network predicts each word from the two words before and the two after
it. Words are numbered by frequency; the prediction first names the word's
group and then its place in the group, so a step costs two small softmaxes.
Rarer words share numbers; within a shared number, each word has the share
that it has in the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.storage import stored
from ratecraft.llm.words import PUNCTUATION, find_words, slices

#: Frequent words with an own number, by groups and places; all others share the last numbers by hash.
GROUPS, PLACES, SHARED = 32, 32, 64
SIZE = 12
WINDOW = (-2, -1, 1, 2)
VOCABULARY = GROUPS * PLACES
#: Words of one gradient step.
STEP_WORDS = 2048
#: Parameters that are averaged together, and partial means that one task combines.
PIECE, FAN_IN = 4096, 64


class WindowNetwork:
    """Word vectors for each window position, a hidden layer, and the two softmaxes, in one parameter vector."""

    shapes = {"vectors": (len(WINDOW), VOCABULARY + 1, SIZE), "hidden": (SIZE,), "group": (SIZE + 1, GROUPS), "place": (GROUPS, PLACES), "inner": (SIZE, PLACES)}

    def __init__(self, values: np.ndarray | None = None):
        sizes = [int(np.prod(s)) for s in self.shapes.values()]
        if values is None:
            values = np.random.default_rng(7).normal(0, 0.1, sum(sizes))
        self.values = np.array(values, np.float32)
        for (name, shape), part in zip(self.shapes.items(), np.split(self.values, np.cumsum(sizes)[:-1])):
            setattr(self, name, part.reshape(shape))

    def forward(self, context: np.ndarray, word: np.ndarray):
        """Log-probability of each word in its context, with what a gradient step needs."""
        total = self.hidden + sum(self.vectors[k][context[k]] for k in range(len(WINDOW)))
        hidden = np.tanh(total)
        group, place = np.divmod(word, PLACES)

        def normal(x):
            np.exp(np.clip(x, -40, 40, out=x), out=x)
            x /= x.sum(1, keepdims=True)
            return x

        groups = normal(hidden @ self.group[:-1] + self.group[-1])
        places = normal(hidden @ self.inner + self.place[group])
        rows = np.arange(len(word))
        return np.log(groups[rows, group] + 1e-12) + np.log(places[rows, place] + 1e-12), (hidden, groups, places, group, place)

    def step(self, context: np.ndarray, word: np.ndarray, rate: float) -> None:
        """One gradient step on the mean log-probability."""
        _, (hidden, groups, places, group, place) = self.forward(context, word)
        rows, rate = np.arange(len(word)), np.float32(rate)
        groups[rows, group] -= 1
        places[rows, place] -= 1
        back = (groups @ self.group[:-1].T + places @ self.inner.T) * (1 - hidden**2)
        scale = rate / len(word)
        self.group[:-1] -= scale * 8 * (hidden.T @ groups)
        self.group[-1] -= scale * 8 * groups.sum(0)
        self.inner -= scale * 8 * (hidden.T @ places)
        member = np.zeros((len(word), GROUPS), np.float32)
        member[rows, group] = 1
        self.place -= scale * 8 * (member.T @ places)
        self.hidden -= scale * back.sum(0)
        back *= -scale * 32
        for k in range(len(WINDOW)):
            np.add.at(self.vectors[k].reshape(-1), (context[k][:, None] * SIZE + np.arange(SIZE)).reshape(-1), back.reshape(-1))


def _numbers(hashes: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word stands among the sorted known ones, and whether it is one of them."""
    at = np.minimum(np.searchsorted(known, hashes), max(0, len(known) - 1))
    return at, known[at] == hashes if len(known) else np.zeros(len(at), bool)


def _windows(column: pa.Array, known: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of all words, of their neighbours at each window position, and where each text's words begin."""
    words = find_words(column, PUNCTUATION)
    at, hit = _numbers(words.hashes, known)
    word = np.where(hit, number[at] if len(known) else 0, VOCABULARY - SHARED + (words.hashes % np.uint64(SHARED)).astype(np.int64)).astype(np.int64)
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    context = np.full((len(WINDOW), len(word)), VOCABULARY)
    for k, shift in enumerate(WINDOW):
        to, of = (slice(-shift, None), slice(None, shift)) if shift < 0 else (slice(None, -shift), slice(shift, None))
        context[k][to] = np.where(text[to] == text[of], word[of], VOCABULARY)
    return word, context, words.first


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        word, count = np.unique(find_words(batch.column("text"), PUNCTUATION).hashes, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(count)], ["word", "count"])


def _fit(batches: Iterator[pa.RecordBatch], start, known: np.ndarray, number: np.ndarray, rate: float) -> Iterator[pa.RecordBatch]:
    """Trains on all of a partition's texts and returns the parameters in pieces, weighted by words."""
    network, seen = WindowNetwork(start.value), 0
    for batch in slices(batches, "text"):
        word, context, _ = _windows(batch.column("text"), known, number)
        seen += len(word)
        for i in range(0, len(word), STEP_WORDS):
            network.step(context[:, i : i + STEP_WORDS], word[i : i + STEP_WORDS], rate)
    if seen:
        parts = [p.tobytes() for p in np.split(network.values, range(PIECE, len(network.values), PIECE))]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array([float(seen)] * len(parts)), pa.array(parts, pa.binary())], ["piece", "weight", "values"])


def _mean(table: pa.Table) -> pa.Table:
    weight = table.column("weight").to_numpy()
    total = sum(w * np.frombuffer(v, np.float32).astype(np.float64) for w, v in zip(weight, table.column("values").to_pylist()))
    return pa.table({"piece": table.column("piece").slice(0, 1), "weight": [float(weight.sum())], "values": [(total / weight.sum()).astype(np.float32).tobytes()]})


def _score(batches: Iterator[pa.RecordBatch], model, known: np.ndarray, number: np.ndarray) -> Iterator[pa.RecordBatch]:
    network = WindowNetwork(model.value)
    for batch in slices(batches, "text"):
        word, context, first = _windows(batch.column("text"), known, number)
        found = [network.forward(context[:, i : i + STEP_WORDS], word[i : i + STEP_WORDS])[0] for i in range(0, len(word), STEP_WORDS)]
        total = np.append(0, np.cumsum(np.concatenate(found), dtype=np.float64)) if found else np.zeros(1)
        rare = np.append(0, np.cumsum(word >= VOCABULARY - SHARED))
        yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("id"), *(pa.array(x) for x in (np.diff(first), rare[first[1:]] - rare[first[:-1]], total[first[1:]] - total[first[:-1]]))],
                                         ["row", "id", "n_words", "n_rare", "log_likelihood"])


def _rare(batches: Iterator[pa.RecordBatch], known: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Every word that shares its number, with its text's row."""
    for batch in slices(batches, "text"):
        words = find_words(batch.column("text"), PUNCTUATION)
        rare = ~_numbers(words.hashes, known)[1]
        row = np.repeat(batch.column("row").to_numpy(), np.diff(words.first))
        yield pa.RecordBatch.from_arrays([pa.array(row[rare]), pa.array(words.hashes[rare].view(np.int64))], ["row", "word"])


def pseudo_likelihoods(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", rounds: int = 2, rate: float = 0.3) -> DataFrame:
    """Trains the network on all texts and scores each of them.

    Each round trains on its own share of the texts, dealt by hash: every task
    starts from the same parameters, and their mean, weighted by words, starts
    the next round. All texts are trained on once. A word without an own number
    has its number's probability times its part of all the corpus's words of
    that number.

    Returns ``id_column``, ``n_words`` (long), ``log_likelihood`` (the sum of
    each word's log-probability given its neighbours on both sides) and
    ``mean_log_likelihood``, which is null for a text without words. Null texts
    have no words. Null and repeated ids stay; other columns are ignored.
    """
    context = docs.sparkSession.sparkContext
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    words = stored(source.select("text").mapInArrow(_count, "word long, count long").groupBy("word").agg(F.sum("count").alias("count")), "word-counts")
    frequent = words.orderBy(F.desc("count"), "word").limit(VOCABULARY - SHARED).toArrow()
    top = frequent.column("word").to_numpy().view(np.uint64)
    order = np.argsort(top)
    vocabulary = {"known": top[order], "number": order}
    network = WindowNetwork().values
    for i in range(rounds):
        share = source.where(F.pmod(F.xxhash64("id", F.length("text")), F.lit(rounds)) == i).select("text")
        pieces = stored(share.mapInArrow(partial(_fit, start=context.broadcast(network), rate=rate / (i + 1), **vocabulary), "piece int, weight double, values binary")
                        .withColumn("part", F.spark_partition_id()), "network-pieces")
        parts = (pieces.agg(F.max("part")).first()[0] or 0) + 1
        while parts > 1:  # means of means, so no task reads the parameters of all others
            parts = -(-parts // FAN_IN)
            pieces = pieces.withColumn("part", F.floor(F.col("part") / FAN_IN).cast("int")).groupBy("piece", "part").applyInArrow(
                lambda key, t: _mean(t).append_column("part", pa.array([key[1].as_py()], pa.int32())), "piece int, weight double, values binary, part int")
        found = sorted((r.piece, bytes(r["values"])) for r in pieces.select("piece", "values").collect())
        if found:
            network = np.frombuffer(b"".join(v for _, v in found), np.float32)
    source = source.withColumn("row", F.xxhash64("id", "text"))
    scored = source.mapInArrow(partial(_score, model=context.broadcast(network), **vocabulary), "row long, id long, n_words long, n_rare long, log_likelihood double")

    shared = F.col("word").bitwiseAND(F.lit(SHARED - 1))
    totals = np.zeros(SHARED)
    for r in words.groupBy(shared.alias("number")).agg(F.sum("count").alias("count")).collect():
        totals[r.number] = r["count"]
    np.subtract.at(totals, (top % np.uint64(SHARED)).astype(np.int64), frequent.column("count").to_numpy())
    part = F.log(F.col("count") / F.get(F.array(*map(F.lit, totals.tolist())), shared.cast("int")))
    # A mean, as rows with equal ids and texts have one sum together.
    parts = source.select("row", "text").mapInArrow(partial(_rare, known=vocabulary["known"]), "row long, word long").join(words, "word").groupBy("row").agg(F.avg(part).alias("part"))
    scored = scored.join(parts, "row", "left").withColumn("log_likelihood", F.col("log_likelihood") + F.col("n_rare") * F.coalesce("part", F.lit(0.0)))
    return scored.select(F.col("id").alias(id_column), "n_words", "log_likelihood", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")).alias("mean_log_likelihood"))
