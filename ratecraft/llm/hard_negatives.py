"""Mines hard negatives: vectors of other labels that score almost as high for an anchor as its positives.

Every search is Fagin's threshold algorithm. Each dimension has a list of the
candidates sorted by their component. An anchor reads all lists together, from
the top where its own component is positive and from the bottom where it is
negative, and scores each candidate that it meets in whole. No candidate that
is still unmet can exceed the score of a row made of the components last read,
so the search ends once that falls below the last result that is needed.

Candidates are dealt to blocks with lists of their own. Every anchor searches
all blocks, first for its positives and then for the negatives near them.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.llm.storage import stored

#: Candidates of one block, and anchors that search it in one task.
BLOCK_ROWS, BLOCK_ANCHORS = 8192, 8192
#: Entries of each list that are read before the first look at the threshold; each later step reads twice as many.
FIRST_READ = 64
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of integers as rows of equal width, shorter ones with zeros at their end."""
    column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    rows = np.zeros((len(column), width), np.int64)
    rows[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return rows


class SortedLists:
    """A block's candidates, in the order of their ids, and one sorted list of them for each dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.lists = np.argsort(self.vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(self.vectors, self.lists, axis=0)

    def search(self, anchor: np.ndarray, wanted: np.ndarray, windows: list[tuple[int, int]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of each window's ``k`` best ``wanted`` candidates, by score and then smaller id.

        A window is the lowest and the highest score that it takes.
        """
        rising, size, depth, step = anchor < 0, len(self.ids), 0, FIRST_READ
        met, scores = np.zeros(size, bool), np.zeros(size, np.int64)
        while True:
            upto = min(depth + step, size)
            read = np.zeros(size, bool)
            read[self.lists[depth:upto, rising]] = True
            read[self.lists[size - upto : size - depth, ~rising]] = True
            new = np.flatnonzero(read & ~met)
            met[new] = True
            scores[new] = self.vectors[new] @ anchor
            threshold = int(np.where(rising, self.values[upto - 1], self.values[size - upto]) @ anchor)
            depth, step = upto, 2 * step
            done, rows = met.all(), np.flatnonzero(met & wanted)
            found = []
            for low, high in windows:
                inside = rows[(scores[rows] >= low) & (scores[rows] <= high)]
                if not done and threshold >= low and (len(inside) < k or threshold >= np.partition(scores[inside], -k)[-k]):
                    break
                found.append(inside)
            else:
                best = [rows[np.argsort(-scores[rows], kind="stable")[:k]] for rows in found]
                return [(self.ids[rows], scores[rows]) for rows in best]


def _searched(anchors: pa.Table, candidates: pa.Table, k: int, same_label: bool) -> pa.Table:
    """The best candidates of one block for each window of each anchor."""
    result = []
    if len(anchors) and len(candidates):
        width = max(1, *(int(np.diff(t["vector"].combine_chunks().offsets.to_numpy()).max()) for t in (anchors, candidates)))
        block = SortedLists(candidates["id"].to_numpy(), candidates["label"].to_numpy(), matrix(candidates["vector"], width))
        for anchor, label, vector, windows in zip(anchors["id"].to_pylist(), anchors["label"].to_pylist(), matrix(anchors["vector"], width), anchors["windows"].to_pylist()):
            wanted = (block.labels == label) == same_label
            wanted &= block.ids != anchor
            for window, found in zip(windows, block.search(vector, wanted, [(w["low"], w["high"]) for w in windows], k)):
                result += [(anchor, window["name"], i, score) for i, score in zip(*map(np.ndarray.tolist, found))]
    return pa.table([pa.array(x, pa.int64()) for x in zip(*result)] if result else [pa.array([], pa.int64())] * 4, ["anchor_id", "window", "id", "score"])


def best_in_blocks(anchors: DataFrame, candidates: DataFrame, blocks: int, anchor_blocks: int, k: int, same_label: bool) -> DataFrame:
    """Each anchor window's ``k`` best candidates of all blocks, with their ``rank``.

    Anchors meet every block once, and every block's candidates each group of
    anchors, so a task holds one block and one group whatever the tables' size.
    """
    part = lambda column, parts: F.pmod(F.xxhash64(column), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    asked = anchors.withColumn("anchors", part("id", anchor_blocks)).withColumn("block", every(blocks)).groupBy("block", "anchors")
    held = candidates.withColumn("block", part("id", blocks)).withColumn("anchors", every(anchor_blocks)).groupBy("block", "anchors")
    found = asked.cogroup(held).applyInArrow(partial(_searched, k=k, same_label=same_label), "anchor_id long, window long, id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, *, k: int = 5, lowest_percent: int = 80, scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding",
                   label_column: str = "label") -> DataFrame:
    """For each anchor and each of its ``k`` best rows of the same label, the ``k`` best rows of other labels that score at most as high.

    A score is the inner product of both rows' components, each multiplied by
    ``scale`` and rounded down; it must fit in 64 bits. Of equal scores the
    smaller id comes first. A negative must reach ``lowest_percent`` of the
    positive's score. ``is_anchor`` is a condition on the columns of
    ``vectors``.

    Rows take no part whose id, label or vector is null, or with a null or
    non-finite component. Shorter vectors count as if zeros followed. Of rows
    with the same id one counts, the smallest by label and vector. Returns
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``; an anchor without positives or
    negatives has no rows.
    """
    vector, finite = F.col(vector_column), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    usable = vectors.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & vector.isNotNull() & F.forall(vector, finite))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    rows = usable.select(F.col(id_column).cast("long").alias("id"), F.struct(F.col(label_column).cast("long").alias("label"), whole.alias("vector"), is_anchor.alias("is_anchor")).alias("row"))
    rows = stored(rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"), "whole-vectors")
    n_rows, n_anchors = rows.agg(F.count("*"), F.count_if("is_anchor")).first()
    sizes = -(-n_rows // BLOCK_ROWS) or 1, -(-n_anchors // BLOCK_ANCHORS) or 1
    candidates, anchors = rows.drop("is_anchor"), stored(rows.where("is_anchor").drop("is_anchor"), "anchors")

    window = lambda name, low, high: F.struct(name.cast("long").alias("name"), low.cast("long").alias("low"), high.cast("long").alias("high"))
    everything = F.array(window(F.lit(0), F.lit(LOWEST), F.lit(HIGHEST)))
    positives = stored(best_in_blocks(anchors.withColumn("windows", everything), candidates, *sizes, k, True).select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    # Below zero, no score is both at least that share of the positive's and at most as high.
    score = F.col("positive_score")
    lowest = F.expr(f"(positive_score * {lowest_percent} + 99) div 100")
    near = positives.where(score >= 0).groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(window(F.col("positive_id"), lowest, score)).alias("windows"))
    negatives = best_in_blocks(anchors.join(near, "id"), candidates, *sizes, k, False)
    return negatives.select("anchor_id", F.col("window").alias("positive_id"), F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"), F.col("score").alias("negative_score")).join(
        positives, ["anchor_id", "positive_id"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
