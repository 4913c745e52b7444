"""Finds benchmark items inside training documents with a block-max BM25 index of the items.

The items are the indexed side and every passage of every document is a
query. Scores are shares of an item's own BM25 score, so one threshold fits
items of any length. Items found this way are then verified by how much of
their question and of their answer the document really contains.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.llm.words import PUNCTUATION, find_words, shingle_hashes, slices

#: Words of an indexed part and of half a passage: any run of so many words lies in one passage.
PART_WORDS = 64
#: Parts per index; more parts make further indexes, each of which reads the documents again.
INDEX_PARTS = 16_384
#: Neighbouring parts that share an upper bound per term.
BLOCK_PARTS = 8
SHINGLE_WORDS = 3
#: Words, and bytes of letters and digits in UTF-8, from which a whole short item is no chance match.
SHORT_WORDS, SHORT_BYTES = 3, 12
K1, B = 1.2, 0.75
#: Characters of scripts that put no spaces between words; each counts as a word.
UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"
#: What any of them lies in; most texts have none of it and stay as they are.
WIDE = r"[\u0E00-\u1FFF\u3000-\x{10FFFF}]"
WIDE_PUNCTUATION = "\u3000\u3001\u3002\u300c\u300d\uff01\uff08\uff09\uff0c\uff1a\uff1b\uff1f"


@dataclass
class Index:
    """Posting lists by term with the highest weight in each block of parts.

    Terms in over a fifth of the parts have one bound for all blocks instead:
    they add little to any score, and their lists are read only for passages
    that the other terms leave in question.
    """

    terms: np.ndarray
    first: np.ndarray
    part: np.ndarray
    weight: np.ndarray
    block_first: np.ndarray
    block: np.ndarray
    block_weight: np.ndarray
    common: np.ndarray
    item: np.ndarray
    questions: dict[int, tuple[int, np.ndarray]]
    answers: dict[int, tuple[int, np.ndarray]]
    #: By number of words: hashes of whole short items in order, and the items.
    short: dict[int, tuple[np.ndarray, np.ndarray]]

    @property
    def blocks(self) -> int:
        return -(-len(self.item) // BLOCK_PARTS)


def build_index(postings: pa.Table, texts: pa.Table, min_words: int) -> Index:
    """An index from (item, part, term, weight) rows and the items' questions and answers."""
    item, part, term, weight = (postings.column(x).to_numpy() for x in ("item", "part", "term", "weight"))
    parts, number = np.unique(np.stack([item, part], 1), axis=0, return_inverse=True)
    number = number.reshape(-1)
    order = np.lexsort((number, term.view(np.uint64)))
    terms, first = np.unique(term.view(np.uint64)[order], return_index=True)
    first = np.append(first, len(order))
    number, weight = number[order], weight[order]
    of = np.repeat(np.arange(len(terms)), np.diff(first))
    frequent = np.diff(first) > len(parts) / 5
    rare = np.flatnonzero(~frequent[of])
    pair = of[rare] * np.int64(len(parts)) + number[rare] // BLOCK_PARTS
    starts = np.flatnonzero(np.append(True, pair[1:] != pair[:-1])) if len(pair) else np.zeros(0, np.int64)
    highest = np.maximum.reduceat(weight[rare], starts) if len(pair) else np.zeros(0)
    common = np.where(frequent, np.maximum.reduceat(weight, first[:-1]), 0) if len(terms) else np.zeros(0)

    def shingles(name):
        """Runs of three words of each item's text, or of as many as it has, after their length."""
        words = {i: find_words(pa.array([t]), PUNCTUATION).hashes for i, t in zip(texts.column("item").to_pylist(), texts.column(name).to_pylist())}
        return {i: (n := min(len(w), SHINGLE_WORDS), np.unique(shingle_hashes(w, n))) for i, w in words.items()}

    short = defaultdict(list)
    for i, question, answer in zip(*(texts.column(c).to_pylist() for c in ("item", "question", "answer"))):
        words = find_words(pa.array([f"{question} {answer}"]), PUNCTUATION).hashes
        if SHORT_WORDS <= len(words) < min_words and len(re.sub(r"[\W_]", "", question + answer).encode()) >= SHORT_BYTES:
            short[len(words)].append((shingle_hashes(words, len(words))[0], i))
    short = {n: (np.array([h for h, _ in sorted(of)], np.uint64), np.array([i for _, i in sorted(of)])) for n, of in short.items()}
    return Index(terms, first, number, weight, np.searchsorted(of[rare][starts], np.arange(len(terms) + 1)), number[rare][starts] // BLOCK_PARTS, highest,
                 common, parts[:, 0], shingles("question"), shingles("answer"), short)


def _spread(first: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the lists of the chosen terms, and which choice each belongs to."""
    count = first[chosen + 1] - first[chosen]
    owner = np.repeat(np.arange(len(chosen)), count)
    return np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first[chosen], count), owner


def search(index: Index, words: np.ndarray, first: np.ndarray, threshold: float) -> set[tuple[int, int]]:
    """(text, item) for every item whose part scores ``threshold`` or more in a passage of the text.

    ``words`` are all texts' word hashes; text ``i`` has ``first[i]:first[i + 1]``.
    """
    if not len(words) or not len(index.terms):
        return set()
    at = np.minimum(np.searchsorted(index.terms, words), len(index.terms) - 1)
    known = np.flatnonzero(index.terms[at] == words)
    lengths = np.diff(first)
    halves = -(-lengths // PART_WORDS)
    half_first = np.append(0, np.cumsum(halves))
    text = np.repeat(np.arange(len(lengths)), lengths)[known]
    half = half_first[text] + (known - first[text]) // PART_WORDS
    pairs = np.unique(half * np.int64(len(index.terms)) + at[known])
    half, term = np.divmod(pairs, len(index.terms))
    count, blocks = int(half_first[-1]), index.blocks
    place, owner = _spread(index.block_first, term)
    bound = np.bincount(half[owner] * blocks + index.block[place], index.block_weight[place], count * blocks).reshape(count, blocks).astype(float)
    bound += np.bincount(half, index.common[term], count)[:, None]
    follows = np.ones(count, bool)
    follows[half_first[1:][halves > 0] - 1] = False
    best = bound.copy()
    best[:-1][follows[:-1]] += bound[1:][follows[:-1]]
    begin = np.searchsorted(half, np.arange(count + 1))
    owner_text, found = np.repeat(np.arange(len(lengths)), halves), set()
    for h in np.flatnonzero((best >= threshold - 1e-9).any(1)):
        terms = np.unique(term[begin[h] : begin[h + 1 + int(follows[h])]])
        place, _ = _spread(index.first, terms)
        open_block = best[h] >= threshold - 1e-9
        place = place[open_block[index.part[place] // BLOCK_PARTS]]
        score = np.bincount(index.part[place], index.weight[place], len(index.item))
        found |= {(int(owner_text[h]), int(index.item[p])) for p in np.flatnonzero(score >= threshold - 1e-9)}
    return found


def search_short(index: Index, words: np.ndarray, first: np.ndarray) -> set[tuple[int, int]]:
    """(text, item) for every short item whose words stand in the text one after another."""
    text, found = np.repeat(np.arange(len(first) - 1), np.diff(first)), set()
    for n, (hashes, items) in index.short.items():
        if len(words) < n:
            continue
        runs = shingle_hashes(words, n)
        begin, end = np.searchsorted(hashes, runs), np.searchsorted(hashes, runs, "right")
        for k in np.flatnonzero((end > begin) & (text[: len(runs)] == text[n - 1 :])):
            found |= {(int(text[k]), int(i)) for i in items[begin[k] : end[k]]}
    return found


def _share(wanted: tuple[int, np.ndarray], words: np.ndarray) -> float:
    """Share of the wanted shingles that a text of these words contains; of none, all."""
    length, shingles = wanted
    return float(np.isin(shingles, shingle_hashes(words, length)).mean()) if length else 1.0


def _find(batches: Iterator[pa.RecordBatch], index, threshold: float, question_share: float, answer_share: float) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", 1 << 20):
        words, rows = find_words(batch.column("text"), PUNCTUATION), []
        for text, item in sorted(search(index.value, words.hashes, words.first, threshold)):
            own = words.hashes[words.first[text] : words.first[text + 1]]
            question, answer = _share(index.value.questions[item], own), _share(index.value.answers[item], own)
            if question >= question_share and answer >= answer_share:
                rows.append((batch.column("id")[text].as_py(), item, question, answer))
        rows += [(batch.column("id")[text].as_py(), item, 1.0, 1.0) for text, item in sorted(search_short(index.value, words.hashes, words.first))]
        columns = list(zip(*rows)) or [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64()), pa.array(columns[3], pa.float64())],
                                         ["id", "item", "question", "answer"])


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each part of each item with their counts."""
    for batch in slices(batches, "text"):
        words, rows = find_words(batch.column("text"), PUNCTUATION), []
        for i, item in enumerate(batch.column("item").to_pylist()):
            own = words.hashes[words.first[i] : words.first[i + 1]]
            parts = max(1, -(-len(own) // PART_WORDS))
            for part, piece in enumerate(np.array_split(own, parts)):
                term, count = np.unique(piece, return_counts=True)
                rows.append((np.full(len(term), item), np.full(len(term), part), term.view(np.int64), count, np.full(len(term), len(piece))))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*rows)], ["item", "part", "term", "count", "size"])


def spaced(text: Column) -> Column:
    """Small letters, with spaces around each character of a script that has none between words."""
    small = F.lower(text)
    return F.when(text.rlike(WIDE), F.regexp_replace(F.translate(small, WIDE_PUNCTUATION, " " * len(WIDE_PUNCTUATION)), UNSPACED, " $1 ")).otherwise(small)


def contaminated(docs: DataFrame, items: DataFrame, *, threshold: float = 0.6, question_share: float = 0.6, answer_share: float = 0.5, min_words: int = 8) -> DataFrame:
    """Documents that contain benchmark items, a row for each document and item.

    ``docs`` has ``doc_id`` (long) and ``text``; ``items`` has ``item_id``
    (long), ``question`` and ``answer``, of which the answer may be null. A
    passage of up to twice 64 words retrieves an item part when it holds
    ``threshold`` of the part's own BM25 score. The item counts as contained
    when so large shares of its question's and its answer's three-word
    shingles occur in the document.

    Returns ``doc_id``, ``item_id``, ``question_share`` and ``answer_share``.
    Null and empty texts contain nothing. Items of fewer than ``min_words``
    words count as contained where all their words, question and answer
    together, stand in a document one after another; those of one or two words,
    or of under 12 letters, occur anywhere by chance and are left out. So are
    items with a null id. Of several items with one id, a row is kept for the
    first question in text order. Other columns are ignored.
    """
    spark = docs.sparkSession
    source = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("id"), spaced(F.col("text")).alias("text"))
    items = items.where("item_id is not null").groupBy(F.col("item_id").cast("long").alias("item")).agg(
        F.min(F.struct(F.coalesce("question", F.lit("")).alias("question"), F.coalesce("answer", F.lit("")).alias("answer"))).alias("of")).select("item", spaced(F.col("of.question")).alias("question"), spaced(F.col("of.answer")).alias("answer"))
    terms = items.select("item", F.concat_ws(" ", "question", "answer").alias("text")).mapInArrow(_terms, "item long, part long, term long, count long, size long")
    terms = terms.withColumn("whole", F.sum("count").over(Window.partitionBy("item"))).where(F.col("whole") >= min_words)
    parts = terms.select("item", "part", "size").distinct().agg(F.count("*"), F.avg("size")).first()
    if not parts[0] and items.isEmpty():
        return spark.createDataFrame([], "doc_id long, item_id long, question_share double, answer_share double")
    spread = terms.groupBy("term").agg(F.count("*").alias("df"))
    idf = F.log(1 + (parts[0] - F.col("df") + 0.5) / (F.col("df") + 0.5))
    weight = idf * F.col("count") * (K1 + 1) / (F.col("count") + K1 * (1 - B + B * F.col("size") / parts[1]))
    indexes = max(1, -(-parts[0] // INDEX_PARTS))
    postings = terms.join(spread, "term").withColumn("weight", weight).withColumn("weight", F.col("weight") / F.sum("weight").over(Window.partitionBy("item", "part")))
    mine = lambda df, i: df.where(F.pmod(F.xxhash64("item"), F.lit(indexes)) == i)
    found = []
    for i in range(indexes):
        index = build_index(mine(postings, i).select("item", "part", "term", "weight").toArrow(), mine(items, i).toArrow(), min_words)
        shared = spark.sparkContext.broadcast(index)
        found.append(source.mapInArrow(partial(_find, index=shared, threshold=threshold, question_share=question_share, answer_share=answer_share),
                                       "id long, item long, question double, answer double"))
    return reduce(DataFrame.unionAll, found).groupBy(F.col("id").alias("doc_id"), F.col("item").alias("item_id")).agg(
        F.max("question").alias("question_share"), F.max("answer").alias("answer_share"))
