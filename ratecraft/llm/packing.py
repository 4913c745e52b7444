"""Packs tokenised documents into fixed windows, each filled with lexical neighbours of a seed document.

Documents are tokenised once, laid out so that lexically close ones are near
each other, and cut into shards. Each shard has its own BM25 index, whose
unused neighbours of a seed document fill the seed's window.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.storage import stored
from ratecraft.llm.words import SPACE, find_words, mix, slices

#: Tokens of one index shard; a longer document makes a longer shard.
SHARD_TOKENS = 1_000_000
#: Different words whose tokens a worker remembers from one task to the next, and words that are encoded together.
KNOWN_WORDS, ENCODED_WORDS = 400_000, 4096
#: Most telling terms of a seed document that make its query.
QUERY_TERMS = 48
K1, B = 1.2, 0.75


class WordTokens:
    """Token ids of texts whose tokenizer never joins characters across white space, so each word is encoded once."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.clear()

    def clear(self) -> None:
        self.known, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.first, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids together, and where each text's ids begin and end."""
        words = find_words(column, SPACE, fold=False)
        # White space other than ASCII is inside these words; the tokenizer drops it there as well.
        distinct, example, of = np.unique(words.hashes, return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self.known, distinct), max(0, len(self.known) - 1))
        new = np.flatnonzero(self.known[at] != distinct) if len(self.known) else np.arange(len(distinct))
        if len(self.known) + len(new) > KNOWN_WORDS and len(self.known):
            self.clear()
            new = np.arange(len(distinct))
        if len(new):
            data = words.data.tobytes()
            texts = [data[words.start[i] : words.end[i]].decode() for i in example[new]]
            found, sizes = [], []
            for i in range(0, len(texts), ENCODED_WORDS):
                ids = [x.ids for x in self.tokenizer.encode_batch_fast(texts[i : i + ENCODED_WORDS], add_special_tokens=False)]
                sizes += map(len, ids)
                found.append(np.fromiter(chain.from_iterable(ids), np.uint32))
            begin = len(self.first) - 1
            self.first = np.append(self.first, self.first[-1] + np.cumsum(sizes))
            self.ids = np.concatenate([self.ids, *found])
            known, place = np.append(self.known, distinct[new]), np.append(self.place, begin + np.arange(len(new)))
            order = np.argsort(known)
            self.known, self.place = known[order], place[order]
        entry = self.place[np.searchsorted(self.known, distinct)][of]
        count = self.first[entry + 1] - self.first[entry]
        ends = np.append(0, np.cumsum(count))
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.first[entry] - ends[:-1], count)]
        return ids, ends[words.first]


@cache
def word_tokens(path: str) -> WordTokens:
    """The worker's own tokens of a tokenizer file, kept as long as the worker lives."""
    return WordTokens(path)


def _tokenized(batches: Iterator[pa.RecordBatch], path: str, end_token: int) -> Iterator[pa.RecordBatch]:
    """Token ids of each text with the end token, and a signature that texts of similar words tend to share."""
    tokens = word_tokens(path)
    width = np.dtype(np.uint16 if max(tokens.tokenizer.get_vocab_size(), end_token) < 1 << 16 else np.uint32)
    for batch in slices(batches, "text"):
        ids, at = tokens.encode(batch.column("text"))
        texts, signs = [], []
        for begin, end in zip(at[:-1], at[1:]):
            own = np.append(ids[begin:end], np.uint32(end_token))
            texts.append(own.astype(width).tobytes())
            signs.append(int(mix(own.astype(np.uint64)).min() >> np.uint64(1)))
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(signs, pa.int64()), pa.array(np.full(len(texts), width.itemsize, np.int32)), pa.array(texts, pa.binary())],
                                         ["id", "signature", "width", "ids"])


class ShardIndex:
    """BM25 posting lists over the documents of one shard."""

    def __init__(self, documents: list[np.ndarray]):
        sizes = np.array([len(d) for d in documents])
        pairs = [np.unique(d, return_counts=True) for d in documents]
        term, count = (np.concatenate([p[i] for p in pairs]).astype(np.int64) for i in (0, 1))
        document = np.repeat(np.arange(len(documents)), [len(p[0]) for p in pairs])
        spread = np.bincount(term)
        self.idf = np.log1p((len(documents) - spread + 0.5) / (spread + 0.5))
        weight = (self.idf[term] * count * (K1 + 1) / (count + K1 * (1 - B + B * sizes[document] / sizes.mean()))).astype(np.float32)
        order = np.argsort(term, kind="stable")
        self.document, self.weight = document[order], weight[order]
        self.first = np.append(0, np.cumsum(spread))
        self.terms = [p[0].astype(np.int64) for p in pairs]

    def scores(self, seed: int) -> np.ndarray:
        """BM25 score of every document for the seed's most telling terms; terms of this document alone tell nothing."""
        terms = self.terms[seed]
        terms = terms[np.diff(self.first)[terms] > 1]
        terms = terms[np.argsort(-self.idf[terms], kind="stable")[:QUERY_TERMS]]
        lists = [slice(self.first[t], self.first[t + 1]) for t in terms]
        if not lists:
            return np.zeros(len(self.terms))
        return np.bincount(np.concatenate([self.document[x] for x in lists]), np.concatenate([self.weight[x] for x in lists]), len(self.terms))


def pack_shard(documents: list[np.ndarray], window: int) -> list[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) of pieces that fill all windows but the last.

    A window begins with its seed, whose best unused neighbours follow until it
    is full. The document that passes the window's end is cut there, and its
    rest seeds the next window; else the first unused document does.
    """
    index = ShardIndex(documents)
    free, pieces, sequence, offset = np.ones(len(documents), bool), [], 0, 0
    first, document = 0, 0
    while free.any():
        while not free[first]:
            first += 1
        seed = document if offset else first
        score = index.scores(seed)
        score[~free] = -1
        score[seed] = np.inf if free[seed] else -1
        room, order = window - offset, np.argsort(-score, kind="stable")
        for document in order[: int(free.sum())]:
            start, size = 0, len(documents[document])
            free[document] = False
            while start < size:
                length = min(size - start, window - offset)
                pieces.append((int(document), start, length, sequence, offset))
                start, offset, room = start + length, offset + length, room - length
                if offset == window:
                    sequence, offset = sequence + 1, 0
            if room <= 0:
                break
    return pieces


def _packed(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Packs a partition's documents shard by shard; sequence ids hold the partition's number above the sequence's own."""
    sequences, held, tokens = TaskContext.get().partitionId() << 40, ([], []), 0

    def packed():
        nonlocal sequences
        ids, documents = held
        pieces = pack_shard(documents, window)
        document, start, length, sequence, offset = (np.array(x, np.int64) for x in zip(*pieces))
        sequence = sequence + sequences
        sequences = int(sequence.max()) + 1
        parts = [documents[d][s : s + n].tobytes() for d, s, n, _, _ in pieces]
        return pa.RecordBatch.from_arrays(
            [pa.array([ids[d] for d in document], pa.int64()), pa.array(start), pa.array(length), pa.array(parts, pa.binary()),
             pa.array([len(documents[d]) for d in document], pa.int64()), pa.array(sequence), pa.array(offset)],
            ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    for batch in batches:
        for i, width, ids in zip(*(batch.column(x).to_pylist() for x in ("id", "width", "ids"))):
            held[0].append(i)
            held[1].append(np.frombuffer(ids, f"u{width}").astype(np.uint32))
            tokens += len(held[1][-1])
            if tokens >= SHARD_TOKENS:
                yield packed()
                held, tokens = ([], []), 0
    if held[0]:
        yield packed()


def packed_sequences(docs: DataFrame, tokenizer: str, *, window: int = 4096, end_token: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pieces of token sequences of ``window`` tokens that hold every document exactly once.

    ``tokenizer`` is the path of a ``tokenizers`` file whose words end at white
    space; every worker must be able to read it. Each document's ids are
    followed by ``end_token``. Only the last sequence of a shard is shorter
    than the window.

    Returns ``id_column``, ``start`` (ids of the document before the piece),
    ``length``, ``ids`` (binary, little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. A null or
    empty text has the end token alone. Null and repeated ids are packed like
    others. Other columns are ignored.
    """
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    tokens = stored(source.mapInArrow(partial(_tokenized, path=tokenizer, end_token=end_token), "id long, signature long, width int, ids binary"), "document-tokens")
    near = tokens.repartitionByRange("signature", "id").sortWithinPartitions("signature", "id", "ids")
    return near.mapInArrow(partial(_packed, window=window), "id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
                           ).withColumnRenamed("id", id_column)
