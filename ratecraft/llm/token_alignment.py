"""Aligns the tokens of two tokenizers over the same text, and tells which pairs of ids go together most.

Both sides' tokens cut a text's bytes. Where a token of each side ends at the
same byte, the tokens up to there form a group, and the tokens that end there
are linked. Neither tokenizer continues a token from a word into the space
after it, so every word is aligned by itself and only once by a worker.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache, partial
from itertools import accumulate, chain, count

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.llm.piece_tokens import SPACE_MARK, piece_vocabulary
from ratecraft.llm.storage import stored
from ratecraft.llm.words import slices

#: Characters of the words whose alignment a worker remembers.
KNOWN_CHARACTERS = 4_000_000
#: Pairs of linked ids sent to every task at most, the most frequent ones; the others are joined by a shuffle.
COMMON_LINKS = 1_000_000
#: The space before a word. Words end only where a letter, digit or ASCII punctuation precedes a space.
WORD_START = re.compile(r" (?<=[\w!-/:-@\[-`{-~] )")
#: A link's number is the first side's id times this, plus the second side's id.
SIDE = 1 << 32


def common_cuts(a_sizes: Iterable[int], b_sizes: Iterable[int]) -> list[tuple[int, int]]:
    """How many tokens of each side lie before every byte at which both sides end a token.

    The sizes are the tokens' bytes, at least one each, and have equal sums.
    """
    a_index, b_index = dict(zip(accumulate(a_sizes), count(1))), dict(zip(accumulate(b_sizes), count(1)))
    return [(a_index[end], b_index[end]) for end in sorted(a_index.keys() & b_index.keys())]


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else the next free one from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(0x100 + i): byte for i, byte in enumerate(others)}


class WordAligner:
    """Aligned tokens of words: counts of both sides' ids and of groups, the groups as text, and the links."""

    def __init__(self, byte_tokenizer: str, piece_model: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(byte_tokenizer)
        self.tokenizer.encode_special_tokens = True
        byte_of = byte_characters()
        self.surface = {i: bytes(map(byte_of.__getitem__, token)) for token, i in self.tokenizer.get_vocab().items()}
        self.pieces = piece_vocabulary(piece_model)
        self.known: dict[str, tuple | None] = {}
        self.characters = 0

    def aligned(self, text: bytes, a: list[int], b: list[int]) -> tuple | None:
        """The alignment of both sides' ids of a text, or None where either side does not spell it."""
        a_bytes, b_bytes = [self.surface[i] for i in a], [self.pieces.surface[i] for i in b]
        if not b"".join(a_bytes) == b"".join(b_bytes) == text:
            return None
        a_names, b_names, groups, links, i, j = list(map(str, a)), list(map(str, b)), [], [], 0, 0
        for upto_a, upto_b in common_cuts(map(len, a_bytes), map(len, b_bytes)):
            groups.append(f"{','.join(a_names[i:upto_a])}|{','.join(b_names[j:upto_b])}")
            links.append(a[upto_a - 1] * SIDE + b[upto_b - 1])
            i, j = upto_a, upto_b
        return len(a), len(b), len(groups), ";".join(groups), links

    def learn(self, words: set[str]) -> None:
        """Aligns the words that are not known yet."""
        if self.characters > KNOWN_CHARACTERS:
            self.known.clear()
            self.characters = 0
        new = [word for word in words if word not in self.known]
        self.characters += sum(map(len, new))
        spaced = [f" {word}" for word in new]
        a = [tokens.ids for tokens in self.tokenizer.encode_batch_fast(spaced, add_special_tokens=False)]
        b = self.pieces.library.encode(new, num_threads=1)  # which puts the space before each word
        for word, text, a_ids, b_ids in zip(new, spaced, a, b):
            self.known[word] = self.aligned(text.encode(), a_ids, b_ids or self.pieces.known[SPACE_MARK])


@cache
def word_aligner(byte_tokenizer: str, piece_model: str) -> WordAligner:
    """The worker's own aligner of two tokenizer files, kept as long as the worker lives."""
    return WordAligner(byte_tokenizer, piece_model)


def _aligned(batches: Iterator[pa.RecordBatch], byte_tokenizer: str, piece_model: str) -> Iterator[pa.RecordBatch]:
    aligner = word_aligner(byte_tokenizer, piece_model)
    nothing = 0, 0, 0, "", (), ()
    for batch in slices(batches, "text"):
        texts = [WORD_START.split(text) if text else [] for text in batch.column("text").to_pylist()]
        aligner.learn(set(chain.from_iterable(texts)))
        rows = []
        for words in texts:
            found = list(map(aligner.known.__getitem__, words))
            if not found or None in found:
                rows.append(nothing)
                continue
            a, b, groups, written, links = zip(*found)
            times = Counter(chain.from_iterable(links))
            rows.append((sum(a), sum(b), sum(groups), ";".join(written), list(times), list(times.values())))
        types = [pa.int64()] * 3 + [pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, zip(*rows), types)], ["id", "n_a", "n_b", "n_groups", "groups", "links", "times"])


def aligned_tokens(docs: DataFrame, byte_tokenizer: str, piece_model: str, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token groups and links of every whole text under a byte-level tokenizer (side a) and a merge-type sentencepiece model (side b).

    Both read the text with a space before it, and take special tokens in it
    as plain text. Every worker must be able to read both files. Returns
    ``id_column``, the counts ``n_a``, ``n_b`` and ``n_groups``, ``groups``
    (``a1,a2|b1;a3|b2,b3``: ids of both sides, group by group), and ``links``,
    the distinct pairs of ids that end together (``a * 2^32 + b``), with their
    ``times`` in the text. A null or empty text, and one that either side does
    not spell exactly (the mark that pieces use for spaces is such a case), has
    no tokens. Null and repeated ids keep their rows; other columns are ignored.
    """
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    rows = source.mapInArrow(partial(_aligned, byte_tokenizer=byte_tokenizer, piece_model=piece_model),
                             "id long, n_a long, n_b long, n_groups long, groups string, links array<long>, times array<long>")
    return rows.withColumnRenamed("id", id_column)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each ``link`` occurs in all texts (``count``), and whether no other link of its side-b id occurs more often (``best``)."""
    counts = aligned.select(F.explode(F.arrays_zip("links", "times")).alias("_link")).groupBy(F.col("_link.links").alias("link")).agg(F.sum("_link.times").alias("count"))
    same_piece = Window.partitionBy(F.col("link") % SIDE)  # at most one row for each id of side a
    return counts.withColumn("best", F.col("count") == F.max("count").over(same_piece))


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Replaces ``links`` and ``times`` by ``n_links``, ``n_best`` (links that no other link of their side-b id exceeds) and ``count_sum``.

    The most frequent links, which are nearly all occurrences, meet the texts
    in the tasks that read them; only the others are shuffled.
    """
    aligned = stored(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned-tokens")
    counts = stored(link_counts(aligned), "link-counts")
    common = stored(counts.orderBy(F.desc("count"), "link").limit(COMMON_LINKS), "common-links")
    links = aligned.select("_row", F.explode(F.arrays_zip("links", "times")).alias("_link")).select("_row", F.col("_link.links").alias("link"), F.col("_link.times").alias("times"))
    met = links.join(F.broadcast(common), "link")
    if counts.count() > COMMON_LINKS:
        met = met.unionByName(links.join(F.broadcast(common.select("link")), "link", "left_anti").join(counts, "link"))
    sums = met.groupBy("_row").agg(F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                                   F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    return aligned.drop("links", "times").join(sums, "_row", "left").drop("_row").na.fill(0, ["n_links", "n_best", "count_sum"])
