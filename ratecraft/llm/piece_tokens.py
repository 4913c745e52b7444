"""Encodes text with merge-type sentencepiece vocabularies and decodes it again.

Encoding merges adjacent symbols in the order of an agenda: the pair whose
joined text scores highest comes first, of equal ones the leftmost. No piece
of such a vocabulary continues after white space that follows other
characters, so a text is the row of its words, and a worker merges each word
once.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Callable, Iterator
from functools import cache, partial
from heapq import heapify, heappop, heappush
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.words import slices

#: Stands for a space inside pieces.
SPACE_MARK = "▁"
#: Different words that a worker remembers, and the longest word that it does.
KNOWN_WORDS, KNOWN_LENGTH = 1_000_000, 64

codecs.register_error("each-byte", lambda error: ("�", error.start + 1))


class KnownWords(dict):
    """Ids of short words, which are merged when first asked for."""

    def __init__(self, merge: Callable[[str], tuple[int, ...]]):
        super().__init__()
        self.merge = merge

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = self.merge(word)
        if len(word) <= KNOWN_LENGTH:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[word] = ids
        return ids


class PieceVocabulary:
    """A sentencepiece model of the merge type with a piece for every byte."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_file=path)
        ids = range(self.library.get_piece_size())
        pieces = self.library.id_to_piece(list(ids))
        if any(map(self.library.is_unused, ids)) or sum(map(self.library.is_byte, ids)) != 256:
            raise ValueError(f"{path}: needs a piece for every byte and no unused pieces")
        self.byte_ids = [self.library.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        plain = [i for i in ids if not (self.library.is_byte(i) or self.library.is_control(i) or self.library.is_unknown(i))]
        self.ids = {pieces[i]: i for i in plain}
        self.order = {pieces[i]: -self.library.get_score(i) for i in plain}
        #: UTF-8 bytes that each id stands for; none for control pieces.
        self.surface = [b""] * len(pieces)
        for i in plain:
            self.surface[i] = pieces[i].replace(SPACE_MARK, " ").encode()
        for byte, i in enumerate(self.byte_ids):
            self.surface[i] = bytes([byte])
        self.surface[self.library.unk_id()] = " ⁇ ".encode()
        self.control = set(filter(self.library.is_control, ids))
        self.spaced = {i for i in plain if pieces[i].startswith(SPACE_MARK)} if self.library.normalize("a").startswith(SPACE_MARK) else set()
        crossing = re.compile(f"[^{SPACE_MARK}]{SPACE_MARK}")
        self.words = re.compile(".+" if any(map(crossing.search, self.ids)) else f"{SPACE_MARK}*[^{SPACE_MARK}]+|{SPACE_MARK}+", re.DOTALL)
        self.known = KnownWords(self.merged)

    def merged_short(self, word: str) -> list[str]:
        """Pieces of a short word. The agenda is the list of its pairs' places in the order, so the first lowest one is next."""
        place, none = self.order.get, float("inf")
        parts = list(word)
        agenda = [place(word[i : i + 2], none) for i in range(len(word) - 1)]
        while agenda and (best := min(agenda)) != none:
            i = agenda.index(best)
            del agenda[i]
            pair = parts[i] = parts[i] + parts.pop(i + 1)
            if i:
                agenda[i - 1] = place(parts[i - 1] + pair, none)
            if i < len(agenda):
                agenda[i] = place(pair + parts[i + 1], none)
        return parts

    def merged_long(self, word: str) -> list[str]:
        """Pieces of a word of any length. The agenda is a heap, whose outdated pairs are skipped."""
        order, parts, end = self.order, list(word), len(word)
        before, after = list(range(-1, end)), list(range(1, end + 1))
        agenda = [(order[pair], i, i + 1, pair) for i in range(end - 1) if (pair := word[i : i + 2]) in order]
        heapify(agenda)
        while agenda:
            _, left, right, pair = heappop(agenda)
            if parts[left] + parts[right] != pair or not parts[left] or not parts[right]:
                continue  # one of them has merged with another symbol since
            parts[left], parts[right] = pair, ""
            after[left] = right = after[right]
            before[right] = left
            if right < end and (longer := pair + parts[right]) in order:
                heappush(agenda, (order[longer], left, right, longer))
            if (right := left) and (longer := parts[left := before[left]] + pair) in order:
                heappush(agenda, (order[longer], left, right, longer))
        return list(filter(None, parts))

    def merged(self, word: str) -> tuple[int, ...]:
        """Ids of one word after all merges."""
        ids = []
        for part in self.merged_short(word) if len(word) <= KNOWN_LENGTH else self.merged_long(word):
            if part in self.ids:
                ids.append(self.ids[part])
            else:
                ids += [self.byte_ids[byte] for byte in part.encode()]
        return tuple(ids)

    def encode(self, text: str) -> list[int]:
        """Ids of a text, without begin and end ids."""
        return list(chain.from_iterable(map(self.known.__getitem__, self.words.findall(self.library.normalize(text)))))

    def decode(self, ids: list[int]) -> str:
        """Text of any ids; bytes that form no character become U+FFFD each, and the space that encoding put first goes."""
        runs = [ids] if self.control.isdisjoint(ids) else [list(run) for control, run in groupby(ids, self.control.__contains__) if not control]
        text = "".join(b"".join(map(self.surface.__getitem__, run)).decode("utf-8", "each-byte") for run in runs)
        return text[1:] if next(filter(self.surface.__getitem__, ids), None) in self.spaced else text


@cache
def piece_vocabulary(path: str) -> PieceVocabulary:
    """The worker's own vocabulary of a model file, kept as long as the worker lives."""
    return PieceVocabulary(path)


def _coded(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    vocabulary = piece_vocabulary(path)
    for batch in slices(batches, "text"):
        texts = batch.column("text").fill_null("").to_pylist()
        ids = list(map(vocabulary.encode, texts))
        decoded = list(map(vocabulary.decode, ids))
        expected = vocabulary.library.encode(texts, num_threads=1)
        agrees = [own == its and text == its_text for own, its, text, its_text in zip(ids, expected, decoded, vocabulary.library.decode(expected, num_threads=1))]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.string()), pa.array(agrees)], ["id", "ids", "decoded", "agrees"])


def coded_texts(docs: DataFrame, model: str, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Piece ids of every whole text, and the text that they decode to.

    ``model`` is the path of a sentencepiece model of the merge type, which
    every worker must be able to read. Returns ``id_column``, ``ids``
    (array<int>), ``decoded`` and ``agrees``: whether the sentencepiece library
    encodes and decodes this text alike. A null or empty text has no ids and
    decodes to an empty one. Null and repeated ids keep their rows; other
    columns are ignored.
    """
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return source.mapInArrow(partial(_coded, path=model), "id long, ids array<int>, decoded string, agrees boolean").withColumnRenamed("id", id_column)
