"""Tokenizers, their alignment and hard negatives against libraries and plain Python versions; all rows are made up."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from ratecraft.llm import hard_negatives as mining
from ratecraft.llm import jobs, token_alignment
from ratecraft.llm.piece_tokens import coded_texts, piece_vocabulary
from ratecraft.llm.token_alignment import WordAligner, common_cuts

RANDOM = random.Random(8)
ALPHABET = [*"   \n\tabcdetheinER012.,<>/'", "é", "漢", "ش", "​", "\xa0", "　", "\x85", "👩", "\0", " the", "tion", "'s"]
TEXTS = [None, "", " ", "  ", "a ", " a", "\n", "▁", "a▁b", "</s> <unk> <0x41> <|endoftext|>", "x" * 3000, " " * 500, "word " * 20_000, "same text", "same text",
         *("".join(RANDOM.choice(ALPHABET) for _ in range(RANDOM.randrange(80))) for _ in range(300))]


@pytest.fixture(scope="module")
def pieces():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def byte_tokens():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts under repeated and null ids, with columns that the operators also name."""
    rows = [(None if i == 3 else i - i % 2, t, 1, [2], "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, id int, ids array<int>, links string").repartition(3)


def test_texts_are_coded_as_the_library_does(docs, pieces):
    library = piece_vocabulary(pieces).library
    got = coded_texts(docs, pieces).collect()
    expected = Counter((i, tuple(ids := library.encode(t or "")), library.decode(ids)) for i, t in docs.select("doc_id", "text").collect())
    assert Counter((r.doc_id, tuple(r.ids), r.decoded) for r in got) == expected
    assert all(r.agrees for r in got)


def test_both_agendas_merge_alike(pieces):
    vocabulary = piece_vocabulary(pieces)
    for _ in range(3000):
        word = "".join(RANDOM.choice("▁etaoinshrdlu.é漢") for _ in range(RANDOM.randrange(1, 40)))
        assert vocabulary.merged_short(word) == vocabulary.merged_long(word)


def test_any_ids_decode_as_in_the_library(pieces):
    vocabulary = piece_vocabulary(pieces)
    for _ in range(5000):
        ids = [RANDOM.choice([RANDOM.randrange(32_000), RANDOM.randrange(262)]) for _ in range(RANDOM.randrange(9))]
        assert vocabulary.decode(ids) == vocabulary.library.decode(ids)


def test_empty_tables(spark, pieces, byte_tokens):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert not coded_texts(none, pieces).collect()
    assert not token_alignment.with_link_counts(token_alignment.aligned_tokens(none, byte_tokens, pieces)).collect()


def test_groups_end_where_both_sides_do():
    assert common_cuts([1, 1, 1, 2], [2, 1, 1, 1]) == [(2, 1), (3, 2), (4, 4)]


@pytest.mark.parametrize("common", [1_000_000, 5])
def test_alignments_equal_those_of_whole_texts(docs, pieces, byte_tokens, monkeypatch, common):
    monkeypatch.setattr(token_alignment, "COMMON_LINKS", common)
    aligner = WordAligner(byte_tokens, pieces)
    rows, counts = [], Counter()
    for i, text in docs.select("doc_id", "text").collect():
        a = aligner.tokenizer.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = aligner.pieces.library.encode(text) if text else []
        a_bytes, b_bytes = [aligner.surface[x] for x in a], [aligner.pieces.surface[x] for x in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            rows.append((i, 0, 0, [], []))
            continue
        a_ends, b_ends = list(accumulate(map(len, a_bytes))), list(accumulate(map(len, b_bytes)))
        links = [(a[a_ends.index(e)], b[b_ends.index(e)]) for e in sorted({*a_ends} & {*b_ends})] if len(text) < 5000 else None
        if links is None:  # "word " many times: both sides end every word alike
            links = [(x, y) for x, y in zip(a, b)]
            assert a_ends == b_ends
        cuts = [0, *sorted({*a_ends} & {*b_ends})]
        groups = [([], []) for _ in cuts[1:]]
        for side, ids, ends in ((0, a, a_ends), (1, b, b_ends)):
            group = 0
            for x, end in zip(ids, ends):
                group += end > cuts[group + 1]
                groups[group][side].append(str(x))
        rows.append((i, len(a), len(b), groups, links))
        counts.update(links)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    expected = Counter((i, a, b, len(groups), len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links),
                        ";".join(f"{','.join(x)}|{','.join(y)}" for x, y in groups)) for i, a, b, groups, links in rows)
    got = token_alignment.with_link_counts(token_alignment.aligned_tokens(docs, byte_tokens, pieces))
    assert Counter(map(tuple, got.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups").collect())) == expected


def plain_negatives(rows, k=5):
    """Hard negatives by scoring every pair."""
    rows = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    result = []
    for i, (label, v) in rows.items():
        if i % 4 == 0:
            scored = sorted((-sum(x * y for x, y in zip(v, w)), j, other) for j, (other, w) in rows.items() if j != i)
            for p, positive, _ in [s for s in scored if s[2] == label][:k]:
                near = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:k]
                result += [(i, positive, rank, j, -p, -s) for rank, (s, j, _) in enumerate(near, 1)]
    return sorted(result)


@pytest.mark.parametrize("digits", [6, 1])
def test_hard_negatives_equal_all_pairs(spark, monkeypatch, digits):
    """In small blocks with early stops; components of one digit make many ties."""
    monkeypatch.setattr(mining, "BLOCK_ROWS", 60)
    monkeypatch.setattr(mining, "BLOCK_ANCHORS", 20)
    monkeypatch.setattr(mining, "FIRST_READ", 2)
    rows = [(i, [round(RANDOM.gauss(0, 0.3), digits) for _ in range(3)], i % 3) for i in range(240)]
    rows += [(300, None, 1), (304, [0.1, None, 0.2], 1), (308, [0.1, math.nan, 0.1], 1), (312, [math.inf, 0.1, 0.1], 1), (316, [0.5, 0.5, 0.5], None), (320, [0.0, 0.0, 0.0], 2), (324, [0.9], 2),
             (328, [], 1), (None, [0.9, 0.9, 0.9], 1), (332, [0.1, 0.1, 0.1], 77)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<double>, label int, id string, block int")
    got = mining.hard_negatives(table.unionAll(table.limit(3)), F.col("vec_id") % 4 == 0)
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows)
    assert not mining.hard_negatives(table.limit(0), F.lit(True)).collect()


def test_search_stops_before_it_has_met_all():
    """One long list whose top rows suffice."""
    import numpy as np

    size = 10_000
    vectors = np.arange(size)[:, None]
    block = mining.SortedLists(np.arange(size), np.zeros(size), vectors)
    block.vectors = np.where(vectors < size // 2, -1, vectors)  # rows that must not be scored
    (ids, scores), = block.search(np.array([2]), np.ones(size, bool), [(mining.LOWEST, mining.HIGHEST)], 3)
    assert ids.tolist() == [size - 1, size - 2, size - 3] and scores.tolist() == [2 * i for i in ids]


def test_digests_of_whole_tables(spark, tables, pieces):
    library = piece_vocabulary(pieces).library
    texts = {r.doc_id: r.text or "" for r in jobs.table(spark, tables, "documents").select("doc_id", "text").collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in jobs.document_pieces(spark, tables).collect()}
    assert got == {i: (len(ids := library.encode(t)), sha(",".join(map(str, ids))), sha(library.decode(ids))) for i, t in texts.items()}
    aligned = jobs.document_alignments(spark, tables).collect()
    assert len(aligned) == len(texts)
    assert all((r.groups_sha256 == "") == (r.n_a == r.n_links == r.count_sum == 0) and 0 <= r.n_best <= r.n_links == r.n_groups for r in aligned)
