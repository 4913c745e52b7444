"""Exact Jaccard self-join of word-shingle sets by universe partitioning.

Every set is cut into segments by hashing its shingles, with a segment count
fixed for each band of set sizes. Two sets that are similar enough differ in
fewer shingles than there are segments, so at least one segment agrees
completely; where a band is so large that short segments would agree by
chance, some segments also index every subset with one shingle left out, and
fewer, longer segments do. Sets that share an indexed segment are compared
exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.components import connected_components
from ratecraft.llm.storage import BROADCAST_IDS, settled, stored
from ratecraft.llm.words import find_words, mix, shingle_hashes, slices

#: Bits of a set's parity sketch. Each shingle flips one, so two sketches never differ in more bits than the sets in shingles.
PARITY_BITS = 1024
#: Rows of one segment that are compared in one piece; longer lists are cut into pairs of such blocks.
BLOCK_ROWS = 4096
#: Shares in which the signatures of all sets are shuffled, one after the other.
SHARES = 4
#: Average bytes a word takes in a text; only the choice between two exact plans depends on it.
WORD_BYTES = 6.5
#: Shingles that two unrelated texts have in common on average; only that choice depends on it.
COMMON_SHINGLES = 1


def most_different(a: int, b: int, percent: int) -> int:
    """Most shingles in which linked sets of ``a`` and ``b`` shingles can differ."""
    return (a + b) * (100 - percent) // (100 + percent)


def needed(size: int, percent: int) -> int:
    """Segments a set must index: one more than it can differ from its largest partner."""
    return most_different(size, 100 * size // percent, percent) + 1


def size_bands(percent: int, limit: int = 1 << 40) -> list[int]:
    """Smallest set size of each band; a set's partners lie in its own band or a neighbouring one."""
    ends = [1]
    while ends[-1] < limit:
        ends.append(max(ends[-1] + 1, math.ceil(ends[-1] * max(1.2, 100 / percent))))
    return ends


class Plan(NamedTuple):
    """Segments of a size band, how many of them have one-deletion neighbourhoods, and spare segments for each needed one."""

    segments: int
    deletions: int
    spare: float


def allocate(band: int, sets: float, bands: list[int], percent: int, pair_cost: float = 0.03) -> Plan:
    """Cheapest plan for a band of ``sets`` sets.

    A segment with deletions finds sets that differ there by one shingle, so it
    stands for two plain ones. Costs are indexed rows plus expected chance
    agreements of unrelated sets, which grow with the square of the band. There
    are twice as many spare segments as a set is expected to leave empty.
    """
    top = needed(bands[band + 1] - 1, percent)
    best = None
    for deletions in sorted({top // 2 * k // 8 for k in range(9)}):
        mean = bands[band] / (top - deletions)
        empty, thin = math.exp(-mean), (1 + mean) * math.exp(-mean)
        spare = min(1.0, 2 * ((top - 2 * deletions) * empty + 2 * deletions * thin) / top)
        segments = top + math.ceil(top * spare) - deletions
        rows = sets * (segments - deletions + deletions * (1 + mean))
        chance = COMMON_SHINGLES * ((segments - deletions) * empty**2 + deletions * thin**2) / segments
        cost = rows + pair_cost * sets**2 / 2 * chance
        if best is None or cost < best[0]:
            best = cost, Plan(segments, deletions, spare)
    return best[1]


def segment_signatures(hashes: np.ndarray, band: int, plan: Plan, least: int, most: int) -> np.ndarray:
    """Hashes of a set's first segments; the last ``plan.deletions`` segments also index their one-deletion subsets.

    The set meets partners that need ``least`` to ``most`` plain segments. With
    the spare ones, linked sets agree in more segments than the spare count, so
    a set with no more empty segments than that has a full one in common with
    every partner and leaves the empty ones out. Unrelated sets would else
    agree in them by chance.
    """
    plain = plan.segments - plan.deletions
    needs = np.arange(least, most + 1)
    spare = np.ceil(needs * plan.spare).astype(np.int64)
    used = np.where(needs + spare <= plain, needs + spare, plain + (needs + spare - plain + 1) // 2)
    last = used[-1]
    at = ((hashes >> np.uint64(24)) % np.uint64(plan.segments)).astype(np.int64)
    total, size = np.zeros(plan.segments, np.uint64), np.bincount(at, minlength=plan.segments)
    np.add.at(total, at, hashes)
    thin = np.cumsum(np.where(np.arange(last) < plain, size[:last] == 0, 2 * (size[:last] <= 1)))
    empty_too = (thin[used - 1] > spare).any()
    salt = mix(np.arange(plan.segments, dtype=np.uint64) + np.uint64((band + 1) << 32))
    out = mix(total + salt)[:last][(size[:last] > 0) | empty_too]
    if last > plain:
        loose = (at >= plain) & (at < last) & ((size[at] > 1) | empty_too)
        out = np.concatenate([out, mix(total[at[loose]] - hashes[loose] + salt[at[loose]])])
    return out


def _shingle_sets(batch: pa.RecordBatch, text: str, length: int) -> Iterator[np.ndarray]:
    words = find_words(batch.column(text))
    for begin, end in zip(words.first[:-1], words.first[1:]):
        yield np.unique(shingle_hashes(words.hashes[begin:end], length))


def _describe(batches: Iterator[pa.RecordBatch], length: int, percent: int, bands: list[int], plans: dict[int, Plan]) -> Iterator[pa.RecordBatch]:
    """Size, identity, parity sketch and segment signatures of each text's set."""
    for batch in slices(batches, "text"):
        sizes, keys, sketches, signatures = [], [], [], []
        for s in _shingle_sets(batch, "text", length):
            n = len(s)
            sizes.append(n)
            keys.append(mix(s * np.uint64(0x9E3779B97F4A7C15)).sum(dtype=np.uint64))
            flips = np.bincount((s & np.uint64(PARITY_BITS - 1)).astype(np.int64), minlength=PARITY_BITS) & 1
            sketches.append(np.packbits(flips.astype(bool)).tobytes())
            found = []
            if n:
                own = int(np.searchsorted(bands, n, "right")) - 1
                for band in (own, own - 1)[: 1 + (own > 0 and -(-percent * n // 100) < bands[own])]:
                    most = needed(min(n, bands[band + 1] - 1), percent)
                    found.append(segment_signatures(s, band, plans.get(band) or allocate(band, 1, bands, percent), needed(-(-percent * n // 100), percent), most))
            signatures.append(np.concatenate(found) if found else np.zeros(0, np.uint64))
        ends = np.concatenate([[0], np.cumsum([len(x) for x in signatures])])
        yield pa.RecordBatch.from_arrays([
            batch.column("id"), pa.array(sizes, pa.int64()), pa.array(np.array(keys, np.uint64).view(np.int64)), pa.array(sketches, pa.binary()),
            pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(signatures).view(np.int64)))],
            ["id", "n", "key", "sketch", "signatures"])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of sorted (signature, key) whose signature has several keys, with the first of them and the row's rank.

    Reads the sorted rows as a stream and keeps one row between batches.
    """
    last, hub, rank, met = None, 0, 0, False

    def rows(signature, key, first, place):
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (signature, key, first, place)], ["signature", "key", "hub", "rank"])

    for batch in batches:
        if not batch.num_rows:
            continue
        sig, key = (batch.column(i).to_numpy() for i in (0, 1))
        if last is not None:
            sig, key = np.concatenate([[last[0]], sig]), np.concatenate([[last[1]], key])
        new = np.ones(len(sig), bool)
        new[1:] = (sig[1:] != sig[:-1]) | (key[1:] != key[:-1])
        sig, key = sig[new], key[new]
        begins = np.ones(len(sig), bool)
        begins[1:] = sig[1:] != sig[:-1]
        start = np.maximum.accumulate(np.where(begins, np.arange(len(sig)), 0))
        first, place = key[start], np.arange(len(sig)) - start
        if last is not None:
            first[start == 0], place[start == 0] = hub, place[start == 0] + rank
        keep = ~begins
        keep[:-1] |= ~begins[1:]
        keep[0] |= last is not None and met
        last, hub, rank, met = (sig[-1], key[-1]), first[-1], place[-1], not begins[-1] or (len(sig) == 1 and met)
        keep[-1] = False
        if keep.any():
            yield rows(sig[keep], key[keep], first[keep], place[keep])
    if last is not None and met:
        yield rows([last[0]], [last[1]], [hub], [rank])


def _sketch_matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(len(column), -1)


def _may_link(na, nb, a, b, percent: int) -> np.ndarray:
    """False only where sizes or sketches prove that two sets are too different."""
    most = (na + nb) * (100 - percent) // (100 + percent)
    return (np.abs(na - nb) <= most) & (np.bitwise_count(a ^ b).sum(-1) <= most)


def _hub_pairs(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n = [batch.column(x).to_numpy() for x in ("na", "nb")]
        ok = _may_link(*n, *(_sketch_matrix(batch.column(x)) for x in ("sketch_a", "sketch_b")), percent)
        yield batch.select(["a", "b"]).filter(pa.array(ok))


def _group_pairs(key: np.ndarray, component: np.ndarray, n: np.ndarray, sketch: np.ndarray, right: np.ndarray, left: np.ndarray, percent: int, spanning: bool) -> list[tuple[int, int]]:
    """Pairs of one segment's sets that may be linked and lie in different components.

    ``spanning``: only as many as connect those components, should all of the
    pairs prove to be links.
    """
    out, root = [], {}

    def find(x):
        while (y := root.get(x, x)) != x:
            root[x] = root.get(y, y)
            x = y
        return x

    rows, columns = np.flatnonzero(left), np.flatnonzero(right)
    for i in rows:
        other = columns[(component[columns] != component[i]) & ((columns > i) | ~left[columns] | ~right[i])]
        for j in other[_may_link(n[i], n[other], sketch[i], sketch[other], percent)]:
            if spanning:
                a, b = find(component[i]), find(component[j])
                if a == b:
                    continue
                root[a] = b
            out.append((key[i], key[j]))
    return out


def _open_pairs(batches: Iterator[pa.RecordBatch], percent: int, spanning: bool) -> Iterator[pa.RecordBatch]:
    """Candidate pairs of each piece of a segment's list; rows of a piece follow one another."""
    held: list[pa.RecordBatch] = []

    def pairs(table: pa.RecordBatch) -> pa.RecordBatch:
        piece = np.stack([table.column(x).to_numpy() for x in ("signature", "low", "high")], 1)
        cuts = np.flatnonzero((piece[1:] != piece[:-1]).any(1)) + 1
        key, component, n, block = (table.column(x).to_numpy() for x in ("key", "component", "n", "block"))
        sketch, out = _sketch_matrix(table.column("sketch")), []
        for begin, end in zip([0, *cuts], [*cuts, len(key)]):
            s = slice(begin, end)
            out += _group_pairs(key[s], component[s], n[s], sketch[s], block[s] == piece[begin, 2], block[s] == piece[begin, 1], percent, spanning)
        a = np.array(out, np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(a.min(1)), pa.array(a.max(1))], ["a", "b"])

    for batch in batches:
        if not batch.num_rows:
            continue
        piece = np.stack([batch.column(x).to_numpy() for x in ("signature", "low", "high")], 1)
        changes = np.flatnonzero((piece != piece[-1]).any(1))
        tail = changes[-1] + 1 if len(changes) else 0
        same = held and all(held[-1].column(x)[-1].as_py() == piece[0, i] for i, x in enumerate(("signature", "low", "high")))
        if held and (not same or tail):
            yield pairs(pa.Table.from_batches([*held, *[batch.slice(0, tail)] * bool(tail)]).combine_chunks().to_batches()[0])
            held = []
        elif tail:
            yield pairs(batch.slice(0, tail))
        held.append(batch.slice(tail))
    if held:
        yield pairs(pa.Table.from_batches(held).combine_chunks().to_batches()[0])


def _sets(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([s.tobytes() for s in _shingle_sets(batch, "text", length)], pa.binary())], ["id", "set"])


def _linked(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs whose sets reach the similarity, by exact counts."""
    for batch in batches:
        ok = []
        for x, y in zip(batch.column("set_a"), batch.column("set_b")):
            a, b = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
            both = np.concatenate([a, b])
            both.sort(kind="stable")
            common = int((both[1:] == both[:-1]).sum())
            ok.append(100 * common >= percent * (len(a) + len(b) - common))
        yield batch.select(["a", "b"]).filter(pa.array(ok, pa.bool_()))


@settled
def near_copies(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Groups texts whose word-shingle sets are linked by a Jaccard similarity of ``percent`` hundredths or more.

    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased; a set holds the distinct runs of ``words`` words, or of fewer
    words the whole sequence. Returns ``id_column``, ``n_shingles`` (long) and
    ``component_id``: the smallest id reachable through links, the text's own
    included.

    Null, empty and blank texts have no shingles and stay alone. Rows with a
    null id are returned with a null component. Repeated ids count as one
    node with several texts. Other columns of ``docs`` are ignored. Shingles
    and sets are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    bands = size_bands(percent)
    counted = source.groupBy(F.floor(F.log2(F.greatest(F.octet_length("text"), F.lit(1))) * 4).alias("q")).count().where("q is not null").collect()
    plans = {}
    for band in range(len(bands) - 1):
        low, high = (math.log2(bands[band + i] * WORD_BYTES) * 4 for i in (0, 1))
        sets = sum(r["count"] * max(0.0, min(high, r.q + 1) - max(low, r.q)) for r in counted)
        if sets:
            plans[band] = allocate(band, sets, bands, percent)
    described = stored(source.mapInArrow(partial(_describe, length=words, percent=percent, bands=bands, plans=plans),
                                         "id long, n long, key long, sketch binary, signatures array<long>"), "shingle-sets")
    nodes = described.where("n > 0 and id is not null").groupBy("key").agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("sketch").alias("sketch"))
    nodes = stored(nodes, "shingle-nodes")
    # Signatures are sorted a share at a time, so the disks hold the shuffle of one share only.
    full = described.where("n > 0 and id is not null")
    shared = reduce(DataFrame.unionAll, [
        stored(full.select(F.explode(F.filter("signatures", lambda x: F.pmod(x, F.lit(SHARES)) == share)).alias("signature"), "key")
               .repartition("signature").sortWithinPartitions("signature", "key")
               .mapInArrow(_shared, "signature long, key long, hub long, rank long"), "shared-segments") for share in range(SHARES)])

    def confirmed(pairs: DataFrame) -> DataFrame:
        """Links among pairs of keys, as pairs of ids."""
        ids = nodes.select("key", "id")
        pairs = stored(pairs.join(ids.select(F.col("key").alias("a"), F.col("id").alias("id_a")), "a")
                       .join(ids.select(F.col("key").alias("b"), F.col("id").alias("id_b")), "b").select(F.col("id_a").alias("a"), F.col("id_b").alias("b")), "set-pairs")
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        wanted = F.broadcast(wanted) if pairs.count() * 2 <= BROADCAST_IDS else wanted
        sets = source.join(wanted, "id", "left_semi").mapInArrow(partial(_sets, length=words), "id long, set binary")
        sets = stored(sets, "compared-sets")
        side = lambda x: sets.select(F.col("id").alias(x), F.col("set").alias(f"set_{x}"))
        return stored(pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(partial(_linked, percent=percent), "a long, b long"), "set-links")

    # First each set meets the set that heads most of its lists; that joins large groups of copies at a cost of one pair a set.
    hubs = shared.where("key <> hub").groupBy("key", "hub").count().groupBy(F.col("key").alias("b")).agg(F.max_by("hub", F.struct("count", "hub")).alias("a"))
    side = lambda x: nodes.select(F.col("key").alias(x), F.col("n").alias(f"n{x}"), F.col("sketch").alias(f"sketch_{x}"))
    links = confirmed(hubs.join(side("b"), "b").join(side("a"), "a").mapInArrow(partial(_hub_pairs, percent=percent), "a long, b long"))
    components = connected_components(links)

    # Then only lists that still hold several components are compared: first enough pairs to connect them, then all that are left.
    long_lists = shared.where(F.col("rank") >= BLOCK_ROWS).groupBy("signature").agg(F.max(F.floor(F.col("rank") / BLOCK_ROWS)).alias("last"))
    for spanning in (True, False):
        owner = nodes.join(components.withColumnRenamed("node", "id"), "id", "left").select("key", "n", "sketch", F.coalesce("component", "id").alias("component"))
        placed = shared.join(owner.select("key", "component"), "key")
        several = placed.groupBy("signature").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y").select("signature")
        block = F.floor(F.col("rank") / BLOCK_ROWS)
        pieces = F.transform(F.sequence(F.lit(0).cast("long"), F.coalesce("last", F.lit(0).cast("long"))),
                             lambda i: F.struct(F.least(i, "block").alias("low"), F.greatest(i, "block").alias("high")))
        rows = (shared.join(several, "signature", "left_semi").join(long_lists, "signature", "left").withColumn("block", block)
                .select("signature", "key", "block", F.inline(pieces)).join(owner, "key"))
        rows = rows.repartition("signature", "low", "high").sortWithinPartitions("signature", "low", "high", "key")
        pairs = stored(rows.mapInArrow(partial(_open_pairs, percent=percent, spanning=spanning), "a long, b long").distinct(), "open-pairs")
        if pairs.isEmpty():
            break
        links = links.unionAll(confirmed(pairs))
        components = connected_components(links)

    members = described.select("id", "n", "key")
    owner = nodes.select("key", "id").join(components.withColumnRenamed("node", "id"), "id", "left").select("key", F.coalesce("component", "id").alias("component"))
    return (members.join(owner, "key", "left")
            .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id")).alias("component_id")))
