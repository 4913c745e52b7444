"""Item-to-item similarity from mean-centred ratings.

For each item, ratings are centred on the item's mean and scaled to unit
length over **all** its raters: ``z = (r - mean) / norm`` with
``norm = sqrt(sum((r - mean)^2))`` (``z = 0`` when the norm is 0).  The
similarity of items ``a < b`` is ``sum(z_a * z_b)`` over the users who rated
both, which is mean-centred cosine similarity (Sarwar et al., WWW 2001).  It
is not a correlation over co-raters only, so ``corr`` cannot stand in for it.

Plan shape, chosen for skewed data:

* Per-item moments are a two-phase hash aggregate; Spark's central-moment
  aggregate is a streaming, mergeable update, so the norm is computed in one
  pass without the cancellation of ``sum(r^2) - sum(r)^2 / n``.
* Normalising joins each rating to its item's moments (one row per item):
  broadcast when the measured size allows, else a sort-merge join with the
  stored moments, which adaptive execution splits for a hot item.
* Pair generation is a self-join on the user.  Its work is quadratic in the
  items of one user, so users with many items are split into blocks by a hash
  of the item and each pair of blocks becomes its own join key; a pair is
  still produced exactly once.
* Similarities need only each pair's sums.  There users' items travel to the
  tasks that sum their pairs, and most pairs form on arrival (see
  :func:`grouped_pairs`), so far less is shuffled than one row per pair.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from ratecraft.session import write_once

# Largest number of a user's items handled by one join key.  A user with more
# items is split into ceil(n / DEFAULT_BLOCK_ITEMS) blocks, so one task
# compares at most about DEFAULT_BLOCK_ITEMS^2 item pairs of that user.
DEFAULT_BLOCK_ITEMS = 2048

# Item pairs that one task of a user join forms, on average.  They are summed
# in that task's memory, so it stays the same however many ratings there are.
PAIRS_PER_TASK = 4_000_000

# Elements of one piece of a long list, on average.
LIST_PIECE_ROWS = 10_000

# Decimal places of similarity that count when ranking partners.
RANK_DECIMALS = 12


def item_moments(ratings: DataFrame, item: str = "song_id", value: str = "rating") -> DataFrame:
    """Per item: ``n_raters``, ``mean_rating`` and centred norm ``norm``.

    ``norm`` is exactly 0 when all the item's ratings are equal.
    """
    return (ratings.groupBy(item)
            .agg(F.count(F.lit(1)).alias("n_raters"),
                 F.avg(value).alias("mean_rating"),
                 F.var_pop(value).alias("_var"))
            .select(item, "n_raters", "mean_rating",
                    F.sqrt(F.col("_var") * F.col("n_raters")).alias("norm")))


def normalize(ratings: DataFrame, user: str = "user_id", item: str = "song_id",
              value: str = "rating") -> DataFrame:
    """``(user, item, z)``: ratings centred and scaled to unit length per item.

    The moments are stored first: adaptive execution splits a hot item's join
    only where the other side is not an aggregate on the join key.
    """
    m = write_once(item_moments(ratings, item, value), "item-moments")
    z = F.when(F.col("norm") > 0,
               (F.col(value) - F.col("mean_rating")) / F.col("norm")).otherwise(F.lit(0.0))
    return ratings.join(m, item).select(user, item, z.alias("z"))


def items_per_user(ratings: DataFrame, user: str = "user_id", min_items: int = 1,
                   name: str = "n_items") -> DataFrame:
    """Number of rated items per user, keeping users with at least ``min_items``."""
    return (ratings.groupBy(user).agg(F.count(F.lit(1)).alias(name))
            .where(F.col(name) >= min_items))


def salted_user_join(left: DataFrame, right: DataFrame, counts: DataFrame, user: str = "user_id",
                     item_left: str = "song_id_a", item_right: str = "song_id_b",
                     block_items: int = DEFAULT_BLOCK_ITEMS) -> DataFrame:
    """Joins two item tables on the user, splitting users with many items into blocks.

    ``counts`` holds ``(user, _n)``, the item count that sizes a user's
    blocks: ``s = ceil(_n / block_items)``.  Each side's row is placed in the
    block ``hash(item) % s`` and copied once for every block of the other
    side, so the join key ``(user, block_left, block_right)`` still meets
    every left-right combination of a user exactly once while no task handles
    more than about ``block_items^2`` combinations.  Users absent from
    ``counts`` drop out.  ``counts`` is read several times and should be stored.

    The number of tasks follows from the combinations, not from the size of
    the two tables: these are small, and few tasks would then form all pairs.
    """
    pairs = counts.agg(F.sum(F.col("_n").cast("double") * F.col("_n") / 2)).first()[0] or 0.0
    tasks = max(math.ceil(pairs / PAIRS_PER_TASK), counts.sparkSession.sparkContext.defaultParallelism)
    key = [user, "_ba", "_bb"]
    blocks = F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(block_items))).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.col("_s") - 1))

    def place(df: DataFrame, item: str, own: str, other: str) -> DataFrame:
        placed = df.join(counts, user).withColumn("_s", blocks)
        own_block = F.pmod(F.xxhash64(F.col(item)), F.col("_s")).cast("int")
        return placed.select("*", own_block.alias(own), others.alias(other)).drop("_n", "_s")

    sides = place(left, item_left, "_ba", "_bb"), place(right, item_right, "_bb", "_ba")
    a, b = (side.repartition(tasks, *key) for side in sides)
    return a.join(b, key).drop("_ba", "_bb")


def co_rated_pairs(norm: DataFrame, user: str = "user_id", item: str = "song_id",
                   value: str = "z", block_items: int = DEFAULT_BLOCK_ITEMS,
                   carry: tuple[str, ...] = ()) -> DataFrame:
    """Every pair of items ``a < b`` rated by the same user, with both values.

    Output: ``user, item_a, item_b, value_a, value_b`` (names suffixed
    ``_a``/``_b``), plus the per-user ``carry`` columns taken from the ``a``
    side.  Only users with two or more items take part; users with more than
    ``block_items`` items are split as in :func:`salted_user_join`.
    """
    counts = write_once(items_per_user(norm, user, min_items=2, name="_n"), "item-counts")
    a, b = f"{item}_a", f"{item}_b"
    left = norm.select(F.col(user), F.col(item).alias(a), F.col(value).alias(f"{value}_a"), *carry)
    right = norm.select(F.col(user), F.col(item).alias(b), F.col(value).alias(f"{value}_b"))
    return (salted_user_join(left, right, counts, user, a, b, block_items)
            .where(F.col(a) < F.col(b))
            .select(user, a, b, f"{value}_a", f"{value}_b", *carry))


def _clamp_unit(c: Column) -> Column:
    return F.least(F.lit(1.0), F.greatest(F.lit(-1.0), c))


def pair_similarity(pairs: DataFrame, item: str = "song_id", value: str = "z",
                    min_users: int = 1) -> DataFrame:
    """Sums pair contributions: ``n_users`` and ``similarity = sum(value_a * value_b)``.

    Pairs with fewer than ``min_users`` common users are left out.
    """
    a, b = f"{item}_a", f"{item}_b"
    prod = F.col(f"{value}_a") * F.col(f"{value}_b")
    out = (pairs.groupBy(a, b)
           .agg(F.count(F.lit(1)).alias("n_users"), F.sum(prod).alias("_sim"))
           .select(a, b, "n_users", (_clamp_unit(F.col("_sim")) + F.lit(0.0)).alias("similarity")))
    return out.where(F.col("n_users") >= min_users) if min_users > 1 else out


def item_similarity(ratings: DataFrame, user: str = "user_id", item: str = "song_id",
                    value: str = "rating", block_items: int = DEFAULT_BLOCK_ITEMS,
                    min_users: int = 1) -> DataFrame:
    """``(item_a, item_b, n_users, similarity)`` for every co-rated pair ``a < b``.

    ``min_users`` keeps only pairs with at least that many common users.  A
    user's items form pairs in lists of about ``block_items`` at most.
    """
    norm = normalize(ratings, user, item, value)
    out = grouped_pair_sums(norm, pair_groups(ratings, user, block_items), user, item).select(
        f"{item}_a", f"{item}_b", "n_users", (_clamp_unit(F.col("_sim")) + F.lit(0.0)).alias("similarity"))
    return out.where(F.col("n_users") >= min_users) if min_users > 1 else out


def pair_groups(ratings: DataFrame, user: str = "user_id", block_items: int = DEFAULT_BLOCK_ITEMS) -> int:
    """Number of groups for :func:`grouped_pairs` that keeps a task near ``PAIRS_PER_TASK`` pairs.

    A user's items of one group are about ``block_items`` at most.
    """
    pairs, most = items_per_user(ratings, user, min_items=2, name="_n").agg(
        F.sum(F.col("_n").cast("double") * F.col("_n") / 2), F.max("_n")).first()
    tasks = max((pairs or 0.0) / PAIRS_PER_TASK, ratings.sparkSession.sparkContext.defaultParallelism)
    return max(math.ceil(math.sqrt(2 * tasks)), math.ceil((most or 0) / block_items))


def grouped_pairs(ratings: DataFrame, groups: int, fields: list[str], pair: Callable[[Column, Column], list[Column]],
                  user: str = "user_id", item: str = "song_id", changed: str | None = None) -> DataFrame:
    """``(_meeting, user, _x, _y, *pair)``: every two items of a user once, each pair of items in one task only.

    Items are dealt into ``groups`` by a hash, and every two groups meet in one
    task.  A user's items of two groups travel there as two short lists, and
    pairs form only on arrival: a user with ``n`` items sends about
    ``groups * n`` items instead of ``n^2 / 2`` pairs.  Where a user has few
    items of both groups, the pairs are smaller than the lists and travel
    instead.

    ``pair`` names the columns of a pair, from the ``fields`` of its items
    ``_x`` and ``_y``, which come in any order.  An aggregate by ``_meeting``
    and both items needs no further shuffle.  ``changed`` names a boolean field
    of which at least one item of a pair must be true; other pairs do not form.
    """
    def group(of: Column) -> Column:
        return F.pmod(F.xxhash64(of), F.lit(groups)).cast("int")

    def every(left: Column, right: Column) -> Column:
        return F.flatten(F.transform(left, lambda x: F.transform(right, lambda y: F.struct(
            x[item].alias("_x"), y[item].alias("_y"), *pair(x, y)))))

    def products(left: Column, right: Column) -> Column:
        if changed is None:
            return every(left, right)
        new = lambda x: x[changed]
        return F.concat(every(F.filter(left, new), right), every(F.filter(left, lambda x: ~x[changed]), F.filter(right, new)))

    lists = (ratings.select(user, group(F.col(item)).alias("_g"), F.struct(item, *fields).alias("_one"))
             .repartition(user).groupBy(user, "_g").agg(F.collect_list("_one").alias("_list")))
    left = lists.select(user, F.col("_g").alias("_ga"), F.col("_list").alias("_la"))
    right = lists.select(user, F.col("_g").alias("_gb"), F.col("_list").alias("_lb"))
    met = left.join(right, user).where((F.col("_ga") < F.col("_gb")) | ((F.col("_ga") == F.col("_gb")) & (F.size("_la") > 1)))
    if changed is not None:
        met = met.where(F.exists("_la", lambda x: x[changed]) | F.exists("_lb", lambda x: x[changed]))
    few = F.size("_la") * F.size("_lb") <= F.size("_la") + F.size("_lb")
    meeting = (F.col("_gb") * (F.col("_gb") + 1) / 2 + F.col("_ga")).cast("int")
    sent = met.select(meeting.alias("_meeting"), user, F.when(~few, F.col("_la")).alias("_sa"), F.when(~few, F.col("_lb")).alias("_sb"),
                      F.inline(F.when(few, products(F.col("_la"), F.col("_lb"))).otherwise(F.array(F.lit(None)))))
    arrived = sent.repartitionById(groups * (groups + 1) // 2, "_meeting")
    pairs = arrived.select("_meeting", user, F.inline(F.when(F.col("_sa").isNull(), F.array(F.struct(*sent.columns[4:])))
                                                       .otherwise(products(F.col("_sa"), F.col("_sb")))))
    # Within one group both orders of a pair form; between two groups only one does.
    return pairs.where((F.col("_x") < F.col("_y")) | (group(F.col("_x")) != group(F.col("_y"))))


def by_pair(pairs: DataFrame, item: str = "song_id") -> GroupedData:
    """Groups the result of :func:`grouped_pairs` by its pairs ``item_a < item_b``, where they are."""
    return pairs.groupBy("_meeting", F.least("_x", "_y").alias(f"{item}_a"), F.greatest("_x", "_y").alias(f"{item}_b"))


def grouped_pair_sums(norm: DataFrame, groups: int, user: str = "user_id", item: str = "song_id",
                      value: str = "z") -> DataFrame:
    """``(item_a, item_b, n_users, _sim)``: the summed products of every co-rated pair ``a < b``."""
    pairs = grouped_pairs(norm, groups, [value], lambda x, y: [(x[value] * y[value]).alias("_xy")], user, item)
    return by_pair(pairs, item).agg(F.count(F.lit(1)).alias("n_users"), F.sum("_xy").alias("_sim")).drop("_meeting")


def pair_lists(norm: DataFrame, groups: int, user: str = "user_id", item: str = "song_id", value: str = "z",
               name: str = "ratings") -> DataFrame:
    """``(item_a, item_b, name)``: for every co-rated pair ``a < b`` its users' values of both, sorted by user."""
    pairs = grouped_pairs(norm, groups, [value], lambda x, y: [x[value].alias("_vx"), y[value].alias("_vy")], user, item)
    ordered = F.col("_x") < F.col("_y")
    both = F.struct(user, F.when(ordered, F.col("_vx")).otherwise(F.col("_vy")).alias(f"{value}_a"),
                    F.when(ordered, F.col("_vy")).otherwise(F.col("_vx")).alias(f"{value}_b"))
    return by_pair(pairs, item).agg(F.sort_array(F.collect_list(both)).alias(name)).drop("_meeting")


def first_pair_per_user(norm: DataFrame, user: str = "user_id", item: str = "song_id",
                        value: str = "z") -> DataFrame:
    """Each user's pair of their two smallest items, with both values.

    ``row_number() <= 2`` lets Spark keep two rows per user in each task before
    the shuffle, so a user with many items never forms one large group.
    """
    w = Window.partitionBy(user).orderBy(F.col(item).asc())
    two = norm.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 2)
    g = (two.groupBy(user)
            .agg(F.count(F.lit(1)).alias("_k"),
                 F.min_by(F.struct(F.col(item).alias("i"), F.col(value).alias("v")), F.col("_rn")).alias("_a"),
                 F.max_by(F.struct(F.col(item).alias("i"), F.col(value).alias("v")), F.col("_rn")).alias("_b"))
            .where(F.col("_k") == 2))
    return g.select(user, F.col("_a.i").alias(f"{item}_a"), F.col("_b.i").alias(f"{item}_b"),
                    F.col("_a.v").alias(f"{value}_a"), F.col("_b.v").alias(f"{value}_b"))


def top_partners(sim: DataFrame, item: str = "song_id", k: int = 10,
                 decimals: int = RANK_DECIMALS) -> DataFrame:
    """For each item its ``k`` most similar partners, ties to the smaller partner id.

    Each pair serves both items.  ``row_number() <= k`` is planned with a
    per-task group limit before the shuffle, so a hub item that pairs with
    everything still sends at most ``k`` rows per task.
    """
    a, b = f"{item}_a", f"{item}_b"
    sides = [F.struct(F.col(one).alias(item), F.col(two).alias("other")) for one, two in ((a, b), (b, a))]
    both = sim.select("similarity", "n_users", F.inline(F.array(*sides)))
    # Rank on the rounded similarity, so that pairs whose similarities are equal up to
    # floating-point summation order tie, and the tie goes to the smaller partner id.
    w = Window.partitionBy(item).orderBy(F.round("similarity", decimals).desc(), F.col("other").asc())
    return (both.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
                .select(item, F.col("rank").cast("int").alias("rank"), F.col("other").alias(f"other_{item}"),
                        "similarity", "n_users"))


def sorted_list(df: DataFrame, key: str, fields: list[str], name: str) -> DataFrame:
    """One row per ``key`` with its rows' ``fields`` as an array of structs sorted by the first field.

    The output row itself holds every element of the group, so this is meant
    for reporting and export, not as an input to further joins.
    """
    return df.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(*fields))).alias(name))


def list_pieces(df: DataFrame, keys: list[str], fields: list[str], name: str,
                rows_per_piece: int = LIST_PIECE_ROWS) -> DataFrame:
    """``(*keys, piece, name)``: the rows of each key as lists of about ``rows_per_piece`` elements.

    A key with many rows gets several pieces, numbered from 0, so no row of
    the result and no task holds all of them.  A hash of the first field picks
    a row's piece.  Elements are sorted by their fields within a piece.
    """
    counts = write_once(df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")), "list-sizes")
    piece = F.pmod(F.xxhash64(fields[0]), F.ceil(F.col("_n") / rows_per_piece)).cast("int")
    return (df.join(counts, keys).groupBy(*keys, piece.alias("piece"))
              .agg(F.sort_array(F.collect_list(F.struct(*fields))).alias(name)))


def explode_lists(lists: DataFrame, key: str, list_col: str) -> DataFrame:
    """Flattens ``(key, ARRAY<STRUCT>)`` rows back into one row per element."""
    return lists.select(key, F.inline(list_col))


def sampled_similarity(norm: DataFrame, user: str = "user_id", item: str = "song_id",
                       value: str = "z", pair_budget: int = 1024, seed: int = 17) -> DataFrame:
    """Unbiased estimate of :func:`item_similarity` from sampled co-rating pairs.

    A user with ``n`` items keeps each item with probability
    ``q = min(1, sqrt(pair_budget / n))``, decided by a seeded hash of
    (user, item) so that reruns and retried tasks sample the same rows.  Pairs
    of kept items are weighted by ``1 / q^2`` (Horvitz-Thompson), which makes
    ``est_n_users`` and ``est_similarity`` unbiased while a heavy user forms
    about ``pair_budget * n / 2`` pairs instead of ``n^2 / 2``.  Users with at
    most ``pair_budget`` items are taken whole, so their part is exact.
    """
    counts = items_per_user(norm, user, min_items=2, name="_n")
    q = F.least(F.lit(1.0), F.sqrt(F.lit(float(pair_budget)) / F.col("_n")))
    # Uniform value in [0, 1) from the hash of (user, item, seed).
    u = (F.pmod(F.xxhash64(F.col(user), F.col(item), F.lit(seed)), F.lit(1 << 53)).cast("double")
         / F.lit(float(1 << 53)))
    kept = (norm.join(counts, user).withColumn("_q", q).where(u < F.col("_q"))
                .select(user, item, value, "_q"))
    kept = write_once(kept, "sampled-ratings")
    w = lambda x: F.lit(1.0) / (x["_q"] * x["_q"])
    pairs = grouped_pairs(kept, pair_groups(kept, user), [value, "_q"],
                          lambda x, y: [w(x).alias("_w"), (w(x) * x[value] * y[value]).alias("_wxy")], user, item)
    return (by_pair(pairs, item)
            .agg(F.count(F.lit(1)).alias("n_sampled"), F.sum("_w").alias("est_n_users"), F.sum("_wxy").alias("est_similarity"))
            .drop("_meeting"))


def approx_pair_count(norm: DataFrame, user: str = "user_id", item: str = "song_id",
                      lg_k: int = 16) -> DataFrame:
    """Estimated number of distinct co-rated pairs.

    Pairs are generated as for the exact job but never shuffled: each task
    folds its pair hashes into an HLL sketch with ``2^lg_k`` registers (about
    ``1.04 / sqrt(2^lg_k)`` relative standard error, 0.4% at the default) and
    only the sketches are merged.
    """
    pairs = co_rated_pairs(norm.select(user, item, F.lit(0.0).alias("_v")), user, item, "_v")
    key = F.xxhash64(F.col(f"{item}_a"), F.col(f"{item}_b"))
    return pairs.agg(F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_k)).cast("long").alias("est_pairs"))
