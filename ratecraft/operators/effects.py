"""Scores of items after removing how generously each user rates in general.

A rating is the overall mean plus an effect of the item and one of the user.
Both kinds of effects are fitted together by penalised least squares.  The
users' effects follow from the items', which leaves one linear equation an
item; conjugate gradients solve these with a pass over the ratings a step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.session import write_once

# The solver stops when the squared residual has shrunk to this share.
TOLERANCE = 1e-14
MAX_STEPS = 200


def fair_scores(ratings: DataFrame, user: str = "user_id", item: str = "song_id", value: str = "rating",
                penalty: float = 5.0) -> DataFrame:
    """``(item, n_raters, mean_rating, score)``, where the score is the overall mean plus the item's effect.

    The effects minimise the squared errors plus ``penalty`` times the sum of
    their squares.  ``ratings`` holds one row per user and item and is read at
    every step, so it should be a stored table.  Each step reduces the ratings
    to one row a user and then to one row an item; nothing but three sums
    reaches the driver.
    """
    mean = ratings.agg(F.avg(value)).first()[0] or 0.0
    ratings = ratings.select(user, item, (F.col(value) - mean).alias("_off"))
    weights = write_once(ratings.groupBy(user).agg((1 / (F.count(F.lit(1)) + penalty)).alias("_weight")), "user-weights")

    def through_users(values: DataFrame) -> DataFrame:
        """``(item, _shared)``: for each item the sum of its users' weighted sums of ``_value``."""
        sums = values.groupBy(user).agg(F.sum("_value").alias("_sum")).join(weights, user)
        sums = write_once(sums.select(user, (F.col("_sum") * F.col("_weight")).alias("_sum")), "user-sums")
        return ratings.select(user, item).join(sums, user).groupBy(item).agg(F.sum("_sum").alias("_shared"))

    items = ratings.groupBy(item).agg(F.count(F.lit(1)).alias("n_raters"), F.sum("_off").alias("_sum"))
    start = items.join(through_users(ratings.select(user, F.col("_off").alias("_value"))), item)
    own = F.col("n_raters") + penalty
    rest = F.col("_sum") - F.col("_shared")
    state = write_once(start.select(item, "n_raters", "_sum", F.lit(0.0).alias("_effect"), rest.alias("_rest"),
                                    (rest / own).alias("_way")), "item-effects")
    first = left = state.agg(F.sum(F.col("_rest") * F.col("_rest") / own)).first()[0] or 0.0
    for _ in range(MAX_STEPS):
        if left <= TOLERANCE * first:
            break
        shared = through_users(ratings.join(state.select(item, F.col("_way").alias("_value")), item))
        state = write_once(state.join(shared, item).withColumn("_turn", own * F.col("_way") - F.col("_shared")).drop("_shared"), "item-effects")
        along, mixed, turned = state.agg(F.sum(F.col("_way") * F.col("_turn")), F.sum(F.col("_rest") * F.col("_turn") / own),
                                         F.sum(F.col("_turn") * F.col("_turn") / own)).first()
        step = left / along
        before, left = left, max(left - 2 * step * mixed + step * step * turned, 0.0)
        rest = F.col("_rest") - step * F.col("_turn")
        state = state.select(item, "n_raters", "_sum", (F.col("_effect") + step * F.col("_way")).alias("_effect"), rest.alias("_rest"),
                             (rest / own + left / before * F.col("_way")).alias("_way"))
    return state.select(item, "n_raters", (mean + F.col("_sum") / F.col("n_raters")).alias("mean_rating"), (mean + F.col("_effect")).alias("score"))
