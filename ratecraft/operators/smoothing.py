"""Cross-validated choice of a Naive Bayes classifier's smoothing.

One pass counts every term by fold and class.  The counts that a model without
some fold was fitted on are the totals less that fold's, so no model is trained
by itself, and all smoothings are scored in one join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.operators.text import term_rows
from ratecraft.session import write_once

SMOOTHINGS = (0.01, 0.1, 1.0, 10.0)
# Decimal places of score differences that count; closer scores are a tie.
SCORE_DECIMALS = 9


def smoothing_choice(train: DataFrame, test: DataFrame, profile: str = "clean", folds: int = 5,
                     smoothings: tuple[float, ...] = SMOOTHINGS) -> DataFrame:
    """``(smoothing, n_correct, chosen, test_accuracy)``, one row per smoothing.

    Training lines form folds by ``doc_id`` and are predicted by a model of the
    other folds; the smoothing with most right predictions is chosen, the
    smaller one on a tie.  The test lines are predicted after fitting on all
    training lines.  Both tables have ``doc_id, label, text`` with labels 0 and
    1; terms unseen in fitting are ignored, and a tie predicts class 0.
    """
    fold = F.pmod("doc_id", F.lit(folds)).cast("int")
    lines = train.select("doc_id", "label", "text", fold.alias("fold")).unionByName(test.select("doc_id", "label", "text", F.lit(folds).alias("fold")))
    keys = ("doc_id", "label", "fold")
    terms = write_once(term_rows(lines, profile, keys).groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("tf")), "line-terms")

    # The last place is the model of all training lines, which leaves out no fold.
    fitted = lambda label, left_out: F.sum(F.when((F.col("label") == label) & (F.col("fold") != left_out), F.col("tf")).otherwise(0))
    counts = terms.where(F.col("fold") < folds).groupBy("term").agg(*(F.array(*(fitted(c, f) for f in range(folds + 1))).alias(f"n_{c}") for c in (0, 1)))
    counts = write_once(counts, "fitted-counts")
    per_model = lambda value: F.array(*(value(f) for f in range(folds + 1)))
    totals = counts.agg(per_model(lambda f: F.sum(F.col("n_0")[f])), per_model(lambda f: F.sum(F.col("n_1")[f])),
                        per_model(lambda f: F.count_if(F.col("n_0")[f] + F.col("n_1")[f] > 0))).first()
    tokens_0, tokens_1, distinct = ([float(x or 0) for x in total] for total in totals)
    held = {(r.fold, r.label): r["count"] for r in lines.where(F.col("fold") < folds).groupBy("fold", "label").count().collect()}
    docs = lambda label, left_out: sum(n for (f, c), n in held.items() if c == label and f != left_out)

    of_model = lambda values: F.get(F.array(*map(F.lit, values)), F.col("fold"))
    known = F.get("n_0", F.col("fold")) + F.get("n_1", F.col("fold")) > 0

    def vote(s: float) -> Column:
        """By how much the log-likelihood of class 1 exceeds that of class 0."""
        log = lambda c, tokens: F.log(F.get(f"n_{c}", F.col("fold")) + s) - F.log(of_model([t + s * d for t, d in zip(tokens, distinct)]))
        return F.when(known, F.col("tf") * (log(1, tokens_1) - log(0, tokens_0))).otherwise(0.0)

    votes = terms.join(counts, "term").select(*keys, *(vote(s).alias(f"v{i}") for i, s in enumerate(smoothings)))
    priors = lines.select(*keys, *(F.log(of_model([(docs(1, f) + s) / (docs(0, f) + s) for f in range(folds + 1)])).alias(f"v{i}") for i, s in enumerate(smoothings)))
    scores = votes.unionByName(priors).groupBy(*keys).agg(*(F.sum(f"v{i}").alias(f"v{i}") for i in range(len(smoothings))))
    right = lambda i: (F.round(f"v{i}", SCORE_DECIMALS) > 0).cast("int") == F.col("label")
    tested = F.col("fold") == folds
    sums = scores.agg(F.array(*(F.struct(F.count_if(right(i) & ~tested).alias("n_correct"), F.lit(-s).alias("less"),
                                         F.avg(F.when(tested, right(i).cast("int"))).alias("accuracy")) for i, s in enumerate(smoothings))).alias("all"))
    rows = sums.select(F.array_max("all").alias("best"), F.explode("all").alias("one"))
    chosen = F.col("one.less") == F.col("best.less")
    return rows.select((-F.col("one.less")).alias("smoothing"), "one.n_correct", chosen.alias("chosen"), F.when(chosen, F.col("one.accuracy")).alias("test_accuracy"))
