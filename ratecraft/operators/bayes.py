"""Count-based multinomial Naive Bayes as joins and aggregations.

Model (trained on one class-labelled corpus):

* ``n(c, t)`` occurrences of term ``t`` in class ``c`` (training tokens),
* ``N(c)`` tokens of class ``c`` and ``V`` distinct training terms,
* ``denominator(c) = N(c) + V + 1`` and an unsmoothed ``prior(c)``, the share
  of training documents in class ``c``.

A document scores ``ln prior(c) + sum_t tf(d, t) * ln((1 + n(c, t)) / denominator(c))``;
terms never seen in class ``c`` count with ``n = 0`` instead of being skipped,
and a document without terms scores its log prior.  The class with the
higher score wins, class 1 on a tie (McCallum and Nigam, 1998, with one
extra unit in the denominator).

The model is two tables, term counts and class constants, so it can be
saved, loaded and joined to any number of documents in one plan.  Scoring
joins each document's terms to a per-term row holding both classes' counts;
the model side is broadcast when its measured size allows, and a hot term is
split by adaptive skew handling otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratecraft.operators.text import class_term_counts, term_frequencies

CLASSES = (0, 1)


def _labels() -> Column:
    return F.explode(F.array(*[F.lit(c) for c in CLASSES]))


@dataclass
class CountNBModel:
    """Trained count-based Naive Bayes: ``term_counts`` and ``class_constants`` tables."""

    term_counts: DataFrame      # label, term, n
    class_constants: DataFrame  # label, n_docs, prior, n_tokens, n_terms, denominator

    def save(self, path: str) -> None:
        """Writes both tables under ``path``; a rerun replaces them."""
        self.term_counts.write.mode("overwrite").parquet(f"{path}/term_counts")
        self.class_constants.write.mode("overwrite").parquet(f"{path}/class_constants")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CountNBModel":
        """Reads a model written by :meth:`save`."""
        return cls(spark.read.parquet(f"{path}/term_counts"),
                   spark.read.parquet(f"{path}/class_constants"))

    def wide_terms(self) -> DataFrame:
        """``(term, n_0, n_1)``: one row per training term with both classes' counts."""
        aggs = [F.sum(F.when(F.col("label") == c, F.col("n")).otherwise(F.lit(0))).alias(f"n_{c}")
                for c in CLASSES]
        return self.term_counts.groupBy("term").agg(*aggs)

    def constant(self, label: int, name: str) -> Column:
        """Class constant ``name`` of class ``label`` as a scalar subquery (computed once per query)."""
        return self.class_constants.where(F.col("label") == label).agg(F.max(name)).scalar()

    def log_prior(self, label: int) -> Column:
        """``ln prior(label)`` as a scalar subquery."""
        return F.log(self.constant(label, "prior"))


def fit_count_nb(train: DataFrame, profile: str = "folded", label: str = "label",
                 text: str = "text", priors: DataFrame | None = None) -> CountNBModel:
    """Trains the model on labelled documents (one row per document).

    Priors default to each class's share of the training documents; a
    ``priors`` table ``(label, prior)`` (for example built by
    :func:`class_priors` from another document set) replaces them.
    """
    counts = class_term_counts(train, profile, label, text).withColumnRenamed(label, "label")
    docs = train.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("n_docs"))
    tokens = counts.groupBy("label").agg(F.sum("n").alias("n_tokens"))
    vocab = counts.select("term").distinct().agg(F.count(F.lit(1))).scalar()
    total = docs.agg(F.sum("n_docs")).scalar()
    n_tokens = F.coalesce(F.col("n_tokens"), F.lit(0)).cast("long")
    consts = (docs.join(tokens, "label", "left")
              .select("label", "n_docs", (F.col("n_docs") / total).alias("prior"),
                      n_tokens.alias("n_tokens"), vocab.cast("long").alias("n_terms"),
                      (n_tokens + vocab + F.lit(1)).cast("long").alias("denominator")))
    if priors is not None:
        consts = (consts.drop("prior").join(priors.select("label", "prior"), "label")
                  .select("label", "n_docs", "prior", "n_tokens", "n_terms", "denominator"))
    return CountNBModel(counts, consts)


def class_priors(docs: DataFrame, label: str = "label") -> DataFrame:
    """``(label, prior)``: each class's share of ``docs``, unsmoothed."""
    n = docs.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("_n"))
    return n.select("label", (F.col("_n") / n.agg(F.sum("_n")).scalar()).alias("prior"))


def zero_filled_terms(model: CountNBModel, doc_terms: DataFrame) -> DataFrame:
    """``(doc_id, label, term, tf, n)`` for every document term and class, ``n = 0`` when unseen."""
    grid = doc_terms.select("doc_id", "term", "tf", _labels().alias("label"))
    return (grid.join(model.term_counts, ["label", "term"], "left")
                .select("doc_id", "label", "term", "tf",
                        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def seen_terms(model: CountNBModel, doc_terms: DataFrame) -> DataFrame:
    """``(doc_id, label, term, tf, n)`` for document terms seen in that class's training documents."""
    grid = doc_terms.select("doc_id", "term", "tf", _labels().alias("label"))
    return grid.join(model.term_counts, ["label", "term"]).select("doc_id", "label", "term", "tf", "n")


def unseen_terms(model: CountNBModel, doc_terms: DataFrame) -> DataFrame:
    """``(doc_id, label, term, tf)`` for document terms never seen in that class."""
    grid = doc_terms.select("doc_id", "term", "tf", _labels().alias("label"))
    return grid.join(model.term_counts, ["label", "term"], "left_anti").select("doc_id", "label", "term", "tf")


def telling_terms(model: CountNBModel, k: int = 10) -> DataFrame:
    """``(label, rank, term, n_own, n_other, weight)``: the ``k`` terms that speak most strongly for each class.

    ``weight`` is the term's log-likelihood in the class minus that in the other
    class; equal ones are ranked by term. Each task keeps its own best ``k``
    before the shuffle.
    """
    count = lambda c: F.coalesce(F.sum(F.when(F.col("label") == c, F.col("n"))), F.lit(0)).cast("long")
    counts = model.term_counts.groupBy("term").agg(*(count(c).alias(f"_n{c}") for c in CLASSES))
    sides = F.array(*(F.struct(F.lit(c).alias("label"), F.col(f"_n{c}").alias("n_own"), F.col(f"_n{1 - c}").alias("n_other")) for c in CLASSES))
    own = F.broadcast(model.class_constants.select("label", F.col("denominator").alias("_own")))
    other = F.broadcast(model.class_constants.select((1 - F.col("label")).alias("label"), F.col("denominator").alias("_other")))
    best = Window.partitionBy("label").orderBy(((1 + F.col("n_own")) / (1 + F.col("n_other"))).desc(), "term")
    top = counts.select("term", F.inline(sides)).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    weight = F.log((1 + F.col("n_own")) / F.col("_own")) - F.log((1 + F.col("n_other")) / F.col("_other"))
    return top.join(own, "label").join(other, "label").select("label", "rank", "term", "n_own", "n_other", weight.alias("weight"))


def term_log_likelihood(model: CountNBModel, doc_terms: DataFrame) -> DataFrame:
    """``(doc_id, label, term, tf, loglik)`` with ``loglik = tf * ln((1 + n) / denominator)``."""
    filled = zero_filled_terms(model, doc_terms)
    dens = F.broadcast(model.class_constants.select("label", "denominator"))
    return (filled.join(dens, "label")
                  .select("doc_id", "label", "term", "tf",
                          (F.col("tf") * F.log((F.col("n") + F.lit(1)) / F.col("denominator"))).alias("loglik")))


def _class_sums(model: CountNBModel, doc_terms: DataFrame) -> DataFrame:
    """``(doc_id, like_0, like_1)`` for documents with at least one term."""
    terms = [(F.col("tf") * F.log((F.coalesce(F.col(f"n_{c}"), F.lit(0)) + F.lit(1))
                                  / model.constant(c, "denominator"))).alias(f"_t{c}") for c in CLASSES]
    joined = doc_terms.join(model.wide_terms(), "term", "left").select("doc_id", *terms)
    return joined.groupBy("doc_id").agg(*[F.sum(f"_t{c}").alias(f"like_{c}") for c in CLASSES])


def _pick(a: Column, b: Column) -> Column:
    """Class 1 when its value is at least class 0's, else class 0."""
    return F.when(b >= a, F.lit(1)).otherwise(F.lit(0))


def predict(model: CountNBModel, docs: DataFrame, doc_terms: DataFrame, use_prior: bool = True) -> DataFrame:
    """Scores every document in ``docs`` (``doc_id, label``) and predicts its class.

    Output with the prior: ``doc_id, label, score_0, score_1, prediction``;
    without it: ``doc_id, like_0, like_1, prediction``.  Documents with no
    terms are kept and score their log prior (or 0 without the prior).
    """
    sums = _class_sums(model, doc_terms)
    base = docs.select("doc_id", "label").join(sums, "doc_id", "left")
    likes = [F.coalesce(F.col(f"like_{c}"), F.lit(0.0)) for c in CLASSES]
    if not use_prior:
        return base.select("doc_id", likes[0].alias("like_0"), likes[1].alias("like_1"),
                           _pick(likes[0], likes[1]).alias("prediction"))
    scores = [likes[c] + model.log_prior(c) for c in CLASSES]
    return base.select("doc_id", "label", scores[0].alias("score_0"), scores[1].alias("score_1"),
                         _pick(scores[0], scores[1]).alias("prediction"))


def document_scores(predictions: DataFrame) -> DataFrame:
    """``(doc_id, label, score)``: one row per document and class, from :func:`predict` output."""
    return predictions.select("doc_id", F.explode(F.array(
        *[F.struct(F.lit(c).alias("label"), F.col(f"score_{c}").alias("score")) for c in CLASSES]
    )).alias("s")).select("doc_id", "s.label", "s.score")


def accuracy(predictions: DataFrame, places: int | None = None) -> DataFrame:
    """One row: ``n_test``, ``n_correct`` and ``accuracy`` (rounded when ``places`` is given)."""
    out = predictions.agg(F.count(F.lit(1)).alias("n_test"),
                          F.count_if(F.col("prediction") == F.col("label")).alias("n_correct"))
    acc = F.col("n_correct") / F.col("n_test")
    if places is not None:
        acc = F.round(acc, places)
    return out.select("n_test", "n_correct", acc.alias("accuracy"))


def doc_terms_of(docs: DataFrame, profile: str = "stop_then_lower") -> DataFrame:
    """``(doc_id, term, tf)`` of the documents to score."""
    return term_frequencies(docs, profile)
