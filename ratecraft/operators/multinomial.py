"""Multinomial Naive Bayes over term weights, as tables or as ``pyspark.ml`` pipelines.

Two ways to build the same model family:

* **Vocabulary features as tables.**  One feature per distinct training term
  (``D`` of them).  A document's weight for a term is its count, or its count
  times ``idf(t) = ln((m + 1) / (df(t) + 1))`` fitted on the training
  documents.  With ``S(c, t)`` the summed weights of class ``c``:
  ``theta(c, t) = ln((S(c, t) + 1) / (S(c) + D))`` and
  ``logprior(c) = ln((m_c + 1) / (m + K))``, which is what
  ``pyspark.ml.classification.NaiveBayes(smoothing=1.0)`` fits.  Kept as
  tables, the vocabulary never has to fit on the driver and the model is
  exact for any corpus size.
* **Hashed features with pyspark.ml.**  ``HashingTF`` with 2^20 buckets,
  optionally ``IDF``, then ``NaiveBayes`` in a ``Pipeline``; the state is
  bounded by the number of buckets.

Prediction is the higher-scoring class, class 0 on a tie.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.functions.text import tokens
from ratecraft.operators.bayes import CLASSES
from ratecraft.operators.text import term_frequencies

HASH_BUCKETS = 1 << 20


def idf_weights(train: DataFrame, profile: str = "raw", group: tuple[str, ...] = ()) -> DataFrame:
    """``(*group, term, df, idf)`` over training documents; a term counts once per document.

    With ``group`` columns (for example split and label) each group gets its
    own document count ``m`` and its own idf, computed in the same job.
    """
    terms = train.select(*group, F.explode(F.array_distinct(tokens(F.col("text"), profile))).alias("term"))
    df = terms.groupBy(*group, "term").agg(F.count(F.lit(1)).alias("df"))
    if not group:
        m = train.agg(F.count(F.lit(1))).scalar()
        return df.select("term", "df", F.log((m + F.lit(1)) / (F.col("df") + F.lit(1))).alias("idf"))
    m = train.groupBy(*group).agg(F.count(F.lit(1)).alias("_m"))
    return (df.join(m, list(group))
              .select(*group, "term", "df", F.log((F.col("_m") + F.lit(1)) / (F.col("df") + F.lit(1))).alias("idf")))


def tfidf(docs: DataFrame, idf: DataFrame, profile: str = "raw", group: tuple[str, ...] = ()) -> DataFrame:
    """``(doc_id, *group, term, tf, tfidf)`` for document terms in the idf vocabulary, unnormalised.

    With ``group`` columns the idf of the document's own group is used.
    """
    if group:
        tf = (docs.select("doc_id", *group, F.explode(tokens(F.col("text"), profile)).alias("term"))
                  .groupBy("doc_id", *group, "term").agg(F.count(F.lit(1)).alias("tf")))
    else:
        tf = term_frequencies(docs, profile)
    return (tf.join(idf.select(*group, "term", "idf"), [*group, "term"])
            .select("doc_id", *group, "term", "tf", (F.col("tf") * F.col("idf")).alias("tfidf")))


def count_weights(docs: DataFrame, vocabulary: DataFrame, profile: str) -> DataFrame:
    """``(doc_id, term, tf, weight)`` with raw counts as weights, vocabulary terms only."""
    return (term_frequencies(docs, profile).join(vocabulary.select("term"), "term")
            .select("doc_id", "term", "tf", F.col("tf").cast("double").alias("weight")))


@dataclass
class VocabNBModel:
    """Fitted model: ``theta`` rows ``(label, term, theta, logprior)``."""

    theta: DataFrame

    def save(self, path: str) -> None:
        """Writes the parameter table to ``path``; a rerun replaces it."""
        self.theta.write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "VocabNBModel":
        """Reads a model written by :meth:`save`."""
        return cls(spark.read.parquet(path))

    def wide(self) -> DataFrame:
        """``(term, theta_0, theta_1)``."""
        return self.theta.groupBy("term").agg(
            *[F.max(F.when(F.col("label") == c, F.col("theta"))).alias(f"theta_{c}") for c in CLASSES])

    def log_prior(self, label: int) -> Column:
        """``logprior`` of class ``label`` as a scalar subquery (computed once per query)."""
        return self.theta.where(F.col("label") == label).agg(F.max("logprior")).scalar()


def fit_vocab_nb(train_docs: DataFrame, weights: DataFrame, vocabulary: DataFrame) -> VocabNBModel:
    """Fits multinomial NB with smoothing 1 on ``weights`` ``(doc_id, term, weight)``.

    ``train_docs`` holds ``(doc_id, label)`` for every training document and
    ``vocabulary`` one row per feature term.
    """
    labelled = weights.join(train_docs.select("doc_id", "label"), "doc_id")
    s_ct = labelled.groupBy("label", "term").agg(F.sum("weight").alias("s_ct"))
    s_c = s_ct.groupBy("label").agg(F.sum("s_ct").alias("s_c"))
    d = vocabulary.agg(F.count(F.lit(1))).scalar()
    m_c = train_docs.groupBy("label").agg(F.count(F.lit(1)).alias("m_c"))
    m = train_docs.agg(F.count(F.lit(1))).scalar()
    classes = F.array(*[F.lit(c) for c in CLASSES])
    consts = (m_c.join(s_c, "label", "left")
              .select("label", F.coalesce(F.col("s_c"), F.lit(0.0)).alias("s_c"), d.alias("_d"),
                      F.log((F.col("m_c") + F.lit(1)) / (m + F.lit(len(CLASSES)))).alias("logprior")))
    grid = vocabulary.select("term", F.explode(classes).alias("label"))
    theta = (grid.join(s_ct, ["label", "term"], "left")
                 .join(F.broadcast(consts), "label")
                 .select("label", "term",
                         F.log((F.coalesce(F.col("s_ct"), F.lit(0.0)) + F.lit(1.0))
                               / (F.col("s_c") + F.col("_d"))).alias("theta"),
                         "logprior"))
    return VocabNBModel(theta)


def _pick_zero_on_tie(s0: Column, s1: Column) -> Column:
    return F.when(s1 > s0, F.lit(1)).otherwise(F.lit(0))


def predict_vocab_nb(model: VocabNBModel, docs: DataFrame, weights: DataFrame) -> DataFrame:
    """``(doc_id, label, score_0, score_1, prediction)`` for every document in ``docs``."""
    sums = (weights.join(model.wide(), "term")
                   .groupBy("doc_id")
                   .agg(*[F.sum(F.col("weight") * F.col(f"theta_{c}")).alias(f"_s{c}") for c in CLASSES]))
    base = docs.select("doc_id", "label").join(sums, "doc_id", "left")
    s = [F.coalesce(F.col(f"_s{c}"), F.lit(0.0)) + model.log_prior(c) for c in CLASSES]
    return base.select("doc_id", "label", s[0].alias("score_0"), s[1].alias("score_1"),
                       _pick_zero_on_tie(s[0], s[1]).alias("prediction"))


def hashed_pipeline(use_idf: bool, buckets: int = HASH_BUCKETS) -> Pipeline:
    """``HashingTF`` (and ``IDF``) then ``NaiveBayes(smoothing=1)`` over a ``tokens`` column."""
    tf = HashingTF(inputCol="tokens", outputCol="tf" if use_idf else "features", numFeatures=buckets)
    stages = [tf]
    if use_idf:
        stages.append(IDF(inputCol="tf", outputCol="features"))
    stages.append(NaiveBayes(featuresCol="features", labelCol="label_d", smoothing=1.0, modelType="multinomial"))
    return Pipeline(stages=stages)


def with_tokens(docs: DataFrame, profile: str, unit: str = "document") -> DataFrame:
    """Adds ``tokens`` and ``label_d``.

    ``unit='document'`` keeps one example per document.  ``unit='token'``
    makes every token its own example whose features are the token's
    characters, which is what feeding single words to a term hasher does.
    """
    out = docs.withColumn("tokens", tokens(F.col("text"), profile)).withColumn("label_d", F.col("label").cast("double"))
    if unit == "token":
        out = (out.select("doc_id", "label", "label_d", F.posexplode("tokens").alias("_pos", "_tok"))
                  .select(F.xxhash64("doc_id", "_pos").alias("doc_id"), "label", "label_d",
                          F.split(F.col("_tok"), "", -1).alias("tokens")))
    elif unit != "document":
        raise ValueError("unit must be 'document' or 'token'")
    return out


def fit_hashed_nb(train: DataFrame, use_idf: bool, buckets: int = HASH_BUCKETS) -> PipelineModel:
    """Fits the hashed pipeline on training rows that carry ``tokens`` and ``label_d``."""
    return hashed_pipeline(use_idf, buckets).fit(train)


def hashed_predictions(model: PipelineModel, docs: DataFrame) -> DataFrame:
    """``(doc_id, label, prediction)`` from a fitted hashed pipeline."""
    return model.transform(docs).select("doc_id", "label", F.col("prediction").cast("int").alias("prediction"))
