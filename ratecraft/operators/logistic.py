"""Logistic regression over the terms of short texts, without an intercept.

Every term of the training texts is a feature; its value is the term's count.
Terms get their positions from a distributed numbering, and a text's counts
become one sparse vector.  The optimiser keeps one weight a term and about
twenty such vectors of its history on the driver (some 200 bytes a term); texts,
counts and terms themselves stay distributed.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.operators.ordinal import with_ordinal
from ratecraft.operators.text import term_frequencies
from ratecraft.session import scratch_dir, write_once

# The optimiser stops when an iteration improves the loss by less than this share.
TOLERANCE = 1e-7
MAX_ITERATIONS = 1000


def vocabulary(docs: DataFrame, profile: str) -> DataFrame:
    """``(term, feature)``: every term of ``docs`` with its position from 0."""
    terms = term_frequencies(docs, profile).select("term").distinct()
    return write_once(with_ordinal(terms, ["term"], "feature"), "vocabulary")


def term_vectors(docs: DataFrame, terms: DataFrame, profile: str) -> DataFrame:
    """``(doc_id, label, features)``: counts of the known terms of each text as a sparse vector.

    A text without known terms has an empty vector.  The vectors are written in
    their storage form, a struct of sizes, indices and values, and read back as
    vectors, so no Python code builds them.
    """
    size = terms.count()
    entry = F.struct(F.col("feature").cast("int").alias("i"), F.col("tf").cast("double").alias("n"))
    entries = (term_frequencies(docs, profile).join(terms, "term")
               .groupBy("doc_id").agg(F.sort_array(F.collect_list(entry)).alias("entries")))
    part = lambda name, kind: F.coalesce(f"entries.{name}", F.array().cast(f"array<{kind}>"))
    vector = F.struct(F.lit(0).cast("byte").alias("type"), F.lit(size).alias("size"),
                      part("i", "int").alias("indices"), part("n", "double").alias("values"))
    rows = docs.select("doc_id", "label").join(entries, "doc_id", "left").select("doc_id", "label", vector.alias("features"))
    path = scratch_dir(docs.sparkSession, "term-vectors")
    rows.write.parquet(path)
    schema = docs.select("doc_id", "label").schema.add("features", VectorUDT())
    return docs.sparkSession.read.schema(schema).parquet(path)


def fit(vectors: DataFrame, penalty: float) -> LogisticRegressionModel:
    """The weights w that minimise the mean logistic loss plus ``penalty / 2 * |w|^2``.

    Labels are 0 and 1.  The optimiser ignores features that never vary.  One
    more text without terms, whose loss is the same for all weights, makes every
    feature vary; the penalty is scaled to the mean over one text more.
    """
    n = vectors.count()
    size = vectors.first().features.size
    blank = vectors.sparkSession.createDataFrame([(None, 1, SparseVector(size, [], []))], vectors.schema)
    model = LogisticRegression(regParam=penalty * n / (n + 1), fitIntercept=False, standardization=False,
                               tol=TOLERANCE, maxIter=MAX_ITERATIONS, family="binomial")
    return model.fit(vectors.unionByName(blank))


def classify(train: DataFrame, test: DataFrame, profile: str = "clean", penalty: float = 0.01) -> DataFrame:
    """``(doc_id, label, probability, prediction)`` of each test text; 0.5 and class 0 for one without known terms.

    ``train`` and ``test`` have the columns ``doc_id, label, text`` and one row
    per ``doc_id``; repeated training texts count each time.
    """
    terms = vocabulary(train, profile)
    if terms.isEmpty():
        return test.select("doc_id", "label", F.lit(0.5).alias("probability"), F.lit(0).alias("prediction"))
    model = fit(term_vectors(train, terms, profile), penalty)
    scored = model.transform(term_vectors(test, terms, profile))
    probability = vector_to_array("probability")[1]
    return scored.select("doc_id", "label", probability.alias("probability"), (probability > 0.5).cast("int").alias("prediction"))
