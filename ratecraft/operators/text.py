"""Token tables and term counts over a corpus of documents.

A document is one row with an id and a text.  Tokens are produced by the
profiles in :mod:`ratecraft.functions.text` as arrays and exploded, so a
corpus becomes long tables such as ``(doc_id, pos, token)`` or
``(doc_id, term, tf)``; no per-document driver loop is involved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.functions.text import space_split, tokens


def token_rows(docs: DataFrame, profile: str, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc, pos, token)``: one row per token, ``pos`` 0-based among the line's tokens."""
    return docs.select(F.col(doc), F.posexplode(tokens(F.col(text), profile)).alias("pos", "token")) \
               .select(doc, F.col("pos").cast("int").alias("pos"), "token")


def term_rows(docs: DataFrame, profile: str, keys: tuple[str, ...] = ("doc_id",),
              text: str = "text") -> DataFrame:
    """``(*keys, term)``: one row per token occurrence."""
    return docs.select(*keys, F.explode(tokens(F.col(text), profile)).alias("term"))


def term_frequencies(docs: DataFrame, profile: str, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc, term, tf)``: occurrences of each term in each document."""
    return (term_rows(docs, profile, (doc,), text)
            .groupBy(doc, "term").agg(F.count(F.lit(1)).alias("tf")))


def word_count(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(word, n)``: words split at every single space, case and empty words kept."""
    return (docs.select(F.explode(space_split(F.col(text))).alias("word"))
                .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def class_term_counts(docs: DataFrame, profile: str = "folded", label: str = "label",
                      text: str = "text") -> DataFrame:
    """``(label, term, n)``: occurrences of each term over each class's documents."""
    return (term_rows(docs, profile, (label,), text)
            .groupBy(label, "term").agg(F.count(F.lit(1)).alias("n")))


def corpus_term_counts(class_terms: DataFrame, label: str = "label") -> DataFrame:
    """``(term, n)``: class term counts merged over all classes."""
    return class_terms.groupBy("term").agg(F.sum("n").alias("n"))


def vocabulary_size(class_terms: DataFrame) -> DataFrame:
    """One row: ``n_terms``, the number of distinct terms."""
    return class_terms.select("term").distinct().agg(F.count(F.lit(1)).alias("n_terms"))
