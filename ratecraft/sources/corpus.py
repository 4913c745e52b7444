"""Labelled review corpora: loading, manifest and layout on disk.

A corpus is laid out as ``SPLIT/CLASS/NAME.txt`` under a root, where SPLIT is
``train`` or ``test`` and CLASS is ``pos`` (label 1) or ``neg`` (label 0); one
line of a file is one document.  The loaders derive split and label from the
path and set aside rows whose path has another form.

A folder tree may also come as a table with one row per file (``path``
relative to the root, ``content``); :func:`read_files` makes such a table from
files on disk or in an object store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_PATH_FORM = r"\A([^/]+)/(pos|neg)/[^/]+\z"
# Splits, classes and names that make a file a review file; hidden files and backups are none.
_REVIEW_FILE = r"\A(?:train|test)/(?:pos|neg)/[^/._][^/]*\.txt\z"


def split_and_label(path: Column) -> tuple[Column, Column]:
    """``(split, label)`` from a ``SPLIT/CLASS/NAME`` path; null when the path has another form.

    The path must be relative to the corpus root: the first folder is the
    split and the second the class.
    """
    split = F.nullif(F.regexp_extract(path, _PATH_FORM, 1), F.lit(""))
    cls = F.regexp_extract(path, _PATH_FORM, 2)
    label = F.when(cls == "pos", F.lit(1)).when(cls == "neg", F.lit(0))
    return split, label


def labelled_corpus(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits review rows into the corpus and the rows whose path gives no split or label.

    Input columns: ``doc_id, path, text``.  Corpus columns:
    ``doc_id, split, label, text``; rejected rows keep their columns and get
    a ``reason``.
    """
    split, label = split_and_label(F.col("path"))
    tagged = rows.withColumn("_split", split).withColumn("_label", label)
    ok = F.col("_split").isNotNull() & F.col("_label").isNotNull()
    corpus = tagged.where(ok).select("doc_id", F.col("_split").alias("split"),
                                     F.col("_label").cast("int").alias("label"), "text")
    rejected = (tagged.where(~ok).drop("_split", "_label")
                      .withColumn("reason", F.lit("path is not SPLIT/pos|neg/FILE")))
    return corpus, rejected


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row (``value``) per line of the text files at ``path`` (a file, folder or glob)."""
    return spark.read.text(path)


def read_files(spark: SparkSession, root: str) -> DataFrame:
    """``path, length, content`` of the files ``root/*/*/*.txt`` (any Hadoop URI), paths relative to ``root``.

    Contents are read only where a query uses them.
    """
    relative = F.regexp_extract("path", r"[^/]+/[^/]+/[^/]+\z", 0)
    return (spark.read.format("binaryFile").load(f"{root.rstrip('/')}/*/*/*.txt")
                 .select(relative.alias("path"), "length", F.col("content").cast("string").alias("content")))


def file_lines(content: Column) -> Column:
    """The lines of a whole file, without their breaks.

    A line ends at LF, CR or CRLF, or at the end of the file; other characters,
    such as U+0085, U+2028 and form feeds, stay in it.  A break at the very end
    starts no further line.  A byte order mark at the start is dropped.
    """
    lines = F.split(F.regexp_replace(content, "\\A\ufeff", ""), "\r\n|\r|\n", -1)
    return F.when(F.element_at(lines, -1) == "", F.slice(lines, 1, F.size(lines) - 1)).otherwise(lines)


def review_files(files: DataFrame) -> DataFrame:
    """Adds ``split`` and ``label`` to the review files among ``files`` and leaves out all others.

    A review file's path is exactly ``SPLIT/CLASS/NAME.txt`` with split
    ``train`` or ``test``, class ``pos`` or ``neg``, and a name that does not
    start with a dot or an underscore.
    """
    split, label = split_and_label(F.col("path"))
    return files.where(F.col("path").rlike(_REVIEW_FILE)).withColumns({"split": split, "label": label})


def review_lines(files: DataFrame) -> DataFrame:
    """``path, line_no, split, label, text``: every line of every review file, empty ones included."""
    lines = F.posexplode(file_lines(F.col("content"))).alias("_i", "text")
    return (review_files(files).select("path", "split", "label", lines)
            .select("path", (F.col("_i") + 1).cast("int").alias("line_no"), "split", "label", "text"))


def read_text_corpus(spark: SparkSession, root: str, unit: str = "line") -> DataFrame:
    """Reads ``root/*/*/*.txt`` (any Hadoop URI) as ``doc_id, path, line_no, text``.

    With ``unit='line'`` (the default) every line is a document, and
    ``doc_id`` is a stable 64-bit hash of its path and position.  With
    ``unit='file'`` a whole file is one document (``line_no`` 0).  Empty
    files produce no rows.
    """
    files = read_files(spark, root)
    if unit == "file":
        return files.where("length > 0").select(F.xxhash64("path", F.lit(0)).alias("doc_id"), "path",
                                                F.lit(0).alias("line_no"), F.col("content").alias("text"))
    if unit != "line":
        raise ValueError("unit must be 'line' or 'file'")
    lines = files.select("path", F.posexplode(file_lines(F.col("content"))).alias("_i", "text"))
    return lines.select(F.xxhash64("path", "_i").alias("doc_id"), "path",
                        (F.col("_i") + 1).cast("int").alias("line_no"), "text")


def corpus_manifest(rows: DataFrame) -> DataFrame:
    """Per (split, label): distinct files, lines, and lines holding a non-white-space character."""
    nonblank = F.col("text").rlike(r"(?U)\S")
    return (rows.groupBy("split", "label")
                .agg(F.count_distinct("path").alias("n_files"),
                     F.count(F.lit(1)).alias("n_lines"),
                     F.count_if(nonblank).alias("n_nonblank")))


def file_manifest(files: DataFrame) -> DataFrame:
    """``path, length, split, label`` of the review files that hold at least one byte."""
    return review_files(files.where("length > 0")).select("path", "length", "split", "label")


def write_corpus(corpus: DataFrame, path: str) -> None:
    """Writes the corpus partitioned by split and label; reloading a partition replaces it."""
    (corpus.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy("split", "label").parquet(path))
