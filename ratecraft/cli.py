"""Command-line entry points.

    python -m ratecraft run JOB --input ROOT --output PATH [--format parquet|csv]
    python -m ratecraft similarity --input ROOT --output PATH
    python -m ratecraft train-count-nb --input ROOT --output PATH
    python -m ratecraft train-vocab-nb --input ROOT --output PATH [--features tfidf|tf]
    python -m ratecraft ingest --input ROOT --output PATH
    python -m ratecraft load-corpus --input ROOT --output PATH [--from-text]
    python -m ratecraft list

``ROOT`` holds the tables as ``<name>.parquet`` (any Hadoop URI); every table
is read with its declared schema.  Outputs replace what an earlier run wrote.
The session comes from the launcher (spark-submit) or is created here.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from ratecraft.operators import bayes as NB
from ratecraft.operators import multinomial as MN
from ratecraft.plans import books, estimates, landing, reviews, similarity, songs, streams
from ratecraft.session import build_session
from ratecraft.sources import corpus as C
from ratecraft.sources import landing as L
from ratecraft.sources.sinks import write_table
from ratecraft.sources.tables import read_table

_MODULES = [books, songs, similarity, estimates, reviews, landing, streams]


def jobs() -> dict:
    """Every named job: public plan functions taking ``(spark, root)`` and returning a DataFrame."""
    found = {}
    for m in _MODULES:
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            sig = inspect.signature(fn)
            returns_frame = sig.return_annotation in ("DataFrame", DataFrame)
            if (fn.__module__ == m.__name__ and not name.startswith("_") and returns_frame
                    and list(sig.parameters)[:2] == ["spark", "root"]):
                found[name] = fn
    return found


def _run(spark: SparkSession, a: argparse.Namespace) -> None:
    df: DataFrame = jobs()[a.job](spark, a.input)
    write_table(df, a.output, fmt=a.format)


def _similarity(spark: SparkSession, a: argparse.Namespace) -> None:
    write_table(similarity.song_item_similarity(spark, a.input), a.output)
    n = spark.read.parquet(a.output).count()
    print(f"scored pairs: {n}")


def _train_count_nb(spark: SparkSession, a: argparse.Namespace) -> None:
    model = reviews.train_count_nb(spark, a.input)
    model.save(f"{a.output}/model")
    model = NB.CountNBModel.load(spark, f"{a.output}/model")
    test = read_table(spark, a.input, "reviews").where("split = 'test'")
    preds = NB.predict(model, test, NB.doc_terms_of(test, reviews.SCORE_PROFILE))
    write_table(preds, f"{a.output}/predictions")
    acc = NB.accuracy(spark.read.parquet(f"{a.output}/predictions"))
    write_table(acc, f"{a.output}/accuracy")
    print(acc.first().asDict())


def _train_vocab_nb(spark: SparkSession, a: argparse.Namespace) -> None:
    all_docs = read_table(spark, a.input, "reviews")
    train, test = all_docs.where("split = 'train'"), all_docs.where("split = 'test'")
    if a.features == "tfidf":
        idf = MN.idf_weights(train, "raw")
        write_table(idf, f"{a.output}/idf")
        idf = spark.read.parquet(f"{a.output}/idf")
        weights = MN.tfidf(all_docs, idf, "raw").withColumnRenamed("tfidf", "weight")
        vocab, places = idf.select("term"), 4
    else:
        vocab = MN.term_frequencies(train, "clean").select("term").distinct()
        weights, places = MN.count_weights(all_docs, vocab, "clean"), 5
    MN.fit_vocab_nb(train, weights, vocab).save(f"{a.output}/model")
    model = MN.VocabNBModel.load(spark, f"{a.output}/model")
    acc = NB.accuracy(MN.predict_vocab_nb(model, test, weights), places=places)
    write_table(acc, f"{a.output}/accuracy")
    print(acc.first().asDict())


def _ingest(spark: SparkSession, a: argparse.Namespace) -> None:
    lines = read_table(spark, a.input, "landing_lines")
    for fmt in (L.BOOK_RATINGS, L.BOOK_USERS, L.BOOKS, L.SONG_RATINGS, L.SONG_ATTRIBUTES):
        kind = fmt.prefix.rstrip("-")
        L.ingest(lines, fmt, f"{a.output}/{kind}", f"{a.output}/quarantine/{kind}")


def _load_corpus(spark: SparkSession, a: argparse.Namespace) -> None:
    if a.from_text:
        rows = C.read_text_corpus(spark, a.input)
    else:
        rows = read_table(spark, a.input, "reviews").select("doc_id", "path", "text")
    corpus, rejected = C.labelled_corpus(rows.select("doc_id", "path", "text"))
    C.write_corpus(corpus, f"{a.output}/corpus")
    write_table(rejected, f"{a.output}/quarantine")


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="ratecraft")
    sub = p.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    r = sub.add_parser("run")
    r.add_argument("job")
    r.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    cmds = {"run": _run, "similarity": _similarity, "train-count-nb": _train_count_nb,
            "train-vocab-nb": _train_vocab_nb, "ingest": _ingest, "load-corpus": _load_corpus}
    for name in cmds:
        s = r if name == "run" else sub.add_parser(name)
        s.add_argument("--input", required=True)
        s.add_argument("--output", required=True)
        if name == "train-vocab-nb":
            s.add_argument("--features", default="tfidf", choices=["tfidf", "tf"])
        if name == "load-corpus":
            s.add_argument("--from-text", action="store_true")
    a = p.parse_args(argv)
    if a.cmd == "list":
        print("\n".join(sorted(jobs())))
        return 0
    spark = build_session()
    cmds[a.cmd](spark, a)
    return 0


if __name__ == "__main__":
    sys.exit(main())
