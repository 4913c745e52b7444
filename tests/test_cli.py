"""Command-line entry points write their outputs from an input location."""

from __future__ import annotations

import os

from ratecraft import cli
from ratecraft.plans import books, similarity


def test_run_writes_the_job_result(spark, tmp_dir):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = os.path.join(tmp_dir, "summary")
    assert cli.main(["run", "book_rating_summary", "--input", root, "--output", out]) == 0
    assert spark.read.parquet(out).collect() == books.book_rating_summary(spark, root).collect()
    csv_out = os.path.join(tmp_dir, "top")
    cli.main(["run", "top_songs_by_ratings", "--input", root, "--output", csv_out, "--format", "csv"])
    assert spark.read.option("header", "true").csv(csv_out).count() == 5


def test_similarity_reports_pair_count(spark, tmp_dir, capsys):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = os.path.join(tmp_dir, "sim")
    cli.main(["similarity", "--input", root, "--output", out])
    n = similarity.similarity_pair_count(spark, root).first()[0]
    assert f"scored pairs: {n}" in capsys.readouterr().out
    assert spark.read.parquet(out).count() == n


def test_model_ingest_and_corpus_commands(spark, tmp_dir):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    cli.main(["train-count-nb", "--input", root, "--output", f"{tmp_dir}/nb"])
    assert spark.read.parquet(f"{tmp_dir}/nb/model/class_constants").count() == 2
    assert spark.read.parquet(f"{tmp_dir}/nb/predictions").count() == \
        spark.read.parquet(f"{root}/reviews.parquet").where("split = 'test'").count()
    cli.main(["train-vocab-nb", "--input", root, "--output", f"{tmp_dir}/vnb", "--features", "tf"])
    assert spark.read.parquet(f"{tmp_dir}/vnb/accuracy").count() == 1
    cli.main(["ingest", "--input", root, "--output", f"{tmp_dir}/ing"])
    first = spark.read.parquet(f"{tmp_dir}/ing/book-ratings").count()
    cli.main(["ingest", "--input", root, "--output", f"{tmp_dir}/ing"])
    assert spark.read.parquet(f"{tmp_dir}/ing/book-ratings").count() == first
    cli.main(["load-corpus", "--input", root, "--output", f"{tmp_dir}/corpus"])
    parts = sorted(d for d in os.listdir(f"{tmp_dir}/corpus/corpus") if not d.startswith("_"))
    assert parts == ["split=test", "split=train"]
