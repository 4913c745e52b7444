"""Plan shape, corpus loading from files, and estimate error bounds."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ratecraft.plans import books, estimates, reviews, similarity, songs
from ratecraft.sources import corpus as C
from ratecraft.sources.tables import read_table

from conftest import duck

PLAN_JOBS = [books.avg_rating_by_location, books.ratings_per_author_sorted, songs.ratings_per_genre,
             similarity.song_item_similarity, similarity.top_similar_songs, reviews.nb_count_test_predictions,
             reviews.ml_nb_tfidf_vocab_predictions, estimates.approx_distinct_listeners_per_genre]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", PLAN_JOBS, ids=[j.__name__ for j in PLAN_JOBS])
def test_no_python_udfs_or_cartesian_products(spark, tables, job):
    plan = _plan(job(spark, tables))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_scan_reads_only_needed_columns(spark, tables):
    plan = _plan(songs.ratings_per_song(spark, tables))
    assert "ReadSchema: struct<song_id:bigint>" in plan
    plan = _plan(books.book_explicit_rating_histogram(spark, tables))
    assert "PushedFilters: [IsNotNull(rating), Not(EqualTo(rating,0))]" in plan


def test_pairs_are_summed_in_the_join_stage(spark, tables):
    plan = _plan(similarity.song_item_similarity(spark, tables))
    assert "partial_sum" in plan and "partial_count" in plan


def test_text_corpus_round_trip(spark, tables, tmp_dir):
    rows = read_table(spark, tables, "reviews").where(~F.col("text").rlike("[\r\n]")).collect()
    files = {}
    for r in rows:
        files.setdefault(r["path"], []).append((r["line_no"], r["text"]))
    kept = {}
    for path, lines in files.items():
        lines.sort()
        if [n for n, _ in lines] != list(range(1, len(lines) + 1)):
            continue
        os.makedirs(os.path.dirname(os.path.join(tmp_dir, path)), exist_ok=True)
        with open(os.path.join(tmp_dir, path), "w", encoding="utf-8") as fh:
            fh.write("\n".join(t for _, t in lines) + "\n")
        kept[path] = lines
    got = C.read_text_corpus(spark, tmp_dir)
    back = {}
    for r in got.collect():
        back.setdefault(r["path"], []).append((r["line_no"], r["text"]))
    assert {p: sorted(v) for p, v in back.items()} == kept
    corpus, rejected = C.labelled_corpus(got)
    assert rejected.count() == 0 and corpus.count() == sum(len(v) for v in kept.values())
    manifest = C.file_manifest(C.read_files(spark, tmp_dir))
    assert manifest.count() == len(kept) and manifest.where("label IS NULL").count() == 0


def test_labelled_corpus_quarantines_bad_paths(spark):
    # Made-up rows with a good and two malformed paths.
    rows = spark.createDataFrame([(1, "train/pos/1_7.txt", "ok"), (2, "train/maybe/2_5.txt", "x"),
                                  (3, "loose.txt", "y")], "doc_id long, path string, text string")
    corpus, rejected = C.labelled_corpus(rows)
    assert [tuple(r) for r in corpus.collect()] == [(1, "train", 1, "ok")]
    assert sorted(r["doc_id"] for r in rejected.collect()) == [2, 3]


def test_estimates_within_bounds(spark, tables):
    con = duck(tables)
    exact = dict(con.execute(estimates.APPROX_DISTINCT_LISTENERS_PER_GENRE_SQL).fetchall())
    got = dict(tuple(r) for r in estimates.approx_distinct_listeners_per_genre(spark, tables).collect())
    assert set(got) == set(exact)
    assert all(abs(got[g] - exact[g]) <= 0.05 * exact[g] for g in exact)
    n_pairs = similarity.similarity_pair_count(spark, tables).first()[0]
    est = estimates.approx_similarity_pair_count(spark, tables).first()[0]
    assert abs(est - n_pairs) <= 0.02 * n_pairs


def _batch_jobs():
    from ratecraft import cli
    return {n: f for n, f in sorted(cli.jobs().items()) if not f.__module__.endswith("streams")}


@pytest.mark.parametrize("name", sorted(_batch_jobs()))
def test_every_batch_job_stays_in_the_jvm_without_cross_joins(spark, name):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = _plan(_batch_jobs()[name](spark, root))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node
