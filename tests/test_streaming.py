"""Streaming jobs fed one file per micro-batch equal their batch counterparts, across restarts."""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from ratecraft.operators.bayes import CountNBModel
from ratecraft.plans import reviews as RV
from ratecraft.sources.tables import read_table
from ratecraft.streaming import reviews as SV
from helpers import rows

PARTS = 4


def land_in_order(spark, df, order_col, folder, tmp, first=0, last=PARTS):
    """Writes parts ``first..last-1`` of ``df`` (cut by arrival order) as single files into ``folder``."""
    os.makedirs(folder, exist_ok=True)
    cut = df.withColumn("_part", F.ntile(PARTS).over(
        __import__("pyspark.sql.window", fromlist=["Window"]).Window.orderBy(order_col, *df.columns)) - 1)
    for i in range(first, last):
        out = os.path.join(tmp, f"stage-{i}")
        cut.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("overwrite").parquet(out)
        for n, f in enumerate(sorted(glob.glob(os.path.join(out, "*.parquet")))):
            shutil.copy(f, os.path.join(folder, f"part-{i:03d}-{n}.parquet"))


@pytest.fixture
def log(spark, tables, tmp_dir):
    folder = os.path.join(tmp_dir, "song_ratings")
    land_in_order(spark, read_table(spark, tables, "song_ratings"), "logged_at", folder, tmp_dir)
    return folder


def test_review_scoring(spark, tables, tmp_dir):
    folder = os.path.join(tmp_dir, "reviews")
    land_in_order(spark, read_table(spark, tables, "reviews"), "doc_id", folder, tmp_dir)
    RV.train_count_nb(spark, tables).save(f"{tmp_dir}/model")
    assert CountNBModel.load(spark, f"{tmp_dir}/model").class_constants.count() == 2
    got = SV.score_stream(spark, folder, f"{tmp_dir}/model", f"{tmp_dir}/p", f"{tmp_dir}/pc",
                          max_files_per_trigger=1)
    assert rows(got.select("doc_id", "label", "score_0", "score_1", "prediction")) == \
        rows(RV.nb_count_test_predictions(spark, tables))
