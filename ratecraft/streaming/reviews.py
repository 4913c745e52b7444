"""Scoring review lines as they arrive with a count-based classifier trained beforehand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.operators import bayes as NB
from ratecraft.operators.text import term_frequencies
from ratecraft.sources.tables import REVIEWS
from ratecraft.streaming.common import read_stream, run_to_end, write_batch_partition


def score_stream(spark: SparkSession, source: str, model_path: str, out: str, checkpoint: str,
                 max_files_per_trigger: int | None = None, profile: str = "stop_then_lower") -> DataFrame:
    """Scores test lines from the review stream with the model saved at ``model_path``.

    The model tables are loaded once when the stream starts; each micro-batch
    is scored as one plan and written as its own partition of ``out``, so a
    replayed batch replaces its earlier attempt.
    """
    model = NB.CountNBModel.load(spark, model_path)
    model = NB.CountNBModel(model.term_counts.cache(), model.class_constants.cache())

    def score(batch: DataFrame, batch_id: int) -> None:
        test = batch.where(F.col("split") == "test").select("doc_id", "label", "text")
        preds = NB.predict(model, test, term_frequencies(test, profile))
        write_batch_partition(preds, out, batch_id)

    stream = read_stream(spark, source, REVIEWS, max_files_per_trigger)
    run_to_end(stream.writeStream.foreachBatch(score), checkpoint)
    return spark.read.parquet(out).drop("batch_id")
