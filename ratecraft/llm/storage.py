"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.session import save, scratch_dir

#: Tables that the operator at work has written so far, if it removes them itself.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` once as Parquet below ``spark.checkpoint.dir`` and returns a DataFrame that reads it.

    Later branches then read only the columns they need, and a lost executor
    costs a re-read instead of a recomputation. The folders stay until the
    owner of the checkpoint folder expires them, or the operator ends that
    :func:`settled` wraps.
    """
    path = scratch_dir(df.sparkSession, purpose)
    if (written := _written.get()) is not None:
        written.append(path)
    save(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settled(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """An operator that stores its result and then removes the tables that it wrote on the way."""
    @wraps(operator)
    def run(docs: DataFrame, *args, **options) -> DataFrame:
        made: list[str] = []
        outside = _written.set(made)
        try:
            result = stored(operator(docs, *args, **options), operator.__name__.replace("_", "-"))
            made.pop()  # the result's own table
            return result
        finally:
            _written.reset(outside)
            context = docs.sparkSession.sparkContext
            for path in made:
                folder = context._jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
    return run


#: Ids sent to every task at most; more of them are joined by a shuffle.
BROADCAST_IDS = 4_000_000


def without(docs: DataFrame, ids: DataFrame, column: str = "doc_id") -> DataFrame:
    """Rows of ``docs`` whose id is not among ``ids``; rows without an id stay."""
    ids = stored(ids.select(column).distinct(), "removed-ids")
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, column, "left_anti").select(*docs.columns)
