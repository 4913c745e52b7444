"""Writers for result tables.

Results stay distributed: a job hands its DataFrame to :func:`write_table`
rather than collecting it.  Writes replace the target, so rerunning a job
gives the same table; partitioned writes replace only the partitions present
in the new data, so reloading one input file never duplicates another's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                fmt: str = "parquet") -> None:
    """Writes ``df`` to ``path``, replacing what a previous run wrote there.

    With ``partition_by`` only the partitions present in ``df`` are replaced
    (dynamic partition overwrite), which makes per-file reloads idempotent.
    """
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.save(path)
