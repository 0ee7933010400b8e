"""Writing result tables.

Every job result is written as Parquet with ``mode("overwrite")``: Spark's
file committer stages task output and only publishes a complete folder, so a
rerun after a failed or stopped run replaces the folder without leftovers.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

# A task holds this much of an intermediate table before it writes it: less than Parquet's usual 128 MB, as a Python worker runs beside it.
SCRATCH_BLOCK_BYTES = 16 << 20


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` to ``path`` as Parquet, replacing what an earlier run left there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def checkpoint_root(spark) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    return value.rstrip("/") if value else None


def materialize(spark, df: DataFrame, staging: str) -> DataFrame:
    """``df`` computed once and cut from its lineage.

    Uses the cluster's shared checkpoint folder (``spark.checkpoint.dir``)
    when one is set; otherwise writes ``df`` to the job's own ``staging``
    folder and reads it back. Either way the result survives the loss of
    executors, unlike a cache.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() or checkpoint_root(spark):
        if not context.getCheckpointDir():
            context.setCheckpointDir(checkpoint_root(spark))
        return df.checkpoint(eager=True)
    return spark.read.parquet(write_table(df, staging))


def shared_root(spark) -> str:
    """The folder for tables that jobs write when no other is given, which every executor can read.

    It is the one that ``spark.checkpoint.dir`` names. Only a local session
    may go without that setting; it uses the SQL warehouse folder.
    """
    root = checkpoint_root(spark) or spark.sparkContext.getCheckpointDir()
    if root is None:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def scratch_path(spark, name: str) -> str:
    """A path for an intermediate table in the shared folder, new on each call."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"


def write_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new scratch path and read back: computed once, and safe when executors are lost."""
    path = scratch_path(df.sparkSession, name)
    df.write.option("parquet.block.size", SCRATCH_BLOCK_BYTES).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
