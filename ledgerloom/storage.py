"""Where intermediate and output tables live.

All staging goes to the shared folder the session names in
``spark.checkpoint.dir``; nothing is written to a machine-local temporary
folder, so staged tables survive the loss of any executor.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Folders made since the innermost ``temporary_tables`` block began.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, registered with the SparkContext."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not base:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that stage or write tables")
        sc.setCheckpointDir(base)
    # A folder given to the context directly gets a per-application subfolder.
    return base or sc.getCheckpointDir()


def stage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in checkpoint storage and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def work_dir(spark: SparkSession) -> str:
    """A fresh folder for one run's output tables under the checkpoint storage."""
    path = f"{checkpoint_root(spark).rstrip('/')}/ledgerloom-{uuid.uuid4().hex[:12]}"
    if (made := _made.get()) is not None:
        made.append(path)
    return path


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Removes, at the end of the block, the folders that jobs made in it under the checkpoint storage.

    Collect or write results within the block: they may read staged tables.
    """
    made: list[str] = []
    token = _made.set(made)
    try:
        yield
    finally:
        _made.reset(token)
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def stage_table(df: DataFrame, codec: str = "zstd") -> DataFrame:
    """``df`` written once as Parquet under the checkpoint storage and read back.

    Later reads prune columns, skip row groups and know the table's size, so
    the planner broadcasts it only when its files are small.
    """
    path = f"{work_dir(df.sparkSession)}/table"
    df.write.option("compression", codec).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
