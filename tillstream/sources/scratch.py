"""Working space in the folder that the cluster shares, named by `spark.checkpoint.dir`.

Intermediate results are written there, so that they outlive any executor. Each folder gets a new random name,
and is removed by the run that made it.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillstream.sources.folder import Folder

_scope: ContextVar[Folder | None] = ContextVar("scratch_scope", default=None)


def _get_checkpoint_root(spark: SparkSession) -> Folder:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return Folder(spark, checkpoint_dir)
    if spark.sparkContext.master.startswith("local"):
        return Folder(spark, tempfile.gettempdir())
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def allocate_scratch_folder(spark: SparkSession) -> Folder:
    """Return an unused path inside a new temporary directory that is deleted when the application exits."""
    folder = _get_checkpoint_root(spark) / f"tillstream-{uuid.uuid4().hex}"
    file_system, path = folder.hadoop()
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder / "data"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized within the block on exit, so that long-running streams don't accumulate files."""
    folder = _get_checkpoint_root(spark) / f"tillstream-{uuid.uuid4().hex}"
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, computing it once and truncating its lineage."""
    spark = rows.sparkSession
    folder = (_scope.get() or allocate_scratch_folder(spark)) / uuid.uuid4().hex
    rows.write.parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across several writes, and unpersist it on exit. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
