"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of its query plan, and gives
the optimizer accurate size statistics.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tastegrid.storage.filesystem import SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_HIGH_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

_use_high_compression: ContextVar[bool] = ContextVar("dense_tables", default=False)
_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, creating a temporary one if a local session has none."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    checkpoint_dir = tempfile.mkdtemp(prefix="tastegrid-")
    atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the active scratch scope, or else in the checkpoint directory."""
    return f"{_scratch_scope.get() or get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(table: DataFrame, label: str) -> DataFrame:
    """Write ``table`` to scratch storage and read it back, so it is computed only once."""
    return write_table(table, new_scratch_path(table.sparkSession, label))


def keep_only(
    spark: SparkSession, build: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``build``, then delete its scratch tables and shuffle files."""
    path = new_scratch_path(spark, label)
    with scratch_scope(spark), releasing_shuffles(spark):
        return write_table(build(), path)


def write_table(
    table: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``table`` as Parquet to a new ``path`` and read it back."""
    with releasing_shuffles(table.sparkSession):
        get_writer(table).parquet(path, partitionBy=list(partition_by))
    return table.sparkSession.read.schema(table.schema).parquet(path)


def get_writer(table: DataFrame) -> DataFrameWriter:
    """Return a writer for ``table``, using zstd compression inside a ``dense_tables`` block."""
    return (
        table.write.options(**_HIGH_COMPRESSION_OPTIONS)
        if _use_high_compression.get()
        else table.write
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when a write finishes, not at a later garbage collection.

    Only the thread that enabled the setting disables it again, so the session config is restored.
    """
    was_disabled = spark.conf.get(SHUFFLE_CLEANUP_SETTING).lower() != "true"
    if was_disabled:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, "false")


@contextmanager
def dense_tables() -> Iterator[None]:
    """Compress tables written in this block with zstd.

    Snappy has no entropy coding, so it compresses IDs poorly.
    """
    token = _use_high_compression.set(True)
    try:
        yield
    finally:
        _use_high_compression.reset(token)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write this block's intermediate tables to a new directory and delete it on exit.

    Results must be written or collected inside the block. Outside any scope, intermediate tables
    remain in the checkpoint directory, as Spark's own checkpoints do.
    """
    scope_dir = new_scratch_path(spark, "scope")
    token = _scratch_scope.set(scope_dir)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        SharedPath(spark, scope_dir).remove()
