"""Helpers to read corpus tables and filter documents by key without shuffling their text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, isnull, struct, xxhash64
from pyspark.sql.types import DataType, StructType

from tastegrid import defaults
from tastegrid.functions.draws import random_uniform
from tastegrid.storage.scratch import materialize

# Broadcast join threshold, in fixed-size values (rows times leaf fields).
MAX_BROADCAST_VALUES = 2_000_000
# Default limit on the number of labelled documents used to fit a classifier.
MAX_EXAMPLES = 50_000


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table in ``data_dir``, such as ``documents``, ``labels`` or ``benchmark``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``.

    The result is false for a null id.
    """
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def materialize_for_join(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame of bounded row size and add a broadcast hint if it is small enough.

    A larger one is shuffled. Because it is then a plain scan, Spark can split skewed join keys.
    """
    materialized_df = materialize(df, label)
    can_broadcast = (
        materialized_df.count() * _count_leaf_fields(materialized_df.schema)
        <= MAX_BROADCAST_VALUES
    )
    return broadcast(materialized_df) if can_broadcast else materialized_df


def row_key(*columns: str) -> Column:
    """Build a composite key from ``doc_id`` and a hash of ``columns``.

    The hash distinguishes rows with duplicate or null ids. Keys are never null and sort by id,
    with null ids last.
    """
    content_hash = xxhash64(*map(isnull, columns), *columns).alias("content")
    return struct(isnull("doc_id").alias("no_id"), "doc_id", content_hash)


def without(docs: DataFrame, key: Column, excluded_keys_df: DataFrame) -> DataFrame:
    """Anti-join ``docs`` on ``key`` against the single column of ``excluded_keys_df``."""
    keys_df = materialize_for_join(excluded_keys_df.toDF("key").distinct(), "dropped")
    return docs.join(keys_df, key == keys_df["key"], "left_anti")


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``doc_id, text, label`` for a deterministic sample of at most ``max_examples`` ids.

    ``labels`` has columns ``doc_id, label``. Labels other than 0 and 1 are ignored. If an id has
    conflicting labels, the higher one is used.
    """
    grouped_labels = labels.filter(col("label").isin(0, 1)).groupBy("doc_id")
    labelled_df = grouped_labels.agg(F.max("label").cast("int").alias("label"))
    labelled_df = labelled_df.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    labelled_df = materialize(labelled_df, "labels").withColumn(
        "draw", random_uniform(defaults.SEED, "doc_id")
    )
    # Downsample first to keep the input of the final sort close to the sample size.
    downsampled_df = labelled_df.filter(
        col("draw") * labelled_df.count() < 2 * max_examples
    )
    sample_df = materialize(
        downsampled_df.orderBy("draw", "doc_id").limit(max_examples), "sample"
    )
    return docs.select("doc_id", "text").join(
        broadcast(sample_df.drop("draw")), "doc_id"
    )


def _count_leaf_fields(kind: DataType) -> int:
    return (
        sum(_count_leaf_fields(field.dataType) for field in kind)
        if isinstance(kind, StructType)
        else 1
    )
