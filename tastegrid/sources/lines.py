"""Read text files as DataFrames of numbered lines, and write DataFrames as text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from tastegrid.operators.ordering import add_cumulative_offsets
from tastegrid.storage.scratch import materialize
from tastegrid.storage.versions import OutputFolder

NUMBERED_LINES_SCHEMA = "line_no bigint, line string"


def is_numbered(path: str) -> bool:
    """Return whether ``path`` names a Parquet table of numbered lines rather than raw text."""
    return path.rstrip("/").endswith(".parquet")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the input at ``path`` as ``line_no, line``.

    The input can be a text file, a directory of text files, another job's output directory, or a
    ``.parquet`` table whose lines are already numbered.
    """
    if is_numbered(path):
        return spark.read.schema(NUMBERED_LINES_SCHEMA).parquet(path)
    latest_version = OutputFolder(spark, path).latest()
    return number_lines(spark, latest_version.path if latest_version else path)


def number_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 text files in filename order and number their lines from 1.

    Each file split is read sequentially by one task. A line's number is its position in the split
    plus the line counts of all earlier splits, so the text itself is never sorted.
    """
    split_keys = ["file_path", "file_block_start"]
    text_df = spark.read.text(path, lineSep="\n").select(
        *(f"_metadata.{name}" for name in split_keys),
        monotonically_increasing_id().alias("place"),
        col("value").alias("line"),
    )
    text_df = materialize(text_df, "text")
    split_sizes = text_df.groupBy(*split_keys).agg(
        F.min("place").alias("first"), count("*").alias("n_lines")
    )
    split_offsets, _ = add_cumulative_offsets(split_sizes, split_keys, weight="n_lines")
    return text_df.join(split_offsets, split_keys).selectExpr(
        "offset + place - first + 1 AS line_no", "line"
    )


def write_lines(
    df: DataFrame, line_col: Column, order_by: Sequence[str], path: str
) -> None:
    """Write ``line_col`` as text, sorted by ``order_by`` across part files in filename order."""
    df.orderBy(*order_by).select(line_col).write.text(path)
