"""The input tables and their fixed schemas."""

from pyspark.sql import DataFrame, SparkSession

from tastegrid.sources.lines import read_lines
from tastegrid.storage.filesystem import SharedPath

RATING_LOG_SCHEMA = "seq bigint, user_id bigint, product_id bigint, rating double, rated_at timestamp_ntz"

SCHEMAS = {
    "ratings": RATING_LOG_SCHEMA,
    "new_ratings": RATING_LOG_SCHEMA,
    "holdout_ratings": "user_id bigint, product_id bigint, rating double",
    "score_requests": (
        "request_id bigint, user_id bigint, product_id bigint, shown_rating double, "
        "requested_at timestamp_ntz"
    ),
    "products": "seq bigint, product_id bigint, product_name string",
    "user_factors": "user_id bigint, features array<double>",
    "product_factors": "product_id bigint, features array<double>",
}

# CSV inputs, stored either as raw text in ``<name>.csv`` or as numbered lines in Parquet.
TEXT_INPUTS = ("rating_lines", "product_lines", "panel_lines", "matrix_lines")


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Resolve the path of the input ``name`` under ``data_dir``."""
    csv_path = f"{data_dir}/{name}.csv"
    if name in TEXT_INPUTS and SharedPath(spark, csv_path).exists():
        return csv_path
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the inputs listed in ``SCHEMAS`` or ``TEXT_INPUTS``."""
    path = table_path(spark, data_dir, name)
    if name in TEXT_INPUTS:
        return read_lines(spark, path)
    return spark.read.schema(SCHEMAS[name]).parquet(path)
