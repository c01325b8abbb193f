"""Jobs that clean, split and reshape the ratings for the models."""

from pyspark.sql import DataFrame, SparkSession

from tastegrid import defaults
from tastegrid.functions.numbers import rated_indicator
from tastegrid.operators import ratings, splits
from tastegrid.operators.matrix import SparseMatrix
from tastegrid.operators.ratings import RATING_KEYS
from tastegrid.plans import inputs
from tastegrid.sources import csv_files
from tastegrid.sources.tables import read_table
from tastegrid.storage.scratch import write_table
from tastegrid.storage.versions import OutputFolder


def latest_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the log to the latest valid rating per user and product, by arrival order."""
    return ratings.latest(read_table(spark, data_dir, "ratings"))


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's rated products and ratings into two parallel arrays."""
    return ratings.collect_user_histories(inputs.load_current_ratings(spark, data_dir))


def user_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's rating count and mean rating, which is the prediction baseline."""
    return ratings.means(inputs.load_current_ratings(spark, data_dir))


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Randomly split the ratings 70/30 and write training, test and unlabelled test tables."""
    split_df = splits.label_split(
        inputs.load_current_ratings(spark, data_dir), seed=seed
    )
    with OutputFolder(spark, output).publishing() as path:
        split_df = write_table(split_df, f"{path}/ratings", partition_by=["split"])
        split_df.filter("split = 'test'").select(*RATING_KEYS).write.parquet(
            f"{path}/test_pairs"
        )
    return split_df


def holdout_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unlabelled test pairs of the portable 70/30 split, for blind prediction."""
    _, test_df = splits.portable_split(inputs.load_current_ratings(spark, data_dir))
    return test_df.select(*RATING_KEYS)


def first_seen_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rating matrix indices to users and products in order of first appearance."""
    matrix = SparseMatrix.from_log(read_table(spark, data_dir, "ratings"))
    user_index = matrix.users.table.selectExpr("'user' AS axis", "*")
    return user_index.union(matrix.products.table.selectExpr("'product'", "*"))


def rating_matrix_cells(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the sparse rating matrix with its rated mask, shape and ID-to-index mappings."""
    matrix = SparseMatrix.from_log(read_table(spark, data_dir, "ratings"))
    shape = (
        f"{matrix.users.size}L AS n_users",
        f"{matrix.products.size}L AS n_products",
    )
    with OutputFolder(spark, output).publishing() as path:
        matrix.users.named("user").write.parquet(f"{path}/users")
        matrix.products.named("product").write.parquet(f"{path}/products")
        spark.range(1, numPartitions=1).selectExpr(*shape).write.parquet(
            f"{path}/shape"
        )
        return write_table(
            matrix.cells().withColumn("weight", rated_indicator()), f"{path}/cells"
        )


def rated_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which non-zero cells of the matrix file count as rated; all others have weight 0."""
    matrix = csv_files.parse_matrix(read_table(spark, data_dir, "matrix_lines"))
    return matrix.nonzero_cells().withColumn("weight", rated_indicator()).drop("rating")
