"""Jobs that load text files into typed tables and upsert new batches into stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tastegrid.operators.changes import latest_names, merge
from tastegrid.operators.ratings import RATING_KEYS, RATINGS_SCHEMA
from tastegrid.plans import inputs
from tastegrid.sources import csv_files, reports
from tastegrid.sources.tables import read_table
from tastegrid.storage.scratch import materialize, write_table
from tastegrid.storage.stored_table import StoredTable
from tastegrid.storage.versions import OutputFolder


def drop_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of the ratings file with all header rows removed, including repeats."""
    return csv_files.drop_headers(read_table(spark, data_dir, "rating_lines"))


def ratings_csv_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the ratings file into a typed table, dropping headers and malformed lines."""
    ratings = csv_files.parse_ratings(read_table(spark, data_dir, "rating_lines"))
    return OutputFolder(spark, output).publish(ratings)


def ratings_csv_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Quarantine each malformed line of the ratings file with its rejection reason.

    Also reports header, accepted and rejected line counts. If ``strict`` is set and any line was
    rejected, raises ``MalformedInputError`` after writing the output.
    """
    validated = csv_files.validate_ratings(read_table(spark, data_dir, "rating_lines"))
    # Accepted lines are only counted, so their text is not stored.
    line_col = when(col("status") != csv_files.ACCEPTED, col("line")).alias("line")
    validated = materialize(validated.select("line_no", line_col, "status"), "checked")
    counts = dict(validated.groupBy("status").count().collect())
    metrics = {
        status: counts.pop(status, 0)
        for status in (csv_files.HEADER, csv_files.ACCEPTED)
    }
    with OutputFolder(spark, output).publishing() as path:
        rejected = write_table(
            csv_files.get_rejected_lines(validated), f"{path}/quarantine"
        )
        reports.report_figures(
            spark, f"{path}/counts", **metrics, rejected=sum(counts.values())
        )
    if strict and counts:
        raise csv_files.MalformedInputError(
            f"Rejected lines by reason: {counts}; see {path}"
        )
    return rejected


def products_csv_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the catalog file into a typed table, keeping names exactly as written."""
    products = csv_files.parse_catalog(read_table(spark, data_dir, "product_lines"))
    return OutputFolder(spark, output).publish(products)


def matrix_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the non-zero cells of the dense matrix file, adding the matrix shape to each row."""
    matrix = csv_files.parse_matrix(read_table(spark, data_dir, "matrix_lines"))
    shape_exprs = (
        f"{matrix.n_users}L AS n_users",
        f"{matrix.n_products}L AS n_products",
    )
    return matrix.nonzero_cells().selectExpr("*", *shape_exprs)


def ratings_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the new batch into the stored ratings and return every row with its change type."""
    table = StoredTable(OutputFolder(spark, output), RATINGS_SCHEMA, RATING_KEYS)
    table.upsert(inputs.load_current_ratings(spark, data_dir), version=0)
    return _upsert(
        table, inputs.load_current_ratings(spark, data_dir, "new_ratings"), "rating"
    )


def catalog_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the catalog file into the stored catalog and return each product's change type."""
    schema = "product_id bigint, product_name string"
    table = StoredTable(OutputFolder(spark, output), schema, ["product_id"])
    table.upsert(inputs.load_catalog(spark, data_dir), version=0)
    products = csv_files.parse_catalog(read_table(spark, data_dir, "product_lines"))
    merged = _upsert(table, latest_names(products, order="line_no"), "product_name")
    return merged.drop("previous_product_name")


def _upsert(table: StoredTable, batch: DataFrame, value_col: str) -> DataFrame:
    merged = materialize(merge(table.read(), batch, table.keys, value_col), "merged")
    table.upsert(merged.filter("change != 'unchanged'"))
    return merged
