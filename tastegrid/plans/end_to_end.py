"""End-to-end recommender pipelines that read text files and write text reports.

Functions that take paths are the command-line entry points. The ``*_job`` wrappers run them on
the inputs in a data directory and forward any model parameters.
"""

from collections.abc import Sequence
from statistics import fmean
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from tastegrid import defaults
from tastegrid.functions.vectors import zeros
from tastegrid.kernels.objectives import Setting, ZeroFilled
from tastegrid.operators import ratings, recommend, search, splits, training
from tastegrid.operators.als import Factorization, Loss
from tastegrid.operators.changes import latest_names
from tastegrid.operators.evaluation import error_curve, recall_curve
from tastegrid.operators.factors import FactorModel, portable_init_vector
from tastegrid.operators.matrix import Axis, DenseMatrix, SparseMatrix
from tastegrid.operators.multistart import Fits
from tastegrid.operators.neighbor_search import top_neighbors
from tastegrid.operators.neighbors import NeighborhoodModel
from tastegrid.operators.placement import compute_target_ranks
from tastegrid.plans.inputs import load_initial_factors
from tastegrid.session import parallel_map
from tastegrid.sources import csv_files, reports
from tastegrid.sources.lines import read_lines
from tastegrid.sources.tables import table_path
from tastegrid.storage.scratch import materialize
from tastegrid.storage.versions import OutputFolder
from tastegrid.streaming import following
from tastegrid.streaming.runner import UNTIL_CAUGHT_UP

TRACE_SCHEMA = "iteration int, rmse double, mean_rmse double"


def recommend_from_files(
    spark: SparkSession,
    ratings_path: str,
    catalog_path: str,
    output: str | None = None,
    user: int = defaults.DEFAULT_USER_ID,
    k: int = defaults.NUM_NEIGHBORS,
    n: int = defaults.NUM_RECOMMENDATIONS,
    min_common: int = defaults.MIN_COMMON_RATINGS,
) -> DataFrame:
    """Recommend products by name to every user, given a ratings file and a catalog file.

    Trains on 70% of the ratings and computes the error curve on the rest. Writes the curve and
    the recommendations, and prints the recommendations for ``user``.
    """
    if not ratings_path or not catalog_path:
        raise ValueError("Both a ratings file and a catalog file are needed.")
    catalog = _load_catalog(spark, catalog_path)
    model, test = _train_on_split(spark, ratings_path, k, min_common)
    tasks = [
        lambda: error_curve(model, test, _neighborhood_sizes_up_to(k)),
        lambda: recommend.build_named_lists(model, catalog, n),
    ]
    curve, recommendations = parallel_map(
        spark, lambda task: materialize(task(), "result"), tasks
    )
    with OutputFolder(spark, output).publishing() as path:
        reports.write_error_curve(curve, f"{path}/error_curve")
        reports.write_named_lists(recommendations, f"{path}/recommendations")
    user_row = recommendations.filter(col("user_id") == user).first()
    print(
        f"User {user}: {user_row.product_names if user_row else 'no training ratings'}"
    )
    return recommendations


def evaluate_from_file(
    spark: SparkSession,
    ratings_path: str,
    output: str | None = None,
    k: int = defaults.NUM_NEIGHBORS,
    min_common: int = defaults.MIN_COMMON_RATINGS,
) -> DataFrame:
    """Split a ratings file 70/30 and report the test error for each neighborhood size."""
    model, test = _train_on_split(spark, ratings_path, k, min_common)
    curve = materialize(error_curve(model, test, _neighborhood_sizes_up_to(k)), "curve")
    with OutputFolder(spark, output).publishing() as path:
        reports.write_error_curve(curve, path)
    return curve


def follow_ratings(
    spark: SparkSession,
    ratings_path: str,
    catalog_path: str,
    output: str | None = None,
    k: int = defaults.NUM_NEIGHBORS,
    n: int = defaults.NUM_RECOMMENDATIONS,
    every: str = "",
) -> DataFrame:
    """Stream a folder of rating files and publish updated recommendations with product names.

    If ``every`` is a trigger interval such as ``1 minute``, the query keeps running. Otherwise it
    stops after processing the available files, and a later run with the same ``output`` picks up
    any new ones.
    """
    folder = OutputFolder(spark, output)
    trigger = {"processingTime": every} if every else UNTIL_CAUGHT_UP
    lines = following.read_line_stream(ratings_path, folder, trigger)
    return following.publish_streaming_recommendations(
        lines, lambda: _load_catalog(spark, catalog_path), folder, k, n, trigger
    )


def build_matrix_file(
    spark: SparkSession, ratings_path: str, output: str | None = None
) -> DataFrame:
    """Convert a headerless ratings file to a dense matrix file, replacing the previous one."""
    matrix = SparseMatrix.from_log(
        _load_headerless_log(spark, ratings_path), "line_no"
    ).to_dense()
    rows = materialize(matrix.rows, "rows")
    with OutputFolder(spark, output).publishing() as path:
        reports.write_matrix(rows, path)
        # Matrix readers skip paths whose names start with an underscore.
        shape = {"users": matrix.n_users, "products": matrix.n_products}
        reports.report_figures(spark, f"{path}/_shape", **shape)
    return rows


def factorize_matrix_file(
    spark: SparkSession,
    matrix_path: str,
    output: str | None = None,
    rank: int = defaults.NUM_FACTORS,
    reg: float = defaults.REGULARIZATION,
    iterations: int = defaults.ITERATIONS,
) -> DataFrame:
    """Factorize a dense matrix file and report each user's top product and the training errors.

    The file has no IDs, so users are identified by line number and products by field number.
    """
    matrix = csv_files.parse_matrix(read_lines(spark, matrix_path))
    cells = _cells(matrix)
    initial_factors = _init_indexed_factors(spark, matrix.n_products, rank)
    factorization, trace = _factorize(
        cells, initial_factors, Setting(rank, reg), iterations, matrix.n_users
    )
    users = matrix.rows.selectExpr("user_idx + 1 AS id")
    top_products = materialize(
        _recommend_best_products(factorization, cells, users), "best"
    )
    with OutputFolder(spark, output).publishing() as path:
        reports.write_best_products(top_products, f"{path}/recommendations")
        reports.write_error_trace(trace, f"{path}/errors")
    top_products = top_products.withColumn("line", reports.best_product_line())
    return top_products.withColumnsRenamed(
        {"user_id": "user_no", "product_id": "product_no"}
    )


def factorize_ratings_file(
    spark: SparkSession,
    ratings_path: str,
    output: str | None = None,
    rank: int = defaults.NUM_FACTORS,
    reg: float = defaults.REGULARIZATION,
    iterations: int = defaults.ITERATIONS,
) -> DataFrame:
    """Report each user's top product from a headerless ratings file, using the original IDs.

    Fits the same model as ``build_matrix_file`` followed by ``factorize_matrix_file``, without
    building the intermediate dense matrix.
    """
    cells, id_mapping, n_products = _load_indexed_ratings(spark, ratings_path)
    initial_factors = _init_indexed_factors(spark, n_products, rank)
    factorization, trace = _factorize(
        cells, initial_factors, Setting(rank, reg), iterations
    )
    top_products = search.best_product(factorization.model(), cells)
    top_products = materialize(
        _restore_original_ids(top_products, "product_id", id_mapping), "best"
    )
    with OutputFolder(spark, output).publishing() as path:
        shape = {"users": factorization.shape.n_users, "products": n_products}
        reports.report_figures(spark, f"{path}/shape", **shape)
        reports.write_best_products(top_products, f"{path}/recommendations")
        reports.write_error_trace(trace, f"{path}/errors")
    return top_products


def factorize_from_starts(
    spark: SparkSession,
    ratings_path: str,
    output: str | None = None,
    seeds: Sequence[int] = defaults.INIT_SEEDS,
    start: DataFrame | str | None = None,
    rank: int = defaults.NUM_FACTORS,
    reg: float = defaults.REGULARIZATION,
    iterations: int = defaults.ITERATIONS,
) -> DataFrame:
    """Factorize a headerless ratings file from several initializations and keep the best model.

    Returns each user's top product with ``n_agree``, the number of fits that recommend it, and
    the best fit's ``seed`` and ``rmse``. RMSE ties go to the lower seed. ``start`` adds a
    warm-start fit with a null seed; products missing from it use the default initialization.
    """
    cells, id_mapping, _ = _load_indexed_ratings(spark, ratings_path)
    products = id_mapping.withColumnRenamed("number", "id")
    initializers = {seed: portable_init_vector(rank, seed) for seed in sorted(seeds)}
    if start is not None:
        initial_factors = load_initial_factors(spark, start, rank).toDF(
            "real_id", "given"
        )
        products = products.join(initial_factors, "real_id", "left")
        initializers[None] = coalesce("given", portable_init_vector(rank))
    fits = Fits.run(
        cells, products, list(initializers.values()), Setting(rank, reg), iterations
    )

    top_products = materialize(
        _restore_original_ids(fits.best_products(cells), "product_id", id_mapping),
        "best",
    )
    best_model = fits.models[fits.best]
    losses_by_seed = dict(zip(initializers, fits.losses))
    with OutputFolder(spark, output).publishing() as path:
        FactorModel(
            best_model.users,
            _restore_original_ids(best_model.products, "id", id_mapping),
            rank,
        ).write(path)
        reports.write_best_products(top_products, f"{path}/recommendations")
        for seed, losses in losses_by_seed.items():
            run_name = "given" if seed is None else seed
            reports.write_error_trace(
                _build_loss_trace(spark, losses), f"{path}/errors/{run_name}"
            )
    seed = lit(list(initializers)[fits.best]).cast("int")
    rmse = lit(fits.losses[fits.best][-1].rmse).cast("double")
    return top_products.withColumns({"seed": seed, "rmse": rmse})


def evaluate_factors_from_file(
    spark: SparkSession,
    ratings_path: str,
    output: str | None = None,
    rank: int = defaults.NUM_FACTORS,
    reg: float = defaults.REGULARIZATION,
    iterations: int = defaults.ITERATIONS,
) -> DataFrame:
    """Split a headerless ratings file 70/30 and evaluate the factor model's test recall.

    Returns and writes the recall for every list size, and prints the training errors. Also writes
    the average fraction of the catalog that had to be scored to rank a test product.
    """
    ratings_log = csv_files.parse_ratings(read_lines(spark, ratings_path), header=False)
    train, test = _split(ratings_log)
    initial_factors = training.fresh_start(train, rank)
    factorization, trace = _factorize(
        train, initial_factors, Setting(rank, reg), iterations
    )
    targets = test.filter(col("rating") >= defaults.MIN_RATING)
    target_ranks = materialize(
        compute_target_ranks(factorization.model(), train, targets), "places"
    )
    n_products = factorization.shape.n_products
    curve = recall_curve(target_ranks, targets.count(), n_products)
    share_scored = target_ranks.selectExpr(
        f"avg(n_scored) / {max(1, n_products)} AS share"
    )
    with OutputFolder(spark, output).publishing() as path:
        reports.write_rows(curve, "list_size", f"{path}/recall")
        reports.write_rows(share_scored, "share", f"{path}/share_scored")
        reports.write_error_trace(trace, f"{path}/errors")
    return curve


def knn_recommend_job(
    spark: SparkSession, data_dir: str, output: str | None = None, **parameters: Any
) -> DataFrame:
    """Run the k-NN recommender end to end on the ratings and catalog files."""
    paths = (
        table_path(spark, data_dir, name) for name in ("rating_lines", "product_lines")
    )
    return recommend_from_files(spark, *paths, output, **parameters)


def knn_evaluate_job(
    spark: SparkSession, data_dir: str, output: str | None = None, **parameters: Any
) -> DataFrame:
    """Evaluate the k-NN recommender's accuracy on the ratings file."""
    path = table_path(spark, data_dir, "rating_lines")
    return evaluate_from_file(spark, path, output, **parameters)


def knn_follow_job(
    spark: SparkSession, data_dir: str, output: str | None = None, **parameters: Any
) -> DataFrame:
    """Run the k-NN recommender as a streaming job on incoming rating lines."""
    paths = (
        table_path(spark, data_dir, name) for name in ("rating_lines", "product_lines")
    )
    return follow_ratings(spark, *paths, output, **parameters)


def rating_matrix_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the dense user-product matrix for the panel ratings file."""
    return build_matrix_file(spark, table_path(spark, data_dir, "panel_lines"), output)


def matrix_csv_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the panel matrix file and read back its non-zero cells as a consumer would."""
    folder = OutputFolder(spark, output)
    rating_matrix_job(spark, data_dir, folder.path)
    return csv_files.parse_matrix(read_lines(spark, folder.path)).nonzero_cells()


def als_matrix_job(
    spark: SparkSession, data_dir: str, output: str | None = None, **parameters: Any
) -> DataFrame:
    """Run the ALS recommender end to end on the matrix file and return each user's top product."""
    path = table_path(spark, data_dir, "matrix_lines")
    return factorize_matrix_file(spark, path, output, **parameters)


def als_rmse_trace(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rank: int = defaults.NUM_FACTORS,
    reg: float = defaults.REGULARIZATION,
    iterations: int = defaults.ITERATIONS,
) -> DataFrame:
    """Factorize the matrix file and report the per-iteration RMSE and its mean."""
    matrix = csv_files.parse_matrix(
        read_lines(spark, table_path(spark, data_dir, "matrix_lines"))
    )
    initial_factors = _init_indexed_factors(spark, matrix.n_products, rank)
    _, trace = _factorize(
        _cells(matrix), initial_factors, Setting(rank, reg), iterations, matrix.n_users
    )
    with OutputFolder(spark, output).publishing() as path:
        reports.write_error_trace(trace, path)
    return trace


def als_ratings_job(
    spark: SparkSession, data_dir: str, output: str | None = None, **parameters: Any
) -> DataFrame:
    """Prepare and factorize the panel ratings file in a single run."""
    path = table_path(spark, data_dir, "panel_lines")
    return factorize_ratings_file(spark, path, output, **parameters)


def als_multistart_job(
    spark: SparkSession, data_dir: str, output: str | None = None, **parameters: Any
) -> DataFrame:
    """Factorize the panel from several initializations and report agreement on top products."""
    path = table_path(spark, data_dir, "panel_lines")
    return factorize_from_starts(spark, path, output, **parameters)


def als_evaluate_job(
    spark: SparkSession, data_dir: str, output: str | None = None, **parameters: Any
) -> DataFrame:
    """Evaluate the ALS recommender's recall on held-out panel ratings, by list size."""
    path = table_path(spark, data_dir, "panel_lines")
    return evaluate_factors_from_file(spark, path, output, **parameters)


def _load_catalog(spark: SparkSession, path: str) -> DataFrame:
    return latest_names(csv_files.parse_catalog(read_lines(spark, path)), "line_no")


def _neighborhood_sizes_up_to(k: int) -> list[int]:
    return [*range(defaults.NEIGHBORHOOD_STEP, k, defaults.NEIGHBORHOOD_STEP), k]


def _split(ratings_log: DataFrame) -> tuple[DataFrame, DataFrame]:
    return splits.portable_split(
        materialize(ratings.get_latest_ratings(ratings_log, "line_no"), "ratings")
    )


def _train_on_split(
    spark: SparkSession, ratings_path: str, k: int, min_common: int
) -> tuple[NeighborhoodModel, DataFrame]:
    train, test = _split(csv_files.parse_ratings(read_lines(spark, ratings_path)))
    return NeighborhoodModel.of(train, top_neighbors(train, k, min_common)), test


def _load_headerless_log(spark: SparkSession, path: str) -> DataFrame:
    return materialize(
        csv_files.parse_ratings(read_lines(spark, path), header=False), "log"
    )


def _load_indexed_ratings(
    spark: SparkSession, path: str
) -> tuple[DataFrame, DataFrame, int]:
    """Return product-indexed ratings, a ``real_id`` to ``number`` mapping and the product count."""
    ratings_log = _load_headerless_log(spark, path)
    product_axis = Axis.by_first_appearance(ratings_log, "product_id", "line_no")
    id_mapping = product_axis.table.selectExpr("id AS real_id", "idx + 1 AS number")
    cells = ratings.get_latest_ratings(ratings_log, "line_no").join(
        id_mapping, expr("product_id = real_id")
    )
    cells = cells.selectExpr("user_id", "number AS product_id", "rating")
    return materialize(cells, "cells"), id_mapping, product_axis.size


def _restore_original_ids(
    df: DataFrame, id_col: str, id_mapping: DataFrame
) -> DataFrame:
    joined = df.join(id_mapping, col(id_col) == col("number"))
    return joined.withColumn(id_col, col("real_id")).select(*df.columns)


def _cells(matrix: DenseMatrix) -> DataFrame:
    return materialize(
        matrix.nonzero_cells().toDF(*ratings.RATING_KEYS, "rating"), "cells"
    )


def _init_indexed_factors(spark: SparkSession, n_products: int, rank: int) -> DataFrame:
    return spark.range(1, n_products + 1).withColumn(
        "features", portable_init_vector(rank)
    )


def _factorize(
    cells: DataFrame,
    start: DataFrame,
    hyperparams: Setting,
    iterations: int,
    n_users: int | None = None,
) -> tuple[Factorization, DataFrame]:
    """Run ALS and return the factorization and its ``iteration, rmse, mean_rmse`` trace."""
    factorization = Factorization(cells, start, ZeroFilled(hyperparams), n_users)
    return factorization, _build_loss_trace(
        cells.sparkSession, factorization.run(iterations)
    )


def _build_loss_trace(spark: SparkSession, losses: list[Loss]) -> DataFrame:
    rmse_values = [loss.rmse for loss in losses]
    mean_rmse = None if None in rmse_values else fmean(rmse_values)
    rows = [(loss.iteration, loss.rmse, mean_rmse) for loss in losses]
    return spark.createDataFrame(rows, TRACE_SCHEMA)


def _recommend_best_products(
    factorization: Factorization, cells: DataFrame, users: DataFrame
) -> DataFrame:
    """Return the top product for each of ``users``. All-zero rows and columns get zero vectors."""
    spark = cells.sparkSession
    model = factorization.model()
    products = spark.range(1, factorization.shape.n_products + 1)
    features_or_zeros = coalesce("features", zeros(model.rank))
    filled_factors = (
        ids.join(factors, "id", "left").withColumn("features", features_or_zeros)
        for ids, factors in ((users, model.users), (products, model.products))
    )
    return search.best_product(
        FactorModel(*filled_factors, model.rank).save(OutputFolder(spark)), cells
    )
