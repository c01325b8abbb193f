"""Test the matrix factorization jobs against a dense NumPy reference on the sample tables."""

import numpy as np
import pytest

from tastegrid.operators.factors import FactorModel
from tastegrid.plans import end_to_end
from tastegrid.plans import inputs_sql as sql
from tastegrid.plans.recommendations_sql import USER_BASED_PREDICTIONS
from tastegrid.storage.versions import OutputFolder
from tests import brute_force
from tests.brute_force import (
    fit_als,
    best_products,
    to_dense_matrix,
    entries,
    init_factors,
)
from tests.support import assert_same_rows, get_published_path, read_part_lines


def query_ratings(duck, *ctes: str) -> brute_force.Ratings:
    rows = duck.sql(
        sql.build_query(*ctes, "SELECT user_id, product_id, rating FROM known")
    ).fetchall()
    return {(user, product): rating for user, product, rating in rows}


def load_stored_vectors(duck, side: str) -> dict[int, list[float]]:
    return dict(
        duck.sql(
            sql.build_query(sql.FACTOR_CTES, f"FROM {side}_vectors ORDER BY 1")
        ).fetchall()
    )


def align_matrix_to_vectors(
    matrix: np.ndarray, column_ids: list[int], vectors: dict
) -> tuple[np.ndarray, np.ndarray]:
    """Return the matrix reindexed to one column per stored vector, and the vectors as an array."""
    column_by_id = {id: column for column, id in enumerate(column_ids)}
    padded = np.pad(matrix, [(0, 0), (0, 1)])
    return padded[:, [column_by_id.get(id, -1) for id in vectors]], np.array(
        list(vectors.values())
    )


@pytest.fixture(scope="module")
def current(duck):
    return to_dense_matrix(query_ratings(duck, sql.CURRENT_RATINGS_CTE))


@pytest.fixture(scope="module")
def fitted(current):
    matrix, _, products = current
    return fit_als(matrix, init_factors(products))


@pytest.fixture(scope="module")
def matrix_file(duck):
    rows = duck.sql(
        sql.build_query(
            sql.MATRIX_FILE_CTES, "SELECT user_no, cells FROM matrix ORDER BY 1"
        )
    )
    user_numbers, cells = zip(*rows.fetchall())
    matrix = np.array(cells)
    return (
        user_numbers,
        matrix,
        fit_als(matrix, init_factors(range(1, matrix.shape[1] + 1))),
    )


@pytest.fixture(scope="module")
def panel(duck):
    query = sql.build_query(
        sql.parsed_ratings_ctes("panel_lines", header=False), "FROM accepted ORDER BY 1"
    )
    return to_dense_matrix({(u, p): r for _, u, p, r in duck.sql(query).fetchall()})


@pytest.fixture(scope="module")
def scored_holdout(duck, current, fitted):
    """Return each held-out rating with its baselines and predictions, using NaN where missing.

    The columns are the rating, the global, user and product means, and the user-based and ALS
    predictions.
    """
    rows = duck.sql(
        sql.build_query(
            sql.CURRENT_RATINGS_CTE,
            sql.HOLDOUT_CTE,
            f"""SELECT user_id, product_id, rating, (SELECT avg(rating) FROM known),
                   (SELECT avg(rating) FROM known k WHERE k.user_id = asked.user_id),
                   (SELECT avg(rating) FROM known k WHERE k.product_id = asked.product_id),
                   prediction
            FROM asked JOIN ({USER_BASED_PREDICTIONS}) USING (user_id, product_id)""",
        )
    ).fetchall()
    user_factors = dict(zip(current[1], fitted[0]))
    product_factors = dict(zip(current[2], fitted[1]))
    nan_vector = np.full(15, np.nan)
    scored = [
        (*rest, user_factors.get(u, nan_vector) @ product_factors.get(p, nan_vector))
        for u, p, *rest in rows
    ]
    return np.array(scored, dtype=float)


def test_matrix_job_matches_reference(spark, data_dir, matrix_file, tmp_path):
    user_numbers, matrix, (user_factors, product_factors, errors, _) = matrix_file
    expected = []
    for user, (column, score) in zip(
        user_numbers, best_products(matrix, user_factors, product_factors)
    ):
        line = (
            f"The product predicted for user_id {user}: for product_id {column + 1}: "
        )
        expected.append(
            (user, column + 1, score, f"{line}Predicted rating is {score:z.6f} ")
        )
    assert_same_rows(
        end_to_end.als_matrix_job(spark, data_dir, str(tmp_path)), expected
    )

    output_dir = get_published_path(spark, tmp_path)
    assert read_part_lines(output_dir / "recommendations") == [
        row[-1] for row in expected
    ]
    written_errors = [
        float(line.split("\t")[1]) for line in read_part_lines(output_dir / "errors")
    ]
    assert written_errors == pytest.approx([*errors, np.mean(errors)])


def test_rmse_trace_matches_reference(spark, data_dir, matrix_file):
    *_, (_, _, errors, _) = matrix_file
    expected = [(i, error, float(np.mean(errors))) for i, error in enumerate(errors, 1)]
    assert_same_rows(end_to_end.als_rmse_trace(spark, data_dir), expected)


def test_ratings_job_matches_reference(spark, data_dir, panel, tmp_path):
    matrix, users, products = panel
    user_factors, product_factors, errors, _ = fit_als(
        matrix, init_factors(range(1, len(products) + 1))
    )
    top_products = zip(users, best_products(matrix, user_factors, product_factors))
    expected = [
        (user, products[column], score) for user, (column, score) in top_products
    ]
    assert_same_rows(
        end_to_end.als_ratings_job(spark, data_dir, str(tmp_path)), expected
    )

    output_dir = get_published_path(spark, tmp_path)
    assert read_part_lines(output_dir / "shape") == [
        f"users\t{len(users)}",
        f"products\t{len(products)}",
    ]
    assert read_part_lines(
        output_dir / "recommendations"
    ) == brute_force.format_report_lines(expected)
    written_errors = [
        float(line.split("\t")[1]) for line in read_part_lines(output_dir / "errors")
    ]
    assert written_errors == pytest.approx([*errors, np.mean(errors)])


def test_multistart_job_selects_lowest_error_seed(spark, data_dir, panel, tmp_path):
    matrix, users, products = panel
    product_numbers = range(1, len(products) + 1)
    fits = {
        seed: fit_als(matrix, init_factors(product_numbers, seed=seed))
        for seed in range(42, 47)
    }
    recs_by_seed = {seed: best_products(matrix, *fit[:2]) for seed, fit in fits.items()}
    best_seed = min(fits, key=lambda seed: round(fits[seed][2][-1], 9))
    user_factors, product_factors, errors, _ = fits[best_seed]
    expected = [
        (
            user,
            products[column],
            score,
            [recs[row][0] for recs in recs_by_seed.values()].count(column),
        )
        for row, (user, (column, score)) in enumerate(
            zip(users, recs_by_seed[best_seed])
        )
    ]
    assert len({n_agree for *_, n_agree in expected}) > 1
    result_df = end_to_end.als_multistart_job(spark, data_dir, str(tmp_path))
    assert_same_rows(result_df, [(*row, best_seed, errors[-1]) for row in expected])

    output_dir = get_published_path(spark, tmp_path)
    report = brute_force.format_report_lines([row[:3] for row in expected])
    assert read_part_lines(output_dir / "recommendations") == report
    for seed, (_, _, errors, _) in fits.items():
        written_errors = [
            float(line.split("\t")[1])
            for line in read_part_lines(output_dir / f"errors/{seed}")
        ]
        assert written_errors == pytest.approx([*errors, np.mean(errors)])
    vectors = entries(users, user_factors, "user") + entries(
        products, product_factors, "product"
    )
    assert_same_rows(
        FactorModel.load(OutputFolder(spark, str(tmp_path))).entries(), vectors
    )


def test_recall_at_k_matches_reference(spark, duck, data_dir, tmp_path, capsys):
    panel_ctes = sql.parsed_ratings_ctes("panel_lines", False), sql.latest(
        "every", "accepted", "line_no"
    )
    train, targets = (
        query_ratings(
            duck,
            *panel_ctes,
            f"known AS (FROM every WHERE {sql.SPLIT_HASH} % 10 {condition})",
        )
        for condition in ("< 7", ">= 7 AND rating >= 0.5")
    )
    matrix, users, products = to_dense_matrix(train)
    user_factors, product_factors, errors, _ = fit_als(matrix, init_factors(products))
    adjusted_scores = np.round(
        user_factors @ product_factors.T - 5 * (matrix >= 0.5), 9
    )
    is_relevant = np.array(
        [[(user, product) in targets for product in products] for user in users]
    )
    order = np.lexsort([np.broadcast_to(products, matrix.shape), -adjusted_scores])
    hits_at_k = np.take_along_axis(is_relevant, order, axis=1).cumsum(axis=1).T.tolist()
    expected = [
        (k, len(targets), sum(hits), sum(map(bool, hits)), sum(hits) / len(targets))
        for k, hits in enumerate(hits_at_k, 1)
    ]
    assert_same_rows(
        end_to_end.als_evaluate_job(spark, data_dir, str(tmp_path)), expected
    )

    recall_rows = [
        line.split("\t")
        for line in read_part_lines(get_published_path(spark, tmp_path) / "recall")
    ]
    assert np.array(recall_rows, float) == pytest.approx(np.array(expected))
    assert (
        0
        < float(*read_part_lines(get_published_path(spark, tmp_path) / "share_scored"))
        < 0.9
    )
    printed_errors = [
        float(line.split("\t")[1]) for line in capsys.readouterr().out.splitlines()
    ]
    assert printed_errors == pytest.approx([*errors, np.mean(errors)])


@pytest.mark.parametrize(
    "job", [end_to_end.als_evaluate_job, end_to_end.als_multistart_job]
)
def test_file_without_ratings_returns_empty_result(spark, tmp_path, job):
    (tmp_path / "panel_lines.csv").write_text("no rating\n")
    assert job(spark, str(tmp_path), iterations=1).isEmpty()
