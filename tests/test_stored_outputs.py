"""Tests for the side outputs that jobs write in addition to the rows they return."""

import pytest

from tastegrid import cli
from tastegrid.plans import factor_scoring, preparation, similarity
from tastegrid.plans.preparation_sql import MATRIX_AXES
from tastegrid.plans.recommendations_sql import REQUESTING_USER_LISTS
from tests import brute_force
from tests.awkward_data import write_edge_case_data
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    get_published_path,
    collect_rows,
    read_part_lines,
)


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("awkward")
    write_edge_case_data(path, seed=3)
    return str(path)


@pytest.fixture(scope="module")
def fetch(data):
    with connect_duckdb(data) as conn:
        yield lambda query: conn.sql(query).fetchall()


def test_sparse_matrix_output_includes_index_mappings_and_shape(
    spark, data, fetch, tmp_path
):
    preparation.rating_matrix_cells(spark, data, str(tmp_path))
    output_dir = get_published_path(spark, tmp_path)
    shape = []
    for axis in ("user", "product"):
        index_mapping = fetch(
            f"SELECT id, idx FROM ({MATRIX_AXES}) WHERE axis = '{axis}'"
        )
        assert_same_rows(spark.read.parquet(f"{output_dir}/{axis}s"), index_mapping)
        shape.append(len(index_mapping))
    assert collect_rows(spark.read.parquet(f"{output_dir}/shape")) == [tuple(shape)]


def test_als_top_product_writes_report(spark, data, tmp_path):
    top_products = collect_rows(
        factor_scoring.als_top_product(spark, data, str(tmp_path))
    )
    assert top_products and read_part_lines(
        get_published_path(spark, tmp_path)
    ) == brute_force.format_report_lines(top_products)


def test_lookup_command_publishes_recommendations_for_requested_user(
    spark, data, fetch, tmp_path
):
    cli.main(["lookup", data, "--user", "5", "--output", str(tmp_path)])
    expected = fetch(f"FROM ({REQUESTING_USER_LISTS}) WHERE user_id = 5")
    assert (
        expected
        and collect_rows(spark.read.parquet(str(get_published_path(spark, tmp_path))))
        == expected
    )


def test_min_overlap_filter_reports_threshold_with_no_edges(spark, data):
    assert (500, 0, 0) in collect_rows(
        similarity.min_overlap_filter(spark, data, (10, 500))
    )
