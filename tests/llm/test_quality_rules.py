"""Tests for quality rules: text statistics, robust estimates and outlier detection."""

import re

import numpy as np
import pytest

from tastegrid.llm import queries, tables
from tastegrid.llm.robust_scatter import RobustScatter, chi_square_quantile
from tests.support import create_df


def test_robust_scatter_tolerates_one_third_outliers(spark, monkeypatch):
    monkeypatch.setattr(tables, "MAX_BROADCAST_VALUES", 0)
    rng = np.random.default_rng(5)
    covariance = np.array([[1, 0.8, 0], [0.8, 1, 0.3], [0, 0.3, 2]])
    clean = rng.multivariate_normal([3, -2, 0], covariance, 4000)
    contaminated = np.vstack([clean, rng.normal([8, -7, 0], 1, (2000, 3))])
    rows = [
        (g, n, *x)
        for g, sample in enumerate([clean, contaminated])
        for n, x in enumerate(sample)
    ]
    points_df = create_df(
        spark, rows, "group long, n long, x0 double, x1 double, x2 double"
    )

    scatter = RobustScatter(min_spreads=(0.01,) * 3)
    distances_df = scatter.with_distances(points_df, scatter.fit(points_df)).orderBy(
        "group", "n"
    )
    clean_dist, inlier_dist, outlier_dist = np.split(
        distances_df.toArrow()["distance"].to_numpy(), [4000, 8000]
    )
    centered = clean - [3, -2, 0]
    expected_dist = np.einsum(
        "ni,ij,nj->n", centered, np.linalg.inv(covariance), centered
    )
    assert np.median(np.abs(clean_dist / expected_dist - 1)) < 0.12
    threshold = chi_square_quantile(0.999, 3)
    assert threshold == pytest.approx(16.266, abs=1e-3)
    assert (inlier_dist > threshold).mean() < 0.005 and (
        outlier_dist > threshold
    ).mean() > 0.99
