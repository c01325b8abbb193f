"""Test that single-pass graphs and neighbors match a separate fit for each fold."""

from random import Random

import pytest

from tastegrid.operators import neighbor_search, similarity
from tastegrid.operators.joins import SkewLimits
from tastegrid.operators.ratings import RATINGS_SCHEMA
from tests import brute_force
from tests.support import assert_same_rows, calls_of, create_df
from tests.test_similarity import SKEW_LIMIT_CASES

N_FOLDS = 3
RATINGS = brute_force.random_ratings(seed=7)
FOLD_BY_PAIR = dict(zip(RATINGS, Random(0).choices(range(N_FOLDS), k=len(RATINGS))))
TRAIN_BY_FOLD = [
    {pair: rating for pair, rating in RATINGS.items() if FOLD_BY_PAIR[pair] != fold}
    for fold in range(N_FOLDS)
]


@pytest.fixture
def labelled(spark):
    rows = [(*pair, rating, FOLD_BY_PAIR[pair]) for pair, rating in RATINGS.items()]
    return create_df(spark, rows, f"{RATINGS_SCHEMA}, fold int")


@pytest.mark.parametrize(
    "name", ["no bestseller", "everything hot", "too many and hot"]
)
def test_graphs_match_brute_force(labelled, name):
    with calls_of(similarity, "meet") as calls:
        edges_df = similarity.Overlaps.of(
            labelled, 3, SKEW_LIMIT_CASES[name], fold="fold"
        ).edges_by_fold(N_FOLDS)
    assert len(calls) == 1
    expected = [
        (*edge, fold)
        for fold, train in enumerate(TRAIN_BY_FOLD)
        for edge in brute_force.build_similarity_graph(train, 3)
    ]
    assert_same_rows(
        similarity.symmetrize_edges(edges_df).filter("user_id < neighbor_id"), expected
    )


@pytest.mark.parametrize(
    ("limits", "n_searches"), [(SkewLimits(), 0), (SkewLimits(50), N_FOLDS)]
)
def test_neighbors_match_brute_force(labelled, limits, n_searches):
    with calls_of(neighbor_search, "top_neighbors") as calls:
        neighbors_df = neighbor_search.top_neighbors_by_fold(
            labelled, N_FOLDS, 2, 1, limits
        )
    assert len(calls) == n_searches
    expected = [
        (user, rank, *neighbor, fold)
        for fold, train in enumerate(TRAIN_BY_FOLD)
        for user, top_neighbors in brute_force.neighbors(train, 1, 2).items()
        for rank, neighbor in enumerate(top_neighbors, 1)
    ]
    assert_same_rows(neighbors_df.drop("n_common"), expected)
