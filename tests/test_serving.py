"""Tests for serving recommendations from a published model.

Serving should read few files and match a full rebuild with only that user's new ratings applied.
"""

from pathlib import Path

import pytest

from tastegrid import cli
from tastegrid.plans import inputs
from tests import brute_force
from tests.brute_force import HOT_PRODUCT, HEAVY_USER, as_rows, random_ratings
from tests.support import write_input

STORED_RATINGS = random_ratings(seed=15)
NEW_USER_RATINGS = {
    (user, p): 1.0 + p % 4
    for user in (500, 501)
    for p in (HOT_PRODUCT, -5, 100, 101, 999)
}
FRESH_RATINGS = NEW_USER_RATINGS | {
    (1, HOT_PRODUCT): -3.0,
    (2, HOT_PRODUCT): STORED_RATINGS[2, HOT_PRODUCT],
    (HEAVY_USER, -5): 0.25,
    (502, HOT_PRODUCT): 5.0,
}
PRODUCT_NAMES = {product: f"Item {product}" for product in range(100, 200)}


def get_expected_recommendations(
    user: int, fresh_ratings: brute_force.Ratings
) -> tuple:
    user_updates = {
        pair: rating for pair, rating in fresh_ratings.items() if pair[0] == user
    }
    ids = [
        p
        for u, _, p, _ in brute_force.compute_recommendations(
            STORED_RATINGS | user_updates, 3, 4, 6
        )
        if u == user
    ]
    source = (
        "fresh"
        if user_updates
        else "stored" if (user, HOT_PRODUCT) in STORED_RATINGS else "unknown"
    )
    return user, source, ids, [PRODUCT_NAMES.get(product) for product in ids]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory) -> Path:
    input_dir = tmp_path_factory.mktemp("shop")
    for name, ratings in (("ratings", STORED_RATINGS), ("new_ratings", FRESH_RATINGS)):
        write_input(input_dir, name, [(0, *row, None) for row in as_rows(ratings)])
    write_input(input_dir, "products", [(0, *entry) for entry in PRODUCT_NAMES.items()])
    cli.main(
        [
            "publish",
            str(input_dir),
            f"{input_dir}/store",
            "--k",
            "4",
            "--n",
            "6",
            "--min-common",
            "3",
        ]
    )
    return input_dir / "store"


def test_answer_command_prints_product_names(store, capsys):
    for options in (
        [],
        ["--user", "1", "--fresh", f"{store.parent}/new_ratings.parquet"],
    ):
        cli.main(["answer", str(store), *options])
    expected = get_expected_recommendations(3, {}), get_expected_recommendations(
        1, FRESH_RATINGS
    )
    expected_lines = [
        f"User {user} ({source}): {names}" for user, source, _, names in expected
    ]
    assert capsys.readouterr().out.splitlines() == expected_lines
