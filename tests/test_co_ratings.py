"""Test that co-ratings are computed in bounded tiles and only for qualifying user pairs."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tastegrid.kernels.intersections import intersect
from tastegrid.operators import co_ratings as lining_up
from tastegrid.operators.co_ratings import TILES_PER_TASK, co_ratings
from tastegrid.operators.joins import SkewLimits
from tests import brute_force
from tests.brute_force import as_rows
from tests.support import (
    assert_same_rows,
    calls_of,
    configured,
    collect_rows,
    create_df,
)

IDS = st.sampled_from([-(2**63), -1, 0, 1, 2, 3, 7, 2**40, 2**63 - 1])
HISTORIES = st.dictionaries(IDS, st.floats(-1, 10), min_size=1)


@settings(deadline=None)
@given(st.dictionaries(IDS, HISTORIES, min_size=2))
def test_intersect_matches_set_intersection(histories):
    pairs = [(a, b) for a in histories for b in histories if a < b]
    history_rows = [
        (user, *zip(*sorted(history.items()))) for user, history in histories.items()
    ]
    actual = intersect(
        pa.table(list(map(list, zip(*pairs))), ["user_a", "user_b"]),
        pa.table(
            list(map(list, zip(*history_rows))), ["user_id", "product_ids", "ratings"]
        ),
    )
    for row, (a, b) in zip(collect_rows(actual), pairs, strict=True):
        shared = sorted(histories[a].keys() & histories[b].keys())
        assert row == (
            a,
            b,
            shared,
            *([histories[user][p] for p in shared] for user in (a, b)),
        )


def test_hot_user_pairs_are_split_into_bounded_tiles_after_overlap_filter(spark):
    # All users share two popular products; each shares two more with only the hot user (user 0).
    ratings = {
        (u, p): 1.0 + (u + p) % 4 for u in range(1, 41) for p in (-1, -2, u, 100 + u)
    }
    ratings |= {(0, p): 0.5 + p % 5 for _, p in ratings}
    limits = SkewLimits(task_pairs=400 * TILES_PER_TASK)
    no_broadcast = configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with no_broadcast, calls_of(lining_up, "_in_tiles") as calls:
        actual = collect_rows(co_ratings(create_df(spark, as_rows(ratings)), 4, limits))
    assert_same_rows(actual, brute_force.compute_shared_ratings(ratings, 4))

    ((_, pairs_df),) = calls
    tile_costs = [
        total for _, total in collect_rows(pairs_df.groupBy("tile").sum("work"))
    ]
    assert pairs_df.count() == 40 and len(tile_costs) >= 8 and max(tile_costs) < 500


def test_long_histories_join_with_both_short_and_long_histories(spark):
    lengths = {1: 40, 2: 5, 3: 30, 4: 6, 5: 3, 6: 40}
    ratings = {
        (user, p): float(user * p % 6) for user in lengths for p in range(lengths[user])
    }
    limits = SkewLimits(long_history=10, rows_per_salt=8)
    with calls_of(lining_up, "_histories") as calls:
        actual_df = co_ratings(create_df(spark, as_rows(ratings)), 4, limits)
    assert_same_rows(actual_df, brute_force.compute_shared_ratings(ratings, 4))
    assert_same_rows(calls[0][1].select("user_id"), [(2,), (4,)])


def test_empty_input_returns_no_pairs(spark):
    assert collect_rows(co_ratings(create_df(spark, []))) == []
