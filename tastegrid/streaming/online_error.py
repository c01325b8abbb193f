"""Online RMSE of displayed predictions against the ratings that users submit afterwards."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, zeroifnull

from tastegrid.operators.joins import join_aggregate
from tastegrid.operators.ratings import RATING_KEYS, filter_valid_ratings
from tastegrid.storage.scratch import materialize
from tastegrid.storage.stored_table import StoredTable
from tastegrid.storage.versions import OutputFolder
from tastegrid.streaming.runner import (
    UNTIL_CAUGHT_UP,
    Trigger,
    append_once,
    run_batches,
)

EVENTS_SCHEMA = (
    "id bigint, is_request boolean, user_id bigint, product_id bigint, value double, "
    "at timestamp_ntz"
)
DAILY_ERROR_SCHEMA = "requested_on date, n bigint, squared_error double"
# Each period is split into this many slices to spread a hot user-product key across tasks.
SLICES_PER_PERIOD = 1_000


def track_error(
    requests: DataFrame,
    rating_log: DataFrame,
    folder: OutputFolder,
    horizon: timedelta = timedelta(hours=168),
    trigger: Trigger = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Maintain ``n, rmse`` per request date, matching requests to ratings up to ``horizon`` later.

    Events are stored in a table rather than in stream-stream join state, so a match is counted no
    matter how late either side arrives. Each batch adds only the matches that it completes.
    """
    events_table = StoredTable(
        folder.child("events"), EVENTS_SCHEMA, bucket_by="user_id"
    )
    daily_table = StoredTable(
        folder.child("days"), DAILY_ERROR_SCHEMA, ["requested_on"]
    )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        new_df = append_once(events_table, batch_df, ["id", "is_request"], version)
        daily_table.increment(
            aggregate_new_matches(
                events_table.read(version - 1, near=new_df), new_df, horizon
            ),
            version,
        )

    events = _to_events(
        requests, True, "request_id", "shown_rating", "requested_at"
    ).union(_to_events(rating_log, False, "seq", "rating", "rated_at"))
    run_batches(events, process_batch, folder, trigger)
    return daily_table.read().selectExpr(
        "requested_on", "n", "sqrt(squared_error / n) AS rmse"
    )


def aggregate_new_matches(
    existing_df: DataFrame, new_df: DataFrame, horizon: timedelta
) -> DataFrame:
    """Return partial ``requested_on, n, squared_error`` sums for matches involving a new event.

    This avoids a range join between requests and ratings. Time is split into tumbling periods of
    length ``horizon``, so a request matches the ratings in the rest of its own period and at the
    start of the next. Both ranges are aggregated with running sums, and the squared error is
    derived from each side's moments: the sums of ``1``, ``x`` and ``x^2``.
    """
    events = existing_df.withColumn("is_new", lit(False)).union(
        new_df.withColumn("is_new", lit(True))
    )
    requested_keys = events.filter("is_request").select(*RATING_KEYS).distinct()
    affected_keys = (
        new_df.select(*RATING_KEYS).distinct().join(requested_keys, RATING_KEYS)
    )
    events = materialize(
        join_aggregate(events, affected_keys, RATING_KEYS, "left_semi"), "events"
    )
    moments = events.groupBy(*RATING_KEYS, "at", "is_request", "is_new").agg(
        expr("count(*) AS m0"),
        expr("sum(value) AS m1"),
        expr("sum(value * value) AS m2"),
    )

    horizon_us = horizon // timedelta(microseconds=1)
    stacked_df = moments.selectExpr(
        "*",
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01', at) AS clock",
        f"pmod(clock, {horizon_us}) AS phase",
        f"(clock - phase) DIV {horizon_us} AS own",
    ).selectExpr(
        "*",
        """stack(2, 'rest', own, -phase, 'start', own + if(is_request, 1, 0), phase)
           AS (pass, period, position)""",
    )
    terms = {
        f"{prefix}{power}": f"if(NOT is_request AND {condition}, m{power}, 0)"
        for prefix, condition in (("all", "true"), ("new", "is_new"))
        for power in range(3)
    }
    matched_moments = (
        f"if(is_new, all{power}, new{power}) AS r{power}" for power in range(3)
    )
    return (
        _add_running_sums(
            stacked_df,
            [*RATING_KEYS, "pass", "period"],
            horizon_us / SLICES_PER_PERIOD,
            terms,
        )
        .selectExpr("*", *matched_moments)
        .filter("is_request AND r0 > 0")
        .selectExpr(
            "date(at) AS requested_on",
            "m0 * r0 AS n",
            "greatest(m2 * r0 - 2 * m1 * r1 + m0 * r2, 0D) AS squared_error",
        )
    )


def _add_running_sums(
    df: DataFrame, partition_cols: list[str], slice_width: float, terms: dict[str, str]
) -> DataFrame:
    """Add a running sum of each term, partitioned by ``partition_cols`` and ordered by ``position``.

    Each window partition is sorted in slices of ``slice_width``, and each slice is offset by the
    totals of the preceding slices.
    """
    sliced_df = df.withColumn("slice", floor(col("position") / slice_width))
    slice_keys = [*partition_cols, "slice"]
    sums = {name: F.sum(expr(term)) for name, term in terms.items()}
    offset_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = sliced_df.groupBy(*slice_keys).agg(
        *(total.alias(name) for name, total in sums.items())
    )
    offsets = offsets.withColumns(
        {name: zeroifnull(F.sum(name).over(offset_window)) for name in sums}
    )
    slice_window = Window.partitionBy(*slice_keys).orderBy("position")
    running_sums = {
        name: col(name) + total.over(slice_window) for name, total in sums.items()
    }
    return sliced_df.join(offsets, slice_keys).withColumns(running_sums)


def _to_events(
    df: DataFrame, is_request: bool, id_col: str, value_col: str, time_col: str
) -> DataFrame:
    events = filter_valid_ratings(df, value_col).filter(f"{time_col} IS NOT NULL")
    return events.selectExpr(
        f"{is_request} AS is_request",
        f"{id_col} AS id",
        *RATING_KEYS,
        f"{value_col} AS value",
        f"{time_col} AS at",
    )
