"""Streaming jobs that materialize the live rating log into tables.

Only ``maintain_incrementally`` uses streaming state. The state is keyed by user and product, so a
hot product or heavy user is spread across all state partitions. There is no watermark, so late
rows are never dropped.
"""

from pyspark.sql import DataFrame

from tastegrid.operators import ratings
from tastegrid.operators.maintained import MaintainedResult
from tastegrid.operators.ratings import RATING_KEYS, RATINGS_SCHEMA
from tastegrid.sources import csv_files
from tastegrid.storage.stored_table import StoredTable
from tastegrid.storage.versions import OutputFolder
from tastegrid.streaming.runner import (
    UNTIL_CAUGHT_UP,
    Trigger,
    append_once,
    run_batches,
)


def ingest(
    lines: DataFrame, folder: OutputFolder, trigger: Trigger = UNTIL_CAUGHT_UP
) -> tuple[DataFrame, DataFrame]:
    """Append well-formed lines to a typed table and quarantine the rest, including headers."""
    ratings_table = StoredTable(
        folder.child("ratings"), f"line_no bigint, {RATINGS_SCHEMA}"
    )
    quarantine_table = StoredTable(
        folder.child("quarantine"), "line_no bigint, line string, reason string"
    )

    def process_batch(validated_df: DataFrame, version: int) -> None:
        ratings_table.upsert(csv_files.get_accepted_ratings(validated_df), version)
        quarantine_table.upsert(csv_files.get_rejected_lines(validated_df), version)

    run_batches(
        csv_files.validate_ratings(lines, header=False), process_batch, folder, trigger
    )
    return ratings_table.read(), quarantine_table.read()


def upsert_latest_ratings(
    rating_log: DataFrame, folder: OutputFolder, trigger: Trigger = UNTIL_CAUGHT_UP
) -> DataFrame:
    """Keep the rating with the highest ``seq`` per user and product, regardless of arrival order.

    The table itself deduplicates by ``seq``, so a batch is written without reading earlier ones.
    """
    schema = f"{RATINGS_SCHEMA}, seq bigint"
    table = StoredTable(folder.child("ratings"), schema, RATING_KEYS, newest_by="seq")

    def process_batch(batch_df: DataFrame, version: int) -> None:
        table.upsert(ratings.latest(batch_df), version)

    run_batches(rating_log, process_batch, folder, trigger, direct=True)
    return table.read()


def maintain_incrementally(
    result: MaintainedResult, rating_log: DataFrame, trigger: Trigger = UNTIL_CAUGHT_UP
) -> DataFrame:
    """Update ``result`` incrementally from the log. Streamed ratings override seeded ones."""
    run_batches(
        ratings.get_latest_ratings(rating_log), result.apply, result.folder, trigger
    )
    return result.read()


def aggregate_daily_product_ratings(
    rating_log: DataFrame, folder: OutputFolder, trigger: Trigger = UNTIL_CAUGHT_UP
) -> DataFrame:
    """Maintain the daily rating count and mean per product. Late rows update their event date."""
    key_schema = "rated_on date, product_id bigint"
    events_table = StoredTable(
        folder.child("events"), f"seq bigint, {key_schema}, rating double"
    )
    keys = ["rated_on", "product_id"]
    daily_table = StoredTable(
        folder.child("days"), f"{key_schema}, n_ratings bigint, total double", keys
    )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        new_df = append_once(events_table, batch_df, ["seq"], version)
        daily_table.increment(
            new_df.selectExpr(*keys, "1 AS n_ratings", "rating AS total"), version
        )

    dated_df = ratings.filter_timestamped_ratings(rating_log).selectExpr(
        "seq", "date(rated_at) rated_on", "product_id", "rating"
    )
    run_batches(dated_df, process_batch, folder, trigger)
    mean_expr = "total / n_ratings AS mean_rating"
    return daily_table.read().selectExpr(
        "product_id", "rated_on", "n_ratings", mean_expr
    )
