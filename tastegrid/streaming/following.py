"""Stream rating files from a folder and publish up-to-date recommendations for every user."""

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tastegrid import defaults
from tastegrid.operators import ratings
from tastegrid.operators.maintained import RecommendationLists
from tastegrid.operators.ratings import RATING_KEYS, RATINGS_SCHEMA
from tastegrid.sources import csv_files
from tastegrid.sources.lines import NUMBERED_LINES_SCHEMA, is_numbered, read_lines
from tastegrid.storage.filesystem import SharedPath
from tastegrid.storage.stored_table import StoredTable
from tastegrid.storage.versions import OutputFolder
from tastegrid.streaming.replay import replay
from tastegrid.streaming.runner import UNTIL_CAUGHT_UP, Trigger, run_batches

# A backlog is processed in roughly this many micro-batches, each capped at MAX_BATCH_BYTES.
BACKLOG_BATCHES = 3
MAX_BATCH_BYTES = 64 << 30
# Effectively disables maxFileAge, so files moved in with an old timestamp are still processed.
UNLIMITED_FILE_AGE = "36500d"
# Number of published versions each run retains, so that in-flight reads can finish.
RETAINED_VERSIONS = 3

_POSITION_TYPE = "struct<file: string, split: bigint, place: bigint>"


def read_line_stream(path: str, folder: OutputFolder, trigger: Trigger) -> DataFrame:
    """Stream the lines at ``path``: a single file, or a folder of text files or numbered lines."""
    spark = folder.spark
    source = SharedPath(folder.spark, path)
    if not source.is_folder():
        return replay(read_lines(spark, path), "line_no", folder.child("feed"))
    max_bytes = MAX_BATCH_BYTES
    if trigger == UNTIL_CAUGHT_UP:
        max_bytes = min(max_bytes, 1 + ceil(source.size() / BACKLOG_BATCHES))
    reader = spark.readStream.options(
        maxBytesPerTrigger=max_bytes, maxFileAge=UNLIMITED_FILE_AGE
    )
    if is_numbered(path):
        return reader.schema(NUMBERED_LINES_SCHEMA).parquet(path)
    return reader.text(path, lineSep="\n").selectExpr(
        "_metadata.file_name AS file",
        "_metadata.file_block_start AS split",
        "value AS line",
    )


def publish_streaming_recommendations(
    lines: DataFrame,
    load_catalog: Callable[[], DataFrame],
    folder: OutputFolder,
    k: int = defaults.NUM_NEIGHBORS,
    n: int = defaults.NUM_RECOMMENDATIONS,
    trigger: Trigger = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Publish ``user_id, rank, product_id, score, product_name`` to ``folder`` after each batch.

    Ratings are deduplicated by user and product, keeping the last line regardless of arrival
    order; text files are ordered by name. Each batch recomputes only the recommendation lists it
    can affect and reloads the catalog with ``load_catalog``.
    """
    schema = f"{RATINGS_SCHEMA}, line_no {_POSITION_TYPE}"
    ratings_table = StoredTable(
        folder.child("arrivals"), schema, RATING_KEYS, newest_by="line_no"
    )
    recommendations = RecommendationLists(folder, k, n)

    def get_named_recommendations() -> DataFrame:
        ranked_df = recommendations.ranked()
        return ranked_df.join(load_catalog(), "product_id", "left").select(
            *ranked_df.columns, "product_name"
        )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        parsed_df = csv_files.parse_ratings(
            _add_global_line_numbers(batch_df), header=False
        )
        upserted_df = ratings_table.upsert(
            ratings.latest(parsed_df, order="line_no"), version
        )
        recommendations.apply(
            ratings_table.lookup(upserted_df.select(*RATING_KEYS), version), version
        )
        folder.publish(get_named_recommendations())
        folder.withdraw_own(keep=RETAINED_VERSIONS)

    run_batches(lines, process_batch, folder, trigger, direct=True)
    return get_named_recommendations()


def _add_global_line_numbers(batch_df: DataFrame) -> DataFrame:
    """Return the lines with a ``line_no`` sort key that orders them across all batches."""
    has_line_no = "line_no" in batch_df.columns
    position = (
        "'', 0, line_no"
        if has_line_no
        else "file, split, monotonically_increasing_id()"
    )
    return batch_df.select(
        expr(f"struct({position})").cast(_POSITION_TYPE).alias("line_no"), "line"
    )
