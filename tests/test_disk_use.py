"""Tests for disk usage: shuffle file cleanup and stored table size."""

import time
from pathlib import Path
from tastegrid.operators.neighbors import NeighborhoodModel
from tastegrid.storage.filesystem import SharedPath
from tastegrid.storage.scratch import SHUFFLE_CLEANUP_SETTING, materialize
from tastegrid.storage.stored_table import StoredTable
from tastegrid.storage.versions import OutputFolder


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir.getPath()).glob("*/shuffle_*.data")
    }


def test_materialize_cleans_up_shuffle_files(spark):
    files_before = list_shuffle_files(spark)
    deadline = time.monotonic() + 20
    stored_df = materialize(spark.range(1_000).repartition(3), "numbers")
    while list_shuffle_files(spark) - files_before and time.monotonic() < deadline:
        time.sleep(0.2)
    assert not list_shuffle_files(spark) - files_before
    assert (
        stored_df.count() == 1_000
        and spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"
    )


def test_upsert_cleans_up_shuffle_files(spark, tmp_path):
    table = StoredTable(OutputFolder(spark, str(tmp_path)), "id bigint", ["id"])
    files_before = list_shuffle_files(spark)
    deadline = time.monotonic() + 20
    table.upsert(spark.range(1_000))
    while list_shuffle_files(spark) - files_before and time.monotonic() < deadline:
        time.sleep(0.2)
    assert not list_shuffle_files(spark) - files_before
    assert table.read().count() == 1_000


def test_model_ratings_compress_better_than_snappy(spark, tmp_path):
    exprs = "id AS user_id", "pmod(xxhash64(id), 1000000) AS product_id", "3D AS rating"
    stored_df = NeighborhoodModel.fit(spark.range(100_000).selectExpr(*exprs)).ratings
    stored_df.write.parquet(str(tmp_path / "plain"), compression="snappy")
    size = sum(SharedPath(spark, file).size() for file in stored_df.inputFiles())
    assert (
        stored_df.count() == 100_000
        and size < 0.8 * SharedPath(spark, str(tmp_path)).size()
    )
