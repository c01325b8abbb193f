"""Tests that stored tables update atomically and scratch tables stay in the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from tastegrid.operators.ordering import add_cumulative_offsets
from tastegrid.operators.ratings import RATING_KEYS, RATINGS_SCHEMA
from tastegrid.plans import ingest, similarity
from tastegrid.plans import inputs_sql as sql
from tastegrid.session import parallel_map
from tastegrid.storage import stored_table
from tastegrid.storage.scratch import get_checkpoint_dir, materialize, scratch_scope
from tastegrid.storage.stored_table import StoredTable
from tastegrid.storage.versions import OutputFolder
from tests.support import (
    assert_same_rows,
    calls_of,
    configured,
    collect_rows,
    create_df,
)

SCHEMA = "id bigint, name string"


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(OutputFolder(spark, str(tmp_path)), SCHEMA, ["id"], fan_in=2)


def test_upserts_are_last_write_wins_at_every_version(spark, table):
    assert table.read().isEmpty()
    large_batch = {key: f"name {key}" for key in range(3_000)}
    batches = [
        large_batch,
        {2: "c", -3: "d"},
        {2: None},
        {},
        {1: "e"},
        large_batch | {-4: ""},
    ]
    for batch in batches:
        assert_same_rows(
            table.upsert(create_df(spark, batch.items(), SCHEMA)), batch.items()
        )
    expected = {}
    for version, batch in enumerate(batches):
        expected |= batch
        assert_same_rows(table.read(version), expected.items())
    assert {"level1", "level2"} <= {version.kind for version in table.folder.versions()}


def test_deleted_keys_stay_deleted_across_compactions_until_reinserted(spark, table):
    empty_df = create_df(spark, [], SCHEMA)
    batch_df = create_df(spark, [(1, "a"), (2, "b")], SCHEMA)
    table.upsert(batch_df)
    assert table.upsert(empty_df, removed=batch_df.filter("id = 1")).isEmpty()
    table.upsert(batch_df.filter("id = 2"))
    table.upsert(batch_df)
    assert [table.read(version).count() for version in range(4)] == [2, 1, 1, 2]


def test_purge_rewrites_only_affected_buckets_and_drops_their_history(
    spark, table, tmp_path
):
    df = create_df(spark, [(key, "kept") for key in range(3)], SCHEMA)
    table.upsert(df)
    files_before = set(tmp_path.rglob("*.parquet"))
    table.upsert(df.limit(0), removed=df.filter("id = 0"))
    table.purge()
    assert len(files_before - set(tmp_path.rglob("*.parquet"))) == 1 < len(files_before)
    assert_same_rows(table.read(), [(1, "kept"), (2, "kept")])
    with pytest.raises(ValueError, match="purged"):
        table.read(0)

    table.upsert(df.limit(0), removed=df)
    table.purge()
    assert (
        table.read().isEmpty()
        and not table.obsolete()
        and not any(tmp_path.rglob("*.parquet"))
    )
    assert table.upsert(df).count() == table.read().count() == 3


def test_appended_rows_are_never_rewritten(spark, tmp_path):
    append_only_table = StoredTable(
        OutputFolder(spark, str(tmp_path)), SCHEMA, fan_in=2
    )
    for _ in range(3):
        append_only_table.upsert(create_df(spark, [(1, "again")], SCHEMA))
    assert (
        append_only_table.read().count() == len(list(tmp_path.rglob("*.parquet"))) == 3
    )


def test_lookup_filters_rows_before_shuffle(spark, tmp_path, capsys):
    table = StoredTable(OutputFolder(spark, str(tmp_path)), RATINGS_SCHEMA, RATING_KEYS)
    table.upsert(
        create_df(
            spark, [(user, product, 1.0) for user in range(3) for product in (7, 8)]
        )
    )
    table.upsert(
        create_df(spark, [(0, 7, 2.0)]), removed=create_df(spark, [(1, 7, None)])
    )
    keys_df = materialize(create_df(spark, [(7,)], "product_id bigint"), "keys")
    assert_same_rows(table.lookup(keys_df), [(0, 7, 2.0), (2, 7, 1.0)])
    assert_same_rows(
        table.lookup(keys_df, as_of=0), [(user, 7, 1.0) for user in range(3)]
    )

    table.lookup(keys_df).explain()
    plan_above_join, plan_below_join = capsys.readouterr().out.split("LeftSemi")
    assert (
        "hashpartitioning" in plan_above_join
        and "hashpartitioning" not in plan_below_join
    )


def test_writer_removes_only_its_own_versions(spark, tmp_path):
    other_writer, folder = (OutputFolder(spark, str(tmp_path)) for _ in range(2))
    for writer in (other_writer, folder, folder):
        writer.publish(spark.range(1))
    folder.withdraw_own(keep=1)
    assert [version.number for version in folder.versions()] == [
        0,
        2,
    ] and not folder.unfinished()


def test_size_is_updated_incrementally_from_changed_runs(spark, tmp_path):
    table = StoredTable(
        OutputFolder(spark, str(tmp_path)), RATINGS_SCHEMA, RATING_KEYS, fan_in=3
    )
    table.upsert(create_df(spark, [(user, 7, 1.0) for user in range(40)]))
    assert table.size() == 40
    table.upsert(create_df(spark, [(1, 7, 2.0)]))
    with calls_of(StoredTable, "_scan") as scan_calls:
        assert table.size() == table.size() == 41
    assert [len(df.inputFiles()) for _, df in scan_calls] == [1]

    # A third run in the bucket triggers compaction, which drops the two superseded rows.
    table.upsert(create_df(spark, [(1, 7, 3.0)]))
    assert [table.size(version) for version in (2, 1, -1, 1)] == [40, 41, 0, 41]
    table.purge()
    assert table.size() == 40


def test_bucket_count_scales_with_parallelism_and_is_persisted(spark, tmp_path):
    folder = OutputFolder(spark, str(tmp_path))
    rows = [(user, 7, 1.0) for user in range(300)]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(spark.sparkContext), "defaultParallelism", 24)
        stored_df = StoredTable(folder, RATINGS_SCHEMA, RATING_KEYS).upsert(
            create_df(spark, rows)
        )
    keys_df = create_df(spark, [(5,)], "user_id bigint")
    matched_df = StoredTable(folder, RATINGS_SCHEMA, RATING_KEYS).lookup(keys_df)
    assert (len(stored_df.inputFiles()), len(matched_df.inputFiles())) == (12, 1)
    assert_same_rows(matched_df, [(5, 7, 1.0)])


def test_replaying_a_version_is_a_noop(spark, table):
    table.upsert(create_df(spark, [(1, "first")], SCHEMA), version=0)
    table.upsert(create_df(spark, [(1, "again")], SCHEMA), version=0)
    assert collect_rows(table.read()) == [(1, "first")]


def test_failed_upsert_leaves_table_unchanged(spark, table):
    table.upsert(create_df(spark, [(1, "old")], SCHEMA))
    failing_df = spark.range(9).selectExpr(
        "id", "if(id = 8, raise_error('stopped'), 'new') AS name"
    )
    with pytest.raises(PySparkException, match="stopped"):
        table.upsert(failing_df)
    assert collect_rows(table.read()) == [(1, "old")]
    table.upsert(create_df(spark, [(2, "next")], SCHEMA))
    assert_same_rows(table.read(), [(1, "old"), (2, "next")])


@pytest.mark.parametrize("job", [ingest.ratings_upsert, ingest.catalog_upsert])
def test_upsert_job_is_idempotent(spark, data_dir, tmp_path, job):
    first_df, second_df = (
        job(spark, data_dir, str(tmp_path)).drop("previous_rating") for _ in range(2)
    )
    assert_same_rows(
        second_df, [(*row[:-1], "unchanged") for row in collect_rows(first_df)]
    )


def test_similarity_refresh_is_idempotent(spark, data_dir, tmp_path):
    assert not similarity.similarity_refresh(spark, data_dir, str(tmp_path)).isEmpty()
    assert similarity.similarity_refresh(spark, data_dir, str(tmp_path)).isEmpty()


def test_scratch_scope_removes_only_its_own_tables(spark):
    def write_scratch_file(n_rows: int) -> Path:
        return Path(
            urlparse(materialize(spark.range(n_rows), "numbers").inputFiles()[0]).path
        )

    unscoped_path = write_scratch_file(3)
    with scratch_scope(spark):
        scoped_paths = parallel_map(spark, write_scratch_file, [1, 2])
        assert all(path.exists() for path in scoped_paths)
    assert unscoped_path.exists() and not any(path.exists() for path in scoped_paths)
    assert unscoped_path.is_relative_to(urlparse(get_checkpoint_dir(spark)).path)


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_offsets_accumulate_across_range_partitions(spark):
    df = spark.range(1_000).selectExpr(
        "id * 37 % 1000 AS key", "id * 37 % 1000 % 5 AS weight"
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        offsets_df, total = add_cumulative_offsets(df, ["key"], weight="weight")
    assert total == 2_000
    assert_same_rows(
        offsets_df, [(k, k % 5, sum(j % 5 for j in range(k))) for k in range(1_000)]
    )


def test_merge_partition_size_stays_bounded_as_table_grows(
    spark, tmp_path, monkeypatch
):
    def get_max_partition_size(n_rows: int) -> int:
        table = StoredTable(
            OutputFolder(spark, str(tmp_path / str(n_rows))), SCHEMA, ["id"]
        )
        for name in ("old", "new"):
            table.upsert(
                spark.range(n_rows).selectExpr(
                    "xxhash64(id) AS id", f"'{name}' AS name"
                )
            )
        partition_ids_df = table.read().selectExpr(
            "name", "spark_partition_id() AS task"
        )
        partition_sizes = collect_rows(partition_ids_df.groupBy("name", "task").count())
        assert sum(size for *_, size in partition_sizes) == n_rows and {
            row[0] for row in partition_sizes
        } == {"new"}
        return max(size for *_, size in partition_sizes)

    monkeypatch.setattr(stored_table, "MERGED_BYTES", 32_000, raising=False)
    assert get_max_partition_size(80_000) < 1.3 * get_max_partition_size(20_000)
