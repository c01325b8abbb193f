"""A bucketed Parquet table with atomic, idempotent upserts."""

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Sequence
from functools import cached_property, reduce
from itertools import count
from math import ceil, inf
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, pmod, xxhash64
from pyspark.sql.types import StructType

from tastegrid.operators.joins import prefilter_by_bitmap
from tastegrid.storage.filesystem import SharedPath
from tastegrid.storage.scratch import materialize, releasing_shuffles, get_writer
from tastegrid.storage.versions import OutputFolder, Version

# Session config for the bucket count of a new table. The count is fixed once the table exists.
BUCKETS_SETTING = "spark.tastegrid.buckets"
# By default the bucket count scales with the cluster, so small lookups scan little of the table.
CORES_PER_BUCKET = 2
MIN_DEFAULT_BUCKETS = 4
# Lookups that touch at most this many buckets push their key ranges down to the Parquet reader.
MAX_PUSHED_RANGES = 32
# Target on-disk bytes per merge task. The rows are about 100 times larger in memory.
MERGED_BYTES = 4 << 20
# Version kind whose runs supersede all earlier runs in the same buckets.
PURGED = "purged"
# Version kind that holds the rows of a single upsert.
UPSERTED = "level0"


class _BucketRun(NamedTuple):
    """The files written to one bucket by one write, and their compaction level."""

    level: float
    path: str


class StoredTable:
    """A merge-on-read table with primary key ``keys``, or an append-only table if there are none.

    Rows are hash-partitioned on ``bucket_by`` (default: the first key) into at least
    ``min_buckets`` buckets, which enables bucket pruning. An upsert writes only its own rows.
    Reads deduplicate by key, keeping the row with the highest ``newest_by`` (default: the row from
    the latest upsert).

    To limit read amplification, a bucket's last ``fan_in`` runs at one level are compacted into a
    single run at the next level, so each row is rewritten a logarithmic number of times.
    Append-only tables are never compacted.
    """

    def __init__(
        self,
        folder: OutputFolder,
        schema: str,
        keys: Sequence[str] = (),
        *,
        bucket_by: str | None = None,
        newest_by: str = "_version",
        fan_in: int = 8,
        min_buckets: int = 1,
    ):
        self.folder = folder
        self.schema = schema
        self.keys = list(keys)
        self._bucket_by = bucket_by or next(iter(keys), None)
        self._newest_by = newest_by
        self._fan_in = fan_in
        self._min_buckets = min_buckets
        self._written: set[str] = set()
        self._listings: dict[Version, dict[int, _BucketRun]] = {}
        self._last_count: tuple[set[_BucketRun], int] = set(), 0

    def version(self) -> int:
        """Return the version number of the latest upsert, or -1 if there is none."""
        latest = self.folder.latest()
        return latest.number if latest else -1

    def upsert(
        self,
        rows: DataFrame,
        version: int | None = None,
        removed: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert ``rows`` and delete the keys in ``removed``. Each key may appear at most once.

        Returns the rows as stored. An existing ``version`` is not rewritten, so replaying a batch
        is a no-op.
        """
        latest_version = self.version()
        version = latest_version + 1 if version is None else version
        if version > latest_version:
            rows = rows.to(StructType.fromDDL(self.schema)).withColumn(
                "_removed", lit(False)
            )
            if removed is not None:
                tombstones = removed.selectExpr(*self.keys, "true AS _removed")
                rows = rows.unionByName(tombstones, allowMissingColumns=True)
            self._write(rows.withColumn("_version", lit(version)), version, UPSERTED)
            if self.keys:
                self._merge_full_levels(version)
        commit = next(v for v in self.folder.versions() if v.number == version)
        return self._current([[run] for run in self._listing(commit).values()])

    def increment(self, rows: DataFrame, version: int) -> None:
        """Sum ``rows`` by key and add the totals to the stored values."""
        sum_exprs = [
            F.sum(name).alias(name) for name in rows.columns if name not in self.keys
        ]
        delta_df = materialize(rows.groupBy(*self.keys).agg(*sum_exprs), "added")
        previous_df = self.lookup(delta_df.select(*self.keys), version - 1)
        self.upsert(
            delta_df.unionByName(previous_df).groupBy(*self.keys).agg(*sum_exprs),
            version,
        )

    def read(
        self, as_of: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest snapshot, or the one at version ``as_of``; empty before any upsert.

        If ``near`` is given, only the buckets that its rows hash to are read.
        """
        return self._current(self._near(near, as_of)[0])

    def written(self, after: int, as_of: int) -> DataFrame:
        """Return the latest rows upserted in versions ``(after, as_of]``, unless purged.

        Files from other upserts are not opened.
        """
        buckets = defaultdict(list)
        for version in self.folder.versions():
            if after < version.number <= as_of and version.kind == UPSERTED:
                for bucket, run in self._listing(version).items():
                    buckets[bucket].append(run)
        return self._current(buckets.values())

    def size(self, as_of: int | None = None) -> int:
        """Return the number of rows that ``read`` has to scan, including superseded rows.

        Only runs added or dropped since the previous call are scanned, so a streaming job can
        afford to call this on every batch.
        """
        runs = {
            run for bucket_runs in self._buckets(as_of).values() for run in bucket_runs
        }
        cached_runs, row_count = self._last_count
        for sign, changed_runs in ((1, runs - cached_runs), (-1, cached_runs - runs)):
            if changed_runs:
                row_count += sign * self._scan([list(changed_runs)]).count()
        self._last_count = runs, row_count
        return row_count

    def lookup(self, keys_df: DataFrame, as_of: int | None = None) -> DataFrame:
        """Return the rows of ``read`` that match ``keys_df``, which has some of the key columns.

        Buckets are pruned and files are sorted, so a lookup of a few keys skips most Parquet
        pages. The semi join runs before deduplication, so if ``keys_df`` is a stored table small
        enough to broadcast, only matching rows are shuffled.
        """
        buckets, range_filter = self._near(
            keys_df if self._bucket_by in keys_df.columns else None, as_of
        )
        return self._picked(buckets, range_filter, keys_df)

    def gather(self, keys_df: DataFrame, as_of: int | None = None) -> DataFrame:
        """Run ``lookup`` on the bucket key, colocating the rows of each key value in one task.

        The semi join, the deduplication and any downstream grouping by that key share a single
        shuffle. The trade-off is that a skewed key is not split across tasks.
        """
        buckets, range_filter = self._near(keys_df, as_of)
        key = self._bucket_by
        cores = self.folder.spark.sparkContext.defaultParallelism
        if not self.keys or (n_tasks := self._merge_tasks(buckets)) <= cores:
            return self._picked(buckets, range_filter, keys_df)
        rows = prefilter_by_bitmap(
            self._scan(buckets).filter(range_filter), keys_df, key
        )
        rows, keys_df = (df.repartition(n_tasks, key) for df in (rows, keys_df))
        rows = self._merged(rows.join(keys_df.hint("shuffle_hash"), key, "left_semi"))
        return rows.filter("NOT _removed").drop("_removed", "_version")

    def unmerged(
        self, as_of: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Like ``read``, but keep each row's ``_version`` and skip deduplication.

        The result may include superseded rows. Nothing is shuffled, so callers can deduplicate as
        part of their own shuffle, or not at all.
        """
        buckets, range_filter = self._near(near, as_of)
        return (
            self._scan(buckets)
            .filter(range_filter)
            .filter("NOT _removed")
            .drop("_removed")
        )

    def purge(self) -> None:
        """Compact every bucket that has superseded or deleted rows, and expire earlier versions.

        Obsolete files are deleted only if this instance wrote them. The rest are left for the
        table's owner to clean up; see ``obsolete``.
        """
        dirty_buckets = {
            bucket: runs
            for bucket, runs in self._buckets().items()
            if len(runs) > 1 or 0 < runs[0].level < inf
        }
        if dirty_buckets:
            rows = self._newest(dirty_buckets.values()).filter("NOT _removed")
            self._write(rows, self.version(), PURGED, replacing=dirty_buckets)
        for path in self.obsolete():
            if not self._written.isdisjoint([path, path.rpartition("/")[0]]):
                SharedPath(self.folder.spark, path).remove()
        self._listings.clear()
        self._last_count = set(), 0

    def obsolete(self) -> list[str]:
        """Return the paths of unreferenced folders: purged runs and uncommitted writes."""
        obsolete_paths = self.folder.unfinished()
        live_paths = defaultdict(list)
        for version in self.folder.versions():
            for bucket, run in self._listing(version).items():
                if version.kind == PURGED:
                    obsolete_paths += live_paths.pop(bucket, [])
                live_paths[bucket].append(run.path)
        return obsolete_paths

    def _near(
        self, rows: DataFrame | None, as_of: int | None
    ) -> tuple[list[list[_BucketRun]], Column]:
        """Return the runs of the buckets that ``rows`` hash to, and a filter on their key ranges."""
        buckets = self._buckets(as_of)
        key = self._bucket_by
        range_filter = lit(True)
        if rows is None or not buckets:
            return list(buckets.values()), range_filter
        key_ranges = rows.groupBy(self._bucket()).agg(F.min(key), F.max(key)).collect()
        if 0 < len(key_ranges) <= MAX_PUSHED_RANGES:
            range_filter = reduce(
                or_, (col(key).between(low, high) for _, low, high in key_ranges)
            )
        return [buckets[bucket] for bucket, *_ in key_ranges], range_filter

    def _merge_full_levels(self, version: int) -> None:
        for level in count():
            runs_to_compact = [
                [run for run in runs if run.level <= level]
                for runs in self._buckets().values()
                if sum(run.level == level for run in runs) >= self._fan_in
            ]
            if not runs_to_compact:
                return
            self._write(self._newest(runs_to_compact), version, f"level{level + 1}")

    def _picked(
        self, buckets: list[list[_BucketRun]], range_filter: Column, keys_df: DataFrame
    ) -> DataFrame:
        def filter_by_keys(rows: DataFrame) -> DataFrame:
            return (
                rows.filter(range_filter)
                .join(keys_df, keys_df.columns, "semi")
                .select(*rows.columns)
            )

        return self._current(buckets, filter_by_keys)

    def _current(
        self, buckets: Collection[list[_BucketRun]], filter_fn: Callable | None = None
    ) -> DataFrame:
        return (
            self._newest(buckets, filter_fn)
            .filter("NOT _removed")
            .drop("_removed", "_version")
        )

    def _scan(self, buckets: Collection[list[_BucketRun]]) -> DataFrame:
        reader = self.folder.spark.read.schema(
            f"{self.schema}, _removed boolean, _version int"
        )
        return reader.parquet(*(run.path for runs in buckets for run in runs))

    def _newest(
        self, buckets: Collection[list[_BucketRun]], filter_fn: Callable | None = None
    ) -> DataFrame:
        rows = filter_fn(self._scan(buckets)) if filter_fn else self._scan(buckets)
        if not self.keys or all(len(runs) <= 1 for runs in buckets):
            return rows
        cores = self.folder.spark.sparkContext.defaultParallelism
        if (n_tasks := self._merge_tasks(buckets)) > cores:
            rows = rows.repartition(n_tasks, *self.keys)
        return self._merged(rows)

    def _merge_tasks(self, buckets: Collection[list[_BucketRun]]) -> int:
        paths = (
            SharedPath(self.folder.spark, run.path) for runs in buckets for run in runs
        )
        return ceil(sum(path.size() for path in paths) / MERGED_BYTES)

    def _merged(self, rows: DataFrame) -> DataFrame:
        value_cols = (name for name in rows.columns if name not in self.keys)
        latest_exprs = (
            max_by(name, self._newest_by).alias(name) for name in value_cols
        )
        return rows.groupBy(*self.keys).agg(*latest_exprs).select(*rows.columns)

    def _buckets(self, as_of: int | None = None) -> dict[int, list[_BucketRun]]:
        """Return each bucket's live runs, excluding those superseded by compaction."""
        buckets = defaultdict(list)
        for version in self.folder.versions():
            if as_of is None or version.number <= as_of:
                for bucket, run in self._listing(version).items():
                    runs = buckets[bucket]
                    while runs and (
                        runs[-1].level < run.level or version.kind == PURGED
                    ):
                        runs.pop()
                    runs.append(run)
            elif version.kind == PURGED:
                raise ValueError(
                    f"Version {as_of} of {self.folder.path} has been purged."
                )
        return buckets

    def _listing(self, version: Version) -> dict[int, _BucketRun]:
        if version not in self._listings:
            level = (
                inf
                if version.kind == PURGED
                else int(version.kind.removeprefix("level"))
            )
            self._listings[version] = {
                int(name.removeprefix("bucket=")): _BucketRun(
                    level, f"{version.path}/{name}"
                )
                for name in SharedPath(self.folder.spark, version.path).names()
                if name.startswith("bucket=")
            }
        return self._listings[version]

    def _write(
        self, rows: DataFrame, version: int, kind: str, replacing: Iterable[int] = ()
    ) -> None:
        """Write and publish ``rows``. Buckets in ``replacing`` get a run even if they are empty."""
        rows = rows.withColumn("bucket", self._bucket())
        if self._bucket_by:
            rows = rows.hint("rebalance", "bucket").sortWithinPartitions(
                "bucket", self._bucket_by
            )
        with self.folder.publishing(version, kind) as path, releasing_shuffles(
            rows.sparkSession
        ):
            self._written.add(path)
            get_writer(rows).partitionBy("bucket").parquet(path)
            for bucket in replacing:
                SharedPath(self.folder.spark, f"{path}/bucket={bucket}/_{kind}").touch()

    def _bucket(self) -> Column:
        if not self._bucket_by:
            return lit(0)
        return pmod(xxhash64(col(self._bucket_by).cast("string")), lit(self._n_buckets))

    @cached_property
    def _n_buckets(self) -> int:
        spark = self.folder.spark
        metadata_path = f"{self.folder.path}/_buckets"
        if not SharedPath(spark, metadata_path).names():
            scaled_buckets = spark.sparkContext.defaultParallelism // CORES_PER_BUCKET
            n_buckets = int(
                spark.conf.get(
                    BUCKETS_SETTING, str(max(scaled_buckets, MIN_DEFAULT_BUCKETS))
                )
            )
            SharedPath(
                spark, f"{metadata_path}/{max(n_buckets, self._min_buckets)}"
            ).touch()
        return int(SharedPath(spark, metadata_path).names()[0])
