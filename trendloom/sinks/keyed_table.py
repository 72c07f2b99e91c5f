"""Versioned tables on plain Parquet with atomic updates.

An update writes new data files and then commits a numbered manifest that lists the table's current
directories. Until the manifest exists, readers see the previous version. A version that is already
committed is skipped, so a streaming job can use its batch id as the version to make retries
idempotent. Only one writer at a time is supported.
"""

import json
from collections.abc import Callable, Iterable
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession

from trendloom.sinks.numbered_files import NumberedFiles
from trendloom.sources.files import OwnedFolder, SharedPath

_BUCKET = "bucket"
_ROWS = "rows"
# Number of recent versions to retain so that in-flight reads can finish.
_RETAINED_VERSIONS = 3


def _referenced_folders(manifest: dict[str, str]) -> set[str]:
    return {
        name
        for folder in manifest.values()
        for name in (folder, folder.partition("/")[0])
    }


class _VersionedTable:
    """Base class for tables where each version's manifest maps buckets or layers to directories."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._schema = schema
        self._root = SharedPath(spark, path)
        self._commits = NumberedFiles(self._root / "_commits")
        self._written: dict[str, OwnedFolder] = {}
        self._recently_used: list[set[str]] = []
        if (self._root / "_versions").exists():
            raise ValueError(
                f"{path} has the table layout of version 0.1; fill a new table"
            )

    @property
    def progress_path(self) -> str:
        """The checkpoint location of the streaming job that maintains the table."""
        return str(self._root / "_progress")

    def _latest(self) -> tuple[int, dict[str, str]]:
        """Return the latest committed version (-1 if there is none) and its manifest."""
        version = next(self._commits.newest_first(), -1)
        return version, json.loads(self._commits.read(version)) if version >= 0 else {}

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        paths = [str(self._root / folder) for folder in folders]
        return self._spark.read.schema(self._schema).parquet(*paths)

    def has_version(self, version: int) -> bool:
        """Return whether this version or a later one is committed."""
        return self._latest()[0] >= version

    def unused_folders(self) -> list[str]:
        """List orphaned directories that no retained version references.

        They can be deleted while no writer is running. A writer cleans up only its own output, so
        each run can leave a few behind.
        """
        recent_versions = islice(self._commits.newest_first(), _RETAINED_VERSIONS)
        referenced = set().union(
            *(
                _referenced_folders(json.loads(self._commits.read(v)))
                for v in recent_versions
            )
        )
        names = [name for name in self._root.names() if name.startswith(_ROWS)]
        for name in referenced.intersection(names):
            children = (self._root / name).names()
            names += [
                f"{name}/{child}" for child in children if child.startswith(_BUCKET)
            ]
        return [str(self._root / name) for name in names if name not in referenced]

    def _commit(
        self, version: int, manifest: dict[str, str], output_dir: OwnedFolder
    ) -> None:
        self._commits.add(version, json.dumps(manifest))
        self._written[output_dir.name] = output_dir
        for folder in manifest.values():
            if folder.startswith(f"{output_dir.name}/"):
                self._written[folder] = output_dir / folder.partition("/")[2]
        self._recently_used = [*self._recently_used, _referenced_folders(manifest)][
            -_RETAINED_VERSIONS:
        ]
        self.remove_superseded(_RETAINED_VERSIONS)

    def remove_superseded(self, n_retained: int = 1) -> None:
        """Delete this instance's directories that the last `n_retained` versions do not reference."""
        referenced = set().union(*self._recently_used[-n_retained:])
        for name in self._written.keys() - referenced:
            self._written.pop(name).remove()


class KeyedTable(_VersionedTable):
    """A copy-on-write table partitioned into buckets, such as days.

    An update rewrites the affected buckets. This suits updates that are limited to a few buckets,
    and rows that must be physically deleted.
    """

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """Read the latest version, optionally restricted to `buckets`."""
        manifest = self._latest()[1]
        bucket_names = (
            manifest.keys() if buckets is None else manifest.keys() & map(str, buckets)
        )
        return self._scan(manifest[name] for name in bucket_names)

    def replace(self, df: DataFrame, version: int) -> None:
        """Overwrite the entire table with `df`, stored as a single bucket."""
        if self.has_version(version):
            return
        output_dir = OwnedFolder.under(self._root, _ROWS)
        df.write.parquet(str(output_dir))
        self._commit(version, {"0": output_dir.name}, output_dir)

    def rewrite(
        self,
        buckets: Iterable[int],
        df: DataFrame,
        bucket_expr: Column,
        version: int | None = None,
    ) -> None:
        """Overwrite `buckets` with `df`. Any rows outside `buckets` must belong to new buckets.

        `bucket_expr` must derive an integer from the key, the same way in every update. `version`
        defaults to the next version.
        """
        latest_version, manifest = self._latest()
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            return
        output_dir = OwnedFolder.under(self._root, _ROWS)
        bucketed = df.withColumn(_BUCKET, bucket_expr).hint("rebalance", _BUCKET)
        bucketed.write.partitionBy(_BUCKET).parquet(str(output_dir))
        for bucket_id in buckets:
            manifest.pop(str(bucket_id), None)
        for name in output_dir.names():
            if name.startswith(f"{_BUCKET}="):
                manifest[name.partition("=")[2]] = f"{output_dir.name}/{name}"
        self._commit(version, manifest, output_dir)

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        bucket_expr: Column,
        version: int | None = None,
    ) -> None:
        """Rewrite the buckets affected by `changes` with `merge_fn(existing_rows, changes)`."""
        latest_version, manifest = self._latest()
        if version is not None and version <= latest_version:
            return
        try:
            affected_buckets = (
                get_affected_buckets(changes.persist(), bucket_expr) if manifest else []
            )
            self.rewrite(
                affected_buckets,
                merge_fn(self.read(affected_buckets), changes),
                bucket_expr,
                version,
            )
        finally:
            changes.unpersist()


def get_affected_buckets(df: DataFrame, bucket_expr: Column) -> list[int]:
    """Return the distinct bucket ids of the rows in `df`."""
    return [row[0] for row in df.select(bucket_expr).distinct().collect()]


class MergeOnReadTable(_VersionedTable):
    """A table with one row per key, stored as delta layers that `reduce_fn` merges on read.

    `reduce_fn` reduces rows to one per key and must be associative and commutative. An update
    writes only the changed keys, however they are distributed. When `fan_in` layers hold the same
    number of updates they are compacted into one, so after n updates the table has O(log n) layers
    and each row has been rewritten O(log n) times.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        reduce_fn: Callable[[DataFrame], DataFrame],
        fan_in: int = 8,
    ):
        if fan_in < 2:
            raise ValueError("at least two layers must be folded at a time")
        super().__init__(spark, path, schema)
        self._fold = reduce_fn
        self._fan_in = fan_in

    def read(self) -> DataFrame:
        """Read the latest version, merging its layers into one row per key."""
        layers = self._scan(self._latest()[1].values())
        return self._fold(layers).select(layers.columns)

    def add(self, changes: DataFrame, version: int) -> None:
        """Write `changes` as a new layer, compacting full levels as needed."""
        latest_version, manifest = self._latest()
        if version <= latest_version:
            return
        # Layers are named `level.slot`. A full level is compacted into the next, which can cascade.
        level, slots = 0, range(1, self._fan_in)
        while f"{level}.{slots[-1]}" in manifest:
            layers_to_compact = [manifest.pop(f"{level}.{slot}") for slot in slots]
            changes, level = (
                changes.unionByName(self._scan(layers_to_compact)),
                level + 1,
            )
        free_slot = next(
            name for slot in slots if (name := f"{level}.{slot}") not in manifest
        )
        output_dir = OwnedFolder.under(self._root, _ROWS)
        self._fold(changes).write.parquet(str(output_dir))
        self._commit(version, manifest | {free_slot: output_dir.name}, output_dir)
