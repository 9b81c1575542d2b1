"""Versioned Parquet tables that support updates without rewriting files in place."""

from __future__ import annotations

import itertools
import json
import uuid
import zlib
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fogtrail.scaling.distribution import top_per_group
from fogtrail.scaling.limits import Limits
from fogtrail.scaling.scratch import materialize
from fogtrail.sources import folders

COMMIT_MARKER = "_COMMITTED"

# Maps each partition to the versions containing its data: a base snapshot followed by deltas.
Layout = dict[str, list[int]]


@dataclass(frozen=True)
class RangePartitioner:
    """Range-partitions a mostly increasing column, such as a timestamp, adapting to its scale and growth rate.

    The last range is open. Once full, it is closed at the maximum stored value, so no row changes partition.

    Attributes:
        ends: Inclusive upper bound of each closed range.
        highest: Maximum value stored so far, if any.
        n_open: Number of rows written to the open range.
    """

    ends: Sequence[int] = ()
    highest: int | None = None
    n_open: int = 0

    def number(self, column: str, low: int = 0, high: int | None = None) -> str:
        """Build SQL that finds a value's range index by binary search."""
        high = len(self.ends) if high is None else high
        if low == high:
            return str(low)
        mid = (low + high) // 2
        lower_sql = self.number(column, low, mid)
        upper_sql = self.number(column, mid + 1, high)
        return f"IF({column} <= {self.ends[mid]}L, {lower_sql}, {upper_sql})"

    def may_hold(self, column: str) -> str:
        return "false" if self.highest is None else f"{column} <= {self.highest}L"

    def after(
        self, highest: int | None, n_added: int, range_rows: int
    ) -> RangePartitioner:
        """Return the partitioner after a write with maximum ``highest`` adds ``n_added`` rows to the open range."""
        highest = max(
            (value for value in (self.highest, highest) if value is not None),
            default=None,
        )
        if self.n_open + n_added >= range_rows:
            return RangePartitioner([*self.ends, highest], highest)
        return RangePartitioner(self.ends, highest, self.n_open + n_added)


class VersionedTable:
    """A single-writer, merge-on-read table whose versions store only the changed rows of affected partitions.

    Each write attempt uses its own directory and is committed only once its marker file exists. Interrupted
    writes are therefore invisible, and writing an existing version is a no-op, so replays are idempotent.
    Files are never deleted; a retention policy can remove directories the latest marker does not reference.

    Args:
        schema: Table schema as a DDL string.
        key: Non-null primary key columns used by :meth:`upsert`.
        max_deltas: Maximum number of deltas a partition can accumulate before compaction. Thresholds are
            staggered from half this value upward, so that no single version compacts every partition.
        period: Date key column to partition by value.
        hashed: ``bigint`` key column to hash-partition into ``store_buckets`` buckets.
        ranged: ``bigint`` key column that :class:`RangePartitioner` splits every ``range_rows`` rows per bucket.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        max_deltas: int = 16,
        period: str | None = None,
        hashed: str | None = None,
        ranged: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.max_deltas = max_deltas
        self._folders: dict[int, str] = {}
        for marker_path in folders.glob_paths(spark, f"{path}/*/{COMMIT_MARKER}"):
            version_dir = marker_path.removesuffix(f"/{COMMIT_MARKER}")
            self._folders[int(version_dir.rpartition("/")[2].partition("-")[0])] = (
                version_dir
            )
        latest_commit = self._marker(self.versions[-1]) if self._folders else {}
        self._n_buckets = (
            latest_commit.get("n_buckets") or Limits.of(spark).store_buckets
        )
        self._period, self._hashed = period, hashed
        # Range partitioning stays disabled for tables that were created without it.
        self._ranged = (
            ranged if "ranges" in latest_commit or not latest_commit else None
        )
        self._ranges = RangePartitioner(**latest_commit.get("ranges", {}))

    @property
    def versions(self) -> list[int]:
        return list(self._folders)

    @property
    def _parts(self) -> dict[str, Column]:
        partition_exprs = {
            self._period: f"unix_date({self._period})",
            self._hashed: f"pmod(xxhash64(bigint({self._hashed})), {self._n_buckets})",
            self._ranged: self._ranges.number(self._ranged),
        }
        return {
            column: F.expr(f"string({sql})")
            for column, sql in partition_exprs.items()
            if column
        }

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the snapshot preceding version ``before``.

        If ``only`` is given, semi-join on its columns and prune partitions that cannot contain a match.
        """
        layout, partition_exprs = self._layout(before), self._parts
        if only is not None and layout and partition_exprs.keys() & set(only.columns):
            mask = [column in only.columns for column in partition_exprs]
            lookup_df = (
                only.where(self._ranges.may_hold(self._ranged))
                if self._ranged in only.columns
                else only
            )
            partition_keys = set(
                lookup_df.select(*itertools.compress(partition_exprs.values(), mask))
                .distinct()
                .collect()
            )
            partitions = (
                name
                for name in layout
                if tuple(itertools.compress(name.split("_")[1:], mask))
                in partition_keys
            )
            layout = {name: layout[name] for name in partitions}
        return self._rows(layout, only)

    def written_at(self, version: int) -> DataFrame:
        """Read a single version written by :meth:`replace`."""
        return self._load([self._folders[version]], self.schema)

    def history(self) -> DataFrame:
        """Read the union of all versions, for tables written with :meth:`replace` as an append-only log."""
        return self._load(self._folders.values(), self.schema)

    def note(self, version: int) -> dict[str, Any]:
        return self._marker(version)["note"]

    def replace(self, version: int, df: DataFrame, **metadata: Any) -> None:
        """Replace the table's contents with ``df`` and store ``metadata`` with the version."""
        if self._is_new(version):
            self._write(version, df, {}, metadata)

    def upsert(
        self,
        version: int,
        df: DataFrame,
        replaces: DataFrame | None = None,
        **metadata: Any,
    ) -> None:
        """Upsert ``df`` by key, and delete rows whose key is in ``replaces`` but not in ``df``."""
        if not self._is_new(version):
            return
        changes_df = df.withColumn("is_deleted", F.lit(False))
        layout = self._layout(None)
        if replaces is not None and layout:
            deleted_df = replaces.select(*self.key).join(df, self.key, "left_anti")
            changes_df = changes_df.unionByName(
                deleted_df.withColumn("is_deleted", F.lit(True)),
                allowMissingColumns=True,
            )
        if compactable := [
            name
            for name, versions in layout.items()
            if len(versions) > self._patience(name)
        ]:
            changes_df = materialize(changes_df)
            needs_compaction = self._partition().isin(compactable)
            to_compact = (
                changes_df.where(needs_compaction)
                .select(self._partition())
                .distinct()
                .collect()
            )
            unchanged_df = self._rows(
                {name: layout.pop(name) for (name,) in to_compact}
            ).join(changes_df, self.key, "left_anti")
            changes_df = changes_df.where(
                ~(needs_compaction & F.col("is_deleted"))
            ).unionByName(unchanged_df, allowMissingColumns=True)
        self._write(
            version,
            changes_df.selectExpr("*", f"{version}L AS version"),
            layout,
            metadata,
        )

    def _is_new(self, version: int) -> bool:
        if version not in self.versions and version < max(self.versions, default=0):
            raise ValueError(
                f"version {version} of {self.path} comes too late; versions must ascend from 0"
            )
        return version not in self.versions

    def _patience(self, partition: str) -> int:
        return self.max_deltas - zlib.crc32(partition.encode()) % max(
            self.max_deltas // 2, 1
        )

    def _partition(self) -> Column:
        return F.concat_ws("_", F.lit("p"), *self._parts.values())

    def _write(
        self, version: int, df: DataFrame, layout: Layout, metadata: dict[str, Any]
    ) -> None:
        version_dir = f"{self.path}/{version:019d}-{uuid.uuid4().hex}"
        df = df.withColumn("part", self._partition())
        df = df.hint("rebalance", "part") if self._parts or layout else df
        observation = Observation()
        if self._ranged:
            in_open_range = F.expr(
                f"{self._ranges.number(self._ranged)} = {len(self._ranges.ends)}"
            )
            df = df.observe(
                observation,
                F.max(self._ranged).alias("highest"),
                F.count_if(in_open_range).alias("n_added"),
            )
        df.write.partitionBy("part").parquet(version_dir)
        partition_dirs = folders.glob_paths(self.spark, f"{version_dir}/part=*")
        for partition_dir in partition_dirs:
            layout.setdefault(partition_dir.rpartition("=")[2], []).append(version)
        commit = {"note": metadata, "layout": layout, "n_buckets": self._n_buckets}
        partitioner = self._ranges
        if self._ranged:
            if partition_dirs:
                partitioner = partitioner.after(
                    **observation.get,
                    range_rows=self._n_buckets * Limits.of(self.spark).range_rows,
                )
            commit["ranges"] = asdict(partitioner)
        folders.publish_text(
            self.spark, f"{version_dir}/{COMMIT_MARKER}", json.dumps(commit)
        )
        self._folders[version], self._ranges = version_dir, partitioner

    def _marker(self, version: int) -> dict[str, Any]:
        return json.loads(
            folders.read_text(self.spark, f"{self._folders[version]}/{COMMIT_MARKER}")
        )

    def _layout(self, before: int | None) -> Layout:
        versions = [
            version for version in self.versions if before is None or version < before
        ]
        return self._marker(versions[-1])["layout"] if versions else {}

    def _load(self, paths: Iterable[str], schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _rows(self, layout: Layout, only: DataFrame | None = None) -> DataFrame:
        def load_versions(version_slice: slice) -> DataFrame:
            paths = [
                f"{self._folders[v]}/part={name}"
                for name, versions in layout.items()
                for v in versions[version_slice]
            ]
            df = self._load(paths, f"{self.schema}, version bigint, is_deleted boolean")
            return (
                df
                if only is None
                else df.join(only, only.columns, "left_semi").select(df.columns)
            )

        df, max_versions = load_versions(slice(1)), max(
            map(len, layout.values()), default=0
        )
        if max_versions > 1:
            changes_df = load_versions(slice(1, None))
            latest_df = (
                top_per_group(changes_df, self.key, [F.desc("version")], 1).drop(
                    "place"
                )
                if max_versions > 2
                else changes_df
            )
            df = latest_df.unionByName(df.join(changes_df, self.key, "left_anti"))
        df = df.where("is_deleted IS NOT true").drop("version", "is_deleted")
        return df if max_versions else df.limit(0)
