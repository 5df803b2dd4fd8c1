"""Versioned Parquet tables with partition-level copy-on-write updates.

Overwriting a partition in place loses data if the job fails mid-write. Instead, each update writes
the affected partitions to a new directory, then commits a small manifest mapping each partition to
its location. Readers see the previous version until the manifest is committed.
"""

import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from itertools import compress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridcast import schemas
from gridcast.concurrency import map_concurrently
from gridcast.sources.records import RecordFolder, list_names, remove_folder
from gridcast.sources.scratch import checkpoint_and_measure
from gridcast.sources.tables import conform_to_schema, empty_frame, small_frame

_PART = "part"
# When partitions share files, these columns record each row's partition and write directory.
_ORIGIN = schemas.columns(_partition=schemas.STRING, _folder=schemas.STRING)
MONTH_PREFIX = len("yyyy-mm")

# Takes the affected partitions' existing rows and incoming changes; returns their new contents.
Combine = Callable[[DataFrame, DataFrame], DataFrame]


def by_period(time_col: str, period: str) -> Column:
    """Return a partition key: the start of a time's ``hour``, ``day``, ``week`` or ``month``.

    Each partition is written to separate files, so use the shortest period that still fills a file.
    """
    match period:
        case "hour":
            return F.concat_ws(
                "T", F.to_date(time_col), F.format_string("%02d", F.hour(time_col))
            )
        case "day":
            return F.to_date(time_col)
        case "week" | "month":
            return F.trunc(F.to_date(time_col), period)
    raise ValueError(f"period must be hour, day, week or month, not {period!r}")


@dataclass(frozen=True)
class UnitLayout:
    """Partitioning by period and unit hash bucket, with keys like ``2024-04-09_3``.

    A late-arriving row rewrites only one bucket of one period. Partitions of the same month share
    files when written together, so a bulk load does not create thousands of small files. A table's
    layout must not change after creation.
    """

    period: str = "day"
    buckets: int = 16

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64("gtp"), F.lit(self.buckets))

    def table(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        time_col: str,
        bucket: Column | None = None,
    ) -> "UpsertTable":
        """Return a table with this layout. ``bucket`` is required if there is no ``gtp`` column."""
        return UpsertTable(
            spark, path, schema, self.partition(time_col, bucket), MONTH_PREFIX
        )

    def partition(self, time_col: str, bucket: Column | None = None) -> Column:
        bucket = self.bucket() if bucket is None else bucket
        return F.concat_ws("_", by_period(time_col, self.period), bucket)


@dataclass(frozen=True)
class Version:
    """A table snapshot: each partition's directory and the last applied offset of each input."""

    number: int = 0
    folders: dict[str, str] = field(default_factory=dict)
    progress: dict[str, int] = field(default_factory=dict)

    def changed_since(self, earlier: "Version") -> set[str]:
        """Return the partitions written or emptied since an earlier version."""
        return {part for part, _ in self.folders.items() ^ earlier.folders.items()}


class UpsertTable:
    """A single-writer table whose merge cost is proportional to the affected partitions.

    ``partition_expr`` must depend only on a row's key and have low cardinality, such as periods or
    small integers. With ``shared_prefix``, partitions whose keys share a prefix of that length are
    stored in the same files within a write, sorted by partition to allow data skipping.

    Merges never delete files; ``unused_folders`` lists what a retention job can remove.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_expr: Column,
        shared_prefix: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._partition = partition_expr.cast("string")
        self._shared_prefix = shared_prefix
        self._own_folders: set[str] = set()
        self._versions = RecordFolder(spark, f"{path}/versions")
        self._newest = max(map(int, self._versions.names()), default=0)

    def version(self, number: int | None = None) -> Version:
        """Return the given version, defaulting to the latest. Version 0 is the empty table."""
        if number is None:
            number = self._newest
            while str(number + 1) in self._versions:
                number += 1
            self._newest = number
        return Version(**self._versions.get(str(number))) if number else Version()

    def read(
        self, partitions: Collection[str] | None = None, version: Version | None = None
    ) -> DataFrame:
        """Read a snapshot of the table or selected partitions, unaffected by later commits."""
        folders = (version or self.version()).folders
        selected = folders.keys() if partitions is None else folders.keys() & partitions
        locations = {part: folders[part] for part in selected}
        if not locations:
            return empty_frame(self.spark, self.schema)
        paths = sorted(
            {self._partition_path(folder, part) for part, folder in locations.items()}
        )
        if not self._shared_prefix:
            return self.spark.read.schema(self.schema).parquet(*paths)
        df = self.spark.read.schema(StructType([*self.schema, *_ORIGIN])).parquet(
            *paths
        )
        df = df.filter(F.col("_partition").between(min(locations), max(locations)))
        # Small enough to broadcast: one row per partition, like the version manifest.
        entries = (
            dict(zip(_ORIGIN.names, entry, strict=True)) for entry in locations.items()
        )
        manifest_df = F.broadcast(small_frame(self.spark, entries, _ORIGIN))
        return df.join(manifest_df, _ORIGIN.names, "left_semi").drop(*_ORIGIN.names)

    def merge(
        self,
        changes_df: DataFrame,
        combine: Combine,
        progress: Mapping[str, int] | None = None,
        is_laid_out: bool = False,
    ) -> None:
        """Rewrite the partitions affected by ``changes_df`` as ``combine(existing, changes_df)``.

        ``progress`` is committed atomically with the rows, so after a restart the caller can tell
        whether its changes were applied. ``changes_df`` is evaluated once, unless the table is
        empty and ``combine`` runs an action on it. Set ``is_laid_out`` to skip the final shuffle
        when the result already has well-sized tasks that each cover few table partitions.
        """
        base = self.version()
        affected_partitions = set()
        if base.folders:
            partition_keys = F.array_join(F.collect_set(self._partition), " ")
            changes_df, metrics = checkpoint_and_measure(
                changes_df, names=partition_keys
            )
            affected_partitions = set(metrics["names"].split())
        merged_df = combine(self.read(affected_partitions, base), changes_df)
        self._publish(base, affected_partitions, merged_df, progress, is_laid_out)

    def upsert(
        self,
        changes_df: DataFrame,
        keys: Sequence[str],
        progress: Mapping[str, int] | None = None,
    ) -> None:
        """Insert rows with new keys and replace existing rows with matching keys."""

        def replace_by_key(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
            return existing_df.join(incoming_df, list(keys), "left_anti").unionByName(
                incoming_df
            )

        self.merge(conform_to_schema(changes_df, self.schema), replace_by_key, progress)

    def replace(
        self,
        partitions: Collection[str],
        rows: DataFrame,
        progress: Mapping[str, int] | None = None,
    ) -> None:
        """Overwrite the given partitions with ``rows``."""
        self._publish(self.version(), partitions, rows, progress)

    def revise(
        self,
        partitions: Collection[str],
        transform: Callable[[str, DataFrame], DataFrame],
    ) -> None:
        """Rewrite each given partition as ``transform(name, existing)`` in one atomic commit.

        Rows must stay in their partition, so that writing needs neither a shuffle nor a sort.
        """
        if self._shared_prefix:
            raise ValueError(
                "partitions that share files cannot be rewritten one by one"
            )
        base, folder = self.version(), uuid.uuid4().hex
        self._own_folders.add(folder)

        def rewrite_partition(part: str) -> bool:
            path = self._partition_path(folder, part)
            conform_to_schema(
                transform(part, self.read({part}, base)), self.schema
            ).write.parquet(path)
            return not self.spark.read.schema(self.schema).parquet(path).isEmpty()

        names = sorted(partitions)
        nonempty = compress(
            names, map_concurrently(self.spark, rewrite_partition, names)
        )
        retained = {
            part: name for part, name in base.folders.items() if part not in partitions
        }
        version = Version(
            base.number + 1, retained | dict.fromkeys(nonempty, folder), base.progress
        )
        self._versions.put(str(version.number), asdict(version))

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted directories not referenced by the current version."""
        return self._unused_in(list_names(self.spark, f"{self.path}/data"))

    def free_own_space(self) -> None:
        """Delete unreferenced directories this instance wrote. May invalidate earlier reads."""
        for path in self._unused_in(self._own_folders):
            remove_folder(self.spark, path)

    def _unused_in(self, folders: Collection[str]) -> list[str]:
        active = {
            self._partition_path(name, part)
            for part, name in self.version().folders.items()
        }
        written_paths = (
            self._partition_path(folder, part)
            for folder in folders
            for part in self._partitions_in(folder)
        )
        return [path for path in written_paths if path not in active]

    def _partition_path(self, folder: str, part: str) -> str:
        return f"{self.path}/data/{folder}/{_PART}={part[: self._shared_prefix]}"

    def _partitions_in(self, folder: str) -> list[str]:
        names = list_names(self.spark, f"{self.path}/data/{folder}")
        return [
            name.removeprefix(f"{_PART}=")
            for name in names
            if name.startswith(f"{_PART}=")
        ]

    def _write(self, rows: DataFrame, folder: str, is_laid_out: bool) -> list[str]:
        """Write rows to a new directory and return the keys of the partitions written."""

        def rebalance_if_needed(df: DataFrame) -> DataFrame:
            return df if is_laid_out else df.hint("rebalance", _PART)

        path = f"{self.path}/data/{folder}"
        self._own_folders.add(folder)
        if not self._shared_prefix:
            keyed_df = rebalance_if_needed(rows.withColumn(_PART, self._partition))
            keyed_df.write.partitionBy(_PART).parquet(path)
            return self._partitions_in(folder)
        tagged_df = rows.withColumns(
            {"_partition": self._partition, "_folder": F.lit(folder)}
        )
        keyed_df = tagged_df.withColumn(
            _PART, F.substring("_partition", 1, self._shared_prefix)
        )
        sorted_df = rebalance_if_needed(keyed_df).sortWithinPartitions(
            _PART, "_partition"
        )
        sorted_df.write.partitionBy(_PART).parquet(path)
        written_df = (
            self.spark.read.schema(_ORIGIN)
            .parquet(path)
            .select("_partition")
            .distinct()
        )
        return written_df.toArrow()["_partition"].to_pylist()

    def _publish(
        self,
        base: Version,
        replaced: Collection[str],
        rows: DataFrame,
        progress: Mapping[str, int] | None,
        is_laid_out: bool = False,
    ) -> None:
        folder = uuid.uuid4().hex
        partition_keys = self._write(
            conform_to_schema(rows, self.schema), folder, is_laid_out
        )
        added = dict.fromkeys(partition_keys, folder)
        retained = {
            part: name for part, name in base.folders.items() if part not in replaced
        }
        if overlap := sorted(added.keys() & retained.keys()):
            raise ValueError(
                f"rows fall into stored partitions that were not rewritten: {overlap}"
            )
        version = Version(
            base.number + 1, retained | added, {**base.progress, **(progress or {})}
        )
        self._versions.put(str(version.number), asdict(version))
