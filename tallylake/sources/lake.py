"""Parquet tables under a common root, and the write modes that jobs use on them.

Each table has a single writer at a time. Spark's commit protocol makes all writes tolerant of executor
loss, and every write except `append` is idempotent, so it can be retried after an application failure.
Existing rows are never deleted until their replacements have been fully written.
"""

import re
import secrets
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallylake.operators.key_filter import prefilter_by_keys, split_by_keys
from tallylake.operators.layout import repartition_for_write
from tallylake.operators.ranking import latest_per_key
from tallylake.operators.reshape import is_in_null_safe, union_all, semi_join, anti_join
from tallylake.sources.filesystem import PARQUET_OPTIONS, Location
from tallylake.sources.scratch import new_scratch_folder, stage

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Keep microsecond precision: `to_json` truncates timestamps to milliseconds by default.
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyyMMdd HHmmss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyyMMdd HHmmss.SSSSSS",
}
# Marker files next to the staged rows, recording whether a partition or full-table overwrite is pending.
_PARTITIONS_DUE = "_REPLACE_PARTITIONS"
_TABLE_DUE = "_REPLACE_TABLE"
# The partitions have been overwritten, but the large staged files still need to be moved into them.
_PENDING_MOVE_MARKER = "_MOVE_FILES"
_LARGE_FILE_BYTES = 1 << 20


@dataclass(frozen=True)
class TableSpec:
    """A table definition.

    Attributes:
        name: The qualified name, `area.table`, which also determines the directory.
        columns: The schema as DDL. Writes are cast to it, and reads never infer a schema.
        partition_by: The partition columns.
        restricted: Whether the table contains unmasked customer IDs and is stored in the restricted area.
        versioned: Whether the table is part of the warehouse, whose builds are published atomically.
    """

    name: str
    columns: str
    partition_by: tuple[str, ...] = ()
    restricted: bool = False
    versioned: bool = False

    @property
    def short_name(self) -> str:
        """The table name without its area prefix."""
        return self.name.partition(".")[2]


class Table:
    """A table spec bound to a storage path. Reads return no rows until the first write."""

    def __init__(self, spark: SparkSession, spec: TableSpec, path: str):
        self.spark = spark
        self.spec = spec
        self.path = path
        self.schema = StructType.fromDDL(spec.columns)
        self.swap_path = f"{path}.swap"

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return Location(self.spark, self.path).exists()

    def read(self) -> DataFrame:
        """Read the full table, with columns in schema order."""
        if self._mark(_TABLE_DUE).exists():
            return self._prepared_rows()
        existing_df = self._scan([self.path] if self.exists() else [])
        if self._mark(_PENDING_MOVE_MARKER).exists() and (
            pending_files := self._saved_files()[1]
        ):
            return existing_df.unionByName(self._prepared_rows(pending_files))
        return existing_df

    def read_partitions(self, values: Iterable) -> DataFrame:
        """Read the given partitions without listing the other partition directories."""
        return self._scan(self.folders_of(values))

    def no_rows(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return self.spark.createDataFrame([], self.schema).limit(0)

    def folders_of(self, values: Iterable) -> list[str]:
        """Return the directories for the given partition values, skipping any that do not exist."""
        root = Location(self.spark, self.path)
        return [
            f"{self.path}/{name}"
            for name in map(self._folder_name, values)
            if root.holds(name)
        ]

    def partitions_of(self, df: DataFrame) -> list:
        """Return the distinct values of the top-level partition column in `df`."""
        return [
            row[0] for row in df.select(self.spec.partition_by[0]).distinct().collect()
        ]

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the full table and read it back. After a failure, readers see all old rows or all new ones."""
        self.recover()
        if not self.exists():
            return self.overwrite(df)
        self._prepare_swap(df, _TABLE_DUE)
        self.recover()
        return self.read()

    def overwrite(self, df: DataFrame, clustered: bool = False) -> DataFrame:
        """Overwrite the table without staging. Writes half as much as `replace`; use when the old rows are disposable.

        Set `clustered` to skip the shuffle when each task already holds only a few table partitions.
        """
        for marker in map(
            self._mark, (_TABLE_DUE, _PARTITIONS_DUE, _PENDING_MOVE_MARKER)
        ):
            if marker.exists():
                marker.rename_to("_ABANDONED")
        self._write_whole(df, clustered)
        return self.read()

    def replace_partitions(self, df: DataFrame, clustered: bool = False) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        self._writer(df, clustered).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).save()

    def replace_partition(self, value: object, df: DataFrame) -> DataFrame:
        """Overwrite one partition and read it back. `df` may be empty and may omit the partition column."""
        self.replace_named(
            [value],
            df.withColumn(self.spec.partition_by[0], F.lit(value)),
            clustered=True,
        )
        return self.read_partitions([value])

    def replace_named(
        self, values: Iterable, df: DataFrame, clustered: bool = False
    ) -> None:
        """Overwrite the given partitions, truncating any that receive no rows. All rows must belong to them."""
        files_before = {
            folder: Location(self.spark, folder).names()
            for folder in self.folders_of(values)
        }
        self.replace_partitions(df, clustered)
        for folder, file_names in files_before.items():
            if Location(self.spark, folder).names() == file_names:
                self.no_rows().drop(*self.spec.partition_by).write.parquet(
                    folder, mode="overwrite"
                )

    def append(self, df: DataFrame, clustered: bool = False) -> None:
        """Append rows as new files."""
        # Randomise the attempt ID: Hadoop commits all finished tasks under an ID, including those left by a killed job.
        attempt_options = {
            "mapreduce.job.application.attempt.id": 1 + secrets.randbits(30)
        }
        self._writer(df, clustered).options(**attempt_options).mode("append").save()

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> list:
        """Append the rows whose key is not yet in the table, and return all partition values in the input.

        Rows that share a key must be exact duplicates. They then share a partition, so only that one is scanned.
        """
        input_partitions = self.partitions_of(df)
        if input_partitions:
            self.append(
                anti_join(
                    df.to(self.schema).distinct(),
                    self.read_partitions(input_partitions),
                    keys,
                )
            )
        return input_partitions

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> list:
        """Insert or update rows by key, and return all partition values in the input.

        A partition is rewritten only if an existing key in it is updated. Otherwise new keys are appended, and
        a batch with no changes writes nothing. Hashes identify the partitions that receive only new keys or
        only unchanged rows, so full rows are compared only in the remaining partitions.
        """
        self.recover()
        df = stage(df.to(self.schema), "upsert")
        input_partitions = self.partitions_of(df)
        partition_col = self.spec.partition_by[0]
        folders = self.folders_of(input_partitions)
        existing_df, insert_dfs = self._scan(folders), []
        overlapping_partitions = (
            self._partitions_sharing_keys(df, existing_df, keys) if folders else []
        )
        if overlapping_partitions and (
            changed_partitions := self._partitions_lacking_rows(
                df, overlapping_partitions
            )
        ):
            incoming_df = df.filter(is_in_null_safe(partition_col, changed_partitions))
            matched_df = stage(
                semi_join(
                    prefilter_by_keys(existing_df, incoming_df, keys), incoming_df, keys
                ),
                "known",
            )
            updated_partitions = self.partitions_of(
                semi_join(matched_df, incoming_df.exceptAll(matched_df), keys)
            )
            needs_rewrite = is_in_null_safe(partition_col, updated_partitions)
            if updated_partitions:
                self.merge(df.filter(needs_rewrite), keys)
            df = df.filter(~needs_rewrite)
            unmatched_df = anti_join(
                incoming_df.filter(~needs_rewrite), matched_df, keys
            )
            insert_dfs.append(unmatched_df.hint("rebalance", *self.spec.partition_by))
        if len(overlapping_partitions) < len(input_partitions):
            insert_only_df = df.filter(
                ~is_in_null_safe(partition_col, overlapping_partitions)
            )
            insert_dfs.append(
                repartition_for_write(insert_only_df, self.spec.partition_by, keys)
            )
        if insert_dfs:
            self.append(union_all(insert_dfs), clustered=True)
        return input_partitions

    def merge(
        self, changes_df: DataFrame, keys: Sequence[str], newest_by: Sequence[str] = ()
    ) -> None:
        """Merge changes into the table by key, rewriting the affected partitions.

        `changes_df` must contain every row for each of its keys, and a key must not move between partitions.
        With `newest_by`, existing and incoming rows are deduplicated to the latest row per key by those columns.
        Without it, existing rows that cannot match a change are written once and not shuffled.
        """
        self.recover()
        changes_df = changes_df.to(self.schema).persist()
        try:
            input_partitions = self.partitions_of(changes_df)
            if folders := self.folders_of(input_partitions):
                existing_df = self._scan(folders)
                if newest_by:
                    merged_df = latest_per_key(
                        existing_df.unionByName(changes_df), keys, newest_by
                    )
                else:
                    candidates_df, unaffected_df = split_by_keys(
                        existing_df, changes_df, keys
                    )
                    updated_df = anti_join(candidates_df, changes_df, keys).unionByName(
                        changes_df
                    )
                    merged_df = unaffected_df.unionByName(
                        updated_df.hint("rebalance", *self.spec.partition_by)
                    )
                self._prepare_swap(merged_df, _PARTITIONS_DUE, clustered=not newest_by)
            elif input_partitions:
                self.replace_partitions(changes_df)
        finally:
            changes_df.unpersist()
        self.recover()

    def swap_in(self, df: DataFrame) -> list:
        """Run a recoverable `replace_partitions`, for jobs that cannot tell which partitions a failed run wrote.

        As in `merge`, the rows are fully staged before any existing partition is modified. If the application
        fails after that, `recover` completes the swap. Returns the partition values that were written.
        """
        self.recover()
        self._prepare_swap(df, _PARTITIONS_DUE)
        self.recover()
        return self.partitions_of(self._prepared_rows())

    def recover(self) -> None:
        """Complete any pending swap staged by the last `replace`, `merge` or `swap_in`."""
        if (marker := self._mark(_PARTITIONS_DUE)).exists():
            to_copy, to_move = self._saved_files()
            self.replace_partitions(self._prepared_rows(to_copy if to_move else ()))
            marker.rename_to(_PENDING_MOVE_MARKER if to_move else "_APPLIED")
        if (marker := self._mark(_PENDING_MOVE_MARKER)).exists():
            for file in self._saved_files()[1]:
                Location(self.spark, f"{self.swap_path}/{file}").move_to(
                    Location(self.spark, f"{self.path}/{file}")
                )
            marker.rename_to("_APPLIED")
        if (marker := self._mark(_TABLE_DUE)).exists():
            self._write_whole(self._prepared_rows())
            marker.rename_to("_APPLIED")

    def _partitions_sharing_keys(
        self, df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
    ) -> list:
        """Return the partitions of `df` with keys that may already exist. Hash collisions only add false positives."""
        key_hash = F.xxhash64(*keys).alias("_hash")
        incoming_df = df.select(self.spec.partition_by[0], key_hash)
        return self.partitions_of(
            incoming_df.join(
                existing_df.select(key_hash).hint("merge"), "_hash", "left_semi"
            )
        )

    def _partitions_lacking_rows(self, df: DataFrame, values: Sequence) -> list:
        """Return the partitions in `values` for which `df` has new or changed rows, compared by SHA-256 row hash."""
        partition_col = self.spec.partition_by[0]
        digest = F.unhex(
            F.sha2(
                F.to_json(F.struct(*self.schema.names), _TIMESTAMP_FORMAT_OPTIONS), 256
            )
        ).alias("_digest")
        incoming_df = df.filter(is_in_null_safe(partition_col, values)).select(
            partition_col, digest
        )
        return self.partitions_of(
            incoming_df.exceptAll(
                self.read_partitions(values).select(partition_col, digest)
            )
        )

    def _prepare_swap(
        self, df: DataFrame, marker_name: str, clustered: bool = False
    ) -> None:
        writer = df.to(self.schema).write.options(
            **PARQUET_OPTIONS, partitionOverwriteMode="static"
        )
        writer.parquet(
            self.swap_path,
            mode="overwrite",
            partitionBy=self.spec.partition_by if clustered else None,
        )
        self._mark(marker_name).touch()

    def _prepared_rows(self, files: Sequence[str] = ()) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("basePath", self.swap_path)
        paths = [f"{self.swap_path}/{file}" for file in files] or [self.swap_path]
        return reader.parquet(*paths).select(*self.schema.names)

    def _saved_files(self) -> tuple[list[str], list[str]]:
        """Split the files staged in partition directories into those to copy and those to move into the table.

        Copying overwrites a partition and compacts its small files, so each partition's smallest file is always
        copied. This also keeps the split stable when some of the other files have already been moved.
        """
        folders, to_copy, to_move = [""], [], []
        for column in self.spec.partition_by:
            names = {
                folder: Location(self.spark, f"{self.swap_path}/{folder}").names()
                for folder in folders
            }
            folders = [
                f"{parent}{name}/"
                for parent in names
                for name in names[parent]
                if name.startswith(f"{column}=")
            ]
        for folder in folders:
            sizes = Location(self.spark, f"{self.swap_path}/{folder}").sizes()
            files = sorted(
                (size, name)
                for name, size in sizes.items()
                if name.endswith(".parquet")
            )
            for rank, (size, name) in enumerate(files):
                (to_move if rank and size >= _LARGE_FILE_BYTES else to_copy).append(
                    folder + name
                )
        return to_copy, to_move

    def _mark(self, name: str) -> Location:
        return Location(self.spark, f"{self.swap_path}/{name}")

    def _write_whole(self, df: DataFrame, clustered: bool = False) -> None:
        self._writer(df, clustered).mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).save()

    def _folder_name(self, value: object) -> str:
        text = _NULL_PARTITION if value is None else str(value)
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", text):
            raise ValueError(f"{text!r} cannot name a partition of {self.spec.name}")
        return f"{self.spec.partition_by[0]}={text}"

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self.no_rows()
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*folders).select(*self.schema.names)

    def _writer(self, df: DataFrame, clustered: bool) -> DataFrameWriter:
        df = df.to(self.schema)
        if self.spec.partition_by and not clustered:
            # Unlike `repartition`, rebalancing splits skewed partitions across tasks and coalesces small ones.
            df = df.hint("rebalance", *self.spec.partition_by)
        writer = df.write.format("parquet").options(path=self.path, **PARQUET_OPTIONS)
        return writer.partitionBy(*self.spec.partition_by)


@dataclass(frozen=True)
class Lake:
    """The data lake for one environment. `lake[spec]` returns a table.

    Restricted tables are stored under `restricted_root` (default `root/restricted`), so that storage
    permissions can limit access to the Risk team.

    Warehouse tables use blue-green publishing: builds alternate between two directories. One is served while the
    other is written and validated, then a single marker file switches all readers over. `build_no` pins the lake
    to one build; without it, each `lake[spec]` resolves the latest published build.
    """

    spark: SparkSession
    root: str
    env: str = "dev"
    restricted_root: str | None = None
    build_no: int | None = None

    @classmethod
    def scratch(cls, spark: SparkSession, env: str = "dev") -> "Lake":
        """Create an empty lake in scratch space."""
        return cls(spark, new_scratch_folder(spark, "lake"), env)

    def __getitem__(self, spec: TableSpec) -> Table:
        root = (
            (self.restricted_root or f"{self.root}/restricted")
            if spec.restricted
            else self.root
        )
        version_suffix = f"/side_{self.pinned().build_no % 2}" if spec.versioned else ""
        return Table(
            self.spark, spec, f"{root}/{spec.name.replace('.', '/')}{version_suffix}"
        )

    def pinned(self) -> "Lake":
        """Return the lake pinned to the current build, unless already pinned, for consistent reads across tables."""
        if self.build_no is not None:
            return self
        return replace(
            self, build_no=Location(self.spark, self._publications).count_entries()
        )

    def draft(self) -> "Lake":
        """Return the lake for the next build, pointing at the inactive warehouse directories."""
        return replace(self, build_no=self.pinned().build_no + 1)

    def publish(self, build_id: str) -> None:
        """Publish this draft as the served build."""
        if self.build_no != replace(self, build_no=None).draft().build_no:
            raise RuntimeError(
                "Only the draft that follows the served build can be published"
            )
        Location(
            self.spark,
            f"{self._publications}/{self.build_no}-{quote(build_id, safe='')}",
        ).touch()

    def served_build(self) -> str | None:
        """Return the ID of the served build, or None if there is none."""
        build_ids = dict(
            name.split("-", 1)
            for name in Location(self.spark, self._publications).names()
        )
        return unquote(build_ids.get(str(self.pinned().build_no), "")) or None

    def progress_path(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this lake."""
        return f"{self.root}/progress/{stream_name}"

    @property
    def _publications(self) -> str:
        return f"{self.root}/published"
