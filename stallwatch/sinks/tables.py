"""Typed Parquet tables that support overwrite, append and upsert by key."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from stallwatch import files
from stallwatch.functions.text import quoted
from stallwatch.sinks.versions import VERSION_COLUMN, Manifest, VersionedOutput
from stallwatch.workspace import create_literal_df, observe_row_count


class _ParquetOutput(VersionedOutput):
    def __init__(
        self, spark: SparkSession, location: str, partition_by: str | None = None
    ):
        super().__init__(spark, location)
        self.partition_by = partition_by

    def has_batch(self, batch: int) -> bool:
        """Check whether a micro-batch is already committed, as happens when Spark replays one."""
        latest = self._latest()
        return (
            latest is not None
            and latest.last_batch is not None
            and batch <= latest.last_batch
        )

    def _scan(self, manifest: Manifest) -> DataFrame:
        schema = StructType.fromJson(manifest.schema).add(VERSION_COLUMN, "integer")
        if not manifest.folders:
            return create_literal_df(self.spark, [], schema)
        paths = [
            files.escape_glob(f"{self.location}/{folder}")
            for folder in manifest.folders
        ]
        reader = self.spark.read.schema(schema).option("basePath", self.location)
        return reader.parquet(*paths).select(*map(quoted, schema.names))

    def _folders_to_extend(self, rows: DataFrame) -> list[str]:
        latest = self._latest()
        if latest is None:
            return []
        stored_schema = StructType.fromJson(latest.schema)
        incoming_schema = rows.schema
        if stored_schema.simpleString() != incoming_schema.simpleString():
            raise ValueError(
                f"{self.location} holds {stored_schema.simpleString()}, not {incoming_schema.simpleString()}"
            )
        return latest.folders

    def _only(self, manifest: Manifest, days: Iterable | None) -> Manifest:
        """Prune the manifest to the partitions for `days`; return it unchanged if `days` is None."""
        if days is None:
            return manifest
        suffixes = tuple(f"/{self.partition_by}={day}" for day in days)
        return replace(
            manifest,
            folders=[
                folder for folder in manifest.folders if folder.endswith(suffixes)
            ],
        )

    def _write(
        self, rows: DataFrame, retained_folders: Sequence[str], **manifest_updates
    ) -> int:
        """Commit `rows` alongside `retained_folders`, applying any non-None `manifest_updates`."""
        previous_manifest = self._latest() or Manifest({}, [])
        folder = self._next_folder()
        version_path = f"{self.location}/{folder}"
        observed_df, get_row_count = observe_row_count(rows)
        observed_df.write.parquet(version_path, partitionBy=self.partition_by)
        new_folders = [folder]
        if self.partition_by:
            partitions = files.names(self.spark, version_path, f"{self.partition_by}=*")
            new_folders = [f"{folder}/{partition}" for partition in partitions]
        row_counts = {
            version: previous_manifest.row_counts.get(version, 0)
            for version in _extract_versions(retained_folders)
        }
        manifest = replace(
            previous_manifest,
            schema=rows.schema.jsonValue(),
            folders=[*retained_folders, *new_folders],
            row_counts={**row_counts, folder: get_row_count()},
            **{
                name: value
                for name, value in manifest_updates.items()
                if value is not None
            },
        )
        self._commit(folder, manifest)
        return get_row_count()


class Table(_ParquetOutput):
    """A table, optionally partitioned by a date column. Writes return the number of rows written."""

    def read(self, days: Iterable | None = None) -> DataFrame:
        """Read a snapshot, optionally limited to `days`. Later writes do not affect the result."""
        return self._scan(self._only(self._current(), days)).drop(VERSION_COLUMN)

    def deliveries(self) -> dict[str, str]:
        """Return the fingerprint of each merged delivery, keyed by delivery name."""
        latest = self._latest()
        return latest.deliveries if latest else {}

    def replace(
        self, rows: DataFrame, merged_deliveries: Mapping[str, str] | None = None
    ) -> int:
        """Overwrite the table with `rows` and record `merged_deliveries` in the manifest.

        `rows` may be derived from the table itself.
        """
        return self._write(
            rows,
            [],
            deliveries=(
                {**self.deliveries(), **merged_deliveries}
                if merged_deliveries
                else None
            ),
        )

    def append(self, rows: DataFrame, batch: int | None = None) -> int:
        """Append `rows`, creating the table if it does not exist."""
        return self._write(rows, self._folders_to_extend(rows), last_batch=batch)

    def compact(self) -> int:
        """Compact the folders accumulated by appends into a single version."""
        return self.replace(self.read())

    def replace_partitions(self, rows: DataFrame, days: Iterable) -> int:
        """Overwrite the partitions for `days` with `rows`, clearing any that have no new rows."""
        suffixes = tuple(f"/{self.partition_by}={day}" for day in days)
        retained_folders = [
            folder
            for folder in self._folders_to_extend(rows)
            if not folder.endswith(suffixes)
        ]
        return self._write(rows, retained_folders)


class KeyedTable(_ParquetOutput):
    """A merge-on-read table for frequent small upserts, optionally partitioned by a key column.

    An upsert writes only the changed rows, and a read returns the latest row for each key. To bound
    read cost, recent versions are compacted once `max_updates` updates have accumulated. An older
    version is included in the compaction only when the newer ones total at least half its size.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keys: Sequence[str],
        max_updates: int = 16,
        partition_by: str | None = None,
    ):
        super().__init__(spark, location, partition_by)
        self.keys = list(keys)
        self.max_updates = max_updates

    def read(self, days: Iterable | None = None) -> DataFrame:
        """Return the current row for each key, optionally limited to the partitions for `days`."""
        manifest = self._only(self._current(), days)
        rows = self._scan(manifest)
        if len(_extract_versions(manifest.folders)) > 1:
            rows = self._newest(rows)
        return rows.filter("NOT is_removed").drop(VERSION_COLUMN, "is_removed")

    def upsert(self, changes: DataFrame, batch: int | None = None) -> None:
        """Insert or update one row per key; an optional `is_removed` column marks deletes."""
        if "is_removed" not in changes.columns:
            changes = changes.withColumn("is_removed", lit(False))
        retained_folders = self._folders_to_extend(changes)
        if len(_extract_versions(retained_folders)) > self.max_updates:
            changes, retained_folders = self._merged_with_latest(changes)
        if self.partition_by:
            changes = changes.hint("rebalance", self.partition_by)
        self._write(changes, retained_folders, last_batch=batch)

    def _merged_with_latest(self, changes: DataFrame) -> tuple[DataFrame, list[str]]:
        """Merge `changes` with the most recent versions; return the result and retained folders."""
        manifest = self._current()
        older_versions = _extract_versions(manifest.folders)
        row_counts = manifest.row_counts
        recent_row_count = row_counts.get(older_versions.pop(), 0)
        while (
            older_versions
            and row_counts.get(older_versions[-1], 0) <= 2 * recent_row_count
        ):
            recent_row_count += row_counts.get(older_versions.pop(), 0)
        retained_folders = [
            folder
            for folder in manifest.folders
            if folder.split("/")[0] in older_versions
        ]
        recent_df = self._scan(
            replace(manifest, folders=manifest.folders[len(retained_folders) :])
        )
        incoming_df = changes.withColumn(VERSION_COLUMN, lit(self._latest_number() + 1))
        merged_df = self._newest(incoming_df.unionByName(recent_df))
        return (
            merged_df if retained_folders else merged_df.filter("NOT is_removed")
        ), retained_folders

    def _newest(self, rows: DataFrame) -> DataFrame:
        columns = [name for name in rows.columns if name != VERSION_COLUMN]
        value_struct = struct(*(name for name in columns if name not in self.keys))
        latest_df = rows.groupBy(self.keys).agg(
            max_by(value_struct, VERSION_COLUMN).alias("newest")
        )
        return latest_df.select(*self.keys, "newest.*").select(columns)


def _extract_versions(folders: Iterable[str]) -> list[str]:
    return list(dict.fromkeys(folder.split("/")[0] for folder in folders))
