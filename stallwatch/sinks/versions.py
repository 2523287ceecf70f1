"""Atomic writes on plain file systems and object stores.

Overwriting a folder deletes its contents first, so a failed job would leave readers with no data,
and a job could not read the table it updates. Instead, every write goes to a new version folder and
is committed only once its manifest exists. Nothing is ever deleted; `superseded` lists the folders
that a cleanup job may expire. Each output supports only one writer at a time.
"""

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from stallwatch import files

VERSION_COLUMN = "table_version"
MANIFEST_FILE = "_manifest.json"


@dataclass(frozen=True)
class Manifest:
    """Metadata for one version of an output, including its schema and data folders.

    It also records the last committed micro-batch, the fingerprint of each merged delivery, the row
    count of each referenced version, and the published header of each renamed column.
    """

    schema: dict
    folders: list[str]
    last_batch: int | None = None
    deliveries: dict[str, str] = field(default_factory=dict)
    row_counts: dict[str, int] = field(default_factory=dict)
    headers: dict[str, str] = field(default_factory=dict)


class VersionedOutput:
    """An output stored as successive versions under one location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._own: tuple[int, Manifest] | None = None

    def exists(self) -> bool:
        """Check whether any version has been committed."""
        return self._latest() is not None

    def current_folders(self) -> list[str]:
        """Return the data folders that make up the current version."""
        return [f"{self.location}/{folder}" for folder in self._current().folders]

    def superseded(self) -> list[str]:
        """Return the unreferenced folders left by superseded versions and aborted writes."""
        referenced_folders = {
            folder.split("/")[0] for folder in self._current().folders
        }
        latest_version = self._latest_number()
        older_folders = [
            f"{VERSION_COLUMN}={n}" for n in self._numbers() if n < latest_version
        ]
        return [
            f"{self.location}/{folder}"
            for folder in older_folders
            if folder not in referenced_folders
        ]

    def _numbers(self) -> list[int]:
        folders = files.names(self.spark, self.location, f"{VERSION_COLUMN}=*")
        return sorted(
            int(folder.removeprefix(f"{VERSION_COLUMN}=")) for folder in folders
        )

    def _wrote_last(self) -> bool:
        """Check that no write has started since this instance's last commit, to avoid a listing."""
        if self._own is None:
            return False
        cached_path, next_path = (
            f"{self.location}/{VERSION_COLUMN}={self._own[0] + offset}"
            for offset in (0, 1)
        )
        return files.exists(self.spark, cached_path) and not files.exists(
            self.spark, next_path
        )

    def _latest_number(self) -> int | None:
        if self._wrote_last():
            return self._own[0]
        for version in reversed(self._numbers()):
            if files.exists(
                self.spark,
                f"{self.location}/{VERSION_COLUMN}={version}/{MANIFEST_FILE}",
            ):
                return version
        return None

    def _latest(self) -> Manifest | None:
        if self._wrote_last():
            return self._own[1]
        version = self._latest_number()
        if version is None:
            return None
        manifest_json = files.read_bytes(
            self.spark, f"{self.location}/{VERSION_COLUMN}={version}/{MANIFEST_FILE}"
        )
        return Manifest(**json.loads(manifest_json))

    def _current(self) -> Manifest:
        manifest = self._latest()
        if manifest is None:
            raise FileNotFoundError(f"nothing has been stored at {self.location}")
        return manifest

    def _next_folder(self) -> str:
        max_version = (
            self._own[0] if self._wrote_last() else max(self._numbers(), default=0)
        )
        return f"{VERSION_COLUMN}={max_version + 1}"

    def _commit(self, folder: str, manifest: Manifest) -> None:
        manifest_path = f"{self.location}/{folder}/{MANIFEST_FILE}"
        files.write_text(self.spark, manifest_path, json.dumps(asdict(manifest)))
        self._own = int(folder.removeprefix(f"{VERSION_COLUMN}=")), manifest
