"""Human-readable reports: CSV files with a header row and string-only columns."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stallwatch import files
from stallwatch.functions.text import as_text, is_junk_column, quoted
from stallwatch.sinks.versions import Manifest, VersionedOutput
from stallwatch.sources.csv_files import read_header
from stallwatch.workspace import observe_row_count

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable and are each read by a single task, so keep them small.
ROWS_PER_FILE = 1_000_000


def format_report(rows: DataFrame) -> DataFrame:
    """Drop junk columns and cast the rest to strings, replacing nulls with empty strings."""
    columns = [name for name in rows.columns if not is_junk_column(name)]
    return rows.select([as_text(name) for name in columns]).toDF(*columns)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read a published report as a consumer would, taking column names from the CSV header."""
    first_file = f"{path}/{min(files.names(spark, path, '*.csv'))}"
    return _read_report_csv(spark, path, read_header(spark, first_file))


class Report(VersionedOutput):
    """A text report whose cell values round-trip exactly, whatever characters they contain.

    Each version is written and committed in its own folder, then moved to `address`. The previously
    published files are backed up in the new version's folder and expire with it.
    """

    @property
    def address(self) -> str:
        """The fixed path where every run publishes the report's CSV files."""
        return f"{self.location}/current"

    def current_folders(self) -> list[str]:
        """Return `address`, or the staging folder if a run stopped between commit and move."""
        (staging_folder,) = super().current_folders()
        return [
            staging_folder if files.exists(self.spark, staging_folder) else self.address
        ]

    def replace(self, rows: DataFrame, headers: Mapping[str, str] | None = None) -> int:
        """Create or overwrite the report and return the number of rows written.

        `headers` maps column names to published headers and defaults to the existing mapping.
        """
        if headers is None:
            headers = latest.headers if (latest := self._latest()) else {}
        formatted_df = format_report(rows.withColumnsRenamed(dict(headers)))
        observed_df, get_row_count = observe_row_count(formatted_df)
        folder = self._next_folder()
        version_path = f"{self.location}/{folder}"
        writer = observed_df.write.options(
            **_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
        )
        writer.csv(f"{version_path}/rows", quoteAll=True)
        manifest = Manifest(
            formatted_df.schema.jsonValue(), [f"{folder}/rows"], headers=dict(headers)
        )
        self._commit(folder, manifest)
        files.replace_with_backup(
            self.spark, f"{version_path}/rows", self.address, f"{version_path}/replaced"
        )
        return get_row_count()

    def update(self, transform: Callable[[DataFrame], DataFrame]) -> int:
        """Rewrite the report with `transform`, which receives the original column names."""
        header_to_column = {
            header: name for name, header in self._current().headers.items()
        }
        return self.replace(transform(self.read().withColumnsRenamed(header_to_column)))

    def read(self) -> DataFrame:
        """Read the current report. The result is only valid until the next write."""
        schema, (folder,) = (
            StructType.fromJson(self._current().schema),
            self.current_folders(),
        )
        return _read_report_csv(self.spark, folder, schema.names)


def _read_report_csv(spark: SparkSession, folder: str, headers: list[str]) -> DataFrame:
    reader = spark.read.schema(", ".join(f"{quoted(name)} string" for name in headers))
    return format_report(
        reader.options(**_CSV_OPTIONS).csv(files.escape_glob(folder), multiLine=True)
    )
