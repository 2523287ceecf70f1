"""Discover, validate and load each source's CSV files from a landing zone."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, array, col, concat, count, expr, lit

from stallwatch import files
from stallwatch.functions.text import as_text, is_junk_column, quoted, read_count
from stallwatch.sources.catalog import (
    COUNT_COLUMNS,
    SOURCES,
    MissingColumnError,
    Source,
)
from stallwatch.sources.csv_files import CsvFile, CsvScan, split_fields
from stallwatch.sources.tables import Inputs
from stallwatch.workspace import run_concurrently, materialize, create_literal_df

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LandingFile:
    """A file in the landing zone. `rank` is its 1-based position among its source's files."""

    source: Source
    name: str
    rank: int
    size: int


class LandingZone:
    """Reader for the CSV files of `sources` under a root folder.

    A file must match on both folder and full name, so backups and similarly named files are never
    opened.
    """

    def __init__(
        self, spark: SparkSession, root: str, sources: Sequence[Source] = SOURCES
    ):
        self.spark = spark
        self.root = root
        self.sources = sources
        self.files: list[LandingFile] = []
        for source in sources:
            sizes = files.list_file_sizes(
                spark, f"{root}/{source.folder}", source.file_pattern
            )
            for rank, (name, size) in enumerate(sizes.items(), start=1):
                self.files.append(LandingFile(source, name, rank, size))

    def listing(self) -> DataFrame:
        """Return one row per discovered file, including empty files."""
        return create_literal_df(
            self.spark,
            [
                (f.source.name, f.source.folder, f.name, f.rank, f.size)
                for f in self.files
            ],
            "dataset string, folder string, file_name string, file_rank int, size_bytes bigint",
        )

    def load_report(self) -> DataFrame:
        """Report each file's readability, total, short and long row counts, and missing headers."""
        header_rows = []
        for file in self.files:
            metadata = self._scan.files[file.name]
            missing = file.source.missing_headers(metadata.header)
            header_rows.append(
                (
                    file.source.folder,
                    file.name,
                    not metadata.problem,
                    len(metadata.header),
                    missing,
                )
            )
        headers_df = create_literal_df(
            self.spark,
            header_rows,
            "folder string, file_name string, readable boolean, width int,"
            " missing_headers array<string>",
        )
        field_counts_df = (
            self._scan.records(list(self._scan.files))
            .withColumn("fields", F.size(split_fields("text")))
            .groupBy(col("source_file").alias("file_name"), "fields")
            .agg(count("*").alias("records"))
        )
        return (
            headers_df.join(field_counts_df, "file_name", "left")
            .groupBy("folder", "file_name", "readable")
            .agg(
                expr("coalesce(sum(records), 0) AS row_count"),
                expr("sum(if(fields < width, records, 0)) AS short_rows"),
                expr("sum(if(fields > width, records, 0)) AS long_rows"),
                any_value("missing_headers").alias("missing_headers"),
            )
        )

    def read(self, source: Source) -> DataFrame:
        """Read a source's records as raw strings, with `source_file` and `record_no`.

        Columns are mapped using each file's own header, and are null where a yearly file lacks
        them. Unreadable yearly files and unusable optional sources are skipped with a warning. Any
        other file must exist, be readable and have all required headers.
        """
        return self._bind(
            source, self._usable_files(source, needs_all_headers=not source.yearly)
        )

    def read_with_extras(self, source: Source) -> DataFrame:
        """Read and clean a single-file source, listing extra columns as `header=value` strings."""
        df = source.clean(self.read(source))
        header = self._scan.files[source.file_name].header
        extras = [
            concat(lit(f"{header[index]}="), as_text(name))
            for name, index in _get_passthrough_positions(source, header).items()
        ]
        extras_col = array(*extras).cast("array<string>").alias("extras")
        return df.select("record_no", *source.headers, extras_col)

    def inputs(self) -> Inputs:
        """Load, clean and materialize all sources, so that each is parsed only once.

        Unlike `read`, this requires each required header of a yearly source to appear in at least
        one of its files.
        """
        usable_files = [
            self._usable_files(source, needs_all_headers=True)
            for source in self.sources
        ]
        tasks = [
            partial(self._parse, *args) for args in zip(self.sources, usable_files)
        ]
        tables = run_concurrently(self.spark, tasks)
        self._scan.close()
        del self._scan
        return Inputs(
            **{source.name: table for source, table in zip(self.sources, tables)}
        )

    @cached_property
    def _scan(self) -> CsvScan:
        return CsvScan(
            self.spark, [f"{self.root}/{f.source.folder}/{f.name}" for f in self.files]
        )

    def _usable_files(self, source: Source, needs_all_headers: bool) -> list[CsvFile]:
        try:
            usable_files = self._readable_files(source)
            missing = source.missing_headers(
                [name for file in usable_files for name in file.header]
            )
            if missing and needs_all_headers:
                raise MissingColumnError(self._location(source), missing)
        except (OSError, MissingColumnError) as exc:
            if not source.optional:
                raise
            log.warning("going on without %s: %s", source.name, exc)
            return []
        return usable_files

    def _bind(self, source: Source, usable_files: Sequence[CsvFile]) -> DataFrame:
        positions = {
            file.name: {
                **source.positions(file.header),
                **_get_passthrough_positions(source, file.header),
            }
            for file in usable_files
        }
        columns = dict.fromkeys(chain(source.headers, *positions.values()))
        return self._scan.table(list(columns), positions)

    def _parse(self, source: Source, usable_files: Sequence[CsvFile]) -> DataFrame:
        raw_df = self._bind(source, usable_files)
        order_cols = [col("record_no").alias("row_seq")] if source.ordered else []
        value_cols = [
            read_count(name).alias(name) if name in COUNT_COLUMNS else quoted(name)
            for name in raw_df.columns
            if name not in ("source_file", "record_no")
        ]
        return materialize(source.clean(raw_df.select(*order_cols, *value_cols)))

    def _readable_files(self, source: Source) -> list[CsvFile]:
        file_names = [file.name for file in self.files if file.source is source]
        if not file_names and not source.yearly:
            raise FileNotFoundError(f"{self._location(source)} does not exist")
        readable_files = []
        for file in (self._scan.files[name] for name in file_names):
            if not file.problem:
                readable_files.append(file)
            elif source.yearly:
                log.warning(
                    "skipping %s/%s: %s", source.folder, file.name, file.problem
                )
            else:
                raise OSError(
                    f"{self._location(source)} cannot be read: {file.problem}"
                )
        return readable_files

    def _location(self, source: Source) -> str:
        return f"{self.root}/{source.folder}/{source.file_name}"


def _get_passthrough_positions(source: Source, header: Sequence[str]) -> dict[str, int]:
    """Map passthrough columns to header indices, making their names case-insensitively unique."""
    if not source.keeps_extras:
        return {}
    required_indices = source.positions(header).values()
    used_names = {"source_file", "record_no", *COUNT_COLUMNS, *source.columns}
    used_names.update(name.lower() for name in source.outdated)
    positions = {}
    for index, name in enumerate(header):
        if (
            index not in required_indices
            and name not in source.outdated
            and not is_junk_column(name)
        ):
            while name.lower() in used_names:
                name = f"{name}.{index + 1}"
            used_names.add(name.lower())
            positions[name] = index
    return positions
