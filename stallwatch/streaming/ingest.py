"""Streaming ingestion of CSV files and deduplication of meeting requests."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, expr, struct

from stallwatch import files
from stallwatch.functions.times import day_of
from stallwatch.operators.joins import prefilter_by_keys
from stallwatch.sinks.tables import Table
from stallwatch.sources.catalog import MEETINGS, Source
from stallwatch.sources.csv_files import CsvScan
from stallwatch.streaming.jobs import UNLIMITED_FILE_AGE, StreamJob

log = logging.getLogger(__name__)


class ShardIngest(StreamJob):
    """Ingest a source's yearly CSV files into a table exactly once, as they arrive in a folder.

    The stream contains only file paths. Each micro-batch is read like the landing zone: in parallel
    splits, with columns mapped using each file's own header.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        source: Source,
        location: str,
        files_per_batch: int = 1000,
    ):
        file_stream = (
            spark.readStream.format("binaryFile")
            .schema(
                "path string, modificationTime timestamp, length bigint, content binary"
            )
            .options(
                pathGlobFilter=source.file_pattern, maxFilesPerTrigger=files_per_batch
            )
            .option("maxFileAge", UNLIMITED_FILE_AGE)
            .load(files.escape_glob(folder))
        )
        super().__init__(file_stream.select("path"), Table(spark, location))
        self.source = source

    def store(self, batch_df: DataFrame, batch: int) -> None:
        scan = CsvScan(self.table.spark, [path for (path,) in batch_df.collect()])
        for file in scan.files.values():
            if file.problem:
                log.warning("skipping %s: %s", file.name, file.problem)
        positions = {
            name: self.source.positions(file.header)
            for name, file in scan.files.items()
        }
        raw_df = scan.table(list(self.source.headers), positions).drop("record_no")
        self.table.append(self.source.clean(raw_df), batch)
        scan.close()


class MeetingDedup(StreamJob):
    """Maintain a deduplicated table of meeting requests, and quarantine invalid rows.

    Duplicates can arrive arbitrarily late, so deduplicating in the state store would need unbounded
    state. Each micro-batch is deduplicated against the target table instead. The table is
    partitioned by day, so only the affected partitions are read.
    """

    def __init__(self, meetings: DataFrame, location: str):
        spark = meetings.sparkSession
        super().__init__(
            meetings, Table(spark, f"{location}/clean", partition_by="request_day")
        )
        self.quarantine = Table(spark, f"{location}/quarantine")

    def read(self) -> DataFrame:
        return self.table.read().drop("request_day")

    def store(self, batch_df: DataFrame, batch: int) -> None:
        cleaned_df = MEETINGS.clean(
            batch_df.withColumn("received", struct("*"))
        ).persist()
        is_valid = expr(
            "doctor_id IS NOT NULL AND rep_id IS NOT NULL AND requested_at IS NOT NULL"
        )
        try:
            if not self.quarantine.has_batch(batch):
                self.quarantine.append(
                    cleaned_df.filter(~is_valid).select("received.*"), batch
                )
            requests = cleaned_df.filter(is_valid).select(
                *MEETINGS.headers, day_of("requested_at").alias("request_day")
            )
            self.table.append(self._unseen(requests), batch)
        finally:
            cleaned_df.unpersist()

    def _unseen(self, requests: DataFrame) -> DataFrame:
        new_requests = requests.distinct()
        if self.table.exists():
            (days,) = requests.agg(collect_set("request_day")).first()
            new_requests = new_requests.subtract(
                prefilter_by_keys(self.table.read(days), requests, *MEETINGS.headers)
            )
        return new_requests.hint("rebalance", "request_day")
