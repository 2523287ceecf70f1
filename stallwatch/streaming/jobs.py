"""Shared streaming components: a file source reader and base jobs with exactly-once writes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stallwatch import files
from stallwatch.sinks.tables import KeyedTable, Table
from stallwatch.sources.catalog import Source
from stallwatch.workspace import create_literal_df

# By default, Spark ignores new files that are more than a week older than the newest file.
UNLIMITED_FILE_AGE = "36500d"


def read_source_stream(
    spark: SparkSession, folder: str, source: Source, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a source's raw rows from the Parquet files that arrive in `folder`."""
    reader = spark.readStream.schema(source.schema).option(
        "maxFileAge", UNLIMITED_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(files.escape_glob(folder))


class StreamJob(ABC):
    """Base class for jobs that write a stream to a target table.

    The checkpoint is stored inside the table's folder so that the two stay together. The table
    records its last batch ID, so a batch that Spark replays after a restart is not written twice.
    """

    output_mode = "append"

    def __init__(self, stream: DataFrame, table: Table | KeyedTable):
        self.stream = stream
        self.table = table

    def start(
        self, state_partitions: int | None = None, **trigger_kwargs
    ) -> StreamingQuery:
        """Start or resume the job, passing `trigger_kwargs` to `DataStreamWriter.trigger`.

        The number of state partitions is fixed permanently on the first start, and each partition
        adds overhead to every micro-batch. It defaults to the session's shuffle partition count.
        """
        writer = self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            self._on_batch
        )
        if trigger_kwargs:
            writer = writer.trigger(**trigger_kwargs)
        conf = self.stream.sparkSession.conf
        original_partitions = conf.get("spark.sql.shuffle.partitions")
        conf.set(
            "spark.sql.shuffle.partitions", state_partitions or original_partitions
        )
        try:
            return writer.start(checkpointLocation=f"{self.table.location}/_stream")
        finally:
            conf.set("spark.sql.shuffle.partitions", original_partitions)

    def catch_up(self, state_partitions: int | None = None) -> None:
        """Process all available data, then stop. Create an empty table if none exists yet."""
        self.start(state_partitions, availableNow=True).awaitTermination()
        if not self.table.exists():
            self.store(
                create_literal_df(self.table.spark, [], self.stream.schema), batch=-1
            )

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self.table.read()

    @abstractmethod
    def store(self, batch_df: DataFrame, batch: int) -> None:
        """Write a micro-batch to the table, using `batch` as its batch ID."""

    def _on_batch(self, batch_df: DataFrame, batch: int) -> None:
        if self.table.has_batch(batch):
            # A replayed batch must still be evaluated, or the state store would miss its rows.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.store(batch_df, batch)


class UpsertJob(StreamJob):
    """Upsert the changed rows of a streaming aggregation. The state holds one row per key."""

    output_mode = "update"

    def __init__(self, aggregated_df: DataFrame, location: str, keys: list[str]):
        super().__init__(
            aggregated_df, KeyedTable(aggregated_df.sparkSession, location, keys)
        )

    def store(self, batch_df: DataFrame, batch: int) -> None:
        self.table.upsert(batch_df, batch)
