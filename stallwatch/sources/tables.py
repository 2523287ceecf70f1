"""Load sources from Parquet tables, each stored as a file or folder named `<name>.parquet`."""

import logging
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stallwatch import files
from stallwatch.sources.catalog import CONTACT_LOG, SOURCES, MissingColumnError, Source
from stallwatch.workspace import run_concurrently, create_literal_df

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Inputs:
    """Cleaned source DataFrames. Only the sources that a job reads need to be set."""

    reps: DataFrame | None = None
    assignments: DataFrame | None = None
    hospitals: DataFrame | None = None
    purchases: DataFrame | None = None
    doctors: DataFrame | None = None
    meetings: DataFrame | None = None
    doctor_chats: DataFrame | None = None
    rep_chats: DataFrame | None = None
    contact_log: DataFrame | None = None

    def with_contacts(self, raw_contacts: DataFrame) -> "Inputs":
        """Return a copy with `raw_contacts` cleaned and appended to the contact log."""
        contacts = CONTACT_LOG.clean(raw_contacts)
        if self.contact_log is not None:
            contacts = self.contact_log.unionByName(contacts, allowMissingColumns=True)
        return replace(self, contact_log=contacts)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from `data_dir` without validating or cleaning it."""
    path = f"{data_dir}/{name}.parquet"
    if not files.exists(spark, path):
        raise FileNotFoundError(f"{path} does not exist")
    return spark.read.parquet(files.escape_glob(path))


def load_raw(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    """Load a source without cleaning it, adding any missing `notes` columns as nulls.

    Raises if the table or a required column is missing. For an optional source, logs a warning and
    returns an empty DataFrame instead.
    """
    try:
        df = read_table(spark, data_dir, source.name)
        if missing_required := [
            name for name in source.columns if name not in df.columns
        ]:
            raise MissingColumnError(
                f"table {source.name} in {data_dir}", missing_required
            )
    except (FileNotFoundError, MissingColumnError) as exc:
        if not source.optional:
            raise
        log.warning("going on without %s: %s", source.name, exc)
        df = create_literal_df(spark, [], source.schema)
    if missing_optional := [name for name in source.notes if name not in df.columns]:
        df = df.withColumns(dict.fromkeys(missing_optional, lit(None).cast("string")))
    return df


def load(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    """Load and clean a source."""
    return source.clean(load_raw(spark, data_dir, source))


def load_sources(
    spark: SparkSession, data_dir: str, *sources: Source
) -> list[DataFrame]:
    """Load and clean several sources, listing their files concurrently."""
    return run_concurrently(
        spark, [partial(load, spark, data_dir, source) for source in sources]
    )


def load_inputs(spark: SparkSession, data_dir: str, sources=SOURCES) -> Inputs:
    """Load and clean `sources` (all nine by default) into an `Inputs` instance."""
    tables = load_sources(spark, data_dir, *sources)
    return Inputs(**{source.name: table for source, table in zip(sources, tables)})
