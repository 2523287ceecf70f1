"""Streaming jobs that maintain doctor and hospital activity tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count

from stallwatch.functions.times import week_of
from stallwatch.operators.joins import lookup, prefilter_by_keys, stack
from stallwatch.operators.rows import select_non_null
from stallwatch.plans.doctors import get_primary_hospitals, get_latest_activity
from stallwatch.sinks.tables import KeyedTable
from stallwatch.sources.catalog import DOCTOR_CHATS, MEETINGS
from stallwatch.streaming.jobs import StreamJob, UpsertJob
from stallwatch.workspace import drop_materialized, materialize


class DoctorActivity(UpsertJob):
    """Track each doctor's latest chat and latest confirmed meeting request."""

    def __init__(self, doctor_chats: DataFrame, meetings: DataFrame, location: str):
        latest_activity = get_latest_activity(
            DOCTOR_CHATS.clean(doctor_chats), MEETINGS.clean(meetings)
        )
        super().__init__(latest_activity, location, ["doctor_id"])


class HospitalWeeklyChats(StreamJob):
    """Count doctor chats per hospital and week, using the hospital in each doctor's first row.

    A join inside a stateful stream cannot split a skewed `doctor_id` key. Each micro-batch is
    therefore pre-aggregated by doctor and week, joined to the precomputed primary hospital lookup,
    and added to the stored counts for the affected weeks.
    """

    def __init__(self, doctor_chats: DataFrame, doctors: DataFrame, location: str):
        valid_chats = select_non_null(
            DOCTOR_CHATS.clean(doctor_chats), "doctor_id", "updated_at"
        )
        keys = ["hospital_id", "week_start"]
        table = KeyedTable(
            doctors.sparkSession, location, keys, partition_by="week_start"
        )
        super().__init__(valid_chats, table)
        self.homes = materialize(get_primary_hospitals(doctors))

    def store(self, batch_df: DataFrame, batch: int) -> None:
        doctor_counts = batch_df.groupBy(
            "doctor_id", week_of("updated_at").alias("week_start")
        ).agg(count("*").alias("chat_rows"), F.max("updated_at").alias("last_chat_at"))
        counts = new_counts = materialize(
            lookup(doctor_counts, self.homes, "doctor_id")
        )
        if self.table.exists():
            (weeks,) = new_counts.agg(collect_set("week_start")).first()
            counts = stack(
                [
                    new_counts,
                    prefilter_by_keys(
                        self.table.read(weeks), new_counts, *self.table.keys
                    ),
                ]
            )
        totals = counts.groupBy(self.table.keys).agg(
            F.sum("chat_rows").alias("chat_rows"),
            F.max("last_chat_at").alias("last_chat_at"),
            count("doctor_id").alias("additions"),
        )
        self.table.upsert(totals.filter("additions > 0").drop("additions"), batch)
        drop_materialized(new_counts)
