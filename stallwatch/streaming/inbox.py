"""Registry of streaming jobs, each configured to read from subfolders of a shared inbox."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stallwatch.rules import Rules
from stallwatch.sources.catalog import (
    ASSIGNMENTS,
    CONTACT_LOG,
    DOCTOR_CHATS,
    DOCTORS,
    MEETINGS,
    PURCHASES,
    REP_CHATS,
    Source,
)
from stallwatch.sources.tables import load
from stallwatch.streaming.doctors import DoctorActivity, HospitalWeeklyChats
from stallwatch.streaming.ingest import MeetingDedup, ShardIngest
from stallwatch.streaming.jobs import StreamJob, read_source_stream
from stallwatch.streaming.reps import InactiveBuyerAlerts, StallState, SuppressionTable


@dataclass(frozen=True)
class Inbox:
    """Factory for streaming jobs that read from one input folder.

    Parquet files arrive under `<source>.parquet`, and CSV files follow the landing zone layout.
    Each public method creates a job that writes its table to `location`.
    """

    spark: SparkSession
    folder: str
    rules: Rules

    def shard_ingest(self, location: str) -> StreamJob:
        return ShardIngest(
            self.spark, f"{self.folder}/{ASSIGNMENTS.folder}", ASSIGNMENTS, location
        )

    def meeting_dedup(self, location: str) -> StreamJob:
        return MeetingDedup(self._watch(MEETINGS), location)

    def stall_state(self, location: str) -> StreamJob:
        return StallState(
            self._watch(REP_CHATS), self._watch(MEETINGS), location, self.rules
        )

    def silent_buyers(self, location: str) -> StreamJob:
        return InactiveBuyerAlerts(
            self._watch(PURCHASES), self._watch(MEETINGS), location, self.rules
        )

    def suppression_table(self, location: str) -> StreamJob:
        return SuppressionTable(self._watch(CONTACT_LOG), location, self.rules)

    def doctor_activity(self, location: str) -> StreamJob:
        return DoctorActivity(
            self._watch(DOCTOR_CHATS), self._watch(MEETINGS), location
        )

    def hospital_weekly_chats(self, location: str) -> StreamJob:
        doctors = load(self.spark, self.folder, DOCTORS)
        return HospitalWeeklyChats(self._watch(DOCTOR_CHATS), doctors, location)

    def _watch(self, source: Source) -> DataFrame:
        return read_source_stream(
            self.spark, f"{self.folder}/{source.name}.parquet", source
        )


STREAM_JOBS = {
    "shard_ingest": Inbox.shard_ingest,
    "meeting_dedup": Inbox.meeting_dedup,
    "stall_state": Inbox.stall_state,
    "silent_buyers": Inbox.silent_buyers,
    "suppression_table": Inbox.suppression_table,
    "doctor_activity": Inbox.doctor_activity,
    "hospital_weekly_chats": Inbox.hospital_weekly_chats,
}
