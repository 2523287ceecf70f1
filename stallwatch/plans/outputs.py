"""Output locations and column header mappings for the daily job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from stallwatch import files
from stallwatch.functions.text import quoted
from stallwatch.operators.joins import stack
from stallwatch.sinks.reports import Report
from stallwatch.sinks.tables import Table
from stallwatch.sources.catalog import CONTACT_LOG, REPS, SOURCES
from stallwatch.sources.tables import Inputs, load_inputs
from stallwatch.workspace import resolve_output_location

# Column names used by the sales team's existing sheets and warehouse tables.
_BUYER_HEADERS = {
    "rep_id": "officeuserid",
    "rep_name": "mr_name",
    "hospital_id": "officeid",
}
_DOCTOR_HEADERS = {
    "doctor_id": "officeUserId",
    "doctor_name": "name",
    "hospital_id": "officeId",
    "hospital_name": "hospitalName",
    "last_access_at": "last_access_date",
    "last_message_at": "last_message_date",
    "last_meeting_at": "last_meeting_date",
}
SHEET_HEADERS = {
    "rep_master": REPS.headers,
    "coverage_master": {"rep_id": "officeUserId", "hospital_id": "officeId"},
    "purchase_labels": {**_BUYER_HEADERS, "purchased_at": "purchase_date"},
    "active_doctors": _DOCTOR_HEADERS,
    "doctors_at_purchased": _DOCTOR_HEADERS,
    "doctors_at_other": {
        "rep_id": "MrOfficeUserId",
        "hospital_id": "officeId",
        "doctor_id": "dr_officeUserId",
        "hospital_name": "officeName",
    },
    "priority_list": {
        **_BUYER_HEADERS,
        "purchase_day": "purchase_date",
        "last_request_at": "Request meeting time",
        "fixed_count": "menkai_fixed_count",
        "new_count": "menkai_new_count",
        "unread_total": "Unread message",
        "last_chat_at": "Updated Date",
        "reason": "S判定条件",
        "pattern": "Pattern",
        "suggested_names": "suggest_hospital_name",
        "suggested_ids": "suggest_hospital_officeid",
    },
}


class Outputs:
    """The nine outputs of the daily job and the follow-up contact log, under one output folder."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        masters_dir = resolve_output_location(spark, output_dir, "masters")
        reports_dir = resolve_output_location(spark, output_dir, "reports")
        self.rep_master = Table(spark, f"{masters_dir}/reps")
        self.coverage_master = Table(spark, f"{masters_dir}/coverage")
        self.purchase_labels = Table(spark, f"{masters_dir}/purchases")
        self.rep_info = Report(spark, f"{reports_dir}/rep_info")
        self.active_doctors = Report(spark, f"{reports_dir}/active_doctors")
        self.doctors_at_purchased = Report(spark, f"{reports_dir}/doctors_at_purchased")
        self.doctors_at_other = Report(spark, f"{reports_dir}/doctors_at_other")
        self.priority_list = Report(spark, f"{reports_dir}/priority_list")
        # The manually maintained report is a typed table, to keep nulls distinct from blanks.
        self.doctor_report = Table(spark, f"{reports_dir}/doctor_report")
        self.contact_log = Table(
            spark, resolve_output_location(spark, output_dir, "contact_log")
        )

    def by_stage(self) -> dict[str, Table | Report]:
        """Return every output of the daily job, keyed by the stage that writes it."""
        return {
            "rep_master": self.rep_master,
            "coverage_master": self.coverage_master,
            "purchase_labels": self.purchase_labels,
            "rep_info": self.rep_info,
            "meeting_date_writeback": self.doctor_report,
            "active_doctors": self.active_doctors,
            "doctors_at_purchased": self.doctors_at_purchased,
            "doctors_at_other": self.doctors_at_other,
            "priority_list": self.priority_list,
        }

    def add_recorded_contacts(self, inputs: Inputs) -> Inputs:
        """Add the stored contact log, if any, to `inputs` so its contacts also suppress reps."""
        if not self.contact_log.exists():
            return inputs
        return inputs.with_contacts(self.contact_log.read())

    def row_counts(self) -> DataFrame:
        """Count the rows currently stored in each output."""
        return stack(
            output.read().agg(
                lit(stage).alias("output_name"), count("*").alias("row_count")
            )
            for stage, output in self.by_stage().items()
        )

    def register_masters(self, database: str) -> None:
        """Register a catalog view over the current version of each master table for SQL access."""
        for stage in ("rep_master", "coverage_master", "purchase_labels"):
            table = self.by_stage()[stage]
            (folder,) = table.current_folders()
            table.spark.sql(
                f"CREATE OR REPLACE VIEW {quoted(database)}.{stage}"
                f" AS SELECT * FROM parquet.{quoted(files.escape_glob(folder))}"
            )


def load_with_contacts(
    spark: SparkSession, data_dir: str, output_dir: str | None, sources=SOURCES
) -> Inputs:
    """The cleaned exports, with the contacts recorded in the output folder added to their log."""
    inputs = load_inputs(spark, data_dir, sources)
    if output_dir is None:
        return inputs
    return Outputs(spark, output_dir).add_recorded_contacts(inputs)


def load_contacts(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    """Load only the contact log, including contacts recorded in `output_dir`."""
    return load_with_contacts(spark, data_dir, output_dir, [CONTACT_LOG]).contact_log
