"""Doctor activity, active doctor selection, and write-back to the manually maintained report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, isnotnull, lit, min_by

from stallwatch.functions.codes import is_fixed
from stallwatch.functions.text import as_text, quoted
from stallwatch.operators.joins import lookup, stack, update_columns
from stallwatch.plans.outputs import Outputs
from stallwatch.rules import DEFAULT_RULES, Rules
from stallwatch.sinks.tables import Table
from stallwatch.sources.catalog import DOCTOR_CHATS, DOCTORS, MEETINGS
from stallwatch.sources.tables import Inputs, load_sources, load_inputs, read_table
from stallwatch.workspace import materialize

DOCTOR_SOURCES = (DOCTORS, DOCTOR_CHATS, MEETINGS)
ACTIVITY_COLUMNS = ["last_message_at", "last_meeting_at"]


def select_fixed_meetings(meetings: DataFrame) -> DataFrame:
    """Return the doctor and request time of every fixed meeting, regardless of requester."""
    return meetings.filter(is_fixed()).selectExpr(
        "doctor_id", "requested_at AS last_meeting_at"
    )


def get_latest_activity(doctor_chats: DataFrame, meetings: DataFrame) -> DataFrame:
    """Return each doctor's latest chat time and latest fixed meeting request time.

    Doctors with neither are omitted. Supports both batch and streaming DataFrames.
    """
    chats = doctor_chats.selectExpr("doctor_id", "updated_at AS last_message_at")
    return (
        stack([chats, select_fixed_meetings(meetings)])
        .filter(isnotnull("doctor_id"))
        .groupBy("doctor_id")
        .agg(*(F.max(name).alias(name) for name in ACTIVITY_COLUMNS))
        .dropna(how="all", subset=ACTIVITY_COLUMNS)
    )


def enrich_doctors(doctors: DataFrame, activity: DataFrame) -> DataFrame:
    """Left join the latest activity to each doctor row, replacing any existing activity columns."""
    doctors = doctors.drop(*ACTIVITY_COLUMNS)
    enriched = lookup(doctors, activity, "doctor_id", "left")
    return enriched.select(*map(quoted, doctors.columns), *ACTIVITY_COLUMNS)


def select_active_doctors(
    inputs: Inputs, rules: Rules, activity: DataFrame | None = None
) -> DataFrame:
    """Return enriched rows of non-test doctors with recent access and any chat or fixed meeting.

    Pass `activity` to reuse a precomputed result of `get_latest_activity`.
    """
    if activity is None:
        activity = get_latest_activity(inputs.doctor_chats, inputs.meetings)
    recently_online = inputs.doctors.filter(
        rules.is_recent_access() & ~rules.is_test_place() & ~rules.is_test_user()
    )
    return enrich_doctors(recently_online, activity).dropna(
        how="all", subset=ACTIVITY_COLUMNS
    )


def count_active_doctors(inputs: Inputs, rules: Rules) -> DataFrame:
    """Count distinct active doctors per hospital, omitting hospitals with none."""
    return (
        select_active_doctors(inputs, rules)
        .filter(isnotnull("hospital_id"))
        .groupBy("hospital_id")
        .agg(count_distinct("doctor_id").alias("active_doctors"))
    )


def first_hospital_name() -> Column:
    """Return an aggregate for the hospital name on the first doctor row, even if it is null."""
    return min_by("hospital_name", "row_seq")


def summarize_hospitals(doctors: DataFrame) -> DataFrame:
    """Return the name and doctor row count of each hospital that has doctors."""
    return (
        doctors.filter(isnotnull("hospital_id"))
        .groupBy("hospital_id")
        .agg(
            first_hospital_name().alias("hospital_name"),
            count("*").alias("doctor_rows"),
        )
    )


def get_primary_hospitals(doctors: DataFrame) -> DataFrame:
    """Return the hospital on each doctor's first row, omitting doctors for whom it is null."""
    first_hospital = min_by("hospital_id", "row_seq").alias("hospital_id")
    return doctors.groupBy("doctor_id").agg(first_hospital).dropna()


def get_doctor_hospital_pairs(doctors: DataFrame) -> DataFrame:
    """Return the distinct non-null (doctor, hospital) pairs."""
    return doctors.select("doctor_id", "hospital_id").dropna().distinct()


def load_edited_report(report: Table, data_dir: str) -> DataFrame:
    """Load the edited doctor report from `data_dir`, falling back to the stored report."""
    try:
        return read_table(report.spark, data_dir, "doctor_report")
    except FileNotFoundError:
        if not report.exists():
            raise
        return report.read()


def write_back_meeting_dates(
    report: Table,
    doctors: DataFrame,
    activity: DataFrame,
    edited_report: DataFrame | None = None,
) -> int:
    """Refresh `meeting_request_date` for the known doctors in an existing report.

    The new value is the doctor's latest `last_meeting_at` in `activity`, or blank. If given,
    `edited_report` replaces the report in the same write, so readers never see its stale dates.
    """
    meeting_dates = (
        stack([doctors.select("doctor_id", lit(True).alias("is_known")), activity])
        .groupBy("doctor_id")
        .agg(
            F.max("is_known").alias("is_known"),
            F.max("last_meeting_at").alias("latest"),
        )
        .filter("is_known")
        .select("doctor_id", as_text("latest").alias("meeting_request_date"))
    )
    report_rows = report.read() if edited_report is None else edited_report
    return report.replace(update_columns(report_rows, meeting_dates, "doctor_id"))


def doctor_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every doctor with the time of their latest chat and latest fixed meeting request."""
    doctors, doctor_chats, meetings = load_sources(spark, data_dir, *DOCTOR_SOURCES)
    return enrich_doctors(doctors, get_latest_activity(doctor_chats, meetings))


def active_doctors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the active doctors, including any extra columns, and return the typed rows."""
    df = materialize(
        select_active_doctors(load_inputs(spark, data_dir, DOCTOR_SOURCES), rules)
    )
    Outputs(spark, output_dir).active_doctors.replace(df)
    return df


def meeting_date_writeback(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the meeting dates in the manually maintained doctor report and return it as stored."""
    doctors, meetings = load_sources(spark, data_dir, DOCTORS, MEETINGS)
    report = Outputs(spark, output_dir).doctor_report
    edited_report = load_edited_report(report, data_dir)
    write_back_meeting_dates(
        report, doctors, select_fixed_meetings(meetings), edited_report
    )
    return report.read()
