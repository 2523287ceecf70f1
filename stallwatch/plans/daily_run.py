"""End-to-end orchestration of the daily job.

Every output is replaced atomically and depends only on the inputs and the rules. The job is
therefore idempotent, and a failed run can simply be restarted.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stallwatch.plans import doctors, opportunities, priority
from stallwatch.plans.csv_sheet import refresh_doctor_sheet
from stallwatch.plans.masters import (
    build_coverage_master,
    build_rep_master,
    label_purchases,
)
from stallwatch.plans.metrics import count_patterns
from stallwatch.plans.opportunities import (
    get_doctors_at_other_hospitals,
    get_doctors_at_purchased_hospitals,
)
from stallwatch.plans.outputs import Outputs
from stallwatch.rules import DEFAULT_RULES, Rules
from stallwatch.sinks.reports import Report
from stallwatch.sources.catalog import MEETINGS
from stallwatch.sources.drop import LandingZone
from stallwatch.sources.tables import Inputs, load_inputs
from stallwatch.workspace import run_concurrently, drop_materialized, materialize

log = logging.getLogger(__name__)

Headers = Mapping[str, Mapping[str, str]]


@dataclass
class DailyRun:
    """A single run of the daily job over cleaned inputs. Independent steps run concurrently.

    `headers` maps each stage to the column renames applied on publish. `edited_report` is a copy
    of the manually maintained doctor report that is newer than the stored one.
    """

    inputs: Inputs
    outputs: Outputs
    rules: Rules
    headers: Headers | None = None
    updates_doctor_report: bool = True
    edited_report: DataFrame | None = None

    def __post_init__(self) -> None:
        self.inputs = self.outputs.add_recorded_contacts(self.inputs)

    def run(self) -> DataFrame:
        """Publish every output, the priority report last, and return that report as stored."""
        report = self.outputs.doctor_report
        if (
            self.updates_doctor_report
            and self.edited_report is None
            and not report.exists()
        ):
            raise FileNotFoundError(f"there is no doctor report at {report.location}")
        try:
            _, recommendations = self._together(
                self.publish_masters, self.publish_reports
            )
            priority_rows = priority.expand_by_registration(
                recommendations, self.inputs.reps
            )
            columns = [*priority.LIST_COLUMNS, *opportunities.RECOMMENDATION_COLUMNS]
            self._publish("priority_list", priority_rows.select(columns))
        except Exception:
            log.error(
                "the run for %s stopped; it is safe to start again", self.rules.run_date
            )
            raise
        return self.outputs.priority_list.read()

    def publish_masters(self) -> None:
        """Overwrite the three master tables and truncate the rep info report."""
        inputs, publish = self.inputs, self._publish
        rep_master = build_rep_master(inputs.reps, inputs.assignments)
        self._together(
            lambda: publish("rep_master", rep_master),
            lambda: publish("rep_info", rep_master.limit(0)),
            lambda: publish(
                "coverage_master",
                build_coverage_master(inputs.assignments, inputs.hospitals),
            ),
            lambda: publish(
                "purchase_labels", label_purchases(inputs.purchases, self.rules)
            ),
        )

    def publish_reports(self) -> DataFrame:
        """Publish the doctor reports and return the listed reps with their recommendations."""
        inputs = self.inputs
        listed_reps, active_doctors = self._together(
            lambda: priority.select_listed_buyers(inputs, self.rules),
            self._publish_doctor_activity,
        )
        other_assignments = materialize(
            opportunities.get_assignments_with_doctors(listed_reps, inputs)
        )
        recommendations, *_ = self._together(
            lambda: self._advise(listed_reps, active_doctors, other_assignments),
            lambda: self._publish(
                "doctors_at_purchased",
                get_doctors_at_purchased_hospitals(active_doctors, listed_reps),
            ),
            lambda: self._publish(
                "doctors_at_other",
                get_doctors_at_other_hospitals(listed_reps, inputs, other_assignments),
            ),
        )
        drop_materialized(other_assignments)
        return recommendations

    def _advise(
        self,
        listed_reps: DataFrame,
        active_doctors: DataFrame,
        other_assignments: DataFrame,
    ) -> DataFrame:
        recommendations = materialize(
            opportunities.add_recommendations(
                listed_reps, active_doctors, self.inputs, self.rules, other_assignments
            )
        )
        for row in sorted(count_patterns(recommendations).collect()):
            log.info("%s, %s: %d rows", row.pattern, row.reason, row.row_count)
        return recommendations

    def _publish_doctor_activity(self) -> DataFrame:
        """Publish the two reports independent of the priority list; return the active doctors."""
        inputs = self.inputs
        activity = materialize(
            doctors.get_latest_activity(inputs.doctor_chats, inputs.meetings)
        )
        active_doctors, _ = self._together(
            lambda: materialize(
                doctors.select_active_doctors(inputs, self.rules, activity)
            ),
            lambda: self._update_doctor_report(activity),
        )
        self._publish("active_doctors", active_doctors)
        return active_doctors

    def _update_doctor_report(self, activity: DataFrame) -> None:
        report = self.outputs.doctor_report
        edited_report = self.edited_report
        if self.updates_doctor_report:
            row_count = doctors.write_back_meeting_dates(
                report, self.inputs.doctors, activity, edited_report
            )
            log.info("meeting_date_writeback: %d rows", row_count)

    def _publish(self, stage: str, df: DataFrame) -> None:
        output = self.outputs.by_stage()[stage]
        headers = dict((self.headers or {}).get(stage, {}))
        if isinstance(output, Report):
            row_count = output.replace(df, headers)
        else:
            row_count = output.replace(df.withColumnsRenamed(headers))
        log.info("%s: %d rows", stage, row_count)

    def _together(self, *steps) -> list:
        return run_concurrently(self.inputs.purchases.sparkSession, steps)


def daily_followup_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    headers: Headers | None = None,
) -> DataFrame:
    """Run the daily job on Parquet tables, and return the published priority report."""
    outputs = Outputs(spark, output_dir)
    inputs = load_inputs(spark, data_dir)
    edited_report = doctors.load_edited_report(outputs.doctor_report, data_dir)
    return DailyRun(inputs, outputs, rules, headers, edited_report=edited_report).run()


def run_from_landing_zone(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    headers: Headers | None = None,
    doctor_sheet: str | None = None,
) -> DataFrame:
    """Run the daily job on CSV files in a landing zone, and return the published priority report.

    The landing zone contains no doctor report. Meeting dates are written back to the report in the
    output folder if it exists, and to the CSV file `doctor_sheet` if given.
    """
    outputs = Outputs(spark, output_dir)
    inputs = LandingZone(spark, landing_dir).inputs()
    has_report = outputs.doctor_report.exists()
    if doctor_sheet:
        meeting_export = f"{landing_dir}/{MEETINGS.folder}/{MEETINGS.file_name}"
        refresh_doctor_sheet(spark, doctor_sheet, meeting_export)
    elif not has_report:
        log.warning(
            "no meeting dates are written back: there is no doctor report or sheet"
        )
    return DailyRun(inputs, outputs, rules, headers, has_report).run()
