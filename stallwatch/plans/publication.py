"""Publish the four daily reports to fixed paths, using the sales team's spreadsheet headers."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from stallwatch.functions.text import quoted
from stallwatch.operators.joins import stack
from stallwatch.plans.opportunities import (
    add_recommendations,
    get_doctors_at_other_hospitals,
    get_doctors_at_purchased_hospitals,
    get_listed_reps_and_active_doctors,
    write_back_recommendations,
)
from stallwatch.plans.outputs import SHEET_HEADERS, Outputs, load_with_contacts
from stallwatch.plans.priority import LIST_COLUMNS, expand_by_registration
from stallwatch.rules import DEFAULT_RULES, Rules
from stallwatch.sinks.reports import read_published
from stallwatch.sources.tables import Inputs
from stallwatch.workspace import run_concurrently, materialize


def publish_sheets(inputs: Inputs, outputs: Outputs, rules: Rules) -> dict[str, str]:
    """Overwrite the reports, add recommendations to the priority list, and return report paths."""
    listed_reps, active_doctors = get_listed_reps_and_active_doctors(inputs, rules)
    builders = {
        "priority_list": lambda: expand_by_registration(
            listed_reps, inputs.reps
        ).select(LIST_COLUMNS),
        "active_doctors": lambda: active_doctors,
        "doctors_at_purchased": lambda: get_doctors_at_purchased_hospitals(
            active_doctors, listed_reps
        ),
        "doctors_at_other": lambda: get_doctors_at_other_hospitals(listed_reps, inputs),
    }
    reports = {name: outputs.by_stage()[name] for name in builders}

    def publish_report(name: str) -> None:
        reports[name].replace(builders[name]().drop("row_seq"), SHEET_HEADERS[name])

    publish_tasks = [partial(publish_report, name) for name in reports]
    recommendations, *_ = run_concurrently(
        listed_reps.sparkSession,
        [
            lambda: materialize(
                add_recommendations(listed_reps, active_doctors, inputs, rules)
            ),
            *publish_tasks,
        ],
    )
    write_back_recommendations(outputs.priority_list, recommendations)
    return {name: report.address for name, report in reports.items()}


def profile_sheets(spark: SparkSession, report_paths: Mapping[str, str]) -> DataFrame:
    """Return the header, row count and non-empty cell count of every published report column."""

    def profile_report(name: str) -> DataFrame:
        report_df = read_published(spark, report_paths[name])
        column_stats = [
            struct(
                lit(name).alias("report_name"),
                lit(position).alias("column_no"),
                lit(header).alias("header"),
                count("*").alias("row_count"),
                count_if(col(quoted(header)) != "").alias("filled_cells"),
            )
            for position, header in enumerate(report_df.columns, 1)
        ]
        return report_df.agg(array(*column_stats).alias("columns")).select(
            inline("columns")
        )

    return stack(
        run_concurrently(
            spark, [partial(profile_report, name) for name in report_paths]
        )
    )


def report_publication(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the four reports and return a column profile of the published files."""
    inputs = load_with_contacts(spark, data_dir, output_dir)
    return profile_sheets(
        spark, publish_sheets(inputs, Outputs(spark, output_dir), rules)
    )
