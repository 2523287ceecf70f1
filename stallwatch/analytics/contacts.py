"""Cooldown compliance, outcomes and conversion rates of follow-up messages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    datediff,
    element_at,
    expr,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    when,
)

from stallwatch.functions.codes import is_requested_by_rep
from stallwatch.functions.text import clean_id
from stallwatch.functions.times import (
    DAY_SECONDS,
    to_epoch_seconds,
    day_of,
    start_of_day,
    month_of,
)
from stallwatch.operators.rows import select_non_null
from stallwatch.operators.timeline import flag_event_within, with_previous_time
from stallwatch.plans.outputs import load_contacts
from stallwatch.rules import DEFAULT_RULES, Rules
from stallwatch.sources.catalog import MEETINGS, PURCHASES
from stallwatch.sources.tables import load

OUTCOME_DAYS = 14
CONVERSION_DAYS = 30


def find_cooldown_violations(contact_log: DataFrame, rules: Rules) -> DataFrame:
    """Return contacts sent within the cooldown period of the same rep's previous contact."""
    contacts = select_non_null(contact_log, "rep_id", "sent_at")
    return (
        with_previous_time(contacts, "rep_id", "sent_at", "previous_sent_at")
        .withColumn("gap_days", datediff(day_of("sent_at"), day_of("previous_sent_at")))
        .filter(col("gap_days") <= rules.contact_days)
    )


def replay_cooldown(contact_log: DataFrame, rules: Rules) -> DataFrame:
    """Flag whether a strictly enforced cooldown would allow each of a rep's contact days.

    Each decision depends on the previous one, so a rep's days are folded in order. Days are
    deduplicated, so the array size is bounded by the date range rather than the log row count.
    """
    contact_days = (
        select_non_null(contact_log, "rep_id", "sent_at")
        .groupBy("rep_id")
        .agg(sort_array(collect_set(day_of("sent_at"))).alias("days"))
    )

    def append_if_allowed(acc, day):
        cooldown_elapsed = datediff(day, element_at(acc, -1)) > rules.contact_days
        return when(cooldown_elapsed, array_append(acc, day)).otherwise(acc)

    allowed_days = aggregate("days", array(get("days", 0)), append_if_allowed)
    # Append the allowed days to the full list so the window can forward-fill them as `anchor_day`.
    exploded_days = contact_days.select(
        "rep_id",
        size("days").alias("day_count"),
        concat("days", allowed_days).alias("both"),
    ).select("rep_id", "day_count", posexplode("both").alias("at", "sent_day"))
    anchor_day = when(col("at") >= col("day_count"), col("sent_day"))
    running_window = Window.partitionBy("rep_id").orderBy("sent_day")
    return (
        exploded_days.withColumn("anchor_day", F.max(anchor_day).over(running_window))
        .filter("at < day_count")
        .selectExpr(
            "rep_id", "sent_day", "sent_day = anchor_day AS allowed", "anchor_day"
        )
    )


def flag_meeting_requests(
    df: DataFrame, meetings: DataFrame, day_col: str, offset_days: int, flag_col: str
) -> DataFrame:
    """Flag rows whose rep requested a meeting in the `OUTCOME_DAYS` from `day_col + offset_days`."""
    requests = select_non_null(
        meetings.filter(is_requested_by_rep()), "rep_id", "requested_at"
    )
    events = requests.select("rep_id", to_epoch_seconds("requested_at").alias("second"))
    start = to_epoch_seconds(start_of_day(day_col)) + offset_days * DAY_SECONDS
    return flag_event_within(
        df, events, ["rep_id"], start, OUTCOME_DAYS * DAY_SECONDS - 1, flag_col
    )


def measure_outcomes(
    contact_log: DataFrame, meetings: DataFrame, rules: Rules
) -> DataFrame:
    """Count contacts with a meeting request shortly before and after, by month and label."""
    label = coalesce(clean_id("sent_label"), lit("unknown")).alias("sent_label")
    contacts = (
        select_non_null(contact_log, "rep_id", "sent_at", keep=[label])
        .filter(rules.age("sent_at") >= OUTCOME_DAYS)
        .select("rep_id", day_of("sent_at").alias("sent_day"), "sent_label")
        .distinct()
    )
    contacts = flag_meeting_requests(
        contacts, meetings, "sent_day", -OUTCOME_DAYS, "was_active"
    )
    contacts = flag_meeting_requests(contacts, meetings, "sent_day", 1, "is_active")
    return (
        contacts.groupBy(month_of("sent_day").alias("sent_month"), "sent_label")
        .agg(
            count("*").alias("contacts"),
            count_if("was_active").alias("active_before"),
            count_if("is_active").alias("active_after"),
            expr("count_if(is_active AND NOT was_active) AS revived"),
        )
        .withColumn("after_rate", col("active_after") / col("contacts"))
    )


def measure_conversion(contact_log: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute the offer-to-purchase conversion rate by month and offer rank."""
    offers = (
        select_non_null(contact_log, "rep_id", "sent_at", "offered_ids")
        .select(
            "rep_id",
            "sent_at",
            posexplode(split("offered_ids", ",")).alias("at", "piece"),
        )
        .select("rep_id", "sent_at", "at", clean_id("piece").alias("hospital_id"))
        .dropna()
        .distinct()
    )
    join_keys = ["rep_id", "hospital_id"]
    purchase_events = select_non_null(purchases, *join_keys, "purchased_at").withColumn(
        "second", to_epoch_seconds("purchased_at")
    )
    window_start = to_epoch_seconds("sent_at") + 1
    window_seconds = CONVERSION_DAYS * DAY_SECONDS - 1
    return (
        flag_event_within(
            offers, purchase_events, join_keys, window_start, window_seconds, "is_taken"
        )
        .groupBy(
            month_of("sent_at").alias("sent_month"), (col("at") + 1).alias("offer_rank")
        )
        .agg(count("*").alias("offers"), count_if("is_taken").alias("taken"))
        .withColumn("uptake", col("taken") / col("offers"))
    )


def contact_window_violations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Audit the contact log for reps contacted more than once within the cooldown period."""
    return find_cooldown_violations(load_contacts(spark, data_dir, output_dir), rules)


def contact_cooldown_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Replay the contact history as if messages blocked by the cooldown had never been sent."""
    return replay_cooldown(load_contacts(spark, data_dir, output_dir), rules)


def contact_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Measure how often contacted reps request meetings before and after the contact."""
    contacts = load_contacts(spark, data_dir, output_dir)
    return measure_outcomes(contacts, load(spark, data_dir, MEETINGS), rules)


def suggestion_uptake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure how often a hospital offer leads to a purchase within 30 days, by offer rank."""
    contacts = load_contacts(spark, data_dir, output_dir)
    return measure_conversion(contacts, load(spark, data_dir, PURCHASES))
