"""Streaming jobs that maintain per-rep state: stalls, post-purchase inactivity and suppression."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_set,
    date_add,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    lit,
    when,
)

from stallwatch.functions.codes import is_requested_by_rep, has_reader, is_open
from stallwatch.functions.times import (
    DAY_SECONDS,
    to_epoch_seconds,
    day_of,
    start_of_day,
)
from stallwatch.operators.joins import stack
from stallwatch.operators.rows import select_non_null
from stallwatch.operators.timeline import (
    explode_bucket_markers,
    bucket_summary_aggs,
    has_event_in_window,
)
from stallwatch.plans.engagement import last_reader
from stallwatch.rules import Rules
from stallwatch.sources.catalog import CONTACT_LOG, MEETINGS, PURCHASES, REP_CHATS
from stallwatch.streaming.jobs import UpsertJob


class StallState(UpsertJob):
    """Track each rep's latest chat, last reader and latest open request.

    A rep can stall without any new event, so the reason is computed at read time, not stored.
    """

    def __init__(
        self, rep_chats: DataFrame, meetings: DataFrame, location: str, rules: Rules
    ):
        open_requests = MEETINGS.clean(meetings).filter(
            is_requested_by_rep() & is_open()
        )
        rep_states = (
            stack(
                [
                    REP_CHATS.clean(rep_chats),
                    open_requests.select("rep_id", "requested_at"),
                ]
            )
            .filter(isnotnull("rep_id"))
            .groupBy("rep_id")
            .agg(
                F.max("updated_at").alias("last_chat_at"),
                last_reader().alias("reader_id"),
                F.max("requested_at").alias("last_request_at"),
            )
        )
        super().__init__(rep_states, location, ["rep_id"])
        self.rules = rules

    def read(self) -> DataFrame:
        return self.table.read().withColumn(
            "reason", self.rules.stall_reason(has_reader())
        )


class InactiveBuyerAlerts(UpsertJob):
    """Alert on purchases after which the rep requested no meeting within `stall_days`.

    A stream-stream join would need a watermark and could not retract an alert. Instead, both
    streams feed one aggregate per rep and time bucket, which holds the bucket's distinct purchase
    times and the two request times that can match them. A late-arriving request retracts the
    alerts it matches.
    """

    def __init__(
        self, purchases: DataFrame, meetings: DataFrame, location: str, rules: Rules
    ):
        self.rules = rules
        self.width = width = rules.stall_days * DAY_SECONDS
        bucketed_purchases = select_non_null(
            PURCHASES.clean(purchases), "rep_id", "purchased_at"
        ).withColumn("slot", floor(to_epoch_seconds("purchased_at") / width))
        rep_meetings = MEETINGS.clean(meetings).filter(is_requested_by_rep())
        requests = select_non_null(rep_meetings, "rep_id", "requested_at")
        markers = requests.select(
            "rep_id", explode_bucket_markers(to_epoch_seconds("requested_at"), width)
        )
        buckets = (
            stack([bucketed_purchases, markers])
            .groupBy("rep_id", "slot")
            .agg(collect_set("purchased_at").alias("purchases"), *bucket_summary_aggs())
        )
        super().__init__(buckets, location, ["rep_id", "purchased_at"])

    def store(self, batch_df: DataFrame, batch: int) -> None:
        alerts = batch_df.withColumn("purchased_at", explode("purchases")).select(
            "rep_id",
            "purchased_at",
            expr(f"purchased_at + INTERVAL {self.width} SECONDS AS deadline_at"),
            has_event_in_window(to_epoch_seconds("purchased_at"), self.width).alias(
                "is_removed"
            ),
        )
        self.table.upsert(alerts, batch)

    def read(self) -> DataFrame:
        """Return the alerts whose deadline is at or before the start of the run date."""
        return self.table.read().filter(
            col("deadline_at") <= start_of_day(lit(self.rules.run_date))
        )


class SuppressionTable(UpsertJob):
    """Track the date from which each contacted rep may be contacted again.

    Entries dated after the run date are ignored. Their dates are stored separately so that they
    take effect once the job is resumed with a run date on or after them.
    """

    def __init__(self, contact_log: DataFrame, location: str, rules: Rules):
        sent_day = day_of("sent_at")
        is_future = rules.age("sent_at") < 0
        contact_dates = (
            select_non_null(CONTACT_LOG.clean(contact_log), "rep_id", "sent_at")
            .groupBy("rep_id")
            .agg(
                F.max(when(~is_future, sent_day)).alias("last_day"),
                collect_set(when(is_future, sent_day)).alias("days_ahead"),
            )
        )
        super().__init__(contact_dates, location, ["rep_id"])
        self.rules = rules

    def read(self) -> DataFrame:
        effective_days = F.filter("days_ahead", lambda day: self.rules.age(day) >= 0)
        last_contact_day = greatest("last_day", array_max(effective_days)).alias(
            "last_contact_day"
        )
        suppression_columns = {
            "eligible_from": date_add("last_contact_day", self.rules.contact_days + 1),
            "suppressed": self.rules.is_recent_contact("last_contact_day"),
        }
        return (
            self.table.read()
            .select("rep_id", last_contact_day)
            .dropna()
            .withColumns(suppression_columns)
        )
