"""Meeting requests, chats and follow-up contacts, aggregated to one row per rep.

All are plain aggregations, so partial aggregation before the shuffle handles skewed rep keys.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    when,
    zeroifnull,
)

from stallwatch.functions.codes import is_requested_by_rep, is_answered, is_open
from stallwatch.operators.rows import select_non_null
from stallwatch.plans.outputs import load_contacts
from stallwatch.rules import DEFAULT_RULES, Rules
from stallwatch.sources.catalog import MEETINGS, REP_CHATS
from stallwatch.sources.tables import load


def summarize_requests(meetings: DataFrame) -> DataFrame:
    """Count each rep's own answered and open requests, and get the latest open request time."""
    return (
        meetings.filter(
            is_requested_by_rep() & (is_open() | is_answered()) & isnotnull("rep_id")
        )
        .groupBy("rep_id")
        .agg(
            count_if(is_answered()).alias("fixed_count"),
            count_if(is_open()).alias("new_count"),
            F.max(when(is_open(), col("requested_at"))).alias("last_request_at"),
        )
    )


def last_reader() -> Column:
    """Return an aggregate for the last non-null reader in export order.

    This is not necessarily the reader of the latest chat.
    """
    return expr("max_by(reader_id, if(reader_id IS NULL, NULL, row_seq))")


def summarize_chats(rep_chats: DataFrame) -> DataFrame:
    """Return each rep's chat count, unread message total, last reader and latest chat time."""
    return (
        rep_chats.filter(isnotnull("rep_id"))
        .groupBy("rep_id")
        .agg(
            count("*").alias("chat_rows"),
            zeroifnull(F.sum("unread")).alias("unread_total"),
            last_reader().alias("reader_id"),
            F.max("updated_at").alias("last_chat_at"),
        )
    )


def get_recently_contacted_reps(contact_log: DataFrame, rules: Rules) -> DataFrame:
    """Return the reps who were sent a follow-up message too recently to receive another."""
    contacts = select_non_null(contact_log, "rep_id", "sent_at")
    return (
        contacts.filter(rules.is_recent_contact("sent_at")).select("rep_id").distinct()
    )


def rep_meeting_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count answered and open meeting requests for every rep."""
    return summarize_requests(load(spark, data_dir, MEETINGS))


def rep_chat_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize every rep's chats."""
    return summarize_chats(load(spark, data_dir, REP_CHATS))


def recent_contacts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the recently contacted reps. A missing or unusable contact log yields no rows."""
    return get_recently_contacted_reps(
        load_contacts(spark, data_dir, output_dir), rules
    )
