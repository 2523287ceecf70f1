"""Status codes and predicates for cleaned purchases, meetings and chats."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

# Meeting codes as the service exports them.
ORIGIN_REP = "MR"
STATUS_OPEN = "NEW"
STATUS_FIXED = "FIXED"
STATUS_CANCELED = "CANCELED"
STATUS_REJECTED = "REJECTED"
STATUS_EXPIRED = "EXPIRED"


def is_live() -> Column:
    """Return true unless both cancellation columns are non-null, whether parseable or not."""
    return col("cancel_booked").isNull() | col("cancel_done").isNull()


def is_requested_by_rep() -> Column:
    """Return true if the rep, not the doctor, requested the meeting."""
    return col("origin").eqNullSafe(ORIGIN_REP)


def is_open() -> Column:
    """Return true if the meeting request is still awaiting an answer."""
    return col("status").eqNullSafe(STATUS_OPEN)


def is_fixed() -> Column:
    """Return true if the meeting was confirmed."""
    return col("status").eqNullSafe(STATUS_FIXED)


def is_answered() -> Column:
    """Return true if the doctor responded to the request; a cancellation counts as a response."""
    return is_fixed() | col("status").eqNullSafe(STATUS_CANCELED)


def is_closed() -> Column:
    """Return true if the request is no longer pending, whether or not the doctor responded."""
    return is_answered() | col("status").isin(STATUS_REJECTED, STATUS_EXPIRED)


def has_reader() -> Column:
    """Return true if a doctor is recorded as the chat's reader."""
    return coalesce("reader_id", lit("")) != ""
