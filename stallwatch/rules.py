"""Follow-up thresholds and the date predicates derived from them."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_sub,
    datediff,
    lit,
    when,
)

from stallwatch.functions.times import day_of, start_of_day

# Labels shown to the sales team in the priority report.
CHAT_REASON = "メッセージ"
MEETING_REASON = "面会"
BOTH_REASONS = "メッセージ・面会"
PATTERN_NO_OPPORTUNITY = "Pattern 0"
PATTERN_PURCHASED_HOSPITAL = "Pattern Sα-1"
PATTERN_OTHER_HOSPITAL = "Pattern Sα-2"
PATTERN_BOTH = "Pattern Sα-3"


def _null_as_false(condition: Column) -> Column:
    return coalesce(condition, lit(False))


def reason_label(chat_stalled: Column, meeting_stalled: Column) -> Column:
    """Return the stall label for the chat rule, the meeting rule or both; null if neither holds."""
    when_both = when(chat_stalled & meeting_stalled, BOTH_REASONS)
    return when_both.when(chat_stalled, CHAT_REASON).when(
        meeting_stalled, MEETING_REASON
    )


@dataclass(frozen=True)
class Rules:
    """Configuration for one run. All bounds are inclusive, and all predicates are false for null.

    Ages are relative to `run_date`, never the system clock, so runs are reproducible. The first
    four fields may be columns, which allows evaluating many dates or thresholds in a single pass.
    """

    run_date: date | Column
    purchase_days: int | Column = 15
    stall_days: int | Column = 5
    contact_days: int | Column = 30
    recent_months: int = 1
    access_days: int = 7
    min_hospitals: int = 2
    max_suggestions: int = 3
    test_place_pattern: str = r"In\.HOUSE|テスト"
    test_user_pattern: str = "(?i)test"

    def __post_init__(self) -> None:
        if not isinstance(self.run_date, date | Column) or isinstance(
            self.run_date, datetime
        ):
            raise ValueError(
                f"the run date must be a calendar day, not {self.run_date!r}"
            )

    def age(self, timestamp: Column | str) -> Column:
        """Return the calendar days from `timestamp` to the run date; negative for future dates."""
        return datediff(lit(self.run_date), day_of(timestamp))

    def is_recent_purchase(self) -> Column:
        """Check whether `purchased_at` is within `recent_months` before the run date starts."""
        return self._purchased_since(
            add_months(lit(self.run_date), -self.recent_months)
        )

    def is_new_purchase(self) -> Column:
        """Check whether `purchased_at` is within `purchase_days` before the run date starts."""
        return self._purchased_since(date_sub(lit(self.run_date), self.purchase_days))

    def is_stale(self, timestamp: Column | str) -> Column:
        """Check whether a chat or request timestamp is at least `stall_days` old."""
        return _null_as_false(self.age(timestamp) >= self.stall_days)

    def is_recent_contact(self, timestamp: Column | str) -> Column:
        """Check whether a contact is recent enough to suppress its rep; future dates are not."""
        return _null_as_false(self.age(timestamp).between(0, self.contact_days))

    def is_recent_access(self) -> Column:
        """Check whether `last_access_at` is at most `access_days` old or in the future."""
        return _null_as_false(self.age("last_access_at") <= self.access_days)

    def is_test_place(self) -> Column:
        """Check whether `hospital_name` identifies a test or in-house hospital."""
        return _null_as_false(col("hospital_name").rlike(self.test_place_pattern))

    def is_test_user(self) -> Column:
        """Check whether `doctor_name` identifies a test account."""
        return _null_as_false(col("doctor_name").rlike(self.test_user_pattern))

    def stall_reason(self, chat_was_read: Column) -> Column:
        """Derive the stall reason from `last_chat_at` and `last_request_at`; null if not stalled."""
        chat_stalled = self.is_stale("last_chat_at") & ~chat_was_read
        return reason_label(chat_stalled, self.is_stale("last_request_at"))

    def _purchased_since(self, start_date: Column) -> Column:
        run_start = start_of_day(lit(self.run_date))
        return _null_as_false(
            col("purchased_at").between(start_of_day(start_date), run_start)
        )


# A fixed default date keeps queries reproducible when the caller does not specify one.
DEFAULT_RULES = Rules(run_date=date(2024, 3, 31))
