"""Catalog of the service's exports: file locations, CSV headers and column cleaning rules."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from stallwatch.functions.text import WHITE_SPACE, clean_id, trimmed
from stallwatch.functions.times import read_log_time, read_time

# Cleaning function per column name, shared by all sources. Unlisted columns are left unchanged.
# A blank reader_id stays distinct from null because it overrides an earlier reader_id.
CLEANERS: Mapping[str, Callable[[str], Column]] = {
    "rep_id": clean_id,
    "doctor_id": clean_id,
    "hospital_id": clean_id,
    "status": clean_id,
    "origin": clean_id,
    "reader_id": trimmed,
    "purchased_at": read_time,
    "last_access_at": read_time,
    "requested_at": read_time,
    "updated_at": read_time,
    "sent_at": read_log_time,
}
COUNT_COLUMNS = ("row_seq", "assigned_pic_count", "unread")


class MissingColumnError(ValueError):
    """Raised when a source is missing a required column."""

    def __init__(self, location: str, missing: Sequence[str]):
        super().__init__(f"{location} lacks {', '.join(missing)}")


@dataclass(frozen=True)
class Source:
    """Definition of a source dataset.

    `headers` maps each required column to its CSV header, and `YYYY` in `file_name` is a year
    placeholder. An `ordered` source stores its row order in `row_seq`. An `optional` source may be
    absent. Headers of `loose` columns are matched ignoring case and surrounding whitespace, and
    `notes` lists optional string columns. With `keeps_extras`, unknown columns pass through unless
    they are listed in `outdated`.
    """

    name: str
    folder: str
    file_name: str
    headers: Mapping[str, str]
    ordered: bool = False
    optional: bool = False
    loose: tuple[str, ...] = ()
    notes: tuple[str, ...] = ()
    keeps_extras: bool = False
    outdated: tuple[str, ...] = ()

    @property
    def yearly(self) -> bool:
        """Whether the source is delivered as one file per year."""
        return "YYYY" in self.file_name

    @property
    def file_pattern(self) -> str:
        """The glob pattern that the full file name must match."""
        return self.file_name.replace("YYYY", "[0-9]" * 4)

    @property
    def columns(self) -> list[str]:
        """The required columns of this source's table."""
        return [*(["row_seq"] if self.ordered else []), *self.headers]

    @property
    def schema(self) -> str:
        """The DDL schema of the required columns before cleaning."""
        dtypes = (
            "bigint" if name in COUNT_COLUMNS else "string" for name in self.columns
        )
        return ", ".join(f"{name} {dtype}" for name, dtype in zip(self.columns, dtypes))

    def positions(self, header: Sequence[str]) -> dict[str, int]:
        """Map each required column present in `header` to the index of its first occurrence."""
        normalized = [name.strip(WHITE_SPACE).lower() for name in header]
        indices = {}
        for column, expected in self.headers.items():
            names, expected = (
                (normalized, expected.lower())
                if column in self.loose
                else (header, expected)
            )
            if expected in names:
                indices[column] = names.index(expected)
        return indices

    def missing_headers(self, header: Sequence[str]) -> list[str]:
        """Return the required headers missing from `header`, sorted by code point."""
        indices = self.positions(header)
        return sorted(
            expected
            for column, expected in self.headers.items()
            if column not in indices
        )

    def clean(self, raw_df: DataFrame) -> DataFrame:
        """Trim IDs and codes, parse timestamps and drop outdated columns. All rows are kept."""
        cleaned_cols = {
            name: CLEANERS[name](name) for name in self.headers if name in CLEANERS
        }
        df = raw_df.withColumns(cleaned_cols)
        return df.drop(*self.outdated) if self.outdated else df


# The paths and headers below match the files delivered by the upstream service.
REPS = Source(
    "reps",
    "rep_info",
    "pr_registration_officeusers_YYYY.csv",
    {
        "rep_id": "officeUserId",
        "created": "created",
        "user_name": "userName",
        "age": "age",
        "sex": "sex",
        "job_name": "jobName",
        "office_id": "officeId",
        "office_name": "officeName",
        "office_type": "officeType",
    },
)
ASSIGNMENTS = Source(
    "assignments",
    "handling",
    "handlingHospital_YYYY.csv",
    {
        "rep_id": "officeuserid",
        "hospital_id": "officeid",
        "assigned_start_date": "start",
    },
)
HOSPITALS = Source(
    "hospitals",
    "hospital",
    "hp_master_df.csv",
    {
        "hospital_id": "officeId",
        "prefecture": "都道府県",
        "assigned_pic_count": "全担当者数",
    },
)
PURCHASES = Source(
    "purchases",
    "payment",
    "liteplan_payment.csv",
    {
        "rep_id": "ユーザーID",
        "rep_name": "氏名",
        "hospital_id": "ライト購入施設ID",
        "purchased_at": "購入時刻",
        "cancel_booked": "解除予約日",
        "cancel_done": "解除完了日",
    },
)
DOCTORS = Source(
    "doctors",
    "activity",
    "Dr_active_user.csv",
    {
        "doctor_id": "オフィスユーザーID",
        "doctor_name": "ユーザー名",
        "hospital_id": "企業ID",
        "hospital_name": "事業所名",
        "last_access_at": "最終利用時刻",
    },
    ordered=True,
    keeps_extras=True,
    outdated=(
        "old_message_date",
        "old_meeting_date",
        "Updated Date",
        "面会リクエスト日",
    ),
)
MEETINGS = Source(
    "meetings",
    "activity",
    "dr_menkai_status.csv",
    {
        "doctor_id": "Dr Office User ID",
        "rep_id": "Mr Office User ID",
        "status": "面会ステータス",
        "origin": "リクエスト元",
        "requested_at": "リクエスト日時 Date",
    },
)
DOCTOR_CHATS = Source(
    "doctor_chats",
    "activity",
    "dr_chat_status.csv",
    {"doctor_id": "送信者ID", "updated_at": "Updated Date"},
)
REP_CHATS = Source(
    "rep_chats",
    "activity",
    "mr_chat_status.csv",
    {
        "rep_id": "送信者ID",
        "reader_id": "既読者ID",
        "unread": "未読のメッセージ数",
        "updated_at": "Updated Date",
    },
    ordered=True,
)
CONTACT_LOG = Source(
    "contact_log",
    "log",
    "Log.csv",
    {"rep_id": "officeUserId", "sent_at": "送信日時"},
    optional=True,
    loose=("rep_id",),
    notes=("hospital_id", "sent_label", "offered_ids"),
)

SOURCES = (
    REPS,
    ASSIGNMENTS,
    HOSPITALS,
    PURCHASES,
    DOCTORS,
    MEETINGS,
    DOCTOR_CHATS,
    REP_CHATS,
    CONTACT_LOG,
)
