"""Synthetic edge-case tables: hot keys, duplicates, padding, nulls and boundary timestamps."""

import random
from datetime import datetime, timedelta

RUN_START = datetime(2024, 3, 31)
AGES_IN_DAYS = (
    -2,
    -1,
    0,
    1,
    3,
    4,
    5,
    6,
    7,
    8,
    10,
    14,
    15,
    16,
    18,
    19,
    29,
    30,
    31,
    33,
    45,
    60,
    61,
    95,
    400,
)
SECOND_OFFSETS = (0, 0, 1, 1800, 3600, 3601, 9 * 3600, 86399)
UNPARSEABLE_TIMESTAMPS = (
    "",
    " ",
    "-",
    "不明",
    "2024",
    "2024-03",
    "2024-02-30",
    "2024-03-20 24:00",
    "today",
)
WHITESPACE_CHARS = (" ", "\t", "\xa0", "\u3000", "\n")
EDGE_CASE_NAMES = (
    "Alder",
    "Birch, Annex",
    'The "Elm"',
    " padded ",
    "back\\slash",
    "two\nlines",
    "NA",
    "🏥",
)


class RandomDataGenerator:
    """Generate reproducible test values from a seeded random number generator."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def dirty(self, text: str) -> str | None:
        sample = self.random.random()
        if sample < 0.04:
            return self.pick([None, "", " "])
        return (
            f"{self.pick(WHITESPACE_CHARS)}{text}{self.pick(WHITESPACE_CHARS)}"
            if sample < 0.12
            else text
        )

    def id(self, prefix: str, cardinality: int) -> str | None:
        """Return a skewed random ID; about a third of calls produce the same hot key."""
        number = (
            0 if self.random.random() < 1 / 3 else self.random.randrange(1, cardinality)
        )
        return self.dirty(f"{prefix}{number}")

    def rep(self) -> str | None:
        return self.id("0", 120)

    def doctor(self) -> str | None:
        return self.id("0", 50)

    def hospital(self) -> str | None:
        return self.id("H", 25)

    def time(self, *extra_formats: str) -> str | None:
        if self.random.random() < 0.05:
            return self.pick(UNPARSEABLE_TIMESTAMPS)
        timestamp = RUN_START + timedelta(
            -self.pick(AGES_IN_DAYS), self.pick(SECOND_OFFSETS)
        )
        formats = (
            "%Y-%m-%d %H:%M:%S",
            "%Y/%-m/%-d %-H:%M:%S",
            "%Y-%m-%dT%H:%M",
            "%Y/%m/%d",
        )
        return self.dirty(timestamp.strftime(self.pick(formats + extra_formats)))

    def file(self) -> str:
        return f"export_{self.pick([2021, 2022, 2023])}.csv"

    def table(self, num_rows: int, **columns) -> list[dict]:
        """Generate `num_rows` rows plus 5% duplicates; each column is a callable or a sequence of choices."""
        rows = [
            {
                name: spec() if callable(spec) else self.pick(spec)
                for name, spec in columns.items()
            }
            for _ in range(num_rows)
        ]
        return rows + self.random.sample(rows, num_rows // 20)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all input tables for a data directory."""
    gen = RandomDataGenerator(seed)
    rep = gen.rep
    doctor = gen.doctor
    hospital = gen.hospital
    time = gen.time
    names = (*EDGE_CASE_NAMES, None)
    holdout_flags = (True, False, False, None)

    def cancellation_time():
        return time() if gen.random.random() < 0.5 else None

    tables = {
        "reps": gen.table(
            400,
            rep_id=rep,
            user_name=names,
            job_name=("MR", "MS", None),
            office_id=lambda: gen.id("00", 3),
            office_name=names,
            source_file=gen.file,
        ),
        "assignments": gen.table(
            800,
            rep_id=rep,
            hospital_id=hospital,
            assigned_start_date=time,
            source_file=gen.file,
        ),
        "hospitals": gen.table(
            30,
            hospital_id=hospital,
            prefecture=("東", "西", " ", None),
            assigned_pic_count=(3, None),
        ),
        "purchases": gen.table(
            260,
            rep_id=rep,
            rep_name=names,
            hospital_id=hospital,
            purchased_at=time,
            cancel_booked=cancellation_time,
            cancel_done=cancellation_time,
        ),
        "doctors": gen.table(
            80,
            doctor_id=doctor,
            doctor_name=(*names, "ConTESTa", "ｔｅｓｔ", "teſt"),
            hospital_id=hospital,
            hospital_name=(
                *names,
                "In.HOUSE",
                "InxHOUSE",
                "in.house",
                "テスト病院",
                "ﾃｽﾄ",
                "",
            ),
            last_access_at=time,
            specialty=("内科", None),
            old_message_date=time,
        ),
        "meetings": gen.table(
            900,
            doctor_id=doctor,
            rep_id=rep,
            status=lambda: gen.dirty(
                gen.pick(["NEW", "FIXED", "FIXED", "CANCELED", "new"])
            ),
            origin=lambda: gen.dirty(gen.pick(["MR", "MR", "MR", "DR", "mr"])),
            requested_at=time,
        ),
        "doctor_chats": gen.table(150, doctor_id=doctor, updated_at=time),
        "rep_chats": gen.table(
            350,
            rep_id=rep,
            reader_id=lambda: gen.pick([None, None, " ", doctor()]),
            unread=(None, 0, 2, -1),
            updated_at=time,
        ),
        "contact_log": gen.table(
            120,
            rep_id=rep,
            sent_at=lambda: time("%-m/%-d/%Y", "%m/%d/%Y %-H:%M", "%Y%m%d"),
            sent_label=("Pattern 0", " Pattern 0", "", None),
            offered_ids=lambda: gen.pick(
                [None, ", ".join(hospital() or "" for _ in range(3))]
            ),
        ),
        "doctor_report": gen.table(
            60, doctor_id=doctor, note=names, meeting_request_date=("outdated", None)
        ),
        "contact_trial": gen.table(
            300, rep_id=rep, hospital_id=hospital, drawn_at=time, held_out=holdout_flags
        ),
    }
    statuses = ("FIXED", " CANCELED", "REJECTED", "EXPIRED", "fixed", "NEW", None)
    tables["meeting_changes"] = [
        {**gen.pick(tables["meetings"]), **change}
        for change in gen.table(1200, status=statuses, changed_at=time)
    ]
    return tables
