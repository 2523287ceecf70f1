"""A small synthetic dataset with hand-computed expected results for run date 2024-03-31.

It covers all four patterns, all three reasons and both sides of every threshold. M5 was contacted
exactly 30 days ago. M6 purchased 16 days ago, M7 purchased twice, M8 covers one hospital and M9
purchased after midnight on the run date. For M10, the last reader in file order is non-null, and
a recent meeting request masks an older one.
"""

import csv
from pathlib import Path

from stallwatch.sources.catalog import SOURCES

COVERAGE = {
    "M1": "H1 H2 H3 H4 H10",
    "M2": "H1 H9",
    "M3": "H2 H3 H5",
    "M4": "H8 H9",
    "M8": "H1 H1",
    **dict.fromkeys(["M5", "M6", "M7", "M9", "M10"], "H1 H2"),
}


def _parse_rows(csv_text: str) -> list[dict]:
    lines = [line.strip() for line in csv_text.strip().splitlines()]
    return [
        {
            column: int(value) if value.isdigit() else value or None
            for column, value in row.items()
        }
        for row in csv.DictReader(lines)
    ]


TABLES = {
    "reps": [{"rep_id": f"M{number}"} for number in range(1, 12)],
    "assignments": [
        {"rep_id": rep_id, "hospital_id": hospital_id}
        for rep_id, hospital_ids in COVERAGE.items()
        for hospital_id in hospital_ids.split()
    ],
    "hospitals": _parse_rows("""
        hospital_id,prefecture,assigned_pic_count
        H1,東京都,12
        H2,大阪府,7
        H3,京都府,3
    """),
    "purchases": _parse_rows("""
        rep_id,rep_name,hospital_id,purchased_at,cancel_booked,cancel_done
        M1," Rep, 1",H1,2024-03-20 10:00:00,,
        M2,Rep 2,H1,2024-03-16 00:00:00,2024-04-30,
        M3,Rep 3,H2,2024-03-31 00:00:00,,
        M4,Rep 4,H9,2024-03-25 08:00:00,,
        M4,Rep 4,H8,2024-01-05 08:00:00,2024-01-20,2024-01-31
        M5,Rep 5,H1,2024-03-22 08:00:00,,
        M6,Rep 6,H1,2024-03-15 23:59:59,,
        M7,Rep 7,H1,2024-03-22 08:00:00,,
        M7,Rep 7,H2,2024-02-28 23:59:59,,2024-03-01
        M8,Rep 8,H1,2024-03-22 08:00:00,,
        M9,Rep 9,H1,2024-03-31 09:00:00,,
        M10,Rep 10,H1,2024-03-22 08:00:00,,
        M11,Rep 11,H1,2024-02-29 00:00:00,,
        M12,Rep 12,H1,junk,,
    """),
    "doctors": _parse_rows("""
        doctor_id,doctor_name,hospital_id,hospital_name,last_access_at
        D1,Doc 1,H1,Alder,2024-03-24 00:00:00
        D2,Doc 2,H2,Birch,2024-03-23 23:59:59
        D3,Doc 3,H3,Cedar,2024-04-02 09:00:00
        D4,Doc 4,H3,Cedar Annex,2024-03-30 09:00:00
        D5,ConTESTa,H4,Dogwood,2024-03-30 09:00:00
        D6,Doc 6,H10,テスト病院,2024-03-30 09:00:00
        D7,Doc 7,H5,,2024-03-30 09:00:00
        D8,Doc 8,H5,Elm,junk
    """),
    "meetings": _parse_rows("""
        doctor_id,rep_id,status,origin,requested_at
        D1,M1,NEW,MR,2024-03-26
        D1,M1,NEW,DR,2024-03-30
        D4,M1,CANCELED,MR,2024-03-21
        D2,M1,FIXED,MR,2024-03-22
        D3,M2,FIXED,DR,2024-03-10
        D2,M3,NEW,MR,2024-03-01
        D1,M5,NEW,MR,2024-03-23
        D1,M10,NEW,MR,2024-03-01
        D1,M10,NEW,MR,2024-03-27
    """),
    "doctor_chats": _parse_rows("""
        doctor_id,updated_at
        D1,2023/9/1
        D1,2023/10/1
        D2,2024-03-20
        D5,2024-03-20
        D6,2024-03-20
        D7,2024-03-20
        D8,2024-03-20
    """),
    "rep_chats": _parse_rows("""
        rep_id,unread,reader_id,updated_at
        M1,2,,2024-03-26
        M1,1,,2024-03-21
        M2,,,2024-03-20
        M4,4,,2024-03-26
        M5,1,,2024-03-27
        M10,0,D2,2024-03-24
        M10,0,D1,2024-03-23
        M10,5,,2024-03-25
    """),
    "contact_log": _parse_rows("""
        rep_id,sent_at
        M5,3/1/2024 9:03:00
        M4,2024-02-29
        M4,2024-04-01 00:00:00
        M2,junk
        ,2024-03-30
    """),
    "doctor_report": _parse_rows("""
        doctor_id,note,meeting_request_date
        D9,unknown,2022-01-01
        D2 ,padded,2022-01-01
        D1,,2022-01-01
    """),
}

_MARCH_26 = "2024-03-26 00:00:00"
PRIORITY_REPORT = [
    ("M1", " Rep, 1", "H1", "2024-03-20", _MARCH_26, "2", "1", "3", "", _MARCH_26)
    + ("メッセージ・面会", "Pattern Sα-3", "Cedar, テスト病院, Birch", "H3, H10, H2"),
    ("M2", "Rep 2", "H1", "2024-03-16", "", "0", "0", "0", "", "2024-03-20 00:00:00")
    + ("メッセージ", "Pattern Sα-1", "", ""),
    ("M3", "Rep 3", "H2", "2024-03-31", "2024-03-01 00:00:00", "0", "1", "", "", "")
    + ("面会", "Pattern Sα-2", "Cedar", "H3"),
    ("M4", "Rep 4", "H9", "2024-03-25", "", "0", "0", "4", "", _MARCH_26)
    + ("メッセージ", "Pattern 0", "", ""),
]
ROW_COUNTS = {
    "rep_master": 10,
    "coverage_master": 24,
    "purchase_labels": 13,
    "meeting_date_writeback": 3,
    "rep_info": 0,
    "active_doctors": 3,
    "doctors_at_purchased": 1,
    "doctors_at_other": 9,
    "priority_list": 4,
}


def write_landing_files(root: Path) -> str:
    """Write the scenario as CSV files; yearly exports get two, with columns reversed in the second."""
    for source in SOURCES:
        rows = TABLES[source.name]
        columns = list(source.headers)
        shards = {"2023": (rows, columns)}
        if source.yearly:
            shards = {"2023": (rows[::2], columns), "2024": (rows[1::2], columns[::-1])}
        for year, (shard_rows, column_order) in shards.items():
            path = root / source.folder / source.file_name.replace("YYYY", year)
            path.parent.mkdir(parents=True, exist_ok=True)
            with path.open("w", newline="", encoding="utf-8-sig") as file:
                writer = csv.writer(file)
                writer.writerow(
                    [
                        *(source.headers[column] for column in column_order),
                        "memo.v2",
                        "Column 12",
                    ]
                )
                writer.writerows(
                    [*map(row.get, column_order), "two\nlines", "junk"]
                    for row in shard_rows
                )
    return str(root)
