"""Tests for CSV file discovery, validation and parsing. All malformed files are synthetic."""

import csv
import io
import random
import tempfile
from pathlib import Path

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import length, size

from stallwatch.rules import DEFAULT_RULES
from stallwatch.sources.catalog import (
    ASSIGNMENTS,
    CONTACT_LOG,
    DOCTORS,
    MissingColumnError,
)
from stallwatch.sources.contact_logs import check_contact_logs
from stallwatch.sources.csv_files import NULL_TOKENS, CsvScan, split_fields
from stallwatch.sources.drop import LandingZone
from tests.support import bag

HEADER = "officeuserid,officeid,start\n"
DOCTOR_HEADER = ",".join(DOCTORS.headers.values())
CHARACTERS = "ab ,\"\n\r\t\\#'あ🏥\0\ufeff\uffff"
FIELDS = st.text(CHARACTERS, max_size=12) | st.sampled_from(
    ["NA", " NA", "007", "null"]
)


def write(root: Path, files: dict[str, str | bytes]) -> str:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def shard(year: int | str) -> str:
    return f"handling/handlingHospital_{year}.csv"


@settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    records=st.lists(
        st.lists(FIELDS, min_size=1, max_size=4), min_size=25, max_size=40
    ),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    line_end=st.sampled_from(["\n", "\r\n", "\n\n"]),
    split_bytes=st.sampled_from([48, 200, 1 << 20]),
)
def test_records_round_trip_at_any_split_size(
    spark, configure, tmp_path, records, quoting, line_end, split_bytes
):
    def to_csv_line(fields: list[str]) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n") + line_end

    content = "".join(map(to_csv_line, [["a", "b", "c"], *records]))
    input_dir = write(Path(tempfile.mkdtemp(dir=tmp_path)), {"x.csv": content})
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    scan = CsvScan(spark, [f"{input_dir}/x.csv"])

    def normalize_fields(fields: list[str]) -> list[str | None]:
        return [
            None if field in ("", *NULL_TOKENS) else field
            for field in (*fields, "", "")[:3]
        ]

    df = scan.table(["a", "b", "c"], {"x.csv": {"a": 0, "b": 1, "c": 2}})
    assert bag(df) == bag(
        ("x.csv", i, *normalize_fields(f)) for i, f in enumerate(records, 1)
    )
    field_counts_df = scan.records(["x.csv"]).select(
        "record_no", size(split_fields("text"))
    )
    assert bag(field_counts_df) == bag(enumerate(map(len, records), 1))


def test_files_in_same_partition_are_parsed_independently(spark, configure, tmp_path):
    rng, files, expected = random.Random(4), {}, []
    for year in range(2000, 2030):
        notes = ["x\n" * rng.randrange(4) + "y" for _ in range(rng.randrange(1, 50))]
        files[shard(year)] = HEADER + "".join(f'M1,H1,"{note}"\n\n' for note in notes)
        if year % 3:
            expected += [
                (Path(shard(year)).name, *entry) for entry in enumerate(notes, 1)
            ]
        else:
            files[shard(year)] += 'M1,H1,"never closed\n'
    configure(
        {"spark.sql.files.maxPartitionBytes": 600, "spark.sql.files.openCostInBytes": 0}
    )
    df = LandingZone(spark, write(tmp_path, files)).read(ASSIGNMENTS)
    assert bag(df.drop("rep_id", "hospital_id")) == bag(expected)


def test_reads_record_spanning_multiple_splits(spark, configure, tmp_path):
    note = "\n".join(f"line {i}, ''" for i in range(40))
    root = write(tmp_path, {shard(2024): f'{HEADER}M1,H1,"{note}"\nM2,H2,x'})
    configure({"spark.sql.files.maxPartitionBytes": 20})
    df = LandingZone(spark, root).read(ASSIGNMENTS).drop("source_file")
    assert bag(df) == bag([(1, "M1", "H1", note), (2, "M2", "H2", "x")])


def test_reads_long_field_with_escaped_quotes(spark, tmp_path):
    root = write(
        tmp_path, {shard(2024): HEADER + 'M1,H1,"' + 'a, ""b"" ' * 50_000 + '"\n'}
    )
    assert (
        LandingZone(spark, root).read(ASSIGNMENTS).first().assigned_start_date
        == 'a, "b" ' * 50_000
    )


@pytest.mark.parametrize("split_bytes", [4096, 1 << 27])
def test_long_header_is_not_truncated(spark, configure, tmp_path, split_bytes):
    extra_columns = [f"追加{i}" for i in range(9000)] + ['"' + "a,\n" * 50_000 + '"']
    content = (
        ",".join([*extra_columns, HEADER]) + "," * len(extra_columns) + "M1,H1,2024\n"
    )
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    df = LandingZone(spark, write(tmp_path, {shard(2024): content})).read(ASSIGNMENTS)
    assert bag(df.drop("source_file")) == bag([(1, "M1", "H1", "2024")])


@pytest.mark.parametrize("split_bytes", [1 << 20, 1 << 27])
def test_long_quoted_fields_load_at_any_split_size(
    spark, configure, tmp_path, split_bytes
):
    note = ("x" * 9999 + "\n") * 1000
    root = write(tmp_path, {shard(2024): HEADER + f'M1,H1,"{note}"\n' * 9})
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    df = LandingZone(spark, root).read(ASSIGNMENTS)
    assert bag(df.select(length("assigned_start_date"))) == {(len(note),): 9}


def test_reads_multiline_header(spark, tmp_path):
    root = write(tmp_path, {shard(2024): f'"a\n\nnote",{HEADER}\n"x\ny",M1,H1,2024\n'})
    df = LandingZone(spark, root).read(ASSIGNMENTS).drop("source_file")
    assert bag(df) == bag([(1, "M1", "H1", "2024")])


def test_empty_first_line_is_treated_as_header(spark, tmp_path):
    scan = CsvScan(spark, [write(tmp_path, {"x.csv": "\na,b\n\nc\n"}) + "/x.csv"])
    assert scan.files["x.csv"].header == ("",)
    assert bag(scan.records(["x.csv"])) == bag([("x.csv", 1, "a,b"), ("x.csv", 2, "c")])


def test_listing_requires_full_filename_match_in_source_directory(spark, tmp_path):
    invalid_paths = [
        shard(24),
        shard(202403),
        shard("２０２４"),
        shard(2024) + ".bak",
        shard(2024).lower(),
    ]
    years = range(1900, 2025)
    files = dict.fromkeys(
        [*invalid_paths, "log/handlingHospital_2024.csv", *map(shard, years)], HEADER
    )
    listing_df = LandingZone(
        spark, write(tmp_path, {**files, shard(1900): ""})
    ).listing()
    assert bag(listing_df) == bag(
        (
            "assignments",
            "handling",
            Path(shard(year)).name,
            rank,
            len(HEADER) * (rank > 1),
        )
        for rank, year in enumerate(years, 1)
    )


def test_yearly_files_map_columns_by_header_and_report_unreadable_files(
    spark, tmp_path, caplog
):
    files = {
        shard(2017): "",
        shard(2018): HEADER,
        shard(2019): (HEADER + "M0,病院,\n").encode("shift_jis"),
        shard(2020): HEADER + 'M0,"H0,\nM0,H0,\n',
        shard(2021): '\ufeff"officeid",,officeuserid,officeid\nH1,0, 007 ,second\n',
        shard(2022): HEADER + 'M2\n\nM3,5" H,"NA",surplus\n \n',
    }
    landing_zone = LandingZone(spark, write(tmp_path, files))
    assert bag(landing_zone.read(ASSIGNMENTS).drop("source_file")) == bag(
        [
            (1, " 007 ", "H1", None),
            (1, "M2", None, None),
            (2, "M3", '5" H', None),
            (3, " ", None, None),
        ]
    )
    assert [message.split("_")[1] for message in caplog.messages] == [
        "2017.csv: it has no content",
        "2019.csv: it is not UTF-8",
        "2020.csv: a quote in it is not closed",
    ]
    unreadable_row = (False, 0, 0, 0, ["officeid", "officeuserid", "start"])
    assert [row[2:] for row in sorted(landing_zone.load_report().collect())] == [
        unreadable_row,
        (True, 0, 0, 0, []),
        unreadable_row,
        unreadable_row,
        (True, 1, 0, 0, ["start"]),
        (True, 3, 2, 1, []),
    ]


def test_missing_yearly_files_and_log_return_empty_df_with_full_schema(spark, tmp_path):
    landing_zone = LandingZone(spark, str(tmp_path))
    for source in (ASSIGNMENTS, CONTACT_LOG):
        df = landing_zone.read(source)
        assert (df.columns, df.count()) == (
            ["source_file", "record_no", *source.headers],
            0,
        )


def test_error_names_missing_required_file_or_header(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match=DOCTORS.file_name):
        LandingZone(spark, str(tmp_path)).read(DOCTORS)
    header = DOCTOR_HEADER.replace("企業ID", "企業id")
    with pytest.raises(MissingColumnError, match="lacks 企業ID"):
        LandingZone(
            spark, write(tmp_path, {f"activity/{DOCTORS.file_name}": header})
        ).read(DOCTORS)


@pytest.mark.parametrize(
    "files", [{}, {shard(2024): "officeuserid,officeid,Start\nM1,H1,x\n"}]
)
def test_inputs_raises_when_column_is_missing_from_all_yearly_files(
    spark, tmp_path, files
):
    landing_zone = LandingZone(spark, write(tmp_path, files), [ASSIGNMENTS])
    start_dates = [
        row.assigned_start_date for row in landing_zone.read(ASSIGNMENTS).collect()
    ]
    assert start_dates == [None] * len(files)
    with pytest.raises(MissingColumnError, match="lacks .*start"):
        landing_zone.inputs()


def test_extra_doctor_columns_pass_through_despite_name_collisions(spark, tmp_path):
    header = (
        f",Unnamed: 0,{DOCTOR_HEADER},a.b,A.B,doctor_id,企業ID,Updated Date,Column 3"
    )
    record = "0,0, D1 ,Doc,H1,Alder,soon,first,NA,third,fourth,old,junk"
    root = write(tmp_path, {f"activity/{DOCTORS.file_name}": f"{header}\n{record}\n"})
    expected_extras = ["a.b=first", "A.B=", "doctor_id=third", "企業ID=fourth"]
    df = LandingZone(spark, root).read_with_extras(DOCTORS)
    assert bag(df) == bag([(1, "D1", "Doc", "H1", "Alder", None, expected_extras)])


def test_contact_log_check_reports_status_per_file(spark, tmp_path):
    valid_log = "送信日時, OFFICEUSERID ,officeuserid\n20240301,M1,x\n3/31/2024, M1\n2024-04-01,M2\n?,M3\n"
    files = {
        "a+b 100%.csv": valid_log,
        "ログ[1].csv": "officeUserId,送信日時\nM1\n",
        "_draft.csv": "officeUserId,送信日\nM1,20240301\n",
        "new.csv": "officeUserId\n\n",
        "zero.csv": "",
        "other.csv": "officeUserId,送信日時\nM1,20240301\n".encode("shift_jis"),
    }
    status_df = check_contact_logs(
        spark, write(tmp_path, files), DEFAULT_RULES, ["gone.csv"]
    )
    assert bag(status_df) == bag(
        [
            ("a+b 100%.csv", "ok", 1, 1),
            ("ログ[1].csv", "ok", 0, 1),
            ("_draft.csv", "missing_column", 0, 0),
            ("new.csv", "empty", 0, 0),
            ("zero.csv", "empty", 0, 0),
            ("other.csv", "missing_column", 0, 0),
            ("gone.csv", "absent", 0, 0),
        ]
    )
