"""Test audit and analytics jobs on small synthetic tables against hand-calculated results.

Each example includes rows on both sides of the job's thresholds. The run date is 2024-03-31.
"""

import csv
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest

from stallwatch.jobs import BATCH_JOBS
from tests.scenario import TABLES
from tests.support import write_tables


class Example(NamedTuple):
    """Input tables and expected rows as `;`-separated CSV lines. `shown` filters the job output."""

    tables: dict
    expected: str
    shown: str = "true"


PURCHASES_CSV = """rep_id,hospital_id,purchased_at,cancel_booked,cancel_done;
    A,H1,2024-03-28 9:00,x,2024-03-28 18:00; A,H1,2024-03-29,x,2024-03-31;
    A,H2,2024-03-30,,2024-03-30; B,H2,2024-03-30,x,junk; ,H1,2024-03-31,,"""
REQUESTS_CSV = """rep_id,doctor_id,origin,status,requested_at;
    A,D1,MR,FIXED,2024-01-01 12:00; A,D1,MR,NEW,2024-02-01; A,D2,MR,REJECTED,2024-02-10;
    B,D1,MR,FIXED,2024-01-01; B,D1,MR,FIXED,2024-03-26; B,D1,MR,NEW,2024-03-27;
    C,D1,DR,NEW,2024-01-01"""
STATUS_CHANGES_CSV = """rep_id,doctor_id,requested_at,status,changed_at;
    A,D1,2024/1/1 12:00,FIXED,2024-01-09 12:00; A,D1,2024-01-01 12:00,CANCELED,2024-01-20;
    A,D2,2024-02-10,REJECTED,2024-02-12; B,D1,2024-03-26,FIXED,2024-03-25;
    B,D1,2024-03-26,FIXED,2024-03-31 23:59:59"""

EXAMPLES = {
    "reader_order_conflicts": Example(
        {"rep_chats": """rep_id,reader_id,updated_at; A,D1,2024-03-01; A,,2024-03-26;
                B,D1,2024-03-20; B," ",2024-03-01; C,D1,2024-03-01; C,,2024-03-27;
                E,D1,2024-03-01"""},
        "A,2024-03-26 00:00:00,D1,missed_stall; B,2024-03-20 00:00:00,,false_alarm",
    ),
    "untapped_hospitals": Example(TABLES, "H3,1,2,2; H5,1,1,1"),
    "plan_survival_curve": Example(
        {"purchases": PURCHASES_CSV, "doctors": "doctor_id,hospital_id; D1,H1"},
        "True,0,3,1,0.6667; True,2,1,1,0.0",
    ),
    "onboarding_milestones": Example(
        {
            "purchases": """rep_id,purchased_at;
                A,2024-03-01; A,2024/3/1 9:00; B,2024-03-16; C,2024-03-17""",
            "rep_chats": """rep_id,reader_id,updated_at;
                A,,2024-03-01; A,D1,2024-03-17; B,D1,2024-03-31""",
            "meetings": """rep_id,origin,status,requested_at; A,MR,FIXED,2024-02-29;
                A,MR,NEW,2024-03-04; B,DR,FIXED,2024-03-20""",
        },
        """2024-03-01,chat_sent,2,2,7.5; 2024-03-01,chat_read,2,1,15.0;
        2024-03-01,meeting_requested,2,1,3.0; 2024-03-01,meeting_fixed,2,0,None""",
    ),
    "running_contracts_daily": Example(
        {"purchases": PURCHASES_CSV},
        "2024-03-28,1,0,0; 2024-03-29,1,1,1; 2024-03-30,1,2,1; 2024-03-31,1,2,1",
    ),
    "plan_retention_cohorts": Example(
        {
            "purchases": """purchased_at,cancel_booked,cancel_done; 2024-02-10,x,2024-02-29 23:00;
                2024-02-10,x,2024-03-01; 2024-02-29,,; 2024-02-29,,; 2024-02-01,x,?; 2024-04-01,,"""
        },
        "2024-02-01,0,4,3,0.75; 2024-02-01,1,4,2,0.5",
    ),
    "suggestion_uptake": Example(
        {
            "contact_log": 'rep_id,sent_at,offered_ids; A,2024-03-01 10:00,"H1, H2, , H3"',
            "purchases": """rep_id,hospital_id,purchased_at; A,H1,2024-03-31 10:00:00;
                A,H2,2024-03-31 10:00:01; A,H3,2024-03-01 10:00:00; B,H3,2024-03-02""",
        },
        "2024-03-01,1,1,1,1.0; 2024-03-01,2,1,0,0.0; 2024-03-01,4,1,0,0.0",
    ),
    "contact_outcomes": Example(
        {
            "contact_log": """rep_id,sent_at;
                A,20240317; A,3/17/2024; B,20240316; C,20240316; E,20240318""",
            "meetings": """rep_id,origin,requested_at;
                A,MR,2024-03-31 23:59:59; A,MR,2024-03-02 23:59;
                B,MR,2024-03-02; B,MR,2024-03-31; C,MR,2024-03-16 12:00; C,DR,2024-03-17""",
        },
        "2024-03-01,unknown,3,1,1,1,0.3333",
    ),
    "time_to_first_meeting": Example(
        {
            "purchases": """rep_id,hospital_id,purchased_at; A,H1,2024-01-01 12:00:00;
                A,H1,2024-01-01 12:00:01; B,H1,2024-01-01 23:00""",
            "meetings": REQUESTS_CSV,
            "doctors": "doctor_id,hospital_id; D1,H2; D1,H1",
        },
        """A,H1,2024-01-01 12:00:00,2024-01-01 12:00:00,0; A,H1,2024-01-01 12:00:01,None,None;
        B,H1,2024-01-01 23:00:00,2024-03-26 00:00:00,85""",
    ),
    "meeting_plan_attribution": Example(
        {
            "purchases": """rep_id,hospital_id,purchased_at,cancel_booked,cancel_done;
                A,H1,2024-01-01 12:00,x,2024-02-01""",
            "assignments": "rep_id,hospital_id; A,H1",
            "meetings": REQUESTS_CSV,
            "doctors": "doctor_id,hospital_id; D1,H1",
        },
        """2024-01-01,plan,1,1,1.0; 2024-01-01,outside,1,1,1.0; 2024-02-01,assigned,1,0,0.0;
        2024-02-01,outside,1,0,0.0; 2024-03-01,outside,2,1,0.5""",
    ),
    "answer_rate_by_doctor_recency": Example(
        {
            "meetings": REQUESTS_CSV,
            "doctor_chats": "doctor_id,updated_at; D1,2024-01-01 6:00; D1,2024-03-19",
        },
        """2024-01-01,0-7,1,1,1.0; 2024-01-01,never,1,1,1.0; 2024-02-01,31-90,1,0,0.0;
        2024-02-01,never,1,0,0.0; 2024-03-01,0-7,1,1,1.0; 2024-03-01,8-30,1,0,0.0""",
    ),
    "meeting_stall_spells": Example(
        {"meetings": REQUESTS_CSV, "meeting_changes": STATUS_CHANGES_CSV},
        """A,2024-01-06,2024-01-08,cleared; A,2024-02-06,2024-02-09,hidden;
        A,2024-02-12,2024-03-31,ongoing""",
    ),
    "hospital_response_times": Example(
        {
            "meetings": REQUESTS_CSV,
            "meeting_changes": STATUS_CHANGES_CSV,
            "doctors": "doctor_id,hospital_id; D1,H1; D1,H2; D2,H2",
        },
        "H1,4,2,1,518399,691200; H2,1,0,0,None,None",
    ),
    "contact_trial_effect": Example(
        {
            "meetings": REQUESTS_CSV,
            "meeting_changes": STATUS_CHANGES_CSV,
            "rep_chats": "rep_id,reader_id,updated_at; B,,2024-03-06; B,D1,2024-03-20",
            "contact_trial": """rep_id,drawn_at,held_out; A,2024-02-06,no; A,2024/2/6 8:00,no;
                B,2024-03-12,no; B,2024-03-11,yes; B,2024-03-10,no;
                B,2024-03-18,no; B,2024-03-01,""",
        },
        """面会,1,1,0,0,None,None; メッセージ,1,1,1,0,1.0,0.0; none,1,0,0,0,None,None;
        all,3,2,1,0,0.6667,0.2722""",
    ),
    "rolling_active_doctors": Example(
        {
            "doctor_chats": "doctor_id,updated_at; D1,2024-03-01; D2,2024-03-24; D2,2024-03-24",
            "meetings": "doctor_id,status,requested_at; D3,FIXED,2024-03-30; D4,NEW,2024-03-30",
        },
        "2024-03-30,1,2,3; 2024-03-31,0,1,2",
        "calendar_day >= '2024-03-30'",
    ),
    "rep_office_history": Example(
        {
            "reps": "rep_id,office_id,source_file; A,O1,a; A,O1,b; A,O10,c; A,O2,c; A,,d; A,O1,e"
        },
        "A,1,O1,a,c,False; A,2,O2,c,e,False; A,3,O1,e,None,True",
    ),
    "rep_registry_upsert": Example(
        {"reps": """rep_id,user_name,office_id,source_file;
                A,old,O9,a; A,,O2,b; A,new,O10,b; ,x,O1,c"""},
        "A,None,None,O2,None,a,b",
    ),
    "repeated_contracts": Example(
        {"purchases": """rep_id,hospital_id,purchased_at,cancel_booked,cancel_done;
                A,H1,2024-03-01,,; A,H1,2024/3/1,x,; A,H1,?,,; A,H1,2024-03-09,x,x;
                A,H2,2024-03-01,,"""},
        "A,H1,A_H1,3,1,2024-03-01 00:00:00,2024-03-01 00:00:00",
    ),
    "hidden_stalled_requests": Example(TABLES, "M10,1,1,30,2024-03-27 00:00:00"),
    "hospital_directory": Example(
        TABLES, "H3,Cedar,Cedar,2,2,2; H5,None,Elm,1,2,2", "doctor_rows > 1"
    ),
    "test_account_audit": Example(TABLES, "H4,1,0,1,0,1; H10,1,1,0,0,1"),
    "meeting_code_distribution": Example(
        TABLES,
        """NEW,MR,5,False,True; NEW,DR,1,False,False; CANCELED,MR,1,False,True;
        FIXED,MR,1,True,True; FIXED,DR,1,True,False""",
    ),
    "time_text_audit": Example(
        TABLES,
        """doctors.last_access_at,0,1,7,1,2024-03-23 23:59:59,2024-04-02 09:00:00;
        contact_log.sent_at,0,1,4,1,2024-02-29 00:00:00,2024-04-01 00:00:00""",
        "future_rows > 0",
    ),
    "purchase_exclusion_reasons": Example(
        TABLES,
        """M4,H8,2024-01-05 08:00:00,cancelled; M4,H9,2024-03-25 08:00:00,listed;
        M5,H1,2024-03-22 08:00:00,recently_contacted; M6,H1,2024-03-15 23:59:59,not_recent;
        M7,H1,2024-03-22 08:00:00,several_contracts; M7,H2,2024-02-28 23:59:59,not_recent;
        M8,H1,2024-03-22 08:00:00,too_few_hospitals; M10,H1,2024-03-22 08:00:00,not_stalled""",
        "rep_id IN ('M4', 'M5', 'M6', 'M7', 'M8', 'M10')",
    ),
    "priority_list_changes": Example(
        TABLES,
        """M1,None,メッセージ・面会,entered; M2,メッセージ,メッセージ,unchanged;
        M3,None,面会,entered; M4,None,メッセージ,entered""",
    ),
    "threshold_sensitivity": Example(
        TABLES,
        "15,5,14,6,5,5; 15,5,30,6,5,4; 15,5,60,6,5,3; 15,3,30,6,6,5; 7,5,30,2,2,2; 30,5,30,7,5,4",
        "stall_days <= 5"
        " AND int(purchase_days = 15) + int(stall_days = 5) + int(contact_days = 30) > 1",
    ),
    "rep_doctor_reach": Example(
        TABLES,
        "M1,5,6,3,1; M2,2,1,0,0; M3,3,5,1,0; M4,2,0,0,0",
        "rep_id IN ('M1', 'M2', 'M3', 'M4')",
    ),
    "prefecture_coverage_rollup": Example(
        TABLES,
        "hospital,京都府,H3,1,2,0,2; prefecture,京都府,None,1,2,0,2; total,None,None,3,9,11,4",
        "prefecture IS NULL OR prefecture = '京都府'",
    ),
    "upsell_top_hospitals": Example(
        TABLES,
        'M1,4,"Cedar, テスト病院, Birch","H3, H10, H2"; M3,1,Cedar,H3; M7,0,,',
        "rep_id IN ('M1', 'M3', 'M7')",
    ),
    "suggestions_by_active_doctors": Example(
        TABLES, 'M1,"H3, H10, H2",H3,True; M2,,,False; M3,H3,H3,False; M4,,,False'
    ),
}


def split_lines(text: str) -> list[str]:
    return [line.strip() for line in text.split(";")]


def as_cell(value) -> str:
    return str(round(value, 4) if isinstance(value, float) else value)


def parse_table_rows(table: str | list) -> list[dict]:
    if isinstance(table, list):
        return table
    literal_values = {"": None, "yes": True, "no": False}
    return [
        {k: literal_values.get(v, v) for k, v in row.items()}
        for row in csv.DictReader(split_lines(table))
    ]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("examples")

    def run_example(name: str) -> list[list[str]]:
        tables, _, row_filter = EXAMPLES[name]
        input_dir = write_tables(
            base_dir / name,
            {key: parse_table_rows(rows) for key, rows in tables.items()},
        )
        rows = BATCH_JOBS[name](spark, input_dir).filter(row_filter).collect()
        return sorted(list(map(as_cell, row)) for row in rows)

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_example, name) for name in EXAMPLES}


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_output_matches_expected_rows(results, name):
    assert results[name].result() == sorted(
        csv.reader(split_lines(EXAMPLES[name].expected))
    )
