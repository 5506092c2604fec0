"""Small input tables sampled from a few edge-case values, so that nulls, ties and hot keys are common.

All names, records and malformed lines are synthetic test data.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

PATIENT_IDS = [None, "", " ", "p1", " P2", "Ｐ", "𝔓", *(f"P{n}" for n in range(1, 40))]
FIRST_NAMES = [
    None,
    "",
    " ",
    "ana",
    "ANA",
    " ana",
    "anna",
    "ané",
    "an ",
    "bo",
    "иван",
    "𐐨da",
]
LAST_NAMES = [
    None,
    "",
    "lee",
    "Lee ",
    "leo",
    "strauß",
    "STRAUSS",
    "o'neil",
    "lee\nsee note",
]
GENDERS = [None, "", "F", "M", "m", " F"]
BAD_DATES = [
    *[
        None,
        "",
        " ",
        "n/a",
        "2024",
        "2024-03",
        "20240314",
        "2024/03/14",
        "3/14/2024",
        "14-mAr-2024",
        "2023-02-29",
    ],
    *[
        "0000-01-01",
        "2024-01-05\n",
        "\t2024-01-05",
        "2024-01-05 24:00:00",
        "2024-01-05 junk",
    ],
    *["2024-001-05", "２０２４-1-5"],
]
BIRTH_DATES = [
    "1900-01-01",
    "0001-01-01",
    "2024-06-01",
    *["2004-02-29", "2004-2-29T1:2:3", " 1985-03-01 "] * 4,
]
CODES = [
    ("A01.0", "A01", "Alpha", "first", True),
    ("A01.1", "A01", "Alpha", None, False),
    ("A02.0", "A02", "Alpha", "third", False),
    ("B01.0", "B01", "Beta", "fourth", True),
    ("C01.0", "C01", "Never used", "fifth", False),
]
VISIT_CODES = [
    None,
    "",
    " ",
    " a01.0 ",
    "Z99.9",
    "A01.0,B01.0",
    *[code[0] for code in CODES[:4]] * 3,
]
AMOUNTS = [
    None,
    *map(
        Decimal,
        ["0.00", "-10.00", "-12.50", "-0.01", *["10.00", "12.50", "11.25", "9.99"] * 3],
    ),
]
CSV_LINES = [
    *[
        "V1,P1,2024-01-05,A01.0,12.5",
        '"V2","P1","x","A,""B""","-1.005"',
        ",,,,",
        '"","","","",""',
        "V3, P1 ,,, +7 ",
    ],
    *[
        "",
        "V4;P1;2024-01-05;A01.0;1",
        "V5,P1,x,y",
        "V6,P1,x,y,1,",
        'V7,P"1,x,y,1',
        '"V8,P1,x,y,1',
        '"V9" ,P1,x,y,1',
    ],
    *[
        "a,b,c,d,1e3",
        "a,b,c,d,.5",
        "a,b,c,d,5.",
        "a,b,c,d, ",
        "a,b,c,d,99999999.995",
        "#a,b\\,c,d,99999999.994",
    ],
]
JSON_LINES = [
    json.dumps(
        {
            "patient_id": "P1",
            "first_name": 'a"é',
            "last_name": "",
            "gender": None,
            "dob": 19850301,
        }
    ),
    json.dumps(
        {
            "created_at": "2026-01-02 03:04:05",
            "DOB": "x",
            "desk": {"dob": "y", "created_at": 1},
        }
    ),
    *['{"created_at": null}', " {} ", '{"created_at": "2026-02-30 00:00:00"}'],
    *['{"created_at": 5}', '{"created_at": ""}'],
    *[
        "",
        "null",
        "[]",
        '[{"dob": "x"}]',
        "{'dob': 'x'}",
        '{"dob": "x"',
        '{"dob": "x"} more',
        "{},{}",
        "plain text",
    ],
]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for every input table. The hot key ``HOT`` covers about a third of the patient and visit rows."""
    rng = random.Random(seed)
    choice = rng.choice
    # Gaps of 1, 30, 31, 364 and 365 days between these dates exercise the boundaries of every period.
    days = [
        date(2024, 2, 28) + timedelta(offset)
        for offset in (-400, -60, 0, 1, 2, 30, 31, 61, 62, 364, 365, 366, 367)
    ]
    days += [
        date(2024, 12, 31),
        date(2025, 1, 1),
        date(2025, 9, 29),
        date(2025, 10, 6),
        date(2026, 1, 1),
    ]
    midnights = [datetime.combine(day, datetime.min.time()) for day in days]
    timestamps = [None, *midnights, datetime(2024, 12, 31, 23, 59, 59, 1)]

    def sample_patient_id(other_ids: list) -> str | None:
        return "HOT" if rng.random() < 1 / 3 else choice(other_ids)

    def make_patient() -> tuple:
        dob = choice(BAD_DATES if rng.random() < 0.2 else BIRTH_DATES)
        return (
            sample_patient_id(PATIENT_IDS[:-6]),
            choice(FIRST_NAMES),
            choice(LAST_NAMES),
            choice(GENDERS),
            dob,
            choice(timestamps),
        )

    def make_visit() -> tuple:
        visit_id = (
            choice([None, "", "V0"]) if rng.random() < 0.3 else f"V{rng.randrange(200)}"
        )
        visit_date = (
            choice([*BAD_DATES, "0001-01-01", "9999-12-31"])
            if rng.random() < 0.15
            else choice(days).isoformat()
        )
        amount = Decimal("99999999.99") if rng.random() < 0.03 else choice(AMOUNTS)
        return (
            visit_id,
            sample_patient_id([*PATIENT_IDS, "p3 "]),
            visit_date,
            choice(VISIT_CODES),
            amount,
            choice(timestamps),
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        resent_rows = [(*row[:-1], choice(timestamps)) for row in rng.sample(rows, 25)]
        return rows + rng.sample(rows, 15) + resent_rows + [rows[0]] * 10

    def make_line_rows(files: dict[str, list[str]]) -> list[tuple]:
        lines = [
            (file_name, line_number, text)
            for file_name, texts in files.items()
            for line_number, text in enumerate(texts, 1)
        ]
        return lines + lines[::3]

    patients = add_duplicates([make_patient() for _ in range(120)])
    visits = add_duplicates([make_visit() for _ in range(450)])
    # Inactive patients last seen 366 and 365 days before 2026-01-01, excluding one visit on that date itself.
    for inactive_id, last_seen in (("QUIET1", "2024-12-31"), ("QUIET2", "2025-01-01")):
        patients.append((inactive_id, None, None, None, None, None))
        history = [
            ("2024-01-01", " a01.0"),
            ("2024-01-02", "A01.0"),
            (last_seen, None),
            ("2026-01-01", "B01.0"),
        ]
        visits += [(None, inactive_id, day, code, None, None) for day, code in history]
    new_patients = [
        *(make_patient() for _ in range(25)),
        *patients[:15],
        ("P39", "late", "comer", "F", None, None),
    ]
    new_visits = [*(make_visit() for _ in range(60)), *visits[:30]]
    csv_files = {
        "mixed": ["head", *CSV_LINES],
        "clean": ["head", *CSV_LINES[:5] * 2],
        "bare": ["head"],
    }
    return {
        "raw_patients": patients,
        "raw_visits": visits,
        "new_patients": [
            (n, row[0], row[2], row[1], row[4], row[3])
            for n, row in enumerate(new_patients)
        ],
        "new_visits": [
            (n, row[1], row[0], row[3], row[4], row[2])
            for n, row in enumerate(new_visits)
        ],
        "visit_lines": make_line_rows(csv_files),
        "patient_lines": make_line_rows({"mixed": JSON_LINES, "again": JSON_LINES[:2]}),
        "diagnosis_codes": CODES,
    }
