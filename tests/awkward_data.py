"""Generate small source tables with ties, duplicates, boundary values, invalid data and key skew.

All names, addresses, numbers and corrupted values are synthetic. Values are drawn from small
ranges to maximize collisions between rows.
"""

import random
from datetime import date, datetime, timedelta

NAMES = [
    "Ana",
    "ana",
    " Ana ",
    'Bo "B" Li',
    "Li, Bo",
    "Zoë",
    "Zoë",
    "nan",
    "two\nlines",
    "🌿",
]
TIERS = (
    ["Basic"] * 4 + ["Premium"] * 4 + ["Trial", "Partner", "Basic ", "premium", "none"]
)
FUNNEL_STEPS = ["view_item", "add_to_cart", "checkout", "purchase"]
ACTIVITY_TYPES = FUNNEL_STEPS * 3 + ["login", "Login", "checkout ", " ", "révision"]
AMOUNTS = [
    "10",
    "10.00",
    "10.000",
    "-10",
    "0",
    "0.001",
    "0.02",
    "-0.02",
    "99.995",
    "999999999.999",
]
DAYS = [
    "1900-01-01",
    "1969-12-31",
    "2024-01-31",
    "2024-02-01",
    "2024-02-29",
    "2024-03-01",
    "2024-03-10",
    "2024-04-03",
    "2024-07-31",
    "2024-11-03",
    "2024-12-31",
    "2025-03-05",
    "2025-03-09",
    "2025-03-31",
    "2025-04-02",
]
# Offsets in seconds around the jobs' thresholds: one minute, 30 minutes and one day.
SECONDS = [
    0,
    0,
    1,
    60,
    61,
    1799,
    1800,
    1801,
    3600,
    3601,
    8999,
    10800,
    84600,
    86399,
    86400,
    86401,
]
MEMBERSHIP_DURATIONS = [
    -86_401,
    -7200,
    0,
    1,
    59,
    1800,
    30_000,
    *(days * 86_400 for days in (1, 29, 30, 34, 365)),
]
EXTRACT_DATES = [
    "2024-04-01",
    "2024-08-01",
    "2024-12-01",
    "2025-04-01",
    "2025-04-02",
    "2025-04-03",
]

BAD_IDS = ["guest", "3.7", "-4", "+4", " 4", "4 ", "4\n", "1" * 19, "٤", "1e3"]
BAD_AMOUNTS = [
    "12,50",
    "$1",
    "1.",
    ".5",
    "1.2345",
    "+1",
    "1e2",
    "1234567890",
    " 1",
    "1\n",
    "nan",
]
BAD_TIMES = [
    "2024-02-30",
    "1900-02-29",
    "1899-12-31",
    "2100-01-01",
    "2024-1-05",
    "2024-01-05T10:00:00",
    "2024-01-05 24:00:00",
    "2024-01-05 10:00:60",
    "2024-01-05 10:00",
    "2024-01-05 10:00:00.5",
    "2024-01-05 1:00:00Z",
    "2024-01-05 ",
    "2024-01-05\n",
    "pending",
]
BAD_LINES = {
    "departments.csv": [
        "1,X",
        "01,Y",
        "9,Dept 1",
        "9,",
        ",X",
        '9,a"b',
        '9,"a"b',
        '9,"a',
        "",
    ],
    "employees.csv": [
        "1,Twin,1,5,2020-01-01",
        "90,Lost,77,5,2020-01-01",
        ",,,,",
        "90,Li, Bo,1,5,2020-01-01",
        "90,Big,1,2147483648,2020-01-01",
        "90,Late,1,5,2021-02-29",
        '90,Blank,1,"",2020-01-01',
    ],
    "salaries.csv": [
        "77,5,2020-01-01",
        "1,,2020-01-01",
        "1, 5,2020-01-01",
        "1,5",
        "1,5,2020-01-01,",
        "1,5,0000-01-01",
        "9223372036854775808,5,2020-01-01",
    ],
    "notes.csv": ["1,x"],
}
SHEET_HEADERS = {
    "users": ("shop_users", "User_ID,Name,Email,Phone"),
    "transactions": (
        "shop_transactions",
        "Transaction_ID,User_ID,Transaction_Amount,Timestamp",
    ),
    "membership_purchases": (
        "membership_purchases",
        "Membership_ID,User_ID,Membership_Type,Purchase_Date,Expiry_Date",
    ),
    "user_activity": (
        "user_activity",
        "Activity_ID,User_ID,Activity_Type,Activity_Date",
    ),
    "mdr_data": ("mdr_data", "Membership_Type,MDR_Percentage"),
}


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for all source tables, keyed by table name."""
    rng = random.Random(seed)
    tables = {
        **_generate_workforce_tables(rng),
        **_generate_shop_tables(rng),
        "hr_csv_lines": _generate_csv_lines(rng),
    }
    return {**tables, "sheet_cells": _generate_sheet_cells(rng, tables)}


def _add_row_positions(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    positions = rng.sample(range(-5, 3 * len(rows)), len(rows))
    return [(position, *row) for position, row in zip(positions, rows)]


def _generate_workforce_tables(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice
    today = date(2025, 4, 4)
    days_ago = [
        -40,
        0,
        3,
        4,
        34,
        364,
        365,
        729,
        730,
        731,
        2189,
        2190,
        2191,
        4000,
        21_000,
    ]
    dates = [today - timedelta(days=days) for days in days_ago]
    amounts = [-(2**31), -5, 0, 0, 100, 100, 150, 200, 300, 70_000, 2**31 - 1]
    employee_ids = [1] * 25 + [None, None, 999, *range(2, 55)]
    employees = [
        (
            employee_id,
            choice(NAMES),
            choice([1, 1, 2, 3, 4, 4, 77]),
            choice(amounts),
            choice(dates),
        )
        for employee_id in range(1, 61)
    ]
    salaries = [
        (choice(employee_ids), choice(amounts), choice(dates)) for _ in range(200)
    ]
    # One department covers the boundaries for tenure, days without a raise and mean salary (20).
    boundary_cases = [
        (2190, 730, 10),
        (2189, 730, 10),
        (2190, 729, 10),
        (2190, 730, 20),
        (2190, 730, 50),
    ]
    for employee_id, (tenure_days, days_since_raise, salary) in enumerate(
        boundary_cases, 100
    ):
        employees.append(
            (employee_id, "Edge", 6, salary, today - timedelta(days=tenure_days))
        )
        salaries.append((employee_id, salary, today - timedelta(days=days_since_raise)))
    names = ["Orvane A", "orvane A", "Orvane", "Kel, Ltd", "Empty", "Limits"]
    return {
        "departments": list(enumerate(names, 1)),
        "employees": employees,
        "salaries": salaries,
    }


def _generate_shop_tables(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice

    def maybe_corrupt(value: str | None, bad_values: list[str] = ()) -> str | None:
        return choice([None, "", *bad_values]) if rng.random() < 0.06 else value

    def generate_user_id(user_ids: list[int]) -> str | None:
        return maybe_corrupt(choice(["", "", "00"]) + str(choice(user_ids)), BAD_IDS)

    def generate_timestamp() -> datetime:
        return datetime.fromisoformat(choice(DAYS)) + timedelta(seconds=choice(SECONDS))

    def to_raw_timestamp(ts: datetime) -> str | None:
        return maybe_corrupt(str(ts).removesuffix(choice([" 00:00:00", ""])), BAD_TIMES)

    def generate_account() -> tuple:
        user_id = choice(range(1, 25))
        contact_id = choice([user_id] * 5 + [user_id + 1])
        email_variants = [f" U{contact_id}@X.test ", "none", "É@x.test", "é@x.test"]
        email = choice([f"u{contact_id}@x.test"] * 8 + email_variants)
        phone = choice(
            [None, ""] * 5
            + ["000-0000", "-", f"055 50{contact_id + 1:02}", f"05550{contact_id:02}"]
        )
        return (
            generate_user_id([user_id]),
            maybe_corrupt(choice(["Ana"] * 40 + NAMES)),
            maybe_corrupt(email),
            phone,
        )

    def generate_facts(prefix: str, count: int, generate_fields) -> list[tuple]:
        rows = []
        for _ in range(count):
            event_time = generate_timestamp()
            delay = timedelta(
                seconds=choice([-5, 5, 3600, 3600.5, 86_400, 2 * 86_400, 3_000_000])
            )
            user_id = generate_user_id([1] * 9 + [2, 2, 3, 3, *range(4, 17), 30])
            fact_id = maybe_corrupt(f"{prefix}{choice(range(count))}")
            rows.append(
                (fact_id, user_id, *generate_fields(event_time), event_time + delay)
            )
        return _add_row_positions(
            rng, rows + rng.choices(rows, k=count // 10) + rows[:1] * 20
        )

    def generate_membership_fields(ts: datetime) -> tuple:
        expiry = choice(
            [ts + timedelta(seconds=choice(MEMBERSHIP_DURATIONS))] * 60
            + [datetime(2099, 12, 31)]
        )
        return (
            maybe_corrupt(choice(TIERS)),
            to_raw_timestamp(ts),
            to_raw_timestamp(expiry),
        )

    extracts = [
        (date.fromisoformat(day), *generate_account())
        for day in EXTRACT_DATES
        for _ in range(45)
    ]
    invalid_extract = (date(2024, 2, 1), "guest", "Ana", "u1@x.test", None)
    rates = [
        ("Trial", ""),
        ("Basic", "2.5"),
        ("Premium", "1.475"),
        ("Partner", "-0.915"),
    ]
    return {
        "shop_users": _add_row_positions(rng, [generate_account() for _ in range(45)]),
        "user_extracts": _add_row_positions(rng, [*extracts, invalid_extract]),
        "shop_transactions": generate_facts(
            "T",
            500,
            lambda ts: (
                maybe_corrupt(choice(AMOUNTS), BAD_AMOUNTS),
                to_raw_timestamp(ts),
            ),
        ),
        "membership_purchases": generate_facts("M", 200, generate_membership_fields),
        "user_activity": generate_facts(
            "A",
            900,
            lambda ts: (maybe_corrupt(choice(ACTIVITY_TYPES)), to_raw_timestamp(ts)),
        ),
        "mdr_data": _add_row_positions(
            rng, [*rates, ("Partner", "3"), ("", "1"), ("Basic ", "tbd")]
        ),
    }


def _generate_csv_lines(rng: random.Random) -> list[tuple]:
    choice = rng.choice
    names = ['""', " ", '"Li, Bo"', '"Bo ""B"""', "Zoë", '""""', "NULL", '"a\rb"']
    dates = ["2019-04-06", "2019-04-07", '"2001-02-03"', "2030-01-01"]
    faults = [
        (filename, line) for filename, lines in BAD_LINES.items() for line in lines
    ]
    valid_deliveries = {"north", "a b/c+d%20=é", "_hidden"}
    deliveries = {
        **dict.fromkeys(sorted(valid_deliveries)),
        **{f"unit-{n}": f for n, f in enumerate(faults)},
    }
    lines = []
    for delivery, fault in deliveries.items():
        num_employees = 2 if fault else 12
        files = {
            "departments.csv": ["Id,Name", "1,Dept 1", '"2","dept 1"', '-3,""'],
            "employees.csv": ['any "header']
            + [
                f"{employee_id},{choice(names)},{choice([1, 2, -3])},007,{choice(dates)}"
                for employee_id in range(1, num_employees + 1)
            ],
            "salaries.csv": ["1,5,2020-01-01"]
            + [
                f"{choice(['', *range(1, num_employees + 1)])},{choice([0, 5, 5, 9, -2])},{choice(dates)}"
                for _ in range(3 * num_employees)
            ],
        }
        if fault:
            files.setdefault(fault[0], ["header"]).append(fault[1])
        for filename, texts in files.items():
            lines += [
                (delivery, filename, line_no, text)
                for line_no, text in enumerate(texts, 1)
            ]
    rng.shuffle(lines)
    return _add_row_positions(rng, lines)


def _generate_sheet_cells(
    rng: random.Random, tables: dict[str, list[tuple]]
) -> list[tuple]:
    sheets = {
        ("wide", "users"): [
            "User_ID,Name,Email",
            "40,Li,a@x.test",
            "41,Li, Bo,a@x.test",
        ],
        ("repeat", "users"): ["User_ID,Name,NAME", "42,a,b"],
        ("null", "users"): [None, "43"],
        ("other", "users"): [
            "Email,Name,User_ID,A.b `c`,,_cell_id",
            '@,"q,44,1,2,3',
            None,
            ",,",
        ],
        ("refused", "notes"): ["a,A", "1,2"],
    }
    for sheet, (table, header) in SHEET_HEADERS.items():
        header_variants = {
            "one": header,
            "two": header.replace("Timestamp", "Transaction_Time"),
        }
        for workbook, variant in header_variants.items():
            column_order = rng.sample(
                range(header.count(",") + 1), header.count(",") + 1
            )
            rows = [
                variant.split(","),
                *(row[1:] for row in rng.choices(tables[table], k=40)),
            ]
            sheets[workbook, sheet] = [
                ",".join((row[i] or "").replace(",", ";") for i in column_order)
                for row in rows
            ]
    cells = [
        (*sheet, row_no, text)
        for sheet, texts in sheets.items()
        for row_no, text in enumerate(texts, 1)
    ]
    return _add_row_positions(rng, [*cells, ("headless", "users", 2, "45,Li,a@x.test")])
