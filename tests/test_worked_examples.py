"""Test the most error-prone business rules against hand-calculated results.

All names and contact details are synthetic.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tallyhouse.plans.shop.activity import purchase_funnel
from tallyhouse.plans.shop.customers import rfm_scores
from tallyhouse.plans.shop.memberships import daily_members_by_tier, tier_mix_projection
from tallyhouse.plans.shop.payments import transaction_tier_at_time
from tallyhouse.plans.shop.profiles import user_profile
from tallyhouse.plans.warehouse import contacts
from tallyhouse.plans.warehouse.workbooks import refused_sheets
from tallyhouse.plans.workforce import questions
from tallyhouse.plans.workforce.salary_log import monthly_payroll
from tests.support import to_multiset, write_data_dir

DAY = date(2020, 1, 1)
ARRIVED_AT = datetime(2024, 6, 1)


def make_employee(employee_id: int, department_id: int = 1, hired: date = DAY) -> tuple:
    return employee_id, f"E{employee_id}", department_id, 1, hired


def numbered(text: str, *extra_values: object) -> list[tuple]:
    return [
        (row_pos, *row.strip().split(","), *extra_values)
        for row_pos, row in enumerate(text.split(";"))
    ]


def make_extracts(*snapshots: dict[int, str]) -> list[tuple]:
    """Build rows for consecutive monthly extracts, starting in January 2024.

    Each snapshot maps user IDs to "name,email,phone" strings.
    """
    rows = [
        (date(2024, month, 1), str(user_id), *details.split(","))
        for month, snapshot in enumerate(snapshots, 1)
        for user_id, details in snapshot.items()
    ]
    return [(row_pos, *row) for row_pos, row in enumerate(rows)]


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory) -> str:
    return write_data_dir(
        tmp_path_factory.mktemp("shop"),
        shop_users=numbered(
            "1,Ana,a@x.test,0811; 2,Ben,b@x.test,; 3,Cy,c@x.test,0833; 4,Di,,0844"
        ),
        shop_transactions=numbered(
            """101,1,100.00,2024-01-10 09:00:00; 102,1,50.40,2024-03-05 12:30:00;
            103,2,200.00,2024-02-01 08:00:00; 104,2,,2024-02-02 08:00:00;
            105,4,40.00,2024-02-03 10:00:00; 106,9,70.00,2024-02-04 10:00:00""",
            ARRIVED_AT,
        ),
        membership_purchases=numbered(
            """201,1,Basic,2024-01-01,2024-01-31; 202,1,Premium,2024-03-01,2024-05-30;
            203,2,Basic,2024-01-15,2024-02-14; 204,2,Basic,2024-02-14,2024-03-15;
            205,4,Premium,2024-02-01,2024-03-02""",
            ARRIVED_AT,
        ),
        user_activity=numbered(
            """301,1,login,2024-03-01; 302,1,purchase,2024-03-05;
            303,2,login,2024-02-01; 304,2,logout,2024-02-01""",
            ARRIVED_AT,
        ),
        mdr_data=numbered("Basic,2.5; Premium,1.5"),
    )


def test_profiles(spark, shop_dir):
    ana, ben, cy = sorted(user_profile(spark, shop_dir).collect())
    assert ana.asDict() == {
        "user_id": 1,
        "name": "Ana",
        "email": "a@x.test",
        "phone": "0811",
        "first_transaction_date": datetime(2024, 1, 10, 9),
        "last_transaction_date": datetime(2024, 3, 5, 12, 30),
        "total_transactions": 2,
        "total_spent": Decimal("150.4"),
        "last_membership": "Premium",
        "last_membership_expiry_date": datetime(2024, 5, 30),
        "basic_membership_duration_days": 30,
        "premium_membership_duration_days": 90,
        "last_activity": "purchase",
        "last_activity_date": datetime(2024, 3, 5),
    }
    assert (ben.phone, ben.total_transactions, ben.last_activity) == (None, 1, "login")
    assert (
        ben.basic_membership_duration_days,
        ben.premium_membership_duration_days,
    ) == (60, 0)
    assert cy[4:] == (None, None, 0, 0, None, None, 0, 0, None, None)


def test_long_tenure_requires_at_least_2190_days(spark, tmp_path):
    employees = [
        make_employee(days, hired=DAY - timedelta(days)) for days in (-3000, 2189, 2190)
    ]
    data_dir = write_data_dir(tmp_path, employees=employees)
    assert questions.long_tenure_employees(spark, data_dir, as_of=DAY).collect() == [
        ("E2190", 6)
    ]


def test_overall_mean_is_not_a_mean_of_department_means(spark, tmp_path):
    department_salaries = [(1, 10), (1, 10), (1, 10), (2, 30), (3, 70)]
    data_dir = write_data_dir(
        tmp_path,
        departments=[(1, "A"), (2, "B"), (3, "C")],
        employees=[
            make_employee(employee_id, department_id)
            for employee_id, (department_id, _) in enumerate(department_salaries)
        ],
        salaries=[
            (employee_id, salary, DAY)
            for employee_id, (_, salary) in enumerate(department_salaries)
        ],
    )
    above_average_df = questions.departments_above_average(spark, data_dir)
    assert to_multiset(above_average_df) == to_multiset(
        [(2, "B", 30.0), (3, "C", 70.0)]
    )


def test_salary_queries_use_latest_salary_and_break_ties(spark, tmp_path):
    future_date = date(2999, 1, 1)
    salaries = [
        (1, 900, DAY),
        (1, 90, future_date),
        (2, 100, DAY),
        (2, 80, DAY),
        (3, 100, DAY),
    ]
    data_dir = write_data_dir(
        tmp_path,
        departments=[(1, "A")],
        employees=[make_employee(employee_id) for employee_id in (1, 2, 3, 4)],
        salaries=[*salaries, (4, 0, DAY), (4, 5, future_date), (None, 999, DAY)],
    )
    assert questions.top_paid_employees(spark, data_dir, count=1).collect() == [
        (2, "E2", "A", 100)
    ]
    increases_df = questions.salary_increase_pct(spark, data_dir)
    assert to_multiset(increases_df) == to_multiset(
        [("E1", 1, -90.0), ("E2", 2, 25.0), ("E4", 4, None)]
    )


def test_payment_joins_to_latest_active_membership(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path,
        membership_purchases=numbered(
            """year,1,Basic,2024-01-01,2025-01-01; first,1,Premium,2024-03-01,2024-04-01;
            tied,1,Trial,2024-03-01,2024-05-01""",
            ARRIVED_AT,
        ),
        shop_transactions=numbered(
            """T,1,100,2023-12-31 23:59:59; T,1,100,2024-01-01; T,1,-0.1,2024-03-01;
            T,1,100,2024-04-01; T,1,0.02,2024-05-01; T,1,100,2025-01-01; T,2,100,2024-03-01""",
            ARRIVED_AT,
        ),
        mdr_data=numbered("Basic,2.5; Premium,1.5; Basic,9"),
    )
    rows = sorted(transaction_tier_at_time(spark, data_dir).collect())
    assert [(row.membership_id, row.mdr_fee) for row in rows] == [
        (None, None),
        ("year", Decimal("2.5")),
        ("first", Decimal("-0.002")),
        ("tied", None),
        ("year", Decimal("0.001")),
        (None, None),
        (None, None),
    ]


def test_payroll_includes_employees_hired_and_salaried_by_month_start(spark, tmp_path):
    def make_date(month: int, day: int) -> date:
        return date(2025, month, day)

    first_employee_salaries = [
        (1, 10, make_date(1, 1)),
        (1, 30, make_date(2, 1)),
        (1, 20, make_date(2, 1)),
        (1, 99, make_date(4, 2)),
    ]
    other_salaries = [
        (2, 100, DAY),
        (2, 100, DAY),
        (3, 0, make_date(2, 2)),
        (None, 999, DAY),
    ]
    data_dir = write_data_dir(
        tmp_path,
        employees=[
            make_employee(1, 1, make_date(1, 1)),
            make_employee(2, 1, make_date(1, 2)),
            make_employee(3),
            make_employee(4),
        ],
        salaries=[*first_employee_salaries, *other_salaries],
    )
    assert sorted(monthly_payroll(spark, data_dir).collect()) == [
        (1, make_date(1, 1), 1, 10),
        (1, make_date(2, 1), 2, 130),
        (1, make_date(3, 1), 3, 130),
        (1, make_date(4, 1), 3, 130),
    ]


def test_members_are_counted_at_midnight_once_per_tier(spark, tmp_path):
    memberships = numbered(
        """M,1,Basic,2025-04-01,2025-04-03; M,1,Basic,2025-04-02,2025-04-03;
        M,1,Premium,2025-04-02,2025-04-02 00:00:01; M,2,Basic,2025-04-01 12:00:00,2099-01-01;
        M,3,Basic,2025-04-02,2025-04-02; M,4,Basic,2025-04-03,2025-04-01""",
        ARRIVED_AT,
    )
    member_counts_df = daily_members_by_tier(
        spark, write_data_dir(tmp_path, membership_purchases=memberships)
    )
    assert [(row[0].day, *row[1:]) for row in sorted(member_counts_df.collect())] == [
        (1, "Basic", 1),
        (2, "Basic", 2),
        (2, "Premium", 1),
        (3, "Basic", 1),
        (4, "Basic", 1),
    ]


def test_tier_projection_uses_pooled_monthly_transitions(spark, tmp_path):
    # Basic has three outgoing transitions: one retention, one upgrade and one lapse.
    # The "Premium" and "none" tiers have no observed outgoing transitions.
    memberships = numbered(
        """M,1,Basic,2025-02-01,2025-05-01; M,1,Premium,2025-03-15,2025-05-01;
        M,2,Basic,2025-02-01 00:00:01,2025-04-01; M,3,Basic,2025-04-01,2025-05-01;
        M,4,Basic,2025-04-02,2025-05-01""",
        ARRIVED_AT,
    )
    projection_df = tier_mix_projection(
        spark, write_data_dir(tmp_path, membership_purchases=memberships)
    )
    expected = {(months_ahead, "Basic"): 3**-months_ahead for months_ahead in range(13)}
    for tier in "Premium", "none":
        expected |= {
            (months_ahead, tier): 1.5 - 3**-months_ahead / 2
            for months_ahead in range(13)
        }
    assert {row[:2]: row[2] for row in projection_df.collect()} == pytest.approx(
        expected
    )


def test_rfm_scores_count_strictly_lower_ranked_registered_payers(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path,
        shop_users=numbered("1,A,a,; 2,B,b,; 02,B,b,; 3,C,c,; 4,D,d,"),
        shop_transactions=numbered(
            """T,1,5,2025-04-03 23:59:59; T,2,5,2025-04-03; T,2,5,2025-04-03;
            T,3,9,2025-03-01; T,3,-8,2025-04-01; T,9,1,2024-01-01""",
            ARRIVED_AT,
        ),
    )
    assert sorted(rfm_scores(spark, data_dir).collect()) == [
        (1, 1, 1, 5, 2, 1, 2),
        (2, 1, 2, 10, 2, 2, 4),
        (3, 3, 2, 1, 1, 2, 1),
    ]


def test_funnel_counts_steps_completed_in_order_on_same_day(spark, tmp_path):
    steps = "view_item", "add_to_cart", "checkout", "purchase"
    hours_by_user = {
        1: ([9], [9], [9], [9]),
        2: ([9], [8], [10], [11]),
        3: ([9, 15], [8, 10], [11], [10]),
        4: ([22], [23], [24], [25]),
    }
    events = [
        (
            "A",
            str(user_id),
            step,
            str(datetime(2024, 1, 1) + timedelta(hours=hour)),
            ARRIVED_AT,
        )
        for user_id, hours_by_step in hours_by_user.items()
        for step, hours in zip(steps, hours_by_step)
        for hour in hours
    ]
    rows = [(row_pos, *event) for row_pos, event in enumerate(reversed(events))]
    funnel_df = purchase_funnel(spark, write_data_dir(tmp_path, user_activity=rows))
    assert funnel_df.collect() == [(date(2024, 1, 1), 4, 3, 2, 1)]


def test_change_log_reports_column_changes_except_across_deletions(spark, tmp_path):
    extracts = make_extracts(
        {1: "Ana,a,", 2: "Ben,b,1"}, {1: "Anna,a,07"}, {1: "Anna,a,07", 2: "Bo,b,1"}
    )
    change_log_df = contacts.history_change_log(
        spark, write_data_dir(tmp_path, user_extracts=extracts)
    )
    assert [
        (row[0], row[1].month, *row[2:]) for row in sorted(change_log_df.collect())
    ] == [
        (1, 1, "created", None, None),
        (1, 2, "name", "Ana", "Anna"),
        (1, 2, "phone", None, "07"),
        (2, 1, "created", None, None),
        (2, 2, "deleted", None, None),
        (2, 3, "restored", None, None),
    ]


def test_rejected_sheet_reports_first_validation_failure(spark, tmp_path):
    sheets = {
        "headless": [(0, "a"), (2, None)],
        "null": [(1, None), (1, "a")],
        "repeats": [(1, "a,A"), (2, "1,2,3")],
        "long": [
            (1, "a,b"),
            (5, "1,2,"),
            (5, "1,2,"),
            (3, '"1,2",3,4'),
            (2, None),
            (4, "1"),
        ],
        "sound": [(1, "a,b"), (1, "a,b,c"), (2, ",")],
    }
    cells = [
        ("w", sheet_name, *cell)
        for sheet_name, sheet_cells in sheets.items()
        for cell in sheet_cells
    ]
    data_dir = write_data_dir(
        tmp_path, sheet_cells=[(row_pos, *cell) for row_pos, cell in enumerate(cells)]
    )
    assert sorted(row[1:] for row in refused_sheets(spark, data_dir).collect()) == [
        ("headless", "no_header", 2, None, 1),
        ("long", "long_row", 5, 3, 3),
        ("null", "null_header", 0, None, 1),
        ("repeats", "repeated_name", 1, None, 1),
    ]
