"""Tests for CSV, packed-sheet and JDBC sources. All names and malformed lines are synthetic."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tallyhouse.plans.shop.extract import land_sources, quarantine_table_name
from tallyhouse.plans.workforce.deliveries import (
    VIOLATIONS_TABLE,
    LAYOUTS,
    load_deliveries,
    report_on_deliveries,
)
from tallyhouse.sources.csv_files import parse_lines, read_lines
from tallyhouse.sources.database import (
    SINGLE_PARTITION,
    JdbcPartitioning,
    extract_table,
)
from tallyhouse.sources.packed_sheets import StagingArea, read_exported_cells
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import OPERATIONAL_TABLES, RATES, SHEET_CELLS
from tests.support import (
    to_multiset,
    create_df,
    insert_rows,
    spark_settings,
    write_files,
)

DELIVERY = {
    "departments.csv": 'Id,Name\r\n1,"Tax, Audit"\r\n2,""\r\n',
    "employees.csv": 'a,b,c,d,e\n1,"Bo ""B"" Li",1,10,2010-01-01\n2, Zoë ,2,10,2024-01-01',
    "salaries.csv": "a,b,c\n1,10,2020-01-01\n1,15,2021-01-01\n2,5,2024-01-01\n,7,2020-01-01\n",
}


def delivery(name: str, **extra_lines: str) -> dict[str, str]:
    return {
        f"{name}/{file_name}": text + extra_lines.get(Path(file_name).stem, "")
        for file_name, text in DELIVERY.items()
    }


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    text = "".join(
        f"{line_no}\n" if line_no % 7 else "\n" for line_no in range(1, 2001)
    )
    paths = ["a b+c%20/x.csv", "delivery=d%2Fe/file_name=y.csv/part-0"]
    input_dir = write_files(tmp_path, dict.fromkeys(paths, text))
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = to_multiset(read_lines(spark, input_dir).drop("path"))
    assert lines == to_multiset(
        [
            (*file_key, line_no, line)
            for file_key in [("a b+c%20", "x.csv"), ("d/e", "y.csv")]
            for line_no, line in enumerate(text.splitlines(), 1)
        ]
    )


def test_long_quoted_value_is_not_truncated(spark):
    name = 'a,"' * 50_000
    escaped_name = name.replace('"', '""')
    row = ("departments.csv", 2, f'1,"{escaped_name}"')
    lines_df = create_df(spark, "file_name string, line_no int, line string", [row])
    assert parse_lines(lines_df, [LAYOUTS["departments"]]).first().name == name


def test_strict_parsing_reports_file_and_line_number(spark, tmp_path):
    lines_df = read_lines(
        spark, write_files(tmp_path, delivery("west", salaries="1,48k,2020-01-01"))
    )
    with pytest.raises(PySparkException, match="Malformed line 6 in west/salaries.csv"):
        parse_lines(lines_df, list(LAYOUTS.values()), strict=True).count()


def test_invalid_line_rejects_entire_delivery_without_affecting_others(spark, tmp_path):
    files = {
        **delivery("sound"),
        **delivery("blank", salaries="\n"),
        **delivery("twin", departments="01,Other\n"),
        **delivery("orphan", salaries="9,,2020-01-01\n"),
    }
    input_dir = write_files(tmp_path / "in", files)
    output_dir = str(tmp_path / "out")
    load_deliveries(spark, input_dir, output_dir)
    hr_tables = load_deliveries(spark, input_dir, output_dir)
    assert to_multiset(hr_tables.departments) == to_multiset(
        [("sound", 1, "Tax, Audit"), ("sound", 2, "")]
    )
    assert to_multiset(hr_tables.employees.select("name")) == to_multiset(
        [('Bo "B" Li',), (" Zoë ",)]
    )
    assert hr_tables.salaries.count() == 4
    assert sorted(TableStore(spark, output_dir).read(VIOLATIONS_TABLE).collect()) == [
        ("blank", "salaries.csv", 6, None, "malformed_line"),
        ("orphan", "salaries.csv", 6, "employee_id", "missing_parent"),
        ("orphan", "salaries.csv", 6, "salary", "missing_value"),
        ("twin", "departments.csv", 2, "id", "repeated_key"),
    ]


def test_flat_directory_is_loaded_as_single_delivery(spark, tmp_path):
    input_dir = write_files(tmp_path / "hq", DELIVERY)
    report = report_on_deliveries(
        spark, input_dir, str(tmp_path / "reports"), date(2025, 1, 1)
    )
    assert {name: sorted(df.collect()) for name, df in report.sections().items()} == {
        "long_tenure_employees": [("hq", 'Bo "B" Li', 15)],
        "departments_above_average": [("hq", 1, "Tax, Audit", 15.0)],
        "top_paid_employees": [
            ("hq", 1, 'Bo "B" Li', "Tax, Audit", 15),
            ("hq", 2, " Zoë ", "", 5),
        ],
        "salary_increase_pct": [("hq", 'Bo "B" Li', 1, 50.0)],
    }


def test_violation_in_later_file_split_has_correct_line_number(spark, tmp_path):
    extra_lines = (
        "".join(f"{dept_id},Unit {dept_id}\n" for dept_id in range(3, 300))
        + "150,Other\n"
    )
    files = {
        **delivery("big", departments=extra_lines),
        "big/salaries.csv": "1,2,2020-01-01\n",
    }
    input_dir = write_files(tmp_path / "in", files)
    output_dir = str(tmp_path / "out")
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        load_deliveries(spark, input_dir, output_dir)
    violations_df = TableStore(spark, output_dir).read(VIOLATIONS_TABLE)
    assert violations_df.collect() == [
        ("big", "departments.csv", 151, "id", "repeated_key")
    ]


def test_deliveries_with_same_ids_are_reported_separately(spark, tmp_path):
    files = {**delivery("east"), **delivery("west", salaries="2,1000,2024-06-01\n")}
    input_dir = write_files(tmp_path / "in", files)
    as_of = date(2025, 1, 1)
    report = report_on_deliveries(spark, input_dir, str(tmp_path / "reports"), as_of)
    assert sorted(report.read("departments_above_average").collect()) == [
        ("east", 1, "Tax, Audit", 15.0),
        ("west", 2, "", 1000.0),
    ]
    increases_df = report.read("salary_increase_pct").drop("name")
    assert sorted(increases_df.collect()) == [
        ("east", 1, 50),
        ("west", 1, 50),
        ("west", 2, 19_900),
    ]


def test_restaging_overwrites_only_incoming_sheets(spark, tmp_path):
    def stage_files(dir_name: str, files: dict[str, str]) -> StagingArea:
        staging = StagingArea(spark, str(tmp_path / "staging"))
        staging.stage(
            read_exported_cells(spark, write_files(tmp_path / dir_name, files))
        )
        return staging

    stage_files("first", {"w1/people.txt": "Old\nx\n", "w1/rates.txt": "Rate\n2.5\n"})
    staging = stage_files(
        "second",
        {
            "w1/people.txt": 'A,B,C\na,,\n"a\n',
            "w2/people.txt": "c,a,b\n3,1,2\n",
            "w3/people.txt": "A\n1\n1,2\n",
            "w4/people.txt": "A,a\n1,2\n",
            "w5/people.txt": "\n1\n",
        },
    )
    people_df = staging.table("people").select("a", "b", "c")
    assert to_multiset(people_df) == to_multiset(
        [("a", "", ""), ('"a', None, None), ("1", "2", "3")]
    )
    assert staging.fields().where("sheet_name = 'rates'").first()[3:] == ("rate", "2.5")
    assert sorted(staging.refused_sheets().collect()) == [
        ("w3", "people", "long_row", 2, 1, 3),
        ("w4", "people", "repeated_name", 1, None, 1),
        ("w5", "people", "null_header", 1, None, 1),
    ]


def test_staging_supports_very_wide_sheets(spark, tmp_path):
    header = ",".join(f"c{index}" for index in range(10_001))
    cells = [
        (1, "w1", "wide", 1, header),
        (2, "w2", "users", 1, "Id"),
        (3, "w2", "users", 2, "7"),
    ]
    staging = StagingArea(spark, str(tmp_path))
    staging.stage(create_df(spark, SHEET_CELLS.schema, cells))
    assert staging.table("users").collect() == [(3, "w2", "7")]
    assert staging.table("wide").columns[2:] == header.split(",")


@pytest.mark.parametrize(
    "split",
    [
        SINGLE_PARTITION,
        JdbcPartitioning("n"),
        JdbcPartitioning("a", ("x", "0", "it's", "")),
    ],
)
def test_jdbc_rows_are_read_exactly_once_regardless_of_partitioning(
    spark, database, split
):
    rows = [
        (None, "x"),
        (-5, " "),
        (0, ""),
        (0, None),
        *[(7, "007")] * 2,
        (10**12, "é\n" * 999),
    ]
    insert_rows(spark, database.url, "things", "n BIGINT, a", rows)
    unfiltered_df = extract_table(spark, database, "things", [], split)
    assert to_multiset(unfiltered_df) == to_multiset(
        [(n, text or None) for n, text in rows]
    )
    filtered_df = extract_table(spark, database, "things", ["a"], split)
    assert to_multiset(filtered_df) == to_multiset([row for row in rows if row[1]])


def test_landed_rows_are_typed_and_quarantined_rows_keep_raw_values(
    spark, tmp_path, awkward_dir
):
    store = TableStore(spark, str(tmp_path))
    land_sources(lambda table: table.read(spark, awkward_dir), store)
    for table in OPERATIONAL_TABLES:
        assert to_multiset(store.read(table.name)) == to_multiset(
            table.read_clean(spark, awkward_dir)
        )
    quarantined_df = store.read(quarantine_table_name(RATES))
    assert to_multiset(
        quarantined_df.select("verdict", "raw.membership_type", "raw.mdr_percentage")
    ) == to_multiset(
        [("missing", "Trial", ""), ("missing", "", "1"), ("malformed", "Basic ", "tbd")]
    )
