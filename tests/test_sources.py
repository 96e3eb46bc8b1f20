"""Tests for reading input from files and catalog tables."""

import pytest
from py4j.protocol import Py4JJavaError

from tests.tables import BOM, HEADER, csv_line, employee, make_df
from wagelake import schemas
from wagelake.plans.loading.landing import count_data_rows
from wagelake.sources.landing import parse_lines, read_lines
from wagelake.sources.tables import read_input


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "700")
    configure("spark.sql.files.openCostInBytes", "0")
    files = {
        "north/a b+c%.csv": [
            HEADER,
            *(csv_line(employee(n)) if n % 7 else "" for n in range(60)),
        ],
        "small.csv": [HEADER, "1,cut"],
    }
    for name, lines in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("\r\n".join(lines) + "\r\n")
    expected = {
        (name, n, line)
        for name, lines in files.items()
        for n, line in enumerate(lines, 1)
    }
    assert set(read_lines(spark, str(tmp_path)).collect()) == expected


def test_ignores_non_csv_files_and_flags_malformed_lines(spark, tmp_path):
    # Synthetic data with deliberately malformed lines.
    lines = [
        BOM + HEADER,
        csv_line(employee(1)),
        " \t",
        csv_line(employee(2, salary="N/A")),
        "3,cut",
    ]
    for name in ("site.csv", "site.CSV", "site.csv.bak"):
        (tmp_path / name).write_text("\n".join(lines))
    lines_df = read_lines(spark, str(tmp_path))
    assert count_data_rows(lines_df).collect() == [("site.csv", 3, 3)]
    parsed_df = parse_lines(lines_df).select(
        "line_no", "employeeid", "salary", "malformed"
    )
    assert sorted(parsed_df.collect()) == [
        (2, 1, 80_000, False),
        (4, 2, None, True),
        (5, 3, None, True),
    ]


def test_csv_input_is_read_with_the_declared_schema(spark, tmp_path):
    quoted_line = csv_line(employee(1, jobtitle='"Agent, North"'))
    (tmp_path / "part.csv").write_text(f"{BOM}{HEADER}\n{quoted_line}\n")
    df = read_input(spark, str(tmp_path), schemas.EMPLOYEE, "csv")
    assert [row.asDict() for row in df.collect()] == [
        employee(1, jobtitle="Agent, North")
    ]


def test_rejects_header_with_swapped_columns(spark, tmp_path):
    swapped_header = HEADER.replace("FirstName,LastName", "LastName,FirstName")
    (tmp_path / "part.csv").write_text(f"{swapped_header}\n{csv_line(employee(1))}\n")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_input(spark, str(tmp_path), schemas.EMPLOYEE, "csv").collect()


def test_directory_without_csv_files_raises_file_not_found(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("nothing")
    with pytest.raises(FileNotFoundError):
        read_input(spark, str(tmp_path), schemas.EMPLOYEE, "csv")


def test_catalog_table_columns_are_case_insensitive_and_all_required(spark):
    df = make_df(spark, [employee(1)], "raw_employees").toDF(*HEADER.split(","))
    df.createOrReplaceTempView("site_export")
    assert read_input(
        spark, "site_export", schemas.EMPLOYEE, "table"
    ).first().asDict() == employee(1)
    with pytest.raises(ValueError, match="Unknown columns"):
        read_input(spark, "site_export", schemas.DEPARTMENT, "table")
