"""Tests for reading delimited export files. All malformed lines are synthetic."""

import gzip
from datetime import date
from math import nan

from tests.support import assert_same_rows, create_df, collect_rows
from tillworks.entities import CATEGORIES, CUSTOMER, DEPARTMENTS, ORDER_ITEMS, ORDERS
from tillworks.quality.lines import find_malformed_lines
from tillworks.sources.dataset import SCHEMAS
from tillworks.sources.delimited import SourceFiles


def read(spark, source_dir, entity, lines, **options):
    (source_dir / entity.file_name).write_bytes("\n".join(lines).encode())
    return SourceFiles(spark, str(source_dir), "{file}", **options).read(entity)


def test_each_non_blank_line_produces_one_row(spark, tmp_path):
    cases = {
        ORDERS.header: (None, None, None, "order_status"),
        "1|2013-07-25 00:00:00.0|7|PAID": (1, date(2013, 7, 25), 7, "PAID"),
        "2|2023-02-30|+7| PAID ": (2, None, 7, " PAID "),
        '3|17/03/2024|2.0|""': (3, None, None, None),
        "4": (4, None, None, None),
        "5|2024-02-29|9999999999|HELD|extra|": (
            5,
            date(2024, 2, 29),
            9_999_999_999,
            "HELD",
        ),
        "# END OF EXPORT": (None, None, None, None),
        "|" * 30_000: (None, None, None, None),
    }
    assert_same_rows(read(spark, tmp_path, ORDERS, ["", *cases, "   "]), cases.values())


def test_malformed_or_out_of_range_numbers_parse_as_null(spark, tmp_path):
    cases = {
        "1|2|3|-4|1.5e2|NaN": (1, 2, 3, -4, 150.0, nan),
        f"{'9' * 21}|N/A|3|3000000000|$4.99|1,299.00": (
            None,
            None,
            3,
            None,
            None,
            None,
        ),
        "1 | 2|-|1e1|0x1p3|.": (None,) * 6,
        f"{2**63}|{-(2**63)}|1L|1.|nan|1f": (None, -(2**63), None, None, None, None),
        '"1"|2|3|4|12d|.5': (1, 2, 3, 4, None, 0.5),
    }
    assert_same_rows(read(spark, tmp_path, ORDER_ITEMS, cases), cases.values())


def test_parses_quoted_fields_with_entity_separator(spark, tmp_path):
    long_name = "é" * 50_000
    cases = {
        '1,2,"Pots, Pans"': (1, 2, "Pots, Pans"),
        r'2,2,"Saws, 12\""': (2, 2, 'Saws, 12"'),
        '3,2,Nails 2"|red': (3, 2, 'Nails 2"|red'),
        f"4,2,{long_name}": (4, 2, long_name),
    }
    assert_same_rows(read(spark, tmp_path, CATEGORIES, cases), cases.values())


def test_skip_headers_drops_header_at_any_position(spark, tmp_path):
    lines = ["1|Home\r", DEPARTMENTS.header, "2|Garden"]
    df = read(spark, tmp_path, DEPARTMENTS, lines, skip_headers=True)
    assert_same_rows(df, [(1, "Home"), (2, "Garden")])


def test_reads_directory_with_compressed_part_files(spark, tmp_path):
    export_dir = tmp_path / "departments" / "departments.csv"
    export_dir.mkdir(parents=True)
    (export_dir / "part-1.gz").write_bytes(gzip.compress(b"1|Home\n"))
    (export_dir / "part-2").write_text("2|Garden\n")
    df = SourceFiles(spark, str(tmp_path)).read(DEPARTMENTS)
    assert_same_rows(df, [(1, "Home"), (2, "Garden")])


def test_ignores_export_lines_from_unknown_files(dataset):
    source = dataset(
        export_lines=[(1, "orders.csv", "1"), (2, "../x.csv", "2")]
    ).source_files()
    assert collect_rows(source.read(ORDERS)) == [(1, None, None, None)]
    assert collect_rows(source.read(CUSTOMER)) == []


def test_malformed_lines_report_first_failure_reason(spark):
    lines = [
        (1, "orders.csv", ORDERS.header),
        (2, "orders.csv", "x|2024-01-01"),
        (3, "orders.csv", "1|2024-01-01|1|PAID|"),
        (4, "orders.csv", "1|2023-02-30|x|PAID"),
        (5, "orders.csv", '||""|"a|b"'),
        (6, "categories.csv", "1,x,Rugs"),
        (7, "notes.txt", "x"),
    ]
    assert_same_rows(
        find_malformed_lines(
            create_df(spark, SCHEMAS["export_lines"], lines), [ORDERS, CATEGORIES]
        ),
        [
            (1, "orders.csv", "header", 4, None),
            (2, "orders.csv", "too_few_fields", 2, None),
            (3, "orders.csv", "too_many_fields", 5, None),
            (4, "orders.csv", "bad_value", 4, "order_date"),
            (6, "categories.csv", "bad_value", 3, "category_department_id"),
        ],
    )
