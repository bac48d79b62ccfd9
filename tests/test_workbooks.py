"""Tests for reading sales workbooks. All sheets, including the corrupt ones, are synthetic."""

import html
import io
import re
import zipfile
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from tallycast.queries import sales
from tallycast.sources.sheets import extract_sheet_transactions
from tallycast.sources.tables import SCHEMAS
from tallycast.sources.workbooks import (
    decode_workbooks,
    assign_preferred_sheets,
    rejected_workbooks,
    scan_workbook_files,
    build_workbook_audit,
    extract_transactions,
)
from tests.compare import assert_same_rows
from tests.outputs import collect_sorted_tuples
from tests.xlsx_builder import (
    CUSTOM_DATE,
    CUSTOM_NUMBER,
    RawCell,
    build_styled_cell,
    build_workbook,
)

HEADER = ["Item", "Customer\nName", "Ship Date", "Qty  Ordered", "Qty Shipped"]
SALES_LINE = ["A", "c", "2019-01-05", 1, 1]


@pytest.fixture
def decode(frame):
    def decode_files(*files):
        rows = [(index, f"{index}.xlsx", *file) for index, file in enumerate(files)]
        return decode_workbooks(frame(rows, SCHEMAS["workbooks"]))

    return decode_files


def test_only_date_formatted_numbers_and_date_strings_parse_as_dates(decode):
    cells = [
        build_styled_cell(43466),
        build_styled_cell(43466.999999, CUSTOM_DATE),
        build_styled_cell(59),
        build_styled_cell(61),
        RawCell('t="d"', "<v>2019-03-04T05:06:07.000Z</v>"),
        " 1/2/2019 ",
        43466,
        build_styled_cell(43466, CUSTOM_NUMBER),
        build_styled_cell(60),
        build_styled_cell(0.5),
        build_styled_cell(1e12),
        "43466",
        RawCell('t="e"', "<v>#N/A</v>"),
        None,
    ]
    content = build_workbook(
        {"Sales": [HEADER, *[["A", "c", cell, 1, 1] for cell in cells]]}
    )
    assert collect_sorted_tuples(
        extract_transactions(decode((None, content))), "row_no", "shipped_dt"
    ) == [
        (2, datetime(2019, 1, 1)),
        (3, datetime(2019, 1, 2)),
        (4, datetime(1900, 2, 28)),
        (5, datetime(1900, 3, 1)),
        (6, datetime(2019, 3, 4, 5, 6, 7)),
        (7, datetime(2019, 1, 2)),
    ]


def test_supports_1904_date_system(decode):
    content = build_workbook(
        {"Sales": [HEADER, ["A", "c", build_styled_cell(42004.5), 1, 1]]},
        from_1904=True,
    )
    rows = collect_sorted_tuples(
        extract_transactions(decode((None, content))), "shipped_dt", "month"
    )
    assert rows == [(datetime(2019, 1, 1, 12), date(2019, 1, 1))]


def test_parses_ids_and_quantities_from_all_cell_types(decode):
    rich_text = RawCell(
        't="inlineStr"', "<is><r><t>Ri</t></r><r><t>ch</t></r><rPh><t>x</t></rPh></is>"
    )
    formula = RawCell("", "<f>6+1</f><v>7</v>")
    error = RawCell('t="e"', "<f>1/0</f><v>#DIV/0!</v>")
    rows = [
        HEADER,
        [1001.0, "007", "2019-01-05", formula, "1,200"],
        [],
        [rich_text, error, "2019-01-05", error, -2.5],
        [RawCell("", "<v>1.2E+3</v>"), 1.5, "2019-01-05", " +4 ", build_styled_cell(3)],
        [
            RawCell('t="str"', "<f>A1</f><v>x</v>"),
            "a_x000D_b",
            "2019-01-05",
            None,
            1e-7,
        ],
    ]
    transactions_df = extract_transactions(
        decode((None, build_workbook({"Sales": rows})))
    )
    assert collect_sorted_tuples(
        transactions_df, "row_no", "product_id", "customer", "ordered_qty", "ship_qty"
    ) == [
        (2, "1001", "007", 7.0, 0.0),
        (4, "Rich", "nan", 0.0, -2.5),
        (5, "1200", "1.5", 4.0, 3.0),
        (6, "x", "a\rb", 0.0, 1e-7),
    ]


def test_row_and_cell_references_are_optional(decode):
    def build_row_xml(values):
        cells_xml = "".join(
            f'<c t="inlineStr"><is><t>{value}</t></is></c>' for value in values
        )
        return f"<row>{cells_xml}</row>"

    df = extract_transactions(
        decode(
            (
                None,
                build_workbook(
                    {"Sales": build_row_xml(HEADER) + build_row_xml(SALES_LINE)}
                ),
            )
        )
    )
    assert collect_sorted_tuples(df, "row_no", "product_id", "ship_qty") == [
        (2, "A", 1.0)
    ]


def test_audit_reports_selected_sheet_and_rejection_reason(decode):
    two_sheets = build_workbook(
        {"Cover": [["Sales 2019"]], "Sales": [HEADER, SALES_LINE, SALES_LINE]}
    )
    misplaced_header = build_workbook({"Sales": [[], HEADER, SALES_LINE]})
    malformed_last_row = build_workbook(
        {"Sales": [HEADER, *[SALES_LINE] * 2000, [RawCell("", "<v>1</x>")]]}
    )
    decoded_df = decode(
        ("Sales", two_sheets),
        ("sales", two_sheets),
        (None, build_workbook({"Sales": [["Item No.", *HEADER[1:]], SALES_LINE]})),
        (None, misplaced_header),
        (None, two_sheets[:-40]),
        (None, malformed_last_row),
        (None, b""),
    )
    required_columns = ["product_id", "customer", "shipped", "ordered_qty", "ship_qty"]
    assert collect_sorted_tuples(build_workbook_audit(decoded_df)) == [
        (0, "ok", "Sales", True, 2, [], 2),
        (1, "missing_columns", "Cover", False, 2, required_columns, 0),
        (2, "missing_columns", "Sales", False, 1, ["product_id"], 0),
        (3, "missing_columns", "Sales", False, 1, required_columns, 0),
        *[
            (workbook_id, "unreadable", None, None, None, None, 0)
            for workbook_id in (4, 5, 6)
        ],
    ]
    reasons = dict(
        collect_sorted_tuples(rejected_workbooks(decoded_df), "file_name", "reason")
    )
    assert len(reasons) == 6
    assert "product_id" in reasons["2.xlsx"] and "item_no." in reasons["2.xlsx"]


def test_reads_directory_and_selects_sheets_by_file_name(spark, tmp_path):
    content = build_workbook(
        {"Draft": [HEADER, SALES_LINE], "Final": [HEADER, ["B", *SALES_LINE[1:]]]}
    )
    for name in ("north/sales 2019.xlsx", "south/sales 2019.xlsx", "south/notes.txt"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    files_df = scan_workbook_files(spark.read, str(tmp_path))
    decoded_df = decode_workbooks(
        assign_preferred_sheets(files_df, {"south/sales 2019.xlsx": "Final"})
    )
    assert collect_sorted_tuples(extract_transactions(decoded_df), "product_id") == [
        ("A",),
        ("B",),
    ]


def test_workbooks_table_matches_regex_reference_parser(spark, frame, small_dir):
    workbooks = pq.read_table(f"{small_dir}/workbooks.parquet").to_pylist()
    rows = [
        (workbook["workbook_id"], *row)
        for workbook in workbooks
        for row in _parse_rows_with_regex(workbook)
    ]
    expected_df = extract_sheet_transactions(frame(rows, SCHEMAS["sheet_rows"]))
    actual_df = sales.read_sales_workbooks(spark, small_dir)
    assert actual_df.count() > 1000
    assert_same_rows(
        actual_df, expected_df.withColumnRenamed("sheet_id", "workbook_id")
    )
    audit_df = sales.audit_workbooks(spark, small_dir).filter("kept_rows > 0")
    row_counts_df = actual_df.groupBy("workbook_id").count()
    assert collect_sorted_tuples(
        audit_df, "workbook_id", "kept_rows"
    ) == collect_sorted_tuples(row_counts_df)


def _parse_rows_with_regex(workbook: dict) -> list[tuple[int, list]]:
    """Parse a workbook's sheet into text cells. Assumes the simple XML in the workbooks table."""
    if not zipfile.is_zipfile(io.BytesIO(workbook["content"])):
        return []
    archive = zipfile.ZipFile(io.BytesIO(workbook["content"]))
    parts = {
        name.removeprefix("xl/"): archive.read(name).decode()
        for name in archive.namelist()
    }
    targets = dict(
        re.findall(r'Id="(\w+)".*?Target="(.*?)"', parts["_rels/workbook.xml.rels"])
    )
    sheets = re.findall(r'<sheet name="(.*?)".*?r:id="(\w+)"', parts["workbook.xml"])
    rel_id_by_sheet = {html.unescape(name): rel_id for name, rel_id in sheets}
    rel_id = rel_id_by_sheet.get(workbook["preferred_sheet"], sheets[0][1])
    shared_strings = re.findall(
        r"(?s)<si>(.*?)</si>", parts.get("sharedStrings.xml", "")
    )
    format_ids = re.findall(
        r'numFmtId="(\d+)"', parts["styles.xml"].partition("<cellXfs")[2]
    )
    is_1904 = 'date1904="1"' in parts["workbook.xml"]
    epoch = datetime(1904, 1, 1) if is_1904 else datetime(1899, 12, 30)

    rows = {1: [None] * 26}
    cells = re.findall(
        r'(?s)<c r="([A-Z])(\d+)"([^>/]*)>(.*?)</c>', parts[targets[rel_id]]
    )
    for column_letter, row_no, attributes, content in cells:
        if 't="s"' in attributes:
            content = shared_strings[int(re.sub("<.*?>", "", content))]
        text = html.unescape(re.sub(r"<f>.*?</f>|<.*?>", "", content))
        style_match = re.search(r' s="(\d+)"', attributes)
        if style_match and format_ids[int(style_match[1])] in ("14", "164"):
            text = str(epoch + timedelta(seconds=round(float(text) * 86_400)))
        elif " t=" not in attributes:
            text = text.removesuffix(".0")
        row = rows.setdefault(int(row_no), [None] * 26)
        row[ord(column_letter) - 65] = None if 't="e"' in attributes else text
    return list(rows.items())
