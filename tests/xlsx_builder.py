"""Helpers for building small ``.xlsx`` files in tests."""

import io
import zipfile
from collections.abc import Mapping, Sequence
from typing import NamedTuple
from xml.sax.saxutils import escape, quoteattr

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

BUILT_IN_DATE = 1
CUSTOM_DATE = 2
CUSTOM_NUMBER = 3
_STYLES_XML = (
    f'<styleSheet xmlns="{_SPREADSHEET_NS}"><numFmts>'
    '<numFmt numFmtId="164" formatCode="[$-409]dd\\-mmm\\-yyyy"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts>'
    '<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs><cellXfs><xf numFmtId="0"/>'
    '<xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>'
)


class RawCell(NamedTuple):
    """A cell defined by its raw XML attributes and content."""

    attributes: str
    content: str


def build_styled_cell(value: float, style: int = BUILT_IN_DATE) -> RawCell:
    return RawCell(f's="{style}"', f"<v>{value}</v>")


def build_workbook(
    sheets: Mapping[str, Sequence[Sequence] | str], from_1904: bool = False
) -> bytes:
    """Build an ``.xlsx`` file from a mapping of sheet names to rows or raw XML.

    Worksheet files in the archive are numbered in reverse sheet order.
    """
    shared_strings: list[str] = []

    def build_cell_xml(cell_ref: str, value) -> str:
        if isinstance(value, str):
            shared_strings.append(
                f'<si><t xml:space="preserve">{escape(value)}</t></si>'
            )
            value = RawCell('t="s"', f"<v>{len(shared_strings) - 1}</v>")
        elif not isinstance(value, RawCell):
            value = RawCell("", f"<v>{value}</v>")
        return f'<c r="{cell_ref}" {value.attributes}>{value.content}</c>'

    def build_row_xml(row_no: int, values: Sequence) -> str:
        non_null_cells = [
            (chr(65 + index), value)
            for index, value in enumerate(values)
            if value is not None
        ]
        cells_xml = "".join(
            build_cell_xml(f"{column_letter}{row_no}", value)
            for column_letter, value in non_null_cells
        )
        return f'<row r="{row_no}">{cells_xml}</row>' if cells_xml else ""

    parts = {"xl/styles.xml": _STYLES_XML}
    sheet_entries = ""
    relationships = [
        ("styles", "styles.xml"),
        ("sharedStrings", "/xl/sharedStrings.xml"),
    ]
    for index, (name, rows) in enumerate(sheets.items()):
        rows_xml = (
            rows
            if isinstance(rows, str)
            else "".join(build_row_xml(*item) for item in enumerate(rows, 1))
        )
        target = f"worksheets/sheet{len(sheets) - index}.xml"
        sheet_xml = f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        parts[f"xl/{target}"] = sheet_xml
        sheet_entries += (
            f'<sheet name={quoteattr(name)} r:id="link{len(relationships)}"/>'
        )
        relationships.append(("worksheet", target))
    parts["xl/sharedStrings.xml"] = (
        f'<sst xmlns="{_SPREADSHEET_NS}">{"".join(shared_strings)}</sst>'
    )
    parts["xl/workbook.xml"] = (
        f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELS_NS}">'
        f'<workbookPr date1904="{int(from_1904)}"/><sheets>{sheet_entries}</sheets></workbook>'
    )
    parts["xl/_rels/workbook.xml.rels"] = _build_relationships_xml(relationships)
    parts["_rels/.rels"] = _build_relationships_xml(
        [("officeDocument", "xl/workbook.xml")]
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, text in parts.items():
            archive.writestr(path, text)
    return buffer.getvalue()


def _build_relationships_xml(relationships: Sequence[tuple[str, str]]) -> str:
    elements = [
        f'<Relationship Id="link{index}" Type="{_DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(relationships)
    ]
    return (
        f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{"".join(elements)}</Relationships>'
    )
