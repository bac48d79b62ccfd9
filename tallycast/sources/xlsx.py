"""Read cell values from an ``.xlsx`` sheet (ECMA-376) inside a Spark task."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from functools import cache
from typing import NamedTuple
from xml.etree import ElementTree

# Exceptions raised when reading a truncated, non-xlsx, encrypted or malformed file.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# Ids of the built-in date and time number formats.
_DATE_FORMAT_IDS = frozenset(
    [*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)]
)
# Quoted text, escaped characters and [colour] or [locale] sections of a custom number format.
_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[[^\]]*\]')
_ESCAPED_CHARACTER = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff])_")


class NumericCell(NamedTuple):
    """A numeric cell's raw value and whether it has a date format."""

    text: str
    is_date: bool


Cell = str | NumericCell | None


class Workbook:
    """A workbook reader that parses sheets incrementally, one row at a time."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        main_part = dict(self._links("").values())["officeDocument"]
        relationships = self._links(main_part)
        root = self._tree(main_part)
        self._sheet_parts = {
            sheet.attrib["name"]: relationships[_get_attributes(sheet)["id"]][1]
            for sheet in root.iterfind("{*}sheets/{*}sheet")
        }
        self._counts_from_1904 = any(
            settings.get("date1904") in ("1", "true")
            for settings in root.iterfind("{*}workbookPr")
        )
        parts = dict(relationships.values())
        strings_part = parts.get("sharedStrings")
        styles_part = parts.get("styles")
        self._strings = (
            [_extract_text(item) for item in self._stream(strings_part, "si")]
            if strings_part
            else []
        )
        self._date_styles = (
            _date_styles(self._tree(styles_part)) if styles_part else set()
        )

    @property
    def sheet_names(self) -> list[str]:
        """Sheet names in tab order."""
        return list(self._sheet_parts)

    def rows(self, sheet_name: str) -> Iterator[tuple[int, dict[int, Cell]]]:
        """Yield each stored row's 1-based number and its cells keyed by 0-based column index."""
        row_no, column_index = 0, cache(_column_index)
        for row in self._stream(self._sheet_parts[sheet_name], "row"):
            row_no = int(row.get("r", row_no + 1))
            if not 0 < row_no < 2**31:
                raise ValueError(f"row number {row_no} is out of range")
            namespace = row.tag.removesuffix("row")
            cells, column = {}, -1
            for cell in row.findall(namespace + "c"):
                letters = cell.get("r", "").rstrip("0123456789")
                column = column_index(letters) if letters else column + 1
                cells[column] = self._value(cell, namespace)
            yield row_no, cells

    def moment(self, serial: float) -> datetime | None:
        """Convert an Excel serial date to a datetime rounded to the second, or None if invalid."""
        if self._counts_from_1904:
            epoch = datetime(1904, 1, 1)
            is_valid = serial >= 0
        else:
            # The 1900 date system includes the nonexistent 29 February 1900 as serial 60.
            epoch = datetime(1899, 12, 31 if serial < 60 else 30)
            is_valid = 1 <= serial < 60 or serial >= 61
        try:
            return (
                epoch + timedelta(seconds=round(serial * 86_400)) if is_valid else None
            )
        except OverflowError:
            return None

    def _value(self, cell: ElementTree.Element, namespace: str) -> Cell:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(
                _extract_text(item) for item in cell.findall(namespace + "is")
            )
        raw_value = cell.findtext(namespace + "v")
        if not raw_value or cell_type == "e":
            return None
        if cell_type == "n":
            return NumericCell(raw_value, int(cell.get("s", 0)) in self._date_styles)
        if cell_type == "s":
            return self._strings[int(raw_value)]
        if cell_type == "b":
            return str(raw_value == "1")
        if cell_type == "d":
            return raw_value.removesuffix("Z").partition(".")[0]
        return raw_value

    def _links(self, part: str) -> dict[str, tuple[str, str]]:
        """Return the type and target path of each relationship of ``part``, keyed by id."""
        folder, name = posixpath.split(part)
        return {
            rel.attrib["Id"]: (
                posixpath.basename(rel.attrib["Type"]),
                posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                    "/"
                ),
            )
            for rel in self._tree(posixpath.join(folder, "_rels", f"{name}.rels"))
        }

    def _tree(self, part: str) -> ElementTree.Element:
        return ElementTree.fromstring(self._archive.read(part))

    def _stream(self, part: str, tag: str) -> Iterator[ElementTree.Element]:
        suffix = "}" + tag
        with self._archive.open(part) as source:
            for _, element in ElementTree.iterparse(source):
                if element.tag.endswith(suffix):
                    yield element
                    element.clear()


def _get_attributes(element: ElementTree.Element) -> dict[str, str]:
    return {name.rpartition("}")[2]: value for name, value in element.attrib.items()}


def _extract_text(item: ElementTree.Element) -> str:
    """Extract plain or rich text from a string item, excluding phonetic guides."""
    namespace = item.tag[: item.tag.index("}") + 1]
    runs = [item, *item.findall(namespace + "r")]
    text = "".join(run.findtext(namespace + "t", "") for run in runs)
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _column_index(letters: str) -> int:
    if not re.fullmatch("[A-Z]{1,3}", letters):
        raise ValueError(f"{letters!r} is no column")
    index = 0
    for letter in letters:
        index = index * 26 + ord(letter) - ord("A") + 1
    return index - 1


def _date_styles(styles: ElementTree.Element) -> set[int]:
    is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for num_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        code = _FORMAT_LITERALS.sub("", num_format.get("formatCode", "")).lower()
        is_date_format[int(num_format.attrib["numFmtId"])] = any(
            letter in code for letter in "ymdhs"
        )
    return {
        index
        for index, style in enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
        if is_date_format.get(int(style.get("numFmtId", 0)))
    }
