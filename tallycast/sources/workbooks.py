"""Decode sales workbooks in parallel on the executors.

A workbook is a non-splittable zip archive, so the unit of parallelism is the file. Python only
extracts the five required cells as strings; Spark handles casting and cleaning.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming import DataStreamReader

from tallycast.operators.transactions import clean_lines, parse_text_lines
from tallycast.sources.headers import REQUIRED_COLUMNS, locate_columns, normalize_header
from tallycast.sources.xlsx import CORRUPT_FILE_ERRORS, Cell, NumericCell, Workbook

_OUTCOME_TYPE = pa.struct(
    [
        ("file_name", pa.string()),
        ("status", pa.string()),
        ("reason", pa.string()),
        ("sheet_name", pa.string()),
        ("used_preferred", pa.bool_()),
        ("n_sheets", pa.int32()),
        ("missing_columns", pa.list_(pa.string())),
        ("available_columns", pa.list_(pa.string())),
    ]
)
_DECODED_SCHEMA = pa.schema(
    [
        ("workbook_id", pa.int64()),
        ("outcome", _OUTCOME_TYPE),
        ("row_no", pa.int32()),
        *[(name, pa.string()) for name in REQUIRED_COLUMNS],
    ]
)
_ROWS_PER_BATCH = 10_000

REJECTION_SCHEMA = (
    "workbook_id bigint, file_name string, status string, reason string, "
    "missing_columns array<string>, available_columns array<string>"
)


def scan_workbook_files(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> DataFrame:
    """Load the ``.xlsx`` files under ``paths`` with the schema of the workbooks table.

    ``reader`` is ``spark.read``, or ``spark.readStream`` to watch a directory. ``workbook_id`` is
    a hash of the file path.
    """
    files = (
        reader.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(pathGlobFilter="*.[xX][lL][sS][xX]", recursiveFileLookup=True)
        .load(paths)
    )
    return files.select(
        F.xxhash64("path").alias("workbook_id"),
        F.col("path").alias("file_name"),
        F.lit(None).cast("string").alias("preferred_sheet"),
        "content",
    )


def assign_preferred_sheets(
    workbooks: DataFrame, preferred_sheets: Mapping[str, str]
) -> DataFrame:
    """Set ``preferred_sheet`` by file name, optionally qualified with parent directories."""
    path = F.concat(F.lit("/"), "file_name")
    overrides = [
        F.when(path.endswith("/" + path_suffix.lstrip("/")), sheet)
        for path_suffix, sheet in preferred_sheets.items()
    ]
    return workbooks.withColumn(
        "preferred_sheet", F.coalesce(*overrides, "preferred_sheet")
    )


def decode_workbooks(
    workbooks: DataFrame, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Decode each workbook once into one ``outcome`` row plus one row per sales line.

    The functions below consume the result. Materialize it first when calling more than one.
    """
    files = workbooks.select("workbook_id", "file_name", "preferred_sheet", "content")
    lines = files.mapInArrow(_decode_batches, from_arrow_schema(_DECODED_SCHEMA))
    return parse_text_lines(lines, date_formats)


def extract_sales_lines(decoded: DataFrame) -> DataFrame:
    """Return the sales lines of all accepted workbooks, including lines without a date."""
    return decoded.where(F.col("row_no").isNotNull()).drop("outcome")


def extract_transactions(decoded: DataFrame) -> DataFrame:
    """Return lines with a valid date from accepted workbooks, keyed by workbook and row number."""
    return clean_lines(decoded, keep=["workbook_id", "row_no"])


def rejected_workbooks(decoded: DataFrame) -> DataFrame:
    """Return rejected workbooks with their file name and rejection reason."""
    return (
        decoded.where(F.col("outcome.status") != "ok")
        .select("workbook_id", "outcome.*")
        .drop("sheet_name", "used_preferred", "n_sheets")
    )


def build_workbook_audit(decoded: DataFrame) -> DataFrame:
    """Report each workbook's selected sheet, status and retained row count."""
    return (
        decoded.groupBy("workbook_id")
        .agg(
            F.first("outcome", ignorenulls=True).alias("outcome"),
            F.count("shipped").alias("kept_rows"),
        )
        .select("workbook_id", "outcome.*", "kept_rows")
        .drop("file_name", "reason", "available_columns")
    )


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for index in range(batch.num_rows):
            yield from _decode_file(**batch.slice(index, 1).to_pylist()[0])


def _decode_file(
    workbook_id: int, file_name: str, preferred_sheet: str | None, content: bytes
) -> list[pa.RecordBatch]:
    def to_record_batch(rows: Iterable[dict]) -> pa.RecordBatch:
        records = [{"workbook_id": workbook_id, **row} for row in rows]
        return pa.RecordBatch.from_pylist(records, _DECODED_SCHEMA)

    # Corruption may only surface at the end of a sheet, so buffer its lines until it is fully read.
    # The format limits a sheet to about a million rows, which bounds the buffer.
    buffered_batches = []
    try:
        outcome, lines = _read_sales_sheet(Workbook(content), preferred_sheet)
        while chunk := list(islice(lines, _ROWS_PER_BATCH)):
            buffered_batches.append(to_record_batch(chunk))
    except CORRUPT_FILE_ERRORS as error:
        outcome, buffered_batches = {
            "status": "unreadable",
            "reason": f"not a workbook: {error}",
        }, []
    return [
        to_record_batch([{"outcome": {"file_name": file_name, **outcome}}]),
        *buffered_batches,
    ]


def _read_sales_sheet(
    workbook: Workbook, preferred_sheet: str | None
) -> tuple[dict, Iterator[dict]]:
    used_preferred = preferred_sheet in workbook.sheet_names
    sheet_name = preferred_sheet if used_preferred else workbook.sheet_names[0]
    rows = workbook.rows(sheet_name)
    first_row_no, first_cells = next(rows, (1, {}))
    n_columns = max(first_cells, default=-1) + 1 if first_row_no == 1 else 0
    headers = [
        normalize_header(_as_text(first_cells.get(column)))
        for column in range(n_columns)
    ]
    positions = locate_columns(headers)
    missing = [name for name in REQUIRED_COLUMNS if name not in positions]
    outcome = {
        "status": "missing_columns" if missing else "ok",
        "reason": (
            f"sheet {sheet_name!r} lacks {missing}; it has {headers}"
            if missing
            else None
        ),
        "sheet_name": sheet_name,
        "used_preferred": used_preferred,
        "n_sheets": len(workbook.sheet_names),
        "missing_columns": missing,
        "available_columns": headers,
    }
    if missing:
        return outcome, iter(())
    date_position = positions.pop("shipped")
    return outcome, (
        {
            "row_no": row_no,
            "shipped": _as_date_text(workbook, cells.get(date_position)),
            **{
                name: _as_text(cells.get(position))
                for name, position in positions.items()
            },
        }
        for row_no, cells in rows
    )


def _as_text(cell: Cell) -> str | None:
    """Convert a cell to a string. Whole numbers omit decimals so numeric and text ids match."""
    if not isinstance(cell, NumericCell):
        return cell
    if cell.text.isdecimal():
        return str(int(cell.text))
    value = float(cell.text)
    return str(int(value)) if value.is_integer() else repr(value)


def _as_date_text(workbook: Workbook, cell: Cell) -> str | None:
    """Convert date-formatted numbers to ISO strings and other numbers to None; keep text as is."""
    if not isinstance(cell, NumericCell):
        return cell
    timestamp = workbook.moment(float(cell.text)) if cell.is_date else None
    return timestamp.isoformat() if timestamp else None
