"""Helpers for reading job output files without Spark and collecting DataFrame rows."""

import csv
import json
from pathlib import Path

from pyspark.sql import DataFrame


def read_csv_rows(directory: Path | str) -> list[dict[str, str]]:
    """Read all rows from a directory of CSV part files, in file order."""
    rows = []
    for part_file in sorted(Path(directory).glob("part-*.csv")):
        with part_file.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def read_json_record(path: Path) -> dict:
    return json.loads(path.read_text())


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    columns = columns or df.columns
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]
