"""Read tabular sales exports, such as CSV files, with source-specific column names."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.operators.transactions import clean_lines, parse_text_lines
from tallycast.sources.csv_files import group_by_header, read_text_csv
from tallycast.sources.headers import REQUIRED_COLUMNS, locate_columns, normalize_header


def conform_export(df: DataFrame, source_name: str = "The export") -> DataFrame:
    """Select the required string columns under their canonical names; raise if any are missing."""
    headers = [normalize_header(header) for header in df.columns]
    positions = locate_columns(headers)
    missing = [column for column in REQUIRED_COLUMNS if column not in positions]
    if missing:
        raise ValueError(
            f"{source_name} lacks the required columns {missing}; it has {headers}."
        )
    # Select columns by position because headers may be duplicated or contain dots.
    positional_df = df.toDF(*[f"_{position}" for position in range(len(headers))])
    required_columns = [
        F.col(f"_{position}").alias(column) for column, position in positions.items()
    ]
    return positional_df.select(required_columns)


def read_export_lines(
    spark: SparkSession,
    paths: Sequence[str],
    date_formats: Sequence[str] = (),
    multiline: bool | None = None,
) -> DataFrame:
    """Parse CSV exports into typed rows, including undated ones, with one scan per distinct header.

    Each path is a file or a directory with a single schema. See ``parse_moment`` for
    ``date_formats`` and ``read_text_csv`` for ``multiline``.
    """
    exports = [
        conform_export(read_text_csv(spark, *group, multiline=multiline), group[0])
        for group in group_by_header(spark, paths)
    ]
    return parse_text_lines(reduce(DataFrame.unionByName, exports), date_formats)


def read_sales_exports(
    spark: SparkSession,
    paths: Sequence[str],
    date_formats: Sequence[str] = (),
    multiline: bool | None = None,
) -> DataFrame:
    """Read exports with ``read_export_lines`` and return the cleaned transactions."""
    return clean_lines(read_export_lines(spark, paths, date_formats, multiline))
