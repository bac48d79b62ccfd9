"""Read and write portable CSV that round-trips losslessly, even with special characters in IDs."""

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallycast.session import map_concurrently
from tallycast.storage import filesystem

logger = logging.getLogger(__name__)

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    **_DIALECT,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    # Compressed or multiline part files are not splittable, so each is read by a single task.
    "maxRecordsPerFile": 1_000_000,
}
_READ_OPTIONS = {
    **_DIALECT,
    "enforceSchema": False,
    # Use a sentinel absent from real data so empty fields are null but "" stays an empty string.
    "nullValue": "\uffff\ufffe",
}


def write_csv(
    df: DataFrame, path: str, order_by: Sequence[str | Column] = (), gzip: bool = False
) -> int:
    """Overwrite ``path`` with CSV part files, each with a header, and return the row count.

    If ``order_by`` is set, rows are sorted across part files in filename order. Arrays are
    serialized as JSON.
    """
    filesystem.check_replaceable(df.sparkSession, path)
    json_columns = {
        name: F.to_json(name) for name, dtype in df.dtypes if dtype.startswith("array")
    }
    sorted_df = df.orderBy(*order_by) if order_by else df
    observation = Observation()
    writer = (
        sorted_df.observe(observation, F.count("*").alias("rows"))
        .withColumns(json_columns)
        .write
    )
    writer.options(**_WRITE_OPTIONS).csv(
        path, "overwrite", compression="gzip" if gzip else "none"
    )
    return observation.get["rows"]


def write_reports(reports: Mapping[str, DataFrame], output_dir: str) -> dict[str, int]:
    """Write each report as CSV, log a warning if it is non-empty, and return row counts by name."""

    def write_report(name: str) -> int:
        n_rows = write_csv(reports[name], f"{output_dir}/{name}")
        if n_rows:
            logger.warning("%d findings in %s/%s", n_rows, output_dir, name)
        return n_rows

    return dict(zip(reports, map_concurrently(write_report, reports)))


def read_text_csv(
    spark: SparkSession, *paths: str, multiline: bool | None = None
) -> DataFrame:
    """Read CSV files or directories with identical headers, keeping all columns as strings.

    Large files are split across tasks unless ``multiline`` allows line breaks in quoted values.
    If ``multiline`` is None, it is detected by scanning the raw lines for unbalanced quotes.
    """
    return _build_reader(spark, paths, multiline).csv(list(paths))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    multiline: bool | None = None,
) -> DataFrame:
    """Read the ``schema`` columns by name without type inference, preserving IDs such as 007.

    Extra columns are ignored. Missing columns and values of the wrong type raise an error.
    See ``read_text_csv`` for ``multiline``.
    """
    expected_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    header = read_text_csv(spark, path, multiline=True).columns
    missing = [name for name in expected_schema.names if name not in header]
    if missing:
        raise ValueError(f"{path} lacks the columns {missing}; it has {header}.")
    types = {field.name: field.dataType for field in expected_schema}
    read_schema = StructType(
        [StructField(name, types.get(name, StringType())) for name in header]
    )
    reader = _build_reader(spark, [path], multiline).schema(read_schema)
    return reader.csv(path, mode="FAILFAST").select(expected_schema.names)


def group_by_header(spark: SparkSession, paths: Sequence[str]) -> list[list[str]]:
    """Group paths by header so each group can share a scan. Does not trigger a Spark job."""
    _require_paths(spark, paths)
    groups = defaultdict(list)
    for path, header in zip(
        paths, map_concurrently(partial(filesystem.first_line, spark), paths)
    ):
        groups[header].append(path)
    return list(groups.values())


def _build_reader(
    spark: SparkSession, paths: Sequence[str], multiline: bool | None
) -> DataFrameReader:
    _require_paths(spark, paths)
    if multiline is None:
        quoted_lines = spark.read.text(list(paths)).filter(F.col("value").contains('"'))
        multiline = not quoted_lines.filter(
            F.regexp_count("value", F.lit('"')) % 2 == 1
        ).isEmpty()
    return spark.read.options(**_READ_OPTIONS, multiLine=multiline)


def _require_paths(spark: SparkSession, paths: Sequence[str]) -> None:
    for path in paths:
        if not filesystem.exists(spark, path):
            raise FileNotFoundError(f"There is no CSV file or folder at {path}.")
