"""Parse downloaded indicator files: a header, then one ``date,value`` line per observation.

Each input row holds an entire file, so files are parsed and validated within their scan
partition. Accepting or rejecting a file requires no shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallycast.functions.cleaning import parse_decimal, parse_iso_date
from tallycast.operators.indicators import INDICATORS, SERIES_KEYS, Indicator

DATE_HEADER = "observation_date"

_FILE_KEYS = ("file_path", "market_id", "indicator")


def scan_indicator_folder(
    spark: SparkSession, input_dir: str, market_ids: Mapping[str, int] | None = None
) -> DataFrame:
    """Read ``<input_dir>/<market>/<indicator>.csv`` using the indicator files table schema.

    ``market_ids`` maps directory names to market IDs. Unmapped names use their numeric suffix, as
    in ``m17``, or default to market 0. Raises an error if two directories resolve to the same ID,
    since their observations would be mixed.
    """
    reader = spark.read.format("binaryFile")
    files = reader.options(pathGlobFilter="*.csv", recursiveFileLookup=True).load(
        input_dir
    )
    parent_dir = F.regexp_replace("path", r"/[^/]+\z", "")
    market_id_map = F.create_map(
        *[F.lit(item) for pair in (market_ids or {}).items() for item in pair]
    )
    market_id = F.coalesce(
        F.try_element_at(
            market_id_map.cast("map<string, bigint>"),
            F.substring_index(parent_dir, "/", -1),
        ),
        F.regexp_extract(parent_dir, r"\d+\z", 0).try_cast("bigint"),
        F.lit(0),
    )
    market_dirs = files.groupBy(market_id).agg(
        F.min(parent_dir).alias("one"), F.max(parent_dir).alias("other")
    )
    if collision := market_dirs.filter(F.col("one") != F.col("other")).first():
        raise ValueError(
            f"{collision.one} and {collision.other} would both be market {collision[0]}; give each its own id."
        )
    return _to_files_table(
        files, market_id, F.regexp_extract("path", r"([^/]+)\.csv\z", 1)
    )


def scan_indicator_file(
    spark: SparkSession, path: str, indicator: str, market_id: int = 0
) -> DataFrame:
    """Read any single file as the given market's indicator. Union results to prepare several."""
    files = spark.read.format("binaryFile").load(path)
    if len(files.inputFiles()) != 1:
        raise ValueError(f"{path} must be exactly one file.")
    return _to_files_table(files, F.lit(market_id), F.lit(indicator))


def load_observations(files: DataFrame) -> DataFrame:
    """Return one row per data line of the valid files. Non-numeric values become null."""
    validated = _with_validation_status(files)
    accepted = validated.withColumn(
        "lines", F.when(F.col("status") == "ok", F.col("lines"))
    )
    return _explode_data_lines(accepted).select(
        "market_id",
        "indicator",
        "line_no",
        _parse_line_date(F.col("line")).alias("observation_date"),
        _value(F.col("line")).alias("value"),
    )


def get_latest_observations(observations: DataFrame) -> DataFrame:
    """Deduplicate ``load_observations`` rows by series and date; keep the last non-null value."""
    line_no_with_value = F.when(F.col("value").isNotNull(), F.col("line_no"))
    return observations.groupBy(*SERIES_KEYS, "observation_date").agg(
        F.max_by("value", line_no_with_value).alias("value")
    )


def rejected_files(files: DataFrame) -> DataFrame:
    """Return files that fail validation, with a reason identifying the first offending line."""
    reason = (
        F.when(
            ~F.col("has_header"),
            f"line 1 is not a header of {DATE_HEADER} and one more column",
        )
        .when(
            F.col("status") == "bad_layout",
            F.format_string("line %d does not have two fields", "bad_layout_line"),
        )
        .otherwise(
            F.format_string("line %d has no real yyyy-MM-dd date", "bad_date_line")
        )
    )
    # Drop valid files with explode, since filter pushdown would duplicate every validation check.
    reasons = F.explode(F.when(F.col("status") != "ok", F.array(reason)))
    return _with_validation_status(files).select(
        *_FILE_KEYS, "status", reasons.alias("reason")
    )


def audit_files(
    files: DataFrame, indicators: Sequence[Indicator] = INDICATORS
) -> DataFrame:
    """Report each file's status, row counts and date range, plus each market's missing files."""
    data_lines = F.filter("lines", _is_data_line)
    validated = _with_validation_status(files).withColumn(
        "lines", F.when(F.col("status") == "ok", data_lines)
    )
    null_value_lines = F.filter("lines", lambda line: _value(line).isNull())
    file_stats = validated.withColumn(
        "dates", F.transform("lines", _parse_line_date)
    ).select(
        "market_id",
        "indicator",
        "status",
        F.array_size("dates").cast("bigint").alias("n_rows"),
        F.array_size(null_value_lines).cast("bigint").alias("n_missing"),
        F.array_min("dates").alias("first_date"),
        F.array_max("dates").alias("last_date"),
    )
    indicator_names = F.lit([indicator.name for indicator in indicators])
    expected = (
        files.select("market_id")
        .distinct()
        .withColumn("indicator", F.explode(indicator_names))
    )
    return file_stats.join(expected, ["market_id", "indicator"], "full").fillna(
        {"status": "absent"}
    )


def find_date_errors(files: DataFrame) -> DataFrame:
    """Return data lines whose date is unparseable or not later than the previous valid date."""
    parsed = _split(files).withColumn(
        "dates", F.transform(F.filter("lines", _is_data_line), _parse_line_date)
    )
    is_increasing = F.col("dates") == F.sort_array(
        F.array_distinct(F.array_compact("dates"))
    )
    # Most files have valid, increasing dates; only shuffle the remaining files for the window.
    candidate_lines = _explode_data_lines(
        parsed.withColumn("lines", F.when(~is_increasing, F.col("lines")))
    )
    preceding_window = Window.partitionBy("file_path").orderBy("line_no")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    line_date = F.col("day")
    previous_date = F.col("previous_date")
    error_type = (
        F.when(line_date.isNull(), "unparseable")
        .when(line_date == previous_date, "repeated")
        .when(line_date < previous_date, "out_of_order")
    )
    return (
        candidate_lines.withColumns(
            {
                "date_text": _extract_field(F.col("line"), 1),
                "day": _parse_line_date(F.col("line")),
            }
        )
        .withColumn(
            "previous_date", F.last(line_date, ignorenulls=True).over(preceding_window)
        )
        .select(
            "file_path",
            "line_no",
            "date_text",
            previous_date,
            error_type.alias("problem"),
        )
        .filter(F.col("problem").isNotNull())
    )


def _to_files_table(
    files: DataFrame, market_id: Column, indicator: Column
) -> DataFrame:
    return files.select(
        F.col("path").alias("file_path"),
        market_id.cast("bigint").alias("market_id"),
        indicator.alias("indicator"),
        F.regexp_replace(F.col("content").cast("string"), "\\A\ufeff", "").alias(
            "content"
        ),
    )


def _split(files: DataFrame) -> DataFrame:
    return files.select(*_FILE_KEYS, F.split("content", r"\r?\n").alias("lines"))


def _with_validation_status(files: DataFrame) -> DataFrame:
    def find_first_invalid_line(is_invalid) -> Column:
        invalid_flags = F.transform(
            "lines", lambda line, index: _is_data_line(line, index) & is_invalid(line)
        )
        return F.array_position(invalid_flags, True)

    header = F.get("lines", 0)
    status = (
        F.when(~F.col("has_header") | (F.col("bad_layout_line") > 0), "bad_layout")
        .when(F.col("bad_date_line") > 0, "bad_date")
        .otherwise("ok")
    )
    checks = {
        "has_header": _has_two_fields(header)
        & (_extract_field(header, 1) == DATE_HEADER),
        "bad_layout_line": find_first_invalid_line(lambda line: ~_has_two_fields(line)),
        "bad_date_line": find_first_invalid_line(
            lambda line: _parse_line_date(line).isNull()
        ),
    }
    return _split(files).withColumns(checks).withColumn("status", status)


def _explode_data_lines(df: DataFrame) -> DataFrame:
    return (
        df.select(*_FILE_KEYS, F.posexplode_outer("lines").alias("index", "line"))
        .filter(_is_data_line(F.col("line"), F.col("index")))
        .withColumn("line_no", F.col("index") + 1)
    )


def _is_data_line(line: Column, index: Column) -> Column:
    return (index > 0) & (line != "")


def _has_two_fields(line: Column) -> Column:
    return line.rlike(r"\A[^,]*+,[^,]*+\z")


def _extract_field(line: Column, position: int) -> Column:
    """Extract and trim the first (``position=1``) or last (``position=-1``) field of a line."""
    return F.trim(F.substring_index(line, ",", position))


def _parse_line_date(line: Column) -> Column:
    return parse_iso_date(_extract_field(line, 1))


def _value(line: Column) -> Column:
    return parse_decimal(_extract_field(line, -1))
