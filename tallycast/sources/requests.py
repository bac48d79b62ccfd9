"""Parse JSON prediction requests: a list of records, or an object with one list per feature.

Payloads are parsed into Spark's variant type, which distinguishes the number 4 from the string
"4". Validation is row-level, so it also works on streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType, VariantType

from tallycast.functions.cleaning import finite_or_null

_NUMERIC_TYPE_PATTERN = r"\A(BIGINT|DECIMAL|DOUBLE)"
# Matches a JSON string (with its trailing colon if it is a key) or the text between strings.
_JSON_TOKEN = r'(?s)"(?:[^"\\]++|\\.)*+"(?:\s*+:)?|[^"]++|".*'


def parse_payloads(requests: DataFrame, features: Sequence[str]) -> DataFrame:
    """Parse ``payload`` and replace it with ``values`` and ``problem``; exactly one is null.

    ``values`` holds one array per feature, in the order of ``features``, with one number per
    record. Extra keys are ignored, and the last value is used for a duplicate feature key. One
    invalid record fails the whole request.
    """
    feature_names = F.lit(list(features))
    as_records = F.col("as_records")
    as_lists = F.col("as_lists")

    def get_feature_values(name: Column) -> Column:
        record_values = F.transform(
            as_records, lambda record: F.try_element_at(record, name)
        )
        list_values = F.try_element_at(as_lists, name).try_cast("array<variant>")
        return F.coalesce(record_values, list_values)

    def is_missing(name: Column) -> Column:
        objects = F.coalesce(as_records, F.array(as_lists))
        return F.exists(objects, lambda fields: F.try_element_at(fields, name).isNull())

    def has_invalid_values(_: Column, position: Column) -> Column:
        return F.exists(
            F.get("values", position), lambda value: finite_or_null(value).isNull()
        )

    payload_casts = {
        "as_records": F.col("body").try_cast("array<map<string,variant>>"),
        "as_lists": F.col("body").try_cast("map<string,variant>"),
    }
    validation_columns = {
        "absent": F.filter(feature_names, is_missing),
        "unusable": F.filter(feature_names, has_invalid_values),
        "lengths": F.array_distinct(
            F.transform("values", lambda values: F.array_size(values))
        ),
    }
    validated = (
        _with_json_body(requests, features)
        .withColumns(payload_casts)
        .withColumn(
            "values",
            F.transform(
                feature_names,
                lambda name: F.transform(get_feature_values(name), _variant_to_double),
            ),
        )
        .withColumns(validation_columns)
        .withColumn("problem", _validation_error())
    )
    return validated.select(
        *[name for name in requests.columns if name != "payload"],
        F.when(F.col("problem").isNull(), F.col("values")).alias("values"),
        "problem",
    )


def parse_and_deduplicate_requests(
    requests: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Parse payloads, then deduplicate by ``request_id`` so raw payloads are not shuffled."""
    return parse_payloads(requests, features).dropDuplicates(["request_id"])


def explode_request_records(parsed: DataFrame, features: Sequence[str]) -> DataFrame:
    """Explode valid requests into one row per record, numbered from 1, with feature columns."""
    columns = [
        F.get("values", position).alias(name) for position, name in enumerate(features)
    ]
    records = F.posexplode(F.arrays_zip(*columns)).alias("index", "record")
    return parsed.select("request_id", records).select(
        "request_id", (F.col("index") + 1).alias("record_no"), "record.*"
    )


def find_invalid_requests(parsed: DataFrame) -> DataFrame:
    """Return the requests that failed validation, with the reason."""
    invalid = parsed.filter(F.col("problem").isNotNull())
    return invalid.select("request_id", F.col("problem").alias("reason"))


def _with_json_body(requests: DataFrame, features: Sequence[str]) -> DataFrame:
    # Spark stops parsing after the first JSON value and ignores trailing text. To reject it, parse
    # "[payload, hash of payload]" and check that the second element is the sentinel hash.
    payload = F.col("payload")
    sentinel = F.xxhash64("payload").cast("string")

    def parse_with_sentinel(text: Column) -> Column:
        return F.try_parse_json(
            F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
        )

    def has_sentinel(wrapped: Column) -> Column:
        return F.try_variant_get(wrapped, "$[1]", "string") == sentinel

    # Variants do not allow duplicate keys, so retry a failed payload with its keys made unique.
    # If duplicate keys were the only error, extract just the feature fields from the original.
    body = F.when(
        has_sentinel(F.col("sealed")), F.try_variant_get("sealed", "$[0]", "variant")
    ).when(
        has_sentinel(parse_with_sentinel(_index_json_keys(payload))),
        _parse_feature_fields(payload, features),
    )
    return requests.withColumn("sealed", parse_with_sentinel(payload)).withColumn(
        "body", body
    )


def _index_json_keys(payload: Column) -> Column:
    def prefix_key(token: Column, index: Column) -> Column:
        indexed_key = F.concat(
            F.lit('"'), index.cast("string"), F.lit(" "), F.substr(token, F.lit(2))
        )
        return F.when(
            token.startswith('"') & token.endswith(":"), indexed_key
        ).otherwise(token)

    tokens = F.regexp_extract_all(payload, F.lit(_JSON_TOKEN), 0)
    return F.array_join(F.transform(tokens, prefix_key), "")


def _parse_feature_fields(payload: Column, features: Sequence[str]) -> Column:
    feature_schema = StructType([StructField(name, VariantType()) for name in features])
    schemas = ArrayType(feature_schema), feature_schema
    as_records, as_lists = (
        F.to_json(F.from_json(payload, schema)) for schema in schemas
    )
    return F.try_parse_json(
        F.when(payload.rlike(r"\A\s*\["), as_records).otherwise(as_lists)
    )


def _variant_to_double(cell: Column) -> Column:
    return F.when(
        F.schema_of_variant(cell).rlike(_NUMERIC_TYPE_PATTERN), cell.try_cast("double")
    )


def _validation_error() -> Column:
    def format_error(prefix: str, features_col: str) -> Column:
        return F.concat(F.lit(prefix), F.array_join(features_col, ", "))

    return (
        F.when(F.col("body").isNull(), "the payload is not well-formed JSON")
        .when(
            F.col("as_records").isNull() & F.col("as_lists").isNull(),
            "the payload is neither a list of records nor an object of lists",
        )
        .when(F.size("absent") > 0, format_error("absent features: ", "absent"))
        .when(
            F.exists("lengths", lambda length: length.isNull()),
            "an object must give every feature as a list",
        )
        .when(F.size("lengths") > 1, "the feature lists differ in length")
        .when(F.get("lengths", 0) == 0, "the payload holds no records")
        .when(F.size("unusable") > 0, format_error("not a finite number: ", "unusable"))
    )
