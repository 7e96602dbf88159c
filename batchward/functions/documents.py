"""Strict, type-aware parsing of JSON strings using Spark's variant type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    size,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

_FIRST_TO_LAST_BRACE = r"(?s)\A[^{]*+(\{.*\})"
_STRING_OR_SPACE = r'("(?:[^"\\]++|\\.)*+")|[ \t\r\n]+'


def extract_brace_span(text: Column) -> Column:
    """Extract the substring from the first ``{`` to the last ``}``, or null if there is none."""
    return nullif(regexp_extract(text, _FIRST_TO_LAST_BRACE, 1), lit(""))


def with_non_inlined_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that the optimizer will not inline into filters and projections."""
    return df.withColumn(name, explode(array(value)))


def build_variant_schema(*keys: str) -> str:
    """Build a struct schema with one variant field per key, preserving each value's JSON type."""
    return f"struct<{', '.join(f'{key}: variant' for key in keys)}>"


def with_json_object(df: DataFrame, name: str, text: Column, schema: str) -> DataFrame:
    """Parse ``text`` into a struct column with ``schema``; null unless it is a single JSON object.

    Duplicate keys resolve to the last value. Spark only exposes this as a session config, which
    this function sets.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the
    text is wrapped in an array with its own hash as a sentinel: the hash is parsed as the second
    element only if the text contains exactly one complete value.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sentinel = xxhash64(text)
    wrapped = try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))
    is_single_value = try_variant_get(name, "$[1]", "bigint") == sentinel
    document = when(is_single_value, try_variant_get(name, "$[0]", schema))
    return with_non_inlined_column(
        with_non_inlined_column(df, name, wrapped), name, document
    )


def get_field(value: Column, key: str) -> Column:
    """Return a JSON object's field, or null if it is missing or ``value`` is not an object."""
    return try_variant_get(value, f"$.{key}", "variant")


def as_string(value: Column) -> Column:
    """Return a JSON string's value, or null for any other JSON type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def as_integer(value: Column) -> Column:
    """Return a JSON integer, or null for any other JSON type, including ``1.0`` and ``"1"``."""
    return when(schema_of_variant(value) == "BIGINT", value.cast("bigint"))


def as_number(value: Column) -> Column:
    """Return a JSON number as a double, or null for any other JSON type."""
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def as_array(value: Column) -> Column:
    """Return a JSON array as an array of variants, or null for any other JSON type."""
    return value.try_cast("array<variant>")


def is_non_empty_object(value: Column) -> Column:
    """Return true for a JSON object with at least one key."""
    return size(value.try_cast("map<string,variant>")) > 0


def minify_json(text: Column) -> Column:
    """Remove whitespace between the tokens of valid JSON, preserving keys and numbers verbatim."""
    return regexp_replace(text, _STRING_OR_SPACE, "$1")
