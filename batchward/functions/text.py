"""Text normalization and strict casting of strings to typed values."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat_ws,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    trim,
    try_element_at,
    when,
)

from batchward.functions.numeric import finite_or_null

PLAIN_INTEGER = r"\A[+-]?[0-9]+\z"
PLAIN_DECIMAL = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# The only format accepted for each type. Spark's own casts also accept '1e2', 'NaN' or '2025-6'.
_PATTERNS_BY_TYPE = {
    "int": PLAIN_INTEGER,
    "bigint": PLAIN_INTEGER,
    "decimal": PLAIN_DECIMAL,
    "double": PLAIN_DECIMAL,
    "boolean": r"(?i)\A(true|false)\z",
    "date": _ISO_DATE + r"\z",
    "timestamp_ntz": _ISO_DATE + r"[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z",
}


def strict_cast(text: Column, to_type: str) -> Column:
    """Trim and cast ``text``, returning null unless it matches the format for ``to_type``."""
    base_type = to_type.partition("(")[0]
    if base_type not in _PATTERNS_BY_TYPE:
        raise ValueError(
            f"cannot cast to {to_type!r}; choose from {', '.join(_PATTERNS_BY_TYPE)}"
        )
    trimmed = trim(text)
    value = when(trimmed.rlike(_PATTERNS_BY_TYPE[base_type]), trimmed.try_cast(to_type))
    return finite_or_null(value) if base_type == "double" else value


def normalize_cause(root_cause: Column) -> Column:
    """Normalize a root cause for comparison: lowercase, collapse repeated spaces and trim."""
    return trim(regexp_replace(lower(root_cause), " {2,}", " "))


def map_lookup(key: Column, mapping: Mapping[str, str]) -> Column:
    """Look up ``key`` in ``mapping``, returning null if it is missing."""
    return try_element_at(
        map_from_arrays(lit([*mapping]), lit([*mapping.values()])), key
    )


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the first label whose condition is true, or ``default`` if none match."""
    labels = [when(condition, label) for label, condition in conditions.items()]
    return coalesce(*labels, lit(default).cast("string"))


def join_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return all labels whose condition is true, in order, as a comma-separated string."""
    return concat_ws(
        ",", *[when(condition, label) for label, condition in conditions.items()]
    )


def distinct_words(text: Column) -> Column:
    """Tokenize ``text`` into distinct lowercase alphabetic words; null yields an empty array."""
    lowered = lower(coalesce(text, lit("")))
    return array_distinct(regexp_extract_all(lowered, lit(r"[\p{L}\p{M}]+"), 0))
