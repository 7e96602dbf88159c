"""Type widening, schema merging and value-preserving casts."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, to_json, when
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from batchward.functions.temporal import to_utc

_INTEGER_DIGITS = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}
_DOUBLE_DIGITS = 15
_FLOATING_TYPES = (FloatType, DoubleType)
_TEMPORAL_TYPES = (DateType, TimestampType, TimestampNTZType)
_NESTED_TYPES = (ArrayType, MapType, StructType)
_PLAIN_INTEGER = r"\A-?[0-9]{1,18}\z"
_TIMEZONE_SUFFIX = r":\d\d(\.\d*)? ?(Z|UTC|[+-]\d\d(:?\d\d)?) *$"


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark treats it literally, even if it contains a dot."""
    return "`" + name.replace("`", "``") + "`"


def get_quoted_columns(df: DataFrame) -> list[str]:
    """Return all column names, quoted with backticks."""
    return [quoted(name) for name in df.columns]


def get_wider_type(first: DataType, second: DataType) -> DataType:
    """Return a type that can represent all values of both types, falling back to string."""
    pair = (first, second)
    if first.simpleString() == second.simpleString():
        return first
    if all(isinstance(dtype, _TEMPORAL_TYPES) for dtype in pair):
        return TimestampNTZType()
    if not all(isinstance(dtype, NumericType) for dtype in pair):
        return StringType()
    if all(isinstance(dtype, IntegralType) for dtype in pair):
        return max(pair, key=_INTEGER_DIGITS.get)
    exact_types = [dtype for dtype in pair if not isinstance(dtype, _FLOATING_TYPES)]
    scale = max((getattr(dtype, "scale", 0) for dtype in exact_types), default=0)
    int_digits = max(
        (_INTEGER_DIGITS.get(t) or t.precision - t.scale for t in exact_types),
        default=0,
    )
    if len(exact_types) < 2:
        return DoubleType() if int_digits + scale <= _DOUBLE_DIGITS else StringType()
    return (
        DecimalType(int_digits + scale, scale)
        if int_digits + scale <= 38
        else StringType()
    )


def merge_schemas(schemas: Iterable[StructType]) -> StructType:
    """Merge ``schemas``, matching column names case-insensitively and widening their types."""
    fields: dict[str, StructField] = {}
    for schema in schemas:
        for field in schema.toNullable():
            existing = fields.get(field.name.lower(), field)
            wider_type = get_wider_type(existing.dataType, field.dataType)
            fields[field.name.lower()] = StructField(existing.name, wider_type)
    return StructType(list(fields.values()))


def cast_or_null(value: Column, source: DataType, target: DataType) -> Column:
    """Cast ``value`` to ``target``, or null if not representable. Zoned timestamps become UTC."""
    if source.simpleString() == target.simpleString():
        return value
    if isinstance(source, TimestampType):
        return cast_or_null(to_utc(value), TimestampNTZType(), target)
    if isinstance(target, StringType):
        return (
            to_json(value) if isinstance(source, _NESTED_TYPES) else value.cast(target)
        )
    if isinstance(source, StringType):
        if isinstance(target, IntegralType):
            # Most strings are plain digits and can skip the slow decimal conversion.
            via_decimal = cast_or_null(
                value.try_cast("decimal(38,18)"), DecimalType(38, 18), target
            )
            return when(value.rlike(_PLAIN_INTEGER), value.try_cast(target)).otherwise(
                via_decimal
            )
        if isinstance(target, TimestampNTZType):
            zoned = when(
                value.rlike(_TIMEZONE_SUFFIX), to_utc(value.try_cast("timestamp"))
            )
            return zoned.otherwise(value.try_cast(target))
        return value.try_cast(target)
    has_fraction = (
        isinstance(source, _FLOATING_TYPES) or getattr(source, "scale", 0) > 0
    )
    if has_fraction and isinstance(target, IntegralType):
        return when(value % 1 == 0, value.try_cast(target))
    if any(
        isinstance(source, t) and isinstance(target, t)
        for t in (NumericType, _TEMPORAL_TYPES)
    ):
        return value.try_cast(target)
    return lit(None).cast(target)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema`` case-insensitively; missing columns become null."""
    source_fields = {field.name.lower(): field for field in df.schema}

    def conform_column(target: StructField) -> Column:
        source = source_fields.get(target.name.lower())
        if source is None:
            return lit(None).cast(target.dataType)
        return cast_or_null(col(quoted(source.name)), source.dataType, target.dataType)

    if df.schema.simpleString() == schema.simpleString():
        return df
    return df.select([conform_column(field).alias(field.name) for field in schema])
