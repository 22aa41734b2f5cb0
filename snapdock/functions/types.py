"""Declared type names and the Spark types they resolve to.

A schema document declares each column's type by name. The list of names is closed:
anything outside it, SQL spellings such as ``int`` or ``varchar(10)`` and nested
types included, silently becomes a string column. Names are trimmed and lower-cased
before lookup, and ``decimal(p,s)`` may carry spaces around its parts.

The same rules exist twice: as a Column expression, so whole tables of documents
resolve inside the JVM, and as a Python function for the live source, which
resolves one schema at a time on a worker.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared scalar type names and the Spark SQL type names they resolve to.
SCALAR_TYPES = {
    "boolean": "boolean",
    "byte": "tinyint",
    "short": "smallint",
    "integer": "int",
    "long": "bigint",
    "float": "float",
    "double": "double",
    "date": "date",
    "timestamp": "timestamp",
    "binary": "binary",
    "string": "string",
}

# decimal(p,s) with optional spaces around the parts, after trimming and lower-casing.
DECIMAL_PATTERN = r"^decimal\(\s*(\d+)\s*,\s*(\d+)\s*\)$"
_DECIMAL_RE = re.compile(DECIMAL_PATTERN)

MAX_DECIMAL_PRECISION = 38

# Integer types ordered from narrowest to widest, for schema widening.
INTEGER_WIDTH = {"tinyint": 1, "smallint": 2, "int": 3, "bigint": 4}


def normalized_type(declared: Column) -> Column:
    return F.lower(F.trim(declared))


def decimal_parts(declared: Column) -> tuple[Column, Column]:
    """Precision and scale of a ``decimal(p,s)`` declaration, null for other types.

    Numbers too large for an int count as the largest int.
    """
    norm = normalized_type(declared)
    matches = norm.rlike(DECIMAL_PATTERN)
    precision, scale = (F.when(matches, F.coalesce(
        F.regexp_extract(norm, DECIMAL_PATTERN, i).try_cast("int"), F.lit(2**31 - 1))) for i in (1, 2))
    return precision, scale


def spark_type_name(declared: Column) -> Column:
    """Resolved Spark SQL type name of a declared type; string for anything unknown."""
    norm = normalized_type(declared)
    mapping = F.create_map(*[x for k, v in SCALAR_TYPES.items() for x in (F.lit(k), F.lit(v))])
    precision, scale = decimal_parts(declared)
    return F.coalesce(
        mapping[norm],
        F.when(precision.isNotNull(),
               F.concat(F.lit("decimal("), precision.cast("string"), F.lit(","),
                        scale.cast("string"), F.lit(")"))),
        F.lit("string"),
    )


def decimal_is_valid(precision: Column, scale: Column) -> Column:
    """Whether a decimal(p,s) fits a landed table: 1 <= p <= 38 and s <= p."""
    return (precision >= 1) & (precision <= MAX_DECIMAL_PRECISION) & (scale <= precision)


def resolve_type_name(declared: str | None) -> str:
    """Python form of :func:`spark_type_name`, for one declared type."""
    if declared is None or not isinstance(declared, str):
        return "string"
    norm = declared.strip().lower()
    if norm in SCALAR_TYPES:
        return SCALAR_TYPES[norm]
    m = _DECIMAL_RE.match(norm)
    if m:
        return f"decimal({int(m.group(1))},{int(m.group(2))})"
    return "string"


def parse_decimal_name(type_name: str) -> tuple[int, int] | None:
    m = re.match(r"^decimal\((\d+),(\d+)\)$", type_name)
    return (int(m.group(1)), int(m.group(2))) if m else None


def to_spark_type(type_name: str) -> T.DataType:
    """Spark DataType for a resolved type name."""
    simple = {
        "boolean": T.BooleanType(), "tinyint": T.ByteType(), "smallint": T.ShortType(),
        "int": T.IntegerType(), "bigint": T.LongType(), "float": T.FloatType(),
        "double": T.DoubleType(), "date": T.DateType(), "timestamp": T.TimestampType(),
        "binary": T.BinaryType(), "string": T.StringType(),
    }
    if type_name in simple:
        return simple[type_name]
    parts = parse_decimal_name(type_name)
    if parts:
        return T.DecimalType(*parts)
    return T.StringType()


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(ts) if not isinstance(ts, str) else F.unix_micros(F.col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))
