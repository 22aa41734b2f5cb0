"""Column expressions over the server's JSON control documents.

Listings, schema documents and metadata documents arrive as JSON text. They are
parsed into Spark variants inside the JVM, so a missing key, an explicit JSON null,
a boolean and the string ``"false"`` stay distinguishable without any Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(body: Column | str) -> Column:
    """Variant of a JSON text; null when the text is not JSON."""
    return F.try_parse_json(body)


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def field(v: Column, key: str) -> Column:
    """A key's value as a variant: SQL null when absent, a variant null when JSON null."""
    return F.try_variant_get(v, f"$.{key}" if key.isidentifier() else f"$['{key}']", "variant")


def has(v: Column, key: str) -> Column:
    return field(v, key).isNotNull()


def is_json_null(x: Column) -> Column:
    return F.coalesce(F.is_variant_null(x), F.lit(False))


def as_array(x: Column) -> Column:
    """The elements of a JSON array as variants; null for any other value."""
    return F.try_variant_get(x, "$", "array<variant>")


def as_text(x: Column) -> Column:
    """A JSON value as text: strings as sent, other scalars in their JSON spelling."""
    return F.when(~is_json_null(x), F.try_variant_get(x, "$", "string"))


def truthiness(x: Column, absent_default: bool) -> Column:
    """Boolean reading of a loosely typed flag.

    Absent gives the default; JSON booleans are taken as given; null, zero and the
    empty string are false; any other value, the string ``"false"`` included, is true.
    """
    kind = F.schema_of_variant(x)
    return (
        F.when(x.isNull(), F.lit(absent_default))
        .when(is_json_null(x), F.lit(False))
        .when(kind == "BOOLEAN", F.try_variant_get(x, "$", "boolean"))
        .when(kind == "STRING", F.try_variant_get(x, "$", "string") != "")
        .when(kind.rlike("^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)"),
              F.try_variant_get(x, "$", "double") != 0)
        .otherwise(F.lit(True))
    )
