"""JSON message helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# No single quotes, and no "NaN" or "Infinity" for a number.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object(value: Column, schema: T.StructType) -> Column:
    """The text's JSON object as [struct, struct of nulls], or something else
    than a first struct of two when the text isn't exactly one object.

    The parser ignores what follows a complete value. So the text is parsed as
    the first of two elements, where anything that follows it is an error.
    """
    return F.from_json(F.concat(F.lit("["), value, F.lit(",{}]")), T.ArrayType(schema), STRICT_JSON)


def is_object(parsed: Column) -> Column:
    """Whether parse_object found a well-formed JSON object."""
    return F.coalesce((F.size(parsed) == 2) & F.get(parsed, F.lit(0)).isNotNull(), F.lit(False))
