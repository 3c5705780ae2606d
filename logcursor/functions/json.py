"""Reading fields of JSON payloads strictly: nothing but a complete, valid JSON text counts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once for each row, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def strict_json(value: Column) -> Column:
    """A binary value as a parsed JSON text within an array of one, or NULL when it is not valid.

    Valid means UTF-8, standard JSON syntax, no name twice in one object, and
    nothing but white space around the one value. The parser stops at the end of
    the first value; within brackets it cannot, unless the text closes them
    itself, so that such texts are parsed once more within braces.
    """
    text = value.cast("string")
    closed = ~F.contains(text, F.lit("]")) | F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()

    def alone(listed: Column) -> Column:
        return F.when(F.schema_of_variant(F.try_variant_get(listed, "$[1]", "variant")).isNull(), listed)

    return F.when(F.is_valid_utf8(text) & closed, computed_once(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), alone))


def _kind(json: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(json, path, "variant"))


def is_object(json: Column) -> Column:
    """Whether the result of ``strict_json`` is a JSON object."""
    return F.coalesce(F.startswith(_kind(json, "$[0]"), F.lit("OBJECT")), F.lit(False))


def string_field(json: Column, name: str) -> Column:
    """A field of the object as exact text; NULL unless it is a JSON string."""
    return F.when(_kind(json, f"$[0].{name}") == "STRING", F.try_variant_get(json, f"$[0].{name}", "string"))


def number_field(json: Column, name: str) -> Column:
    """A field of the object as a double; NULL unless it is a JSON number."""
    number = F.regexp_like(_kind(json, f"$[0].{name}"), F.lit("^(BIGINT|DECIMAL|DOUBLE)"))
    return F.when(number, F.try_variant_get(json, f"$[0].{name}", "double"))
