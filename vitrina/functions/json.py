"""Strict reading of JSON text, as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_object(text: Column) -> Column:
    """The value of a text that is exactly one JSON object; NULL for anything else.

    The parser stops after the first value and ignores what follows.  Placed inside an array and
    inside an object, a text can only be read both times if nothing but one value is there.
    """
    member = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    element = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    inner = F.try_variant_get(member, "$.value", "variant")
    return F.when(element.isNotNull() & F.schema_of_variant(inner).startswith("OBJECT"), inner)


def text_field(value: Column, name: str) -> Column:
    """The field ``name`` of an object if it is text; NULL if it is absent or of another type."""
    field = F.try_variant_get(value, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(value, f"$.{name}", "string"))
