"""Parsing raw cart documents: JSON objects that may carry ``//`` line comments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from ..functions.json import json_object
from .schemas import CART_DOCUMENT, CART_ITEM

# A JSON string literal, or a line comment; replacing each match by the string (group 1)
# keeps strings whole and drops comments that stand outside strings.  The possessive ``*+`` never
# backtracks, so strings of any length take no stack.
_STRING_OR_COMMENT = r'("(?:[^"\\]|\\.)*+")|//[^\n]*'

CART_COLUMNS = ["doc_id", "received_at", "cart_key", "usuario_id", "ultima_actualizacion", "cupon_code",
                "subtotal", "items"]


def strip_comments(body) -> F.Column:
    return F.regexp_replace(body, _STRING_OR_COMMENT, "$1")


def _as_text(schema: StructType) -> StructType:
    """The schema with every value read as text, so that no value can spoil the others."""
    return StructType([StructField(f.name, ArrayType(_as_text(f.dataType.elementType))
                                   if isinstance(f.dataType, ArrayType) else StringType()) for f in schema.fields])


def _typed(value: Column, kind: str) -> Column:
    """Text as its declared type, NULL where it does not fit; 2.0 is a whole number, 2.5 is not."""
    if kind not in ("int", "bigint"):
        return value.try_cast(kind)
    number = value.try_cast("decimal(38,6)")
    return F.when(number == F.floor(number), number.try_cast(kind))


def _typed_fields(value: Column, schema: StructType) -> list[Column]:
    return [_typed(value[f.name], f.dataType.simpleString()).alias(f.name) for f in schema.fields
            if not isinstance(f.dataType, ArrayType)]


def parse_cart_docs(docs: DataFrame, body: str = "body") -> tuple[DataFrame, DataFrame]:
    """(carts, corrupt) from rows holding a raw JSON ``body``.

    Comments are removed outside strings, then the text is read under the declared cart
    schema: money as ``decimal(10,2)``, times as instants, items in document order.  A
    body that is not exactly one JSON object is corrupt.  A value that its column cannot
    hold is NULL and leaves the rest of the cart as it is.
    The work is JVM-side expressions only, one pass per row.
    """
    text = strip_comments(F.col(body))
    read = docs.withColumn("_text", text).withColumn("_bad", json_object(F.col("_text")).isNull())
    others = [c for c in docs.columns if c != body]
    cart, items = F.col("_c"), F.transform("_c.items", lambda i: F.when(i.isNotNull(), F.struct(*_typed_fields(i, CART_ITEM))))
    carts = (read.where(~F.col("_bad")).withColumn("_c", F.from_json("_text", _as_text(CART_DOCUMENT)))
             .select(*others, *_typed_fields(cart, CART_DOCUMENT), items.alias("items"))
             .withColumnRenamed("_id", "cart_key"))
    corrupt = read.where(F.col("_bad")).select(*others, body)
    return carts, corrupt
