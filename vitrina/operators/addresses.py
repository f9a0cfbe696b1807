"""Where to send things: default addresses and the orders waiting for dispatch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.json import json_object, text_field
from ..functions.keys import ci_key

ADDRESS_FIELDS = ("street", "city", "country", "postal_code")


def _latest(condition: Column) -> Column:
    """The address changed last, the higher id breaking ties, among rows that meet ``condition``."""
    return F.max_by(F.struct(*ADDRESS_FIELDS, "is_default"),
                    F.when(condition, F.struct(F.coalesce("is_default", F.lit(False)), "updated_at", "id")))


def default_address_per_user(users: DataFrame, addresses: DataFrame) -> DataFrame:
    """Each user's shipping and billing address: the default one, else the one changed last.

    ``*_is_default`` tells which of the two it is; all are NULL for a user without such an address.
    """
    kinds = ("shipping", "billing")
    best = addresses.groupBy("user_id").agg(*[_latest(ci_key("address_type") == kind).alias(kind) for kind in kinds])
    columns = [c for kind in kinds for c in (
        F.when(F.col(kind).isNotNull(), F.struct(*[F.col(f"{kind}.{f}") for f in ADDRESS_FIELDS])).alias(f"{kind}_address"),
        F.when(F.col(kind).isNotNull(), F.coalesce(f"{kind}.is_default", F.lit(False))).alias(f"{kind}_is_default"))]
    return users.select(F.col("id").alias("user_id")).join(best, "user_id", "left").select("user_id", *columns)


def prepare_shipments(current: DataFrame, items: DataFrame, users: DataFrame, addresses: DataFrame) -> DataFrame:
    """Every paid order with its recipient, units and address.

    The address is the order's own if that is complete, else the user's default shipping address.
    An order with neither is listed without one, so that somebody can ask.
    """
    own = json_object(F.col("shipping_address_json"))
    paid = (current.where(ci_key("status") == "paid").select("order_id", "user_id", own.alias("_json"))
            .select("order_id", "user_id", F.struct(*[text_field(F.col("_json"), f).alias(f) for f in ADDRESS_FIELDS]).alias("_own")))
    complete = F.lit(True)
    for field in ADDRESS_FIELDS:
        complete = complete & F.col(f"_own.{field}").isNotNull()
    units = items.groupBy("order_id").agg(F.sum("quantity").alias("units"))
    default = (addresses.where(F.col("is_default") & (ci_key("address_type") == "shipping"))
               .groupBy("user_id").agg(_latest(F.lit(True)).alias("_default")))
    source = F.when(complete, "order").when(F.col("_default").isNotNull(), "default")
    return (paid.join(units, "order_id", "left")
            .join(users.select(F.col("id").alias("user_id"), "first_name", "last_name", "phone"), "user_id", "left")
            .join(default, "user_id", "left")
            .select("order_id", "user_id", "first_name", "last_name", "phone", F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
                    *[F.when(complete, F.col(f"_own.{f}")).otherwise(F.col(f"_default.{f}")).alias(f) for f in ADDRESS_FIELDS],
                    source.alias("address_source")))
