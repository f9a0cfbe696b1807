"""Bulk imports: users inserted in batches under the table rules, products merged from a feed.

An insert statement adds all of its rows or none.  Whether a batch is accepted therefore depends on
the batches before it: an accepted one takes its e-mail addresses, a refused one leaves them free.
``settle_batches`` decides this for all batches at once, in a few rounds of aggregations and joins.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.keys import ci_ai_key, ci_key, email_ok, key_uuid
from ..session import cut_lineage
from ..sources.schemas import MAX_LENGTH, PRODUCT_STATUSES, REQUIRED
from .account_changes import resolve_roles
from .quality import classify_rows, flag_orphans
from .rows import DEFAULTS, NOW, apply_defaults, assign_ids, differs, union_assignments


@dataclass(frozen=True)
class InsertRules:
    """What a schema asks of a new user besides the character limits and a free address."""
    required: tuple[str, ...]
    email_pattern: bool = False


STORE = InsertRules(required=tuple(REQUIRED["users"]))
TUTORING = InsertRules(required=(*REQUIRED["users"], "phone", "is_active"), email_pattern=True)

USER_VALUES = ("email", "password_hash", "first_name", "last_name", "phone", "email_verified", "is_active")


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in conditions])


def stage_users(staged: DataFrame, rules: InsertRules) -> DataFrame:
    """User rows as the insert would store them, with the address key ``k`` and whether the row alone is ``bad``.

    A column the statement did not name gets its declared default; a named one keeps its value, NULL too.
    """
    def value(column: str) -> Column:
        default = F.lit(DEFAULTS["users"].get(column)).cast(staged.schema[column].dataType)
        return F.when(F.array_contains("given", column), F.col(column)).otherwise(default).alias(column)

    rows = staged.select("row_id", "batch_id", *map(value, (*USER_VALUES, "role_name")))
    checks = [F.col(c).isNull() for c in rules.required]
    checks += [F.length(c) > limit for c, limit in MAX_LENGTH["users"].items()]
    checks += [~email_ok("email")] if rules.email_pattern else []
    return rows.select("*", ci_key("email").alias("k"), _any(checks).alias("bad"))


def settle_batches(claims: DataFrame) -> DataFrame:
    """The batches of ``claims`` (``batch_id, k``) that fail because an earlier accepted batch took a key.

    Every round accepts the batches that come first at each of their keys, refuses all others that
    want a key just taken, and forgets the claims of both.  What a refused batch wanted is free for
    later ones in the next round.  There are at most as many rounds as the longest chain of batches
    that hang on each other; each one reads only the claims still open.
    """
    shared = claims.groupBy("k").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    left = cut_lineage(claims.join(shared, "k", "left_semi").select("batch_id", "k"))
    refused = [left.select("batch_id").limit(0)]
    while not left.isEmpty():
        first = left.groupBy("k").agg(F.min("batch_id").alias("first"))
        accepted = cut_lineage(left.join(first, "k").groupBy("batch_id")
                               .agg(F.bool_and(F.col("batch_id") == F.col("first")).alias("leads"))
                               .where("leads").select("batch_id"))
        taken = left.join(accepted, "batch_id", "left_semi").select("k")
        waiting = left.join(accepted, "batch_id", "left_anti")
        beaten = cut_lineage(waiting.join(taken, "k", "left_semi").select("batch_id").distinct())
        refused.append(beaten)
        left = cut_lineage(waiting.join(beaten, "batch_id", "left_anti"))
    return reduce(lambda a, b: a.unionByName(b), refused)


def insert_users(staged: DataFrame, users: DataFrame, user_roles: DataFrame, roles: DataFrame, rules: InsertRules,
                 now: str = NOW) -> dict[str, DataFrame]:
    """Insert every batch of ``staged`` users in ``batch_id`` order, each whole or not at all.

    Returns the next ``users`` and ``user_roles`` and one row of ``results`` per staged row:
    whether the row itself is ``faulty``, whether its batch was ``inserted``, and the new ids.
    Addresses compare ignoring case and trailing spaces.
    """
    rows = stage_users(staged, rules)
    stored = users.select(ci_key("email").alias("k")).where("k is not null").distinct()
    claims = (rows.where(F.col("k").isNotNull()).groupBy("batch_id", "k").agg((F.count(F.lit(1)) > 1).alias("repeated"))
              .join(stored.withColumn("stored", F.lit(True)), "k", "left")
              .select("batch_id", "k", (F.col("repeated") | F.col("stored").isNotNull()).alias("clash")))
    claims = cut_lineage(claims)
    broken = cut_lineage(rows.where("bad").select("batch_id").unionByName(claims.where("clash").select("batch_id")).distinct())
    sound = claims.join(broken, "batch_id", "left_anti")
    accepted = cut_lineage(sound.join(settle_batches(sound), "batch_id", "left_anti").select("batch_id", "k"))
    holders = accepted.select("k", F.col("batch_id").alias("holder"))
    clashes = (claims.join(holders, "k", "left")
               .where(F.col("clash") | (F.col("holder") < F.col("batch_id"))).select("batch_id", "k", F.lit(True).alias("taken")))

    done = accepted.select("batch_id").distinct().withColumn("inserted", F.lit(True))
    role_ids = resolve_roles(roles)
    settled = (rows.join(clashes, ["batch_id", "k"], "left").join(done, "batch_id", "left")
               .withColumn("inserted", F.col("inserted").isNotNull())
               .withColumn("role_key", ci_key("role_name")).join(role_ids, "role_key", "left")
               .select("row_id", "batch_id", *USER_VALUES, "role_name", "inserted",
                       (F.col("bad") | F.col("taken").isNotNull()).alias("faulty"),
                       F.when(F.col("inserted"), key_uuid(F.lit("import"), "row_id")).alias("user_id"),
                       F.when(F.col("inserted"), F.col("role_id")).alias("role_id")))
    settled = cut_lineage(settled)
    new = settled.where("inserted")
    added = apply_defaults(new.select(F.col("user_id").alias("id"), *USER_VALUES), "users", now)
    return {
        "users": users.select(*added.columns).unionByName(added),
        "user_roles": user_roles.unionByName(union_assignments(roles, new.select("user_id", "role_name"), now=now)),
        "results": settled.select("row_id", "batch_id", "faulty", "inserted", "email_verified", "is_active", "user_id", "role_id"),
    }


# ---- the product feed ---------------------------------------------------------------------------

MERGED = ("name", "description", "category_id", "brand_id", "base_price", "status")


def check_products(feed: DataFrame, categories: DataFrame, brands: DataFrame) -> DataFrame:
    """Feed rows with the names of the ``rules`` they break; none when the row can be merged."""
    rules = {f"not_null:{c}": F.col(c).isNull() for c in ("slug", *REQUIRED["products"])}
    rules |= {f"length:{c}": F.length(c) > limit for c, limit in MAX_LENGTH["products"].items()}
    rules["domain:status"] = ~ci_key("status").isin(PRODUCT_STATUSES)
    linked = flag_orphans(feed, "category_id", categories.select("id"), "_no_category")
    linked = flag_orphans(linked, "brand_id", brands.select("id"), "_no_brand")
    rules |= {"foreign_key:category_id": F.col("_no_category"), "foreign_key:brand_id": F.col("_no_brand")}
    return classify_rows(linked, rules).select(*feed.columns, "rules")


def merge_products(products: DataFrame, feed: DataFrame) -> DataFrame:
    """``products`` after merging the valid rows of ``feed``, the highest ``row_id`` of equal slugs winning.

    Slugs compare ignoring case, accents and trailing spaces.  Every product with the slug takes the
    feed's values; ``updated_at`` moves to the time of the feed row only where a value changed, so
    merging the same feed again changes nothing.  Unknown slugs become products with the next ids.
    """
    latest = (feed.groupBy(ci_ai_key("slug").alias("_k"))
              .agg(F.max_by(F.struct("row_id", "received_at", "slug", *MERGED), "row_id").alias("_new")))
    latest = cut_lineage(latest)
    new = {c: F.col(f"_new.{c}") for c in MERGED}
    found = F.col("_new").isNotNull()
    changed = found & differs([F.col(c) for c in MERGED], list(new.values()))
    merged = products.where(F.col("slug").isNotNull()).withColumn("_k", ci_ai_key("slug")).join(latest, "_k", "left")
    merged = merged.select(*[(F.when(found, new[c]).otherwise(F.col(c)) if c in MERGED else
                              F.when(changed, F.col("_new.received_at")).otherwise(F.col(c)) if c == "updated_at" else
                              F.col(c)).alias(c) for c in products.columns])
    known = products.where(F.col("slug").isNotNull()).select(ci_ai_key("slug").alias("_k"))
    added = latest.join(known, "_k", "left_anti").select("_new.*")
    added = assign_ids(added, products, "id", "row_id").select(
        *[F.col("received_at").alias(c) if c in ("created_at", "updated_at") else F.col(c) for c in products.columns])
    # Products without a slug match nothing and are kept out of the join, where they would share one key.
    return merged.unionByName(products.where(F.col("slug").isNull())).unionByName(added)
