"""Account reads: the users-with-roles views, e-mail lookups and membership reports.

Both account profiles share these operators.  ``store`` role objects carry a
description and the lookup finds any user; ``tutoring`` role objects carry only id and
name and the lookup finds active users only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keys import ci_key

USER_VIEW_COLUMNS = ["id", "email", "first_name", "last_name", "phone", "is_active", "created_at"]
LOOKUP_COLUMNS = ["id", "email", "password_hash", "first_name", "last_name", "phone", "is_active",
                  "created_at", "updated_at"]

# JSON keys of a role object in each of the four places the schemas build one.
ROLE_KEYS = {
    "users_with_roles": ("role_id", "role_name", "role_description"),
    "users_with_roles_edu": ("role_id", "role_name", None),
    "user_by_email": ("id", "name", "description"),
    "active_user_by_email": ("id", "name", None),
}


def role_memberships(user_roles: DataFrame, roles: DataFrame) -> DataFrame:
    """Every membership whose role exists, with the role's name and description."""
    r = roles.select(F.col("id").alias("role_id"), F.col("name").alias("role_name"),
                     F.col("description").alias("role_description"))
    return (user_roles.select("user_id", "role_id", "assigned_at").join(r, "role_id")
            .select("user_id", "role_id", "assigned_at", "role_name", "role_description"))


def roles_json(user_roles: DataFrame, roles: DataFrame, keys: tuple) -> DataFrame:
    """(user_id, roles): a JSON array of role objects per user, ordered by role id.

    Memberships are made distinct and reduced per user before any join with users, so a
    user without a membership gets NULL rather than an empty array.  A NULL description
    is left out of its object.
    """
    id_key, name_key, desc_key = keys
    r = roles.select(F.col("id").alias("role_id"), F.col("name").alias("_name"),
                     F.col("description").alias("_desc"))
    pairs = user_roles.select("user_id", "role_id").distinct().join(r, "role_id")
    fields = [F.col("role_id").alias(id_key), F.col("_name").alias(name_key)]
    if desc_key:
        fields.append(F.col("_desc").alias(desc_key))
    return (pairs.groupBy("user_id")
            .agg(F.to_json(F.sort_array(F.collect_list(F.struct(*fields)))).alias("roles")))


def users_with_roles(users: DataFrame, user_roles: DataFrame, roles: DataFrame,
                     profile: str = "store") -> DataFrame:
    """The users-with-roles view of either profile: every user, active or not."""
    keys = ROLE_KEYS["users_with_roles" if profile == "store" else "users_with_roles_edu"]
    rj = roles_json(user_roles, roles, keys).withColumnRenamed("user_id", "id")
    return users.select(*USER_VIEW_COLUMNS).join(rj, "id", "left").select(*USER_VIEW_COLUMNS, "roles")


def lookup_requests(requests: DataFrame) -> DataFrame:
    return (requests.where(F.col("request_type") == "lookup").dropDuplicates(["seq"])
            .select("seq", "email"))


def users_by_email(requests: DataFrame, users: DataFrame, user_roles: DataFrame, roles: DataFrame,
                   active_only: bool = False) -> DataFrame:
    """Answer lookup requests: one row per (request, user whose e-mail matches).

    E-mails compare ignoring case and trailing spaces; the join is on that key so it
    runs as one shuffle (or a broadcast when the request side is small).
    """
    keys = ROLE_KEYS["active_user_by_email" if active_only else "user_by_email"]
    req = lookup_requests(requests).select("seq", ci_key("email").alias("_k"))
    u = users.select(*LOOKUP_COLUMNS, ci_key("email").alias("_k"))
    if active_only:
        u = u.where(F.col("is_active"))
    rj = roles_json(user_roles, roles, keys).withColumnRenamed("user_id", "id")
    return (req.join(u, "_k").join(rj, "id", "left").select("seq", *LOOKUP_COLUMNS, "roles"))


def users_per_role(user_roles: DataFrame, users: DataFrame, roles: DataFrame) -> DataFrame:
    """Distinct members and active members per role; memberships of missing users are not counted."""
    pairs = user_roles.select(F.lower("user_id").alias("_u"), "role_id").distinct()
    u = users.groupBy(F.lower("id").alias("_u")).agg(F.bool_or(F.col("is_active")).alias("_active"))
    counted = (pairs.join(u, "_u").groupBy("role_id")
               .agg(F.count(F.lit(1)).alias("users"),
                    F.count(F.when(F.col("_active"), 1)).alias("active_users")))
    return (roles.select(F.col("id").alias("role_id"), F.col("name").alias("role_name"))
            .join(counted, "role_id", "left")
            .select("role_id", "role_name",
                    F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
                    F.coalesce("active_users", F.lit(0)).cast("bigint").alias("active_users")))


def find_case_duplicate_emails(users: DataFrame) -> DataFrame:
    """Accounts whose e-mails differ only in case or trailing spaces."""
    return (users.groupBy(ci_key("email").alias("email_key"))
            .agg(F.count(F.lit(1)).alias("users"), F.sort_array(F.collect_list("id")).alias("user_ids"))
            .where(F.col("users") > 1))


# ---- SQL statements of the same results, used to test the DataFrame jobs ----------------

USERS_WITH_ROLES_SQL = """
WITH pairs AS (SELECT DISTINCT ur.user_id, r.id, r.name, r.description
               FROM user_roles ur JOIN roles r ON r.id = ur.role_id),
j AS (SELECT user_id,
             to_json(list(CASE WHEN description IS NULL THEN json_object('role_id', id, 'role_name', name)
                               ELSE json_object('role_id', id, 'role_name', name,
                                                'role_description', description) END
                          ORDER BY id)) AS roles
      FROM pairs GROUP BY user_id)
SELECT u.id, u.email, u.first_name, u.last_name, u.phone, u.is_active, u.created_at, j.roles
FROM users u LEFT JOIN j ON j.user_id = u.id
"""

USERS_WITH_ROLES_EDU_SQL = """
WITH pairs AS (SELECT DISTINCT ur.user_id, r.id, r.name FROM user_roles ur JOIN roles r ON r.id = ur.role_id),
j AS (SELECT user_id, to_json(list(json_object('role_id', id, 'role_name', name) ORDER BY id)) AS roles
      FROM pairs GROUP BY user_id)
SELECT u.id, u.email, u.first_name, u.last_name, u.phone, u.is_active, u.created_at, j.roles
FROM users u LEFT JOIN j ON j.user_id = u.id
"""

USER_BY_EMAIL_SQL = """
WITH req AS (SELECT DISTINCT seq, email FROM account_requests WHERE request_type = 'lookup'),
pairs AS (SELECT DISTINCT ur.user_id, r.id, r.name, r.description
          FROM user_roles ur JOIN roles r ON r.id = ur.role_id),
j AS (SELECT user_id, to_json(list(CASE WHEN description IS NULL THEN json_object('id', id, 'name', name)
                                        ELSE json_object('id', id, 'name', name, 'description', description) END
                                   ORDER BY id)) AS roles FROM pairs GROUP BY user_id)
SELECT req.seq, u.id, u.email, u.password_hash, u.first_name, u.last_name, u.phone, u.is_active,
       u.created_at, u.updated_at, j.roles
FROM req JOIN users u ON lower(rtrim(u.email)) = lower(rtrim(req.email))
LEFT JOIN j ON j.user_id = u.id
"""

ACTIVE_USER_BY_EMAIL_SQL = """
WITH req AS (SELECT DISTINCT seq, email FROM account_requests WHERE request_type = 'lookup'),
pairs AS (SELECT DISTINCT ur.user_id, r.id, r.name FROM user_roles ur JOIN roles r ON r.id = ur.role_id),
j AS (SELECT user_id, to_json(list(json_object('id', id, 'name', name) ORDER BY id)) AS roles
      FROM pairs GROUP BY user_id)
SELECT req.seq, u.id, u.email, u.password_hash, u.first_name, u.last_name, u.phone, u.is_active,
       u.created_at, u.updated_at, j.roles
FROM req JOIN users u ON lower(rtrim(u.email)) = lower(rtrim(req.email)) AND u.is_active
LEFT JOIN j ON j.user_id = u.id
"""

ROLE_MEMBERSHIPS_SQL = """
SELECT ur.user_id, ur.role_id, ur.assigned_at, r.name AS role_name, r.description AS role_description
FROM user_roles ur JOIN roles r ON r.id = ur.role_id
"""

USERS_PER_ROLE_SQL = """
WITH m AS (SELECT DISTINCT lower(ur.user_id) AS u, ur.role_id, u.is_active
           FROM user_roles ur JOIN users u ON lower(u.id) = lower(ur.user_id))
SELECT r.id AS role_id, r.name AS role_name, count(m.u) AS users,
       count(m.u) FILTER (WHERE m.is_active) AS active_users
FROM roles r LEFT JOIN m ON m.role_id = r.id GROUP BY r.id, r.name
"""

FIND_CASE_DUPLICATE_EMAILS_SQL = """
SELECT lower(rtrim(email)) AS email_key, count(*) AS users, list(id ORDER BY id) AS user_ids
FROM users GROUP BY 1 HAVING count(*) > 1
"""
