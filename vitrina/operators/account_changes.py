"""Account changes: the create, patch, update, activation, grant and revoke requests.

The account procedures handle one call at a time, and each call sees every earlier
call.  Here a whole feed of calls (``account_requests``, ordered by ``seq``) is applied
as set operations.  Calls depend on earlier calls in two ways only:

* who holds an e-mail address, which creates and e-mail patches change and which
  decides whether a create or patch may claim an address and which users an
  e-mail-addressed call reaches;
* who holds a role, which creates, grants and revokes change and which decides
  whether a grant may run.

Both are solved by a fixed-point iteration: assume every claim succeeds, derive the
holders over time, re-decide every claim against them, and repeat until no decision
changes.  A decision depends only on earlier calls, so the iteration ends after at
most as many rounds as the longest chain of dependent calls (usually two or three),
and each round is a handful of joins and windows over keys.  Everything else is a
last-writer-wins fold per user and column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.keys import ci_key, email_ok, key_uuid
from ..session import cut_lineage

NOW = "2026-01-01 00:00:00"
SUCCESS = "Usuario creado exitosamente"
UPDATED = "Usuario actualizado exitosamente"

# Declared character limits of the user columns a call may set.
LIMITS = {"email": 255, "password_hash": 255, "first_name": 100, "last_name": 100, "phone": 20}
USER_COLUMNS = ["id", "email", "email_verified", "password_hash", "first_name", "last_name", "phone",
                "is_active", "created_at", "updated_at"]
EMAIL_ADDRESSED = ["update_by_email", "grant_role", "revoke_role", "activate", "deactivate", "lookup"]


@dataclass(frozen=True)
class Profile:
    """Rules that differ between the store and the tutoring account schemas."""
    default_role: str
    phone_required: bool
    check_email_pattern: bool


STORE = Profile(default_role="customer", phone_required=False, check_email_pattern=False)
TUTORING = Profile(default_role="professor", phone_required=True, check_email_pattern=True)


def _ts(now: str):
    return F.to_timestamp_ntz(F.lit(now))


def _given(name: str):
    return F.coalesce(F.array_contains("given", name), F.lit(False))


def _first_error(checks: list) -> F.Column:
    """The first failing check's name, or NULL when all pass."""
    return F.coalesce(*[F.when(cond, F.lit(name)) for name, cond in checks])


def requests_of(feed: DataFrame) -> DataFrame:
    """The calls of a feed, with redelivered copies (same ``seq``) counted once."""
    return feed.dropDuplicates(["seq"])


def calls_of(feed: DataFrame, *types: str) -> DataFrame:
    return feed.where(F.col("request_type").isin(list(types)))


def resolve_roles(roles: DataFrame) -> DataFrame:
    """(role_key, role_id): role names compared ignoring case and trailing spaces."""
    return roles.groupBy(ci_key("name").alias("role_key")).agg(F.min("id").alias("role_id"))


def created_id():
    """The id that a create gives its user."""
    return key_uuid(F.lit("create_user"), F.col("seq"))


def named_users(users: DataFrame, feed: DataFrame) -> DataFrame:
    """(id, email) of the stored users that calls name by id or by address, copies included.

    No other stored user can be reached by a call or hold an address that a call claims.
    """
    ids = F.when(F.col("request_type") == "create_user", created_id()).otherwise(F.col("user_id"))
    by_id = feed.select(F.lower(ids).alias("_id")).distinct()
    by_address = feed.select(ci_key("email").alias("_k")).distinct()
    return (users.select("id", "email").join(by_id, F.lower("id") == F.col("_id"), "left")
            .join(by_address, ci_key("email") == F.col("_k"), "left")
            .where(F.col("_id").isNotNull() | F.col("_k").isNotNull()).select("id", "email"))


# ---- row checks ---------------------------------------------------------------------------

def check_creates(creates: DataFrame, profile: Profile) -> DataFrame:
    required = ["email", "password_hash", "first_name", "last_name"] + (["phone"] if profile.phone_required
                                                                        else [])
    checks = [(f"missing:{c}", F.col(c).isNull()) for c in required]
    checks += [(f"too_long:{c}", F.length(c) > n) for c, n in LIMITS.items()]
    if profile.check_email_pattern:
        checks.append(("email_format", ~email_ok("email")))
    role_name = F.when(~_given("role_name"), F.lit(profile.default_role)).otherwise(F.col("role_name"))
    return creates.select("seq", "email", "password_hash", "first_name", "last_name", "phone",
                          _first_error(checks).alias("pre_error"),
                          ci_key(role_name).alias("role_key"),
                          created_id().alias("uid"))


def check_patches(patches: DataFrame, users: DataFrame, creates: DataFrame) -> DataFrame:
    """Patches with the user they address (by id, ignoring case) and their row check.

    A patch may address a user created earlier in the feed; ``born`` is then the ``seq`` of that
    create, which must succeed for the patch to find anybody.
    """
    ids = users.select(F.col("id").alias("uid"), F.lower("id").alias("_idk"), F.lit(None).cast("bigint").alias("born"))
    new = creates.where(F.col("pre_error").isNull()).select("uid", F.lower("uid").alias("_idk"), F.col("seq").alias("born"))
    checks = [(f"too_long:{c}", F.length(c) > LIMITS[c]) for c in ["first_name", "last_name", "email", "phone"]]
    checks.append(("email_format", F.col("email").isNotNull() & ~email_ok("email")))
    known = ids.unionByName(new)
    asked = patches.select("seq", F.lower("user_id").alias("_idp"), "first_name", "last_name", "email", "phone")
    return (asked.join(known, (F.col("_idp") == F.col("_idk")) & (F.col("born").isNull() | (F.col("born") < F.col("seq"))), "left")
            .select("seq", "uid", "born", "first_name", "last_name", "email", "phone",
                    F.col("uid").isNotNull().alias("matched"),
                    F.when(F.col("uid").isNotNull(), _first_error(checks)).alias("pre_error")))


def check_updates_by_email(updates: DataFrame) -> DataFrame:
    checks = [(f"too_long:{c}", _given(c) & (F.length(c) > LIMITS[c])) for c in ["first_name", "last_name", "phone"]]
    return updates.select("seq", ci_key("email").alias("k"), "given", "first_name", "last_name", "phone",
                          _first_error(checks).alias("pre_error"))


# ---- who holds which e-mail ---------------------------------------------------------------

def stored_addresses(users: DataFrame) -> DataFrame:
    """(uid, k, seq): every stored user holds its address from before the feed (seq -1)."""
    return users.select(F.col("id").alias("uid"), ci_key("email").alias("k"), F.lit(-1).cast("bigint").alias("seq"))


def _email_entries(stored: DataFrame, claims: DataFrame, ok: DataFrame) -> DataFrame:
    """Holding intervals (uid, k, seq, next_seq) of the given stored addresses and the
    claims that succeed; an interval ends where the same user's next address starts."""
    won = claims.join(ok.where(F.col("ok")), "seq", "left_semi").select("uid", "k", "seq")
    w = Window.partitionBy("uid").orderBy("seq")
    return stored.unionByName(won).withColumn("next_seq", F.lead("seq").over(w))


def all_entries(users: DataFrame, claims: DataFrame, ok: DataFrame) -> DataFrame:
    """Holding intervals of every user.  Only users with a successful claim need the
    window; everyone else keeps the stored address for good (no shuffle of all users)."""
    won = claims.join(ok.where(F.col("ok")), "seq", "left_semi").select("uid", "k", "seq")
    movers = won.select("uid").distinct()
    stored = stored_addresses(users)
    still = stored.join(movers, "uid", "left_anti").withColumn("next_seq", F.lit(None).cast("bigint"))
    moved = _email_entries(stored.join(movers, "uid", "left_semi"), claims, ok)
    return still.unionByName(moved)


def held_by_others(claims: DataFrame, entries: DataFrame) -> DataFrame:
    """(seq, conflict): whether another user holds the claimed address just before the claim.

    A sweep along the calls of each address: a holding interval adds one holder where it starts
    and takes one away where it ends.  A claim conflicts when there are more holders than the
    claiming user alone accounts for.  The work grows with the number of claims for an address,
    not with its square.
    """
    def moves(df, at, phase, holders):
        return df.select("k", "uid", F.col(at).alias("at"), F.lit(phase).alias("phase"), F.lit(holders).alias("holders"))

    # At one call, intervals end first, then the claim is judged, then its own interval starts.
    line = (moves(entries.where(F.col("next_seq").isNotNull()), "next_seq", 0, -1)
            .unionByName(moves(claims, "seq", 1, 0)).unionByName(moves(entries, "seq", 2, 1)))

    def holding(*keys):
        return F.sum("holders").over(Window.partitionBy(*keys).orderBy("at", "phase")
                                     .rowsBetween(Window.unboundedPreceding, Window.currentRow))

    return (line.withColumn("_own", holding("k", "uid")).withColumn("_all", holding("k")).where(F.col("phase") == 1)
            .select(F.col("at").alias("seq"), (F.col("_all") > F.col("_own")).alias("conflict")))


def _rivals(stored: DataFrame, claims: DataFrame) -> DataFrame:
    """The users that hold or claim, at any time, an address which another user holds or claims too."""
    asked = stored.select("uid", "k").unionByName(claims.select("uid", "k"))
    shared = asked.groupBy("k").agg(F.min("uid").alias("_low"), F.max("uid").alias("_high")).where("_low <> _high")
    return asked.join(shared, "k", "left_semi").select("uid").distinct()


def settle_email_claims(users: DataFrame, claims: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decide every address claim (creates and e-mail patches) by fixed-point iteration.

    Returns (ok per claim seq, holding intervals of every user).  The rounds only look at
    stored users that hold a claimed address or make a claim themselves, so their cost
    follows the feed, not the users table.  Each round's decisions are written to the
    shared folder, which also keeps the plan from growing round after round.  Every round settles
    at least the earliest claim still open, so the rounds end.  From the second one on they
    look only at users that meet another one at some address; nothing can change for the others.
    """
    claims = cut_lineage(claims.select("seq", "uid", "k", "born"))
    ok = claims.select("seq", F.lit(True).alias("ok"))
    if claims.isEmpty():
        return ok, all_entries(users, claims, ok)
    stored = stored_addresses(users)
    relevant = cut_lineage(stored.join(claims.select("k").distinct(), "k", "left_semi")
                           .unionByName(stored.join(claims.select("uid").distinct(), "uid", "left_semi"))
                           .distinct())
    ok, settled, open_claims = cut_lineage(ok), None, claims
    while True:
        entries = _email_entries(relevant, open_claims, ok)
        free = held_by_others(open_claims, entries).join(open_claims.select("seq", "born"), "seq")
        created = ok.select(F.col("seq").alias("born"), F.col("ok").alias("_created"))
        new_ok = cut_lineage(free.join(created, "born", "left").select(
            "seq", (~F.col("conflict") & (F.col("born").isNull() | F.col("_created"))).alias("ok")))
        changed = new_ok.join(ok.withColumnRenamed("ok", "_old"), "seq").where(F.col("ok") != F.col("_old"))
        ok = new_ok
        if changed.isEmpty():
            break
        if settled is None:
            rivals = cut_lineage(_rivals(relevant, claims))
            open_claims = cut_lineage(claims.join(rivals, "uid", "left_semi"))
            relevant = cut_lineage(relevant.join(rivals, "uid", "left_semi"))
            settled = ok.join(open_claims, "seq", "left_anti")
            ok = cut_lineage(ok.join(open_claims, "seq", "left_semi"))
    ok = ok if settled is None else cut_lineage(settled.unionByName(ok))
    return ok, all_entries(users, claims, ok)


def reach(requests: DataFrame, entries: DataFrame) -> DataFrame:
    """(seq, uid): the users holding each request's address ``k`` just before the request."""
    e = entries.select("uid", "k", F.col("seq").alias("_from"), F.col("next_seq").alias("_to"))
    return (requests.select("seq", "k").join(e, "k")
            .where((F.col("_from") < F.col("seq")) & (F.col("_to").isNull() | (F.col("_to") > F.col("seq"))))
            .select("seq", "uid"))


# ---- who holds which role -----------------------------------------------------------------

def _membership_events(stored: DataFrame, creates: DataFrame, revokes: DataFrame) -> DataFrame:
    """(uid, role_id, seq, kind, rows): the number of membership rows from each event on, without grants."""
    s = (stored.groupBy(F.col("user_id").alias("uid"), "role_id").agg(F.count(F.lit(1)).alias("rows"))
         .select("uid", "role_id", F.lit(-1).cast("bigint").alias("seq"), F.lit("stored").alias("kind"), "rows"))
    c = creates.select("uid", "role_id", "seq", F.lit("create").alias("kind"), F.lit(1).cast("bigint").alias("rows"))
    r = revokes.select("uid", "role_id", "seq", F.lit("revoke").alias("kind"), F.lit(0).cast("bigint").alias("rows"))
    return s.unionByName(c).unionByName(r)


def _with_grants(events: DataFrame, grants: DataFrame, grant_ok: DataFrame) -> DataFrame:
    """Membership events with those of the grants that succeed."""
    won = grants.join(grant_ok.where(F.col("ok")), "seq", "left_semi")
    return events.unionByName(won.select("uid", "role_id", "seq", F.lit("grant").alias("kind"), F.lit(1).cast("bigint").alias("rows")))


def rows_before(queries: DataFrame, events: DataFrame) -> DataFrame:
    """(seq, uid, role_id, held_rows): membership rows each (user, role) has just before ``seq``.

    An as-of lookup per (user, role): queries sort before an event at the same seq.
    """
    q = queries.select("uid", "role_id", "seq", F.lit(0).alias("_t"), F.lit(None).cast("bigint").alias("rows"))
    ev = events.select("uid", "role_id", "seq", F.lit(1).alias("_t"), "rows")
    w = (Window.partitionBy("uid", "role_id").orderBy("seq", "_t")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (q.unionByName(ev).withColumn("held_rows", F.last("rows", ignorenulls=True).over(w))
            .where(F.col("_t") == 0)
            .select("seq", "uid", "role_id", F.coalesce("held_rows", F.lit(0)).alias("held_rows")))


def settle_grants(stored, creates, grants, grant_reqs, revokes):
    """Decide every grant: it fails when any reached user holds the role just before it.

    ``grants`` holds (seq, uid, role_id) for requests that reached users and name a known
    role; ``grant_reqs`` has one row per such request.  Returns ok per grant seq and the
    final membership events.
    """
    grants = cut_lineage(grants)
    ok = grant_reqs.select("seq", F.lit(True).alias("ok"))
    others = _membership_events(stored, creates, revokes)
    if grants.isEmpty():
        return ok, others
    # Only the outcome of grants differs between rounds.
    ok, others = cut_lineage(ok), cut_lineage(others)
    while True:
        held = rows_before(grants, _with_grants(others, grants, ok))
        blocked = held.where(F.col("held_rows") > 0).select("seq").distinct().withColumn("_b", F.lit(True))
        new_ok = cut_lineage(ok.select("seq").join(blocked, "seq", "left")
                             .select("seq", F.col("_b").isNull().alias("ok")))
        changed = new_ok.join(ok.withColumnRenamed("ok", "_old"), "seq").where(F.col("ok") != F.col("_old"))
        ok = new_ok
        if changed.isEmpty():
            break
    return ok, _with_grants(others, grants, ok)


# ---- the whole feed -----------------------------------------------------------------------

@dataclass
class Applied:
    """Everything one application of a feed produces."""
    results: DataFrame        # seq, request_type, ok, user_id, plus per-type details
    users: DataFrame          # final users snapshot
    user_roles: DataFrame     # final memberships snapshot
    touched: DataFrame        # uid, is_active, last_seq for activation calls
    changed_users: DataFrame  # rows of the final users that calls created or wrote to
    touched_roles: DataFrame  # user_id, role_id pairs that calls could change
    changed_roles: DataFrame  # final memberships among these pairs


def apply_requests(feed: DataFrame, users: DataFrame, user_roles: DataFrame, roles: DataFrame,
                   profile: Profile = STORE, now: str = NOW) -> Applied:
    """Apply a feed of account calls in ``seq`` order, each seeing every earlier effect.

    Creates follow ``profile``; patches check new e-mails with the tutoring pattern.
    """
    # Copies of a call are dropped once, here; each type of call is then read from the rows that are left.
    feed = cut_lineage(requests_of(feed))
    role_ids = resolve_roles(roles)
    now_ts = _ts(now)

    # Every step below looks up stored users again; they are picked out of the whole table once.
    named = cut_lineage(named_users(users, feed))

    creates = check_creates(calls_of(feed, "create_user"), profile).join(role_ids, "role_key", "left")
    patches = check_patches(calls_of(feed, "update_user"), named, creates)

    # Address claims: valid creates and valid e-mail patches of known users.
    create_claims = creates.where(F.col("pre_error").isNull()).select(
        "seq", "uid", ci_key("email").alias("k"), F.lit(None).cast("bigint").alias("born"))
    patch_claims = (patches.where(F.col("matched") & F.col("pre_error").isNull() & F.col("email").isNotNull())
                    .select("seq", "uid", ci_key("email").alias("k"), "born"))
    claim_ok, entries = settle_email_claims(named, create_claims.unionByName(patch_claims))

    created = (creates.join(claim_ok, "seq", "left")
               .withColumn("error", F.coalesce(F.col("pre_error"),
                                               F.when(~F.col("ok"), F.lit("duplicate_email"))))
               .withColumn("ok", F.col("error").isNull()))
    created = cut_lineage(created)
    born = created.where(F.col("ok")).select(F.col("seq").alias("born"), F.lit(True).alias("_exists"))
    patched = (patches.join(claim_ok, "seq", "left").join(born, "born", "left")
               .withColumn("matched", F.col("matched") & (F.col("born").isNull() | F.col("_exists").isNotNull()))
               .withColumn("error", F.when(F.col("matched"), F.coalesce(
                   F.col("pre_error"), F.when(F.col("ok") == F.lit(False), F.lit("duplicate_email")))))
               .withColumn("ok", F.col("error").isNull()).drop("_exists"))
    patched = cut_lineage(patched)

    # Calls that address users by e-mail reach the holders of the address at their time.
    addressed = calls_of(feed, *EMAIL_ADDRESSED).withColumn("k", ci_key("email"))
    reached = cut_lineage(reach(addressed, entries))
    by_email = addressed.select("seq", "request_type", "given", "first_name", "last_name", "phone",
                                ci_key("role_name").alias("role_key"))

    # update_by_email
    updates = check_updates_by_email(calls_of(feed, "update_by_email"))
    updates_ok = updates.where(F.col("pre_error").isNull())
    update_writes = reached.join(updates_ok, "seq")

    # activate / deactivate
    activations = by_email.where(F.col("request_type").isin("activate", "deactivate"))
    activation_writes = reached.join(activations.select("seq", "request_type"), "seq")

    # ---- final users: last writer wins per column
    new_users = created.where(F.col("ok")).select(
        F.col("uid"), "seq", "email", F.lit(False).alias("email_verified"), "password_hash", "first_name",
        "last_name", "phone", F.lit(True).alias("is_active"), now_ts.alias("created_at"), now_ts.alias("updated_at"))
    writes, touched = _user_writes(users, new_users, patched, update_writes, activation_writes, now_ts)
    untouched = users.join(touched.select(F.col("uid").alias("id")), "id", "left_anti").select(*USER_COLUMNS)
    changed_users = _fold_writes(writes)
    final_users = untouched.unionByName(changed_users)

    # ---- memberships
    grants_req = by_email.where(F.col("request_type") == "grant_role").join(role_ids, "role_key", "left")
    revokes_req = by_email.where(F.col("request_type") == "revoke_role").join(role_ids, "role_key", "left")
    grant_reach = reached.join(grants_req.select("seq", "role_id"), "seq")
    grant_counts = (grants_req.select("seq", "role_id")
                    .join(reached.groupBy("seq").agg(F.count(F.lit(1)).alias("users_matched")), "seq", "left")
                    .fillna(0, subset=["users_matched"]))
    live_grants = grant_counts.where((F.col("users_matched") > 0) & F.col("role_id").isNotNull())
    grant_pairs = grant_reach.where(F.col("role_id").isNotNull()).select("seq", "uid", "role_id")
    revoke_pairs = (reached.join(revokes_req.select("seq", "role_id"), "seq")
                    .where(F.col("role_id").isNotNull()).select("seq", "uid", "role_id"))
    create_pairs = created.where(F.col("ok") & F.col("role_id").isNotNull()).select("seq", "uid", "role_id")
    # Only (user, role) pairs some call touches need their history; other rows pass through.
    pairs = cut_lineage(create_pairs.select("uid", "role_id").unionByName(grant_pairs.select("uid", "role_id"))
                        .unionByName(revoke_pairs.select("uid", "role_id")).distinct()
                        .withColumnRenamed("uid", "user_id"))
    stored_touched = cut_lineage(user_roles.join(pairs, ["user_id", "role_id"], "left_semi"))
    grant_ok, events = settle_grants(stored_touched, create_pairs, grant_pairs, live_grants.select("seq"),
                                     revoke_pairs)
    events = cut_lineage(events)
    removed = (rows_before(revoke_pairs, events).groupBy("seq").agg(F.sum("held_rows").alias("removed")))
    untouched_roles = user_roles.join(pairs, ["user_id", "role_id"], "left_anti").select(
        "user_id", "role_id", "assigned_at")
    changed_roles = _final_memberships(stored_touched, events, now_ts)
    final_roles = untouched_roles.unionByName(changed_roles)

    # ---- per-call results
    results = _results(feed, created, patched, updates, reached, grant_counts, grant_ok, revokes_req, removed)
    touched = (activation_writes.groupBy("uid")
               .agg(F.max_by(F.col("request_type") == "activate", "seq").alias("is_active"),
                    F.max("seq").alias("last_seq")))
    return Applied(results=results, users=final_users, user_roles=final_roles, touched=touched,
                   changed_users=changed_users, touched_roles=pairs, changed_roles=changed_roles)


def _user_writes(users, new_users, patched, update_writes, activation_writes, now_ts):
    """(writes, touched uids): every write to a user column as (uid, seq, w_<col> flags,
    values), with the stored rows of the users that calls change."""
    cols = [c for c in USER_COLUMNS if c != "id"]

    def frame(df, values: dict, written: set):
        sel = [F.col("uid"), F.col("seq").cast("bigint").alias("seq")]
        for c in cols:
            sel.append((values[c] if c in values else F.lit(None)).cast(dict(users.dtypes)[c]).alias(c))
            sel.append(F.lit(c in written).alias(f"w_{c}") if not isinstance(written, dict)
                       else written.get(c, F.lit(False)).alias(f"w_{c}"))
        return df.select(*sel)

    ok_patch = patched.where(F.col("ok") & F.col("matched"))
    touched = (ok_patch.select("uid").unionByName(update_writes.select("uid"))
               .unionByName(activation_writes.select("uid")).distinct())
    stored = frame(users.join(touched.select(F.col("uid").alias("id")), "id", "left_semi")
                   .withColumn("uid", F.col("id")).withColumn("seq", F.lit(-1)),
                   {c: F.col(c) for c in cols}, set(cols))
    created = frame(new_users, {c: F.col(c) for c in cols}, set(cols))
    patch = frame(ok_patch, {"first_name": F.col("first_name"), "last_name": F.col("last_name"),
                             "email": F.col("email"), "phone": F.col("phone"), "updated_at": now_ts},
                  {"first_name": F.col("first_name").isNotNull(), "last_name": F.col("last_name").isNotNull(),
                   "email": F.col("email").isNotNull(), "phone": F.col("phone").isNotNull(),
                   "updated_at": F.lit(True)})
    upd = frame(update_writes, {"first_name": F.col("first_name"), "last_name": F.col("last_name"),
                                "phone": F.col("phone"), "updated_at": now_ts},
                {"first_name": _given("first_name"), "last_name": _given("last_name"), "phone": _given("phone"),
                 "updated_at": F.lit(True)})
    act = frame(activation_writes, {"is_active": F.col("request_type") == "activate", "updated_at": now_ts},
                {"is_active": F.lit(True), "updated_at": F.lit(True)})
    return stored.unionByName(created).unionByName(patch).unionByName(upd).unionByName(act), touched


def _fold_writes(writes: DataFrame) -> DataFrame:
    """Each user's columns from their latest write (a partial aggregation per user)."""
    cols = [c for c in USER_COLUMNS if c != "id"]
    aggs = [F.max_by(F.struct(F.col(c).alias("v")), F.when(F.col(f"w_{c}"), F.col("seq")))["v"].alias(c)
            for c in cols]
    return writes.groupBy(F.col("uid").alias("id")).agg(*aggs).select(*USER_COLUMNS)


def _final_memberships(stored: DataFrame, events: DataFrame, now_ts) -> DataFrame:
    """Stored rows whose (user, role) was never touched again, plus one row per live new membership."""
    last = (events.groupBy("uid", "role_id")
            .agg(F.max_by(F.struct("kind", "rows"), "seq").alias("_l")))
    keep = last.where(F.col("_l.kind") == "stored").select(F.col("uid").alias("user_id"), "role_id")
    kept = stored.join(keep, ["user_id", "role_id"], "left_semi")
    added = (last.where((F.col("_l.kind") != "stored") & (F.col("_l.rows") > 0))
             .select(F.col("uid").alias("user_id"), "role_id", now_ts.alias("assigned_at")))
    return kept.select("user_id", "role_id", "assigned_at").unionByName(added)


def _results(feed, created, patched, updates, reached, grant_counts, grant_ok, revokes_req, removed) -> DataFrame:
    matched = reached.groupBy("seq").agg(F.count(F.lit(1)).alias("users_matched"))
    base = feed.select("seq", "request_type")
    c = created.select("seq", F.col("ok").alias("c_ok"), F.when(F.col("ok"), F.col("uid")).alias("c_uid"),
                       F.when(F.col("ok"), F.col("role_id")).alias("c_role"), F.col("error").alias("c_err"))
    p = patched.select("seq", F.col("ok").alias("p_ok"), F.col("matched").alias("p_matched"),
                       F.col("error").alias("p_err"))
    u = updates.select("seq", F.col("pre_error").alias("u_err"))
    g = (grant_counts.join(grant_ok, "seq", "left")
         .select("seq", F.col("role_id").alias("g_role"),
                 F.when(F.col("users_matched") == 0, True)
                 .when(F.col("role_id").isNull(), False)
                 .otherwise(F.col("ok")).alias("g_ok")))
    r = revokes_req.select("seq").join(removed, "seq", "left").select("seq", F.coalesce("removed", F.lit(0))
                                                                      .cast("bigint").alias("r_removed"))
    out = (base.join(c, "seq", "left").join(p, "seq", "left").join(u, "seq", "left").join(matched, "seq", "left")
           .join(g, "seq", "left").join(r, "seq", "left"))
    t = F.col("request_type")
    ok = (F.when(t == "create_user", F.col("c_ok"))
          .when(t == "update_user", F.col("p_ok"))
          .when(t == "update_by_email", F.col("u_err").isNull())
          .when(t == "grant_role", F.col("g_ok"))
          .otherwise(F.lit(True)))
    error = (F.when(t == "create_user", F.col("c_err"))
             .when(t == "update_user", F.col("p_err"))
             .when(t == "update_by_email", F.col("u_err"))
             .when((t == "grant_role") & ~F.col("g_ok"),
                   F.when(F.col("g_role").isNull(), F.lit("unknown_role")).otherwise(F.lit("role_already_held"))))
    granted = F.when(F.col("g_ok") & F.col("g_role").isNotNull(), F.coalesce("users_matched", F.lit(0))).otherwise(0)
    return out.select("seq", "request_type", ok.alias("ok"), F.col("c_uid").alias("user_id"),
                      F.col("c_role").alias("role_id"), error.alias("error"),
                      F.coalesce("p_matched", F.lit(False)).alias("matched"),
                      F.coalesce("users_matched", F.lit(0)).cast("bigint").alias("users_matched"),
                      F.col("g_role").alias("grant_role_id"), granted.cast("bigint").alias("granted"),
                      F.col("r_removed").alias("removed"))


# ---- SQL statements of the same results, used to test the DataFrame jobs ----------------

SET_USERS_ACTIVE_SQL = """
WITH calls AS (
  SELECT DISTINCT seq, request_type, email FROM account_requests WHERE request_type IN ('activate', 'deactivate')),
hits AS (
  SELECT u.id AS user_id, c.seq, c.request_type
  FROM calls c JOIN users u ON lower(rtrim(u.email)) = lower(rtrim(c.email)))
SELECT user_id, arg_max(request_type, seq) = 'activate' AS is_active,
       TIMESTAMP '2026-01-01 00:00:00' AS updated_at, max(seq) AS last_seq
FROM hits GROUP BY user_id
"""
