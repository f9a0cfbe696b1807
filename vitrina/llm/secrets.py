"""Find credentials in text: known forms by pattern, unknown ones by the entropy of their characters.

Known forms are assignments to names such as ``password``, access keys and long hexadecimal runs.
Everything else that looks like one unbroken token is a candidate.  A window slides over it; the
counts of its characters change by one in and one out per step, and with them the Shannon entropy.  Windows above the limit of their character class are
reported.  Known forms and allowed words are cut out of a candidate first.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "entropy")
MIN_ASSIGNED = 12
WINDOW = 20
# Characters of a token that are searched at a time.
PIECE = 256

# Character classes, narrowest first: pattern of the whole candidate and bits per character above
# which a window of WINDOW characters looks random.  Digits alone reach at most 3.3 bits.
CLASSES = {
    "digits": (r"^[0-9]+$", 3.0),
    "hex": (r"^[0-9a-fA-F]+$", 3.0),
    "letters": (r"^[A-Za-z]+$", 3.9),
    "mixed": (r"^.+$", 3.7),
}
# Harmless tokens: one letter case without digits (words, constants, rules) and paths.
HARMLESS = r"^[a-z_=+/-]+$|^[A-Z]?[a-z_=+/-]+$|^[A-Z_=+/-]+$|^[A-Za-z_-]*/[A-Za-z/_-]*$"
# Harmless parts of a token: UUIDs and placeholders.  What stands beside them is still searched.
ALLOWED = (r"(?<![0-9a-fA-F])[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![0-9a-fA-F])"
           r"|(?i:example|placeholder|x{6,}|abcdefgh|12345678)")


def matches(text: Column, pattern: str, kind: str) -> Column:
    """Every leftmost non-overlapping match as (start, end, kind, match), in code points.

    The pieces between the matches give the positions, so the text is split once more at the
    pattern; texts without a match skip both.
    """
    found = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1))
    gaps = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,kind:string,match:string>>")
                     .alias("spans"))
    walked = F.aggregate(F.arrays_zip(gaps.alias("gap"), found.alias("match")), start, lambda done, x: F.struct(
        (done["at"] + F.length(x["gap"]) + F.coalesce(F.length(x["match"]), F.lit(0))).alias("at"),
        F.when(x["match"].isNull(), done["spans"]).otherwise(F.concat(done["spans"], F.array(F.struct(
            (done["at"] + F.length(x["gap"])).alias("start"),
            (done["at"] + F.length(x["gap"]) + F.length(x["match"])).alias("end"),
            F.lit(kind).alias("kind"), x["match"].alias("match"))))).alias("spans")))
    return F.when(text.rlike(pattern), walked["spans"]).otherwise(start["spans"])


def random_part(token: Column, limit: Column, window: int = WINDOW) -> Column:
    """Offsets of the first and last window of ``token`` with at least ``limit`` bits per character.

    With c occurrences of each character in a window of w, the entropy is log2(w) - sum(c log2 c) / w.
    As the window moves by one character, one count rises and one falls, and the sum changes by their
    terms alone.  The token is read in pieces of ``PIECE`` characters, each with the start of the next,
    so the work grows with its length.  Both offsets are null when no window reaches the limit.
    """
    # What one more occurrence adds to the sum, by the occurrences there are already.
    terms = [c * math.log2(c) if c else 0.0 for c in range(window + 1)]
    rise = F.array(*[F.lit(after - before) for before, after in zip(terms, terms[1:])])

    def change(piece, i):
        left = F.greatest(i - (window - 1), F.lit(0))
        staying = F.substr(piece, left + 1, i - left)
        entering, leaving = F.substr(piece, i + 1, F.lit(1)), F.substr(piece, i - window + 1, F.lit(1))

        def terms_of(character):
            return F.get(rise, F.length(staying) - F.length(F.replace(staying, character, F.lit(""))))

        return terms_of(entering) - F.when(i >= window, terms_of(leaving)).otherwise(F.lit(0.0))

    def step(done, moved):
        total, start = done["total"] + moved, done["i"] - (window - 1)
        over = (start >= 0) & (math.log2(window) - total / window >= limit - 1e-9)
        return F.struct((done["i"] + 1).alias("i"), total.alias("total"),
                        F.coalesce(done["first"], F.when(over, start)).alias("first"),
                        F.when(over, start).otherwise(done["last"]).alias("last"))

    none = F.lit(None).cast("int")
    start = F.struct(F.lit(0).alias("i"), F.lit(0.0).alias("total"), none.alias("first"), none.alias("last"))

    def search(piece, k):
        found = F.aggregate(F.transform(F.sequence(F.lit(0), F.length(piece) - 1), lambda i: change(piece, i)), start, step)
        return F.struct((found["first"] + k * PIECE).alias("first"), (found["last"] + k * PIECE).alias("last"))

    cut = F.regexp_extract_all(token, F.lit(f".{{1,{PIECE}}}"), F.lit(0))
    pieces = F.zip_with(cut, F.slice(cut, 2, F.size(cut)), lambda piece, after: F.concat(
        piece, F.coalesce(F.left(after, F.lit(window - 1)), F.lit(""))))
    found = F.transform(pieces, search)
    return F.struct(F.array_min(found["first"]).alias("first"), F.array_max(found["last"]).alias("last"))


def entropy_limit(token: Column) -> Column:
    limit = F.lit(CLASSES["mixed"][1])
    for pattern, bits in reversed(list(CLASSES.values())[:-1]):
        limit = F.when(token.rlike(pattern), F.lit(bits)).otherwise(limit)
    return limit


def uncovered(span: Column, cuts: Column) -> Column:
    """Parts of ``span`` outside all ``cuts`` that hold at least one window, as (start, end)."""
    none = F.array().cast("array<struct<start:int,end:int>>")

    def part(start, end):
        return F.when(end - start >= WINDOW, F.array(F.struct(start.alias("start"), end.alias("end")))).otherwise(none)

    return F.aggregate(
        F.sort_array(cuts), F.struct(span["start"].alias("at"), none.alias("parts")),
        lambda done, cut: F.struct(F.greatest(done["at"], cut["end"]).alias("at"),
                                   F.concat(done["parts"], part(done["at"], cut["start"])).alias("parts")),
        lambda done: F.concat(done["parts"], part(done["at"], span["end"])))


def in_order(spans: Column) -> Column:
    """Spans by start, then in the order of ``KINDS``."""
    place = F.create_map(*[F.lit(x) for i, kind in enumerate(KINDS) for x in (kind, i)])
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), place[s["kind"]].alias("place"),
                                                  s["end"].alias("end"), s["kind"].alias("kind")))
    return F.transform(F.sort_array(keyed), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Spans of likely secrets per document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row per input
    row: ``doc_id``, ``known`` (spans of the known forms) and ``spans`` (these and the entropy
    finds), arrays of ``start, end, kind`` in text order, end exclusive.  An entropy find runs from
    the first to the last suspicious window of its candidate; candidates that overlap a known span
    are left to it.  Null and empty texts have no spans, and repeated rows get equal results.
    """
    text = F.coalesce("text", F.lit(""))
    assigned = F.filter(matches(text, ASSIGN, "assign"), lambda s: F.length(
        F.regexp_extract(s["match"], ASSIGN, 2)) >= MIN_ASSIGNED)
    df = docs.select("doc_id", assigned.alias("assign"), matches(text, ACCESS, "access").alias("access"),
                     matches(text, HEX, "hex").alias("hex"), matches(text, CANDIDATE, "entropy").alias("candidates"))
    df = df.select("doc_id", "candidates", in_order(F.concat("assign", "access", "hex")).alias("known"))

    def parts(s):
        cuts = F.concat(
            F.transform(F.filter("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])),
                        lambda k: F.struct(k["start"].alias("start"), k["end"].alias("end"))),
            F.transform(matches(s["match"], ALLOWED, "allowed"), lambda k: F.struct(
                (s["start"] + k["start"]).alias("start"), (s["start"] + k["end"]).alias("end"))))
        return F.transform(uncovered(s, cuts), lambda p: F.struct(
            p["start"].alias("at"), F.substr(s["match"], p["start"] - s["start"] + 1, p["end"] - p["start"]).alias("token")))

    unknown = F.flatten(F.transform(F.filter("candidates", lambda s: ~s["match"].rlike(HARMLESS)), parts))
    judged = F.transform(F.filter(unknown, lambda s: ~s["token"].rlike(HARMLESS)), lambda s: F.struct(
        s["at"].alias("at"), random_part(s["token"], entropy_limit(s["token"])).alias("part")))
    found = F.transform(F.filter(judged, lambda s: s["part"]["first"].isNotNull()), lambda s: F.struct(
        (s["at"] + s["part"]["first"]).alias("start"), (s["at"] + s["part"]["last"] + WINDOW).alias("end"),
        F.lit("entropy").alias("kind")))
    return df.select("doc_id", "known", in_order(F.concat("known", found)).alias("spans"))


def describe(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
