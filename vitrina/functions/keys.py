"""Normalised comparison keys and row checks, all as JVM-side column expressions."""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ci_key(c) -> Column:
    """Key for text compared ignoring case and trailing spaces (account e-mails, names)."""
    return F.lower(F.rtrim(_col(c)))


def status_key(c) -> Column:
    """Status compared after trimming both ends and lower-casing."""
    return F.lower(F.trim(_col(c)))


def _accent_table() -> tuple[str, str]:
    """Map each letter of any script to the single letter that is left after canonical
    decomposition drops its combining marks.  Built from the Unicode database."""
    src, dst = [], []
    for ch in map(chr, range(0xC0, sys.maxunicode + 1)):
        # Compatibility decompositions start with a tag such as <font>.
        if unicodedata.decomposition(ch)[:1] in ("", "<"):
            continue
        base = "".join(c for c in unicodedata.normalize("NFD", ch) if not unicodedata.combining(c))
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_ACCENT_FROM, _ACCENT_TO = _accent_table()


def fold_accents(c) -> Column:
    """Drop accents: precomposed letters map to their base letter and combining marks
    (as left by decomposed text) are removed."""
    return F.regexp_replace(F.translate(_col(c), _ACCENT_FROM, _ACCENT_TO), r"\p{M}", "")


def ci_ai_key(c) -> Column:
    """Key for catalog text compared ignoring case, accents and trailing spaces."""
    return F.lower(F.rtrim(fold_accents(c)))


UUID_PATTERN = r"^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$"


def is_uuid(c) -> Column:
    """True for 8-4-4-4-12 hexadecimal digits joined by hyphens, either case."""
    return _col(c).rlike(UUID_PATTERN)


# The tutoring schema's e-mail check: one character, '@', two characters, '.', two
# characters, where each part may hold any character.
EMAIL_LIKE = "%_@__%.__%"


def email_ok(c) -> Column:
    return _col(c).like(EMAIL_LIKE)


def utc_date(c) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / F.lit(86_400_000_000)).cast("int"))


def key_uuid(*parts) -> Column:
    """A repeatable lower-case UUID-shaped id derived from the given key columns."""
    h = F.md5(F.concat_ws("\u0001", *[_col(p).cast("string") for p in parts]))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                       F.concat(F.lit("4"), F.substring(h, 14, 3)),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))
