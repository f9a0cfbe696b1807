"""Text expressions shared by the corpus operators.  All run inside the JVM."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = "\x20\t\n\x0b\f\r"
WHITESPACE_RUN = r"[\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only.  Text without other letters takes the faster built-in."""
    return (F.when(F.octet_length(text) == F.length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def words(text: Column) -> Column:
    """Runs of non-whitespace characters in order; an empty array for null or blank text.

    Turning all whitespace into spaces first keeps the split off the regular-expression engine.
    """
    for space in WHITESPACE[1:]:
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.coalesce(F.array_remove(F.split(text, " "), ""), F.array().cast("array<string>"))


def count_chars(text: Column, keep: str) -> Column:
    """How many characters of ``text`` fall in the regular-expression class ``[keep]``."""
    return F.length(F.regexp_replace(text, f"[^{keep}]+", ""))


def ngram_hashes(tokens: Column, n: int) -> Column:
    """A 64-bit hash of every run of ``n`` consecutive tokens; empty when there are fewer.

    Pass a column reference, not an expression: the tokens are read once per position.
    """
    starts = F.slice(tokens, F.lit(1), F.greatest(F.size(tokens) - (n - 1), F.lit(0)))
    return F.transform(starts, lambda first, i: F.xxhash64(first, *[F.get(tokens, i + k) for k in range(1, n)]))
