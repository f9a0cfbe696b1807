"""Keep or drop documents by rules whose reliability is learned from the corpus itself.

Each rule looks at one trait of a text and votes keep (1), reject (-1) or abstains (0).  No rule
is trusted outright: expectation-maximisation over the vote patterns of the whole corpus
estimates how often good and bad documents draw each vote, and a document is kept when its
posterior probability of being good is at least one half.  Only the counts of distinct vote
patterns, at most 3 to the power of the number of rules, ever reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .text import WHITESPACE_RUN, count_chars, ngram_hashes, words

REPEAT_WINDOW = 5
# Letters, perhaps with an apostrophe or hyphen inside and one closing mark, between whitespace.
# The possessive ``*+`` never backtracks, so a word with any number of hyphens takes no stack.
PLAIN_WORD = r"(?<![^\x20\x09-\x0D])\p{L}+(?:['-]\p{L}+)*+[.,;:!?]?(?![^\x20\x09-\x0D])"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20


def _vote(value: Column, keep: Column, reject: Column) -> Column:
    return F.when(value.isNull(), 0).when(reject, -1).when(keep, 1).otherwise(0)


def rule_votes() -> dict[str, Column]:
    """The rules, as votes over the columns of ``measure``."""
    n = F.nullif(F.col("n_words"), F.lit(0))
    length, symbols, plain = F.col("word_chars") / n, F.col("n_symbols") / n, F.col("n_plain_words") / n
    capitals = F.col("n_capitals") / F.nullif(F.col("word_chars"), F.lit(0))
    marks, stops = F.col("n_marks") / n, F.col("n_stops") / n
    return {
        "word_length": _vote(length, length.between(3.0, 9.0), (length < 2.5) | (length > 12.0)),
        "symbols": _vote(symbols, symbols < 0.02, symbols > 0.1),
        "plain_words": _vote(plain, plain > 0.9, plain < 0.7),
        "capitals": _vote(capitals, capitals < 0.1, capitals > 0.3),
        "exclamations": _vote(marks, marks < 0.05, marks > 0.2),
        "repeated_lines": _vote(F.col("n_dup_lines"), F.col("n_dup_lines") == 0,
                                F.col("n_dup_lines") * 5 > F.col("n_lines")),
        "sentences": _vote(stops, stops.between(0.02, 0.3), stops > 0.5),
    }


def _sorted_if_repeating(hashes: Column) -> Column:
    """Window hashes with their places, sorted by hash; null when no hash occurs twice.

    Only a text that repeats itself pays for the sort, and never more than n log n.
    """
    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), ordered)


def measure(text: Column, docs: DataFrame) -> DataFrame:
    """``docs`` plus the traits of ``text`` that the rules read; a null text measures like an empty one."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.regexp_replace(line, WHITESPACE_RUN, "")) > 0)
    df = docs.withColumns({"_text": F.coalesce(text, F.lit(""))})
    marked = F.regexp_replace("_text", r"[^#*$%&|<>A-Z!?.]+", "")
    df = df.withColumns({"_marks": marked, "_words": words(F.col("_text")), "_lines": F.coalesce(lines, F.array().cast("array<string>"))})
    df = df.withColumns({"_hashes": ngram_hashes(F.col("_words"), REPEAT_WINDOW)})
    df = df.withColumns({"_ordered": _sorted_if_repeating(F.col("_hashes"))})
    same = F.filter("_ordered", lambda x, i: (x["h"] == F.get("_ordered", i + 1)["h"])
                    | ((i > 0) & (x["h"] == F.get("_ordered", F.greatest(i - 1, F.lit(0)))["h"])))
    df = df.withColumns({"_repeats": F.sort_array(F.transform(same, lambda x: x["at"]))})
    # Each repeated window adds its words up to the start of the next one.
    new_words = F.transform("_repeats", lambda at, i: F.least(
        F.lit(REPEAT_WINDOW), F.get("_repeats", i + 1) - at).cast("long"))
    return df.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": count_chars(F.col("_marks"), "#*$%&|<>").cast("long"),
        "n_capitals": count_chars(F.col("_marks"), "A-Z").cast("long"),
        "n_marks": count_chars(F.col("_marks"), "!?").cast("long"),
        "n_stops": count_chars(F.col("_marks"), ".").cast("long"),
        "n_plain_words": F.regexp_count("_text", F.lit(PLAIN_WORD)).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.coalesce(F.aggregate(new_words, F.lit(0).cast("long"), lambda a, b: a + b),
                                     F.lit(0).cast("long")),
    }).drop("_text", "_marks", "_words", "_lines", "_hashes", "_ordered", "_repeats")


def fit_rules(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 100) -> tuple[float, list[dict[int, float]]]:
    """Estimate rule accuracies by expectation-maximisation.

    ``patterns`` are distinct vote tuples with their counts.  Returns the prior log-odds of a good
    document and, per rule, the log-odds each vote adds.  Documents with two or more votes against
    them start as bad; abstaining says nothing about a document.
    """
    if not patterns:
        return 0.0, []
    n_rules = len(patterns[0][0])
    good = [1 / (1 + math.exp(4.0 * (sum(v < 0 for v in votes) - 1.5))) for votes, _ in patterns]
    prior, weights = 0.0, [{} for _ in range(n_rules)]
    for _ in range(rounds):
        n_good = sum(g * n for g, (_, n) in zip(good, patterns))
        n_all = sum(n for _, n in patterns)
        prior = math.log((n_good + 1) / (n_all - n_good + 1))
        for k in range(n_rules):
            # Smoothing holds a rule that never speaks, or never errs, to finite odds.
            tally = {(vote, is_good): 1.0 for vote in (1, -1) for is_good in (True, False)}
            for g, (votes, n) in zip(good, patterns):
                if votes[k]:
                    tally[votes[k], True] += g * n
                    tally[votes[k], False] += (1 - g) * n
            keep_good = tally[1, True] / (tally[1, True] + tally[-1, True])
            keep_bad = tally[1, False] / (tally[1, False] + tally[-1, False])
            # A keep vote never counts against a document, nor a reject vote for it.
            weights[k] = {1: max(0.0, math.log(keep_good / keep_bad)),
                          -1: min(0.0, math.log((1 - keep_good) / (1 - keep_bad)))}
        fresh = [1 / (1 + math.exp(-max(-500.0, min(500.0, prior + sum(
            weights[k].get(v, 0.0) for k, v in enumerate(votes)))))) for votes, _ in patterns]
        moved = max(abs(a - b) for a, b in zip(good, fresh))
        good = fresh
        if moved < 1e-6:
            break
    return prior, weights


def judge(measured: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``quality`` (posterior probability) and ``kept`` to measured rows."""
    rules = rule_votes()
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    # Documents that fail outright have their verdict; the rules learn from the others.
    counts = measured.filter(~failed).groupBy(*[vote.cast("int").alias(name) for name, vote in rules.items()]).count().collect()
    prior, weights = fit_rules(sorted((tuple(row[name] for name in rules), row["count"]) for row in counts))
    odds = F.lit(prior)
    for vote, weight in zip(rules.values(), weights):
        odds += F.when(vote == 1, weight[1]).when(vote == -1, weight[-1]).otherwise(0.0)
    return (measured.withColumn("base_failed", failed)
            .withColumn("quality", 1 / (1 + F.exp(-odds)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)))


def score_quality(docs: DataFrame) -> DataFrame:
    """Measures and verdict per document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  One row per input row,
    repeated rows included.  Null and empty texts have no words and fail.  An empty table gives
    an empty result.
    """
    return judge(cut_lineage(measure(F.col("text"), docs.select("doc_id", "text")).drop("text")))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``score_quality`` keeps, with their columns unchanged."""
    # Written once with the text: a filter on computed columns would compute them again.
    measured = cut_lineage(measure(F.col("doc.text"), docs.select(F.struct("*").alias("doc"))))
    return judge(measured).filter("kept").select("doc.*")
