"""Quality rules combined by weak supervision.

Each rule votes that a text is good or bad, or abstains. Expectation-
maximisation over how often each combination of votes occurs estimates how each
rule votes on good and on bad texts, without labels. The posterior probability
of being good replaces the demand that every rule must pass.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.sources.storage import materialise
from casebook.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"
PUNCTUATION = r"[!-/:-@\[-`{-~]"
WINDOW_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
GOOD, BAD, ABSTAIN = 1, -1, 0

#: Rules as (statistic, good up to, bad from) over the ratios of ``ratios``; between the two a rule abstains.
RULES = {
    "symbols": (0.02, 0.2),
    "repeated_words": (0.05, 0.3),
    "repeated_lines": (0.1, 0.3),
    "capitals": (0.2, 0.4),
    "punctuation": (0.06, 0.1),
    "word_length_error": (2.0, 4.0),
}
#: Words are about this long in ordinary prose.
USUAL_WORD_LENGTH = 5.5


def split_words(text: Column) -> Column:
    """The words of a text, parted by ASCII white space; none for NULL and blank texts."""
    trimmed = F.regexp_replace(F.coalesce(text, F.lit("")), f"^{SPACE}+|{SPACE}+$", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"{SPACE}+"))


def _removed(text: Column, pattern: str) -> Column:
    return (F.char_length(text) - F.char_length(F.regexp_replace(text, pattern, ""))).cast("long")


def text_counts(docs: DataFrame) -> DataFrame:
    """doc_id with counts over the whole text; NULL counts as empty."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"(?!{SPACE})[\\s\\S]"))
    counted = docs.select(
        "doc_id", split_words(F.col("text")).alias("words"), lines.alias("lines"), _removed(text, SYMBOLS).alias("n_symbols"),
        (F.char_length(text) - _removed(text, f"{SPACE}+")).alias("word_chars"), _removed(text, "[A-Z]").alias("capitals"),
        _removed(text, PUNCTUATION).alias("punctuation"))
    n = F.size("words")
    windows = F.when(n >= WINDOW_WORDS, F.transform(
        F.sequence(F.lit(1), n - WINDOW_WORDS + 1), lambda i: F.xxhash64(F.slice("words", i, WINDOW_WORDS))))
    counted = counted.select("*", n.cast("long").alias("n_words"), windows.alias("windows"),
                             (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"))
    # Only texts with a repeated window sort theirs, to find all places of the repeated ones.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    counted = counted.withColumn("sorted", F.when(repeats, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))))
    again = lambda k, h: F.coalesce(F.get("sorted", k)["hash"] == h, F.lit(False))
    counted = counted.withColumn("starts", F.sort_array(F.transform(
        F.filter("sorted", lambda w, k: again(k - 1, w["hash"]) | again(k + 1, w["hash"])), lambda w: w["at"])))
    # A repeated window covers its words up to where the next one starts.
    covered = F.aggregate(
        F.transform("starts", lambda at, k: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get("starts", k + 1) - at, F.lit(WINDOW_WORDS)))),
        F.lit(0), lambda total, words: total + words)
    return counted.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                          F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
                          F.size("lines").alias("n_lines"), "capitals", "punctuation")


def votes() -> dict[str, Column]:
    """Each rule's vote as a column over ``text_counts``; texts without words get no good vote on word length."""
    words = F.greatest("n_words", F.lit(1))
    ratios = {
        "symbols": F.col("n_symbols") / words, "repeated_words": F.col("n_repeat_words") / words,
        "repeated_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "capitals": F.col("capitals") / F.greatest("word_chars", F.lit(1)), "punctuation": F.col("punctuation") / F.greatest("word_chars", F.lit(1)),
        "word_length_error": F.abs(F.col("word_chars") / words - USUAL_WORD_LENGTH),
    }
    return {name: F.when(ratios[name] <= good, GOOD).when(ratios[name] >= bad, BAD).otherwise(ABSTAIN)
            for name, (good, bad) in RULES.items()}


def estimate(patterns: list[tuple[tuple[int, ...], int]], steps: int = 100) -> tuple[float, list[dict[int, float]]]:
    """Prior log-odds of a good text, and per rule the log-odds that each vote adds.

    ``patterns`` are combinations of votes with how often each occurs, at most
    three to the number of rules. At first a rule is taken to fire on half of the
    bad texts and on one good text in 200, as bad texts break some rules and pass
    the others.
    """
    rules = len(patterns[0][0]) if patterns else 0
    prior, weights = math.log(4), [{GOOD: 0.3, BAD: math.log(0.005 / 0.5), ABSTAIN: 0.0} for _ in range(rules)]
    for _ in range(steps if patterns else 0):
        good = [1 / (1 + math.exp(-max(-500, min(500, prior + sum(w[v] for w, v in zip(weights, p, strict=True)))))) for p, _ in patterns]
        in_good = 1 + sum(g * n for g, (_, n) in zip(good, patterns, strict=True))
        in_bad = 1 + sum((1 - g) * n for g, (_, n) in zip(good, patterns, strict=True))
        prior = math.log(in_good / in_bad)
        for r in range(rules):
            for vote in weights[r]:
                # One imagined text per vote, mostly where the vote is right, keeps estimates finite and the classes apart.
                a = sum(g * n for g, (p, n) in zip(good, patterns, strict=True) if p[r] == vote) + (0.8 if vote == GOOD else 0.2)
                b = sum((1 - g) * n for g, (p, n) in zip(good, patterns, strict=True) if p[r] == vote) + (0.8 if vote == BAD else 0.2)
                weights[r][vote] = math.log(a / in_good) - math.log(b / in_bad)
    return prior, weights


def judge(docs: DataFrame) -> DataFrame:
    """doc_id, the counts, base_failed, the posterior quality (0 to 1) and kept, for every row of ``docs`` (doc_id, text).

    A text of fewer than 20 words, or with more than 30% of its words in
    repeated windows, fails whatever the rules say. NULL and empty texts fail.
    Repeated rows are judged alike; other columns are ignored.
    """
    counts = materialise(text_counts(docs).withColumns({f"vote_{name}": vote for name, vote in votes().items()}))
    names = [f"vote_{name}" for name in RULES]
    patterns = [(tuple(r[v] for v in names), r["n"]) for r in counts.groupBy(*names).agg(F.count("*").alias("n")).collect()]
    prior, weights = estimate(sorted(patterns))
    log_odds = F.lit(prior)
    for name, added in zip(names, weights, strict=False):
        log_odds += F.when(F.col(name) == GOOD, added[GOOD]).when(F.col(name) == BAD, added[BAD]).otherwise(added[ABSTAIN])
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return counts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (1 / (1 + F.exp(-log_odds))).alias("quality")
                         ).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The counts, the quality and the verdict of every document."""
    return judge(read_table(spark, folder, "documents"))
