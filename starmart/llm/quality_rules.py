"""Document quality from rules that vote, without labels.

Each rule votes that a document is good (1) or bad (-1), or abstains (0).
Expectation-maximisation over the observed vote patterns estimates how often
each rule votes each way on good and on bad documents; a document is kept if
its posterior probability of being good is high enough, so no single rule
decides alone.  Signals, votes and posteriors are built-in column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import written

BLANKS = " \t\n\x0b\x0c\r"
WINDOW = 3
MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
KEEP_ABOVE = 0.5
VOTES = (-1, 0, 1)
EM_PASSES = 50


def text_signals(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row the counts the rules look at (long): n_words; word_chars, code
    points in words; n_symbols, characters of ``#*$%&|<>``; n_lines and
    n_dup_lines, lines holding a word and those of them equal to an earlier
    one; n_repeat_words, words in 3-word windows found more than once;
    n_capitals; n_marks, exclamation and question marks.

    A null text counts as empty.  Windows are compared by 64-bit hash inside
    one document; only documents that repeat a window sort their windows, so
    a text of any length takes n log n steps."""
    body = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.trim(body, F.lit(BLANKS))
    no_words = F.array().cast("array<string>")
    split = documents.select(
        F.col(key), body.alias("body"), F.when(trimmed == "", no_words).otherwise(F.split(trimmed, r"[ \t-\r]+")).alias("words")
    )

    def count_of(characters: str) -> Column:
        return F.length(F.regexp_replace("body", f"[^{characters}]+", "")).cast("long")

    windows = F.greatest(F.size("words") - (WINDOW - 1), F.lit(0))
    first, second, third = (F.slice("words", i, windows) for i in (1, 2, 3))
    counted = split.select(
        key,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        count_of("#*$%&|<>").alias("n_symbols"),
        count_of("A-ZÀ-ÖØ-Þ").alias("n_capitals"),
        count_of("!?").alias("n_marks"),
        F.filter(F.split("body", "\n"), lambda line: F.trim(line, F.lit(BLANKS)) != "").alias("lines"),
        F.zip_with(F.zip_with(first, second, lambda a, b: F.xxhash64(a, b)), third, lambda h, c: F.xxhash64(h, c)).alias("hashes"),
    )
    in_order = F.array_sort(F.transform("hashes", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    placed = counted.withColumn("placed", F.when(F.size(F.array_distinct("hashes")) < F.size("hashes"), in_order))
    neighbours = F.zip_with(
        F.slice("placed", 1, F.size("placed") - 1),
        F.slice("placed", 2, F.size("placed") - 1),
        lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"])),
    )
    starts = F.array_sort(F.array_distinct(F.flatten(F.filter(neighbours, lambda pair: pair.isNotNull()))))
    repeated = placed.withColumn("starts", F.when(F.col("placed").isNotNull(), starts))
    steps = F.zip_with(
        F.slice("starts", 1, F.size("starts") - 1), F.slice("starts", 2, F.size("starts") - 1), lambda a, b: F.least(b - a, F.lit(WINDOW))
    )
    covered = F.when(F.col("starts").isNotNull(), F.aggregate(steps, F.lit(WINDOW), lambda total, step: total + step))
    return repeated.select(
        key,
        "n_words",
        "word_chars",
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        "n_capitals",
        "n_marks",
    )


def _vote(bad: Column, good: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def rule_votes() -> dict[str, Column]:
    """The rules, over the columns of ``text_signals``."""
    words, chars, lines = F.col("n_words"), F.col("word_chars"), F.col("n_lines")
    return {
        "symbols_per_character": _vote(100 * F.col("n_symbols") > 5 * chars, 1000 * F.col("n_symbols") < 2 * chars),
        "symbols_per_word": _vote(100 * F.col("n_symbols") > 20 * words, 100 * F.col("n_symbols") < words),
        "capitals": _vote(100 * F.col("n_capitals") > 30 * chars, 100 * F.col("n_capitals") < 10 * chars),
        "marks": _vote(100 * F.col("n_marks") > 20 * words, 100 * F.col("n_marks") < 5 * words),
        "word_length": _vote((chars < 2 * words) | (chars > 14 * words), (chars > 3 * words) & (chars < 10 * words)),
        "repeated_words": _vote(100 * F.col("n_repeat_words") > 30 * words, 100 * F.col("n_repeat_words") < 10 * words),
        "repeated_lines": _vote(100 * F.col("n_dup_lines") > 30 * lines, 100 * F.col("n_dup_lines") < 10 * lines),
    }


def fit_rules(patterns: dict[tuple[int, ...], int]) -> tuple[float, list[dict[int, float]]]:
    """The log-odds of a good document and, per rule, what each vote adds.

    ``patterns`` counts the documents of every combination of votes, at most
    3 to the power of the number of rules, however many documents there are.
    A first guess calls a document bad if a rule does."""
    total = sum(patterns.values())
    if not total:
        return 0.0, []
    rules = range(len(next(iter(patterns))))
    good = {votes: 0.1 if -1 in votes else 0.9 for votes in patterns}
    for _ in range(EM_PASSES):
        n_good = sum(n * good[v] for v, n in patterns.items())
        prior = math.log((n_good + 1) / (total - n_good + 1))
        weights = []
        for rule in rules:
            added = {}
            for vote in VOTES:
                chosen = [(n, good[v]) for v, n in patterns.items() if v[rule] == vote]
                among_good = (sum(n * g for n, g in chosen) + 1) / (n_good + len(VOTES))
                among_bad = (sum(n * (1 - g) for n, g in chosen) + 1) / (total - n_good + len(VOTES))
                # A rule may turn out useless, but never speaks against its own vote.
                added[vote] = vote * max(0.0, vote * math.log(among_good / among_bad)) if vote else 0.0
            weights.append(added)
        odds = {v: prior + sum(weights[r][v[r]] for r in rules) for v in patterns}
        good = {v: 1 / (1 + math.exp(-max(-500.0, min(500.0, x)))) for v, x in odds.items()}
    return prior, weights


def judge_quality(documents: DataFrame, key: str = "doc_id", text: str = "text", keep_above: float = KEEP_ABOVE) -> DataFrame:
    """One row per document with its signals, ``base_failed`` (under 50
    words, or over half of them in repeated windows), ``quality``, the
    posterior probability that it is good, and ``kept``.

    Null and empty texts fail the base test.  Repeated rows are judged alike
    and stay repeated; only ``key`` and ``text`` are read, so other columns
    cannot clash; an empty table gives an empty result."""
    n_words, repeated = F.col("n_words"), F.col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (100 * repeated > 100 * MAX_REPEATED_SHARE * n_words)
    signals = written(text_signals(documents, key, text).withColumn("base_failed", base_failed), "text-signals")
    rules = rule_votes()
    names = list(rules)
    votes = signals.filter(~F.col("base_failed")).select(*[vote.alias(name) for name, vote in rules.items()])
    patterns = {tuple(row[name] for name in names): row["count"] for row in votes.groupBy(*names).count().collect()}
    prior, weights = fit_rules(patterns)
    odds = F.lit(prior)
    for vote, added in zip(rules.values(), weights):
        odds = odds + F.when(vote == -1, added[-1]).when(vote == 1, added[1]).otherwise(added[0])
    return signals.withColumn("quality", 1 / (1 + F.exp(-odds))).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= keep_above))
