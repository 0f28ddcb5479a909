"""The language of a text, from character language models.

Each language of the labelled documents gets an interpolated modified
Kneser-Ney model over four characters.  A text belongs to the language whose
model needs the fewest bits per character.  Letters are read as one of 63
symbols and everything between words as one blank, so four of them fit in 24
bits: a model holds at most 2**24 sorted keys, however large the corpus, while
its counts cover every labelled document.

A tenth of the labelled documents is kept out of the models.  On them, how far
the best language leads is turned into the probability that it is right, and
the bits per character that texts of each language need give the limit beyond
which a text is marked as unlike the language found for it."""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import record_batch, text_chunks, written

ORDER = 4
SYMBOL_BITS = 6
UNKNOWN = "und"
KEPT_OUT = 10  # one labelled document in so many calibrates
LEAD_STEPS = 40
FOREIGN_QUANTILE = 0.999


# --- characters ------------------------------------------------------------------


@functools.cache
def symbol_table() -> np.ndarray:
    """The symbol of every codepoint: 0 for what is no letter, 1 to 26 for a to
    z in either case, and one of 37 others for further letters, by codepoint."""
    table = np.zeros(sys.maxunicode + 1, np.uint8)
    for c in range(sys.maxunicode + 1):
        if (char := chr(c)).isalpha():
            low = ord(char.lower()[0])
            table[c] = low - ord("a") + 1 if ord("a") <= low <= ord("z") else 27 + low * 40503 % 65521 % 37
    return table


def letter_keys(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For every letter, and the blank after each word, the key of it and the
    three symbols before it; and where each text's keys begin and end.

    A text begins after a blank; blanks in a row count once."""
    joined = "\0".join(texts) + "\0"
    symbols = symbol_table()[np.frombuffer(joined.encode("utf-32-le"), np.uint32)]
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    kept = (symbols > 0) | (np.concatenate(([0], symbols[:-1])) > 0)
    bounds = np.concatenate(([0], np.cumsum(kept)[text_ends - 1]))
    padded = np.concatenate((np.zeros(ORDER - 1, np.int32), symbols[kept].astype(np.int32)))
    n = len(padded) - ORDER + 1
    # What precedes a text is masked: its first letters follow blanks only.
    place = np.arange(n) - np.repeat(bounds[:-1], np.diff(bounds))
    keys = np.zeros(n, np.int32)
    for back in range(ORDER):
        keys |= np.where(place >= back, padded[ORDER - 1 - back : len(padded) - back], 0) << (SYMBOL_BITS * back)
    return keys, bounds


# --- models ------------------------------------------------------------------------


def discounts(counts: np.ndarray) -> np.ndarray:
    """The amounts taken from counts of 1, 2 and 3 or more (0 first)."""
    n = np.bincount(np.minimum(counts, 5), minlength=6)[1:5].astype(float)
    if not n.all():
        return np.array([0, 0.5, 0.75, 1.0])
    y = n[0] / (n[0] + 2 * n[1])
    return np.array([0, *np.clip([1 - 2 * y * n[1] / n[0], 2 - 3 * y * n[2] / n[1], 3 - 4 * y * n[3] / n[2]], 0.1, [0.95, 1.9, 2.9])])


def estimate(keys: np.ndarray, counts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Interpolated modified Kneser-Ney probabilities from the distinct keys of
    the full order and their counts.

    Per order, from 1: sorted keys, their log probabilities, sorted contexts and
    the log of the share each leaves to the order below.  Below the full order a
    key counts once for every different symbol before it."""
    orders = [(keys, counts)]
    for order in range(ORDER - 1, 0, -1):
        orders.append(np.unique(orders[-1][0] & ((1 << SYMBOL_BITS * order) - 1), return_counts=True))
    found, lower_keys, lower = [], np.zeros(1, np.int32), np.full(1, 1 / (1 << SYMBOL_BITS))
    for order, (keys, counts) in enumerate(reversed(orders), 1):
        taken = discounts(counts)[np.minimum(counts, 3)]
        contexts, place = np.unique(keys >> SYMBOL_BITS, return_inverse=True)
        total = np.bincount(place, counts)
        share = np.bincount(place, taken) / total
        below = lower[np.searchsorted(lower_keys, keys & ((1 << SYMBOL_BITS * (order - 1)) - 1))] if order > 1 else lower[0]
        chance = (counts - taken) / total[place] + share[place] * below
        found.append((keys, np.log2(chance), contexts, np.log2(share)))
        lower_keys, lower = keys, chance
    return found


def look_up(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in sorted ``keys`` and whether each is there."""
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return place, keys[place] == wanted


def log_chance(model: list[tuple[np.ndarray, ...]], wanted: np.ndarray, order: int = ORDER) -> np.ndarray:
    """Log2 probability of each key's last symbol after the others."""
    if order == 0:
        return np.full(len(wanted), -float(SYMBOL_BITS))
    keys, chances, contexts, shares = model[order - 1]
    place, known = look_up(keys, wanted)
    result = chances[place]
    rest = wanted[~known]
    context, seen = look_up(contexts, rest >> SYMBOL_BITS)
    below = log_chance(model, rest & ((1 << SYMBOL_BITS * (order - 1)) - 1), order - 1) if len(rest) else rest
    result[~known] = np.where(seen, shares[context], 0) + below
    return result


@dataclass
class LanguageModels:
    """Models of several languages with one sorted key array: ``bits`` holds
    what each key costs in every language, keys of the others included."""

    languages: list[str]
    models: list[list[tuple[np.ndarray, ...]]]

    def __post_init__(self):
        self.keys = functools.reduce(np.union1d, (m[-1][0] for m in self.models))
        self.bits = self.cost(self.keys)

    def cost(self, keys: np.ndarray) -> np.ndarray:
        return np.stack([-log_chance(m, keys) for m in self.models], axis=1).astype(np.float32)

    def bits_per_letter(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(texts x languages) mean bits per symbol, and each text's number of symbols."""
        keys, bounds = letter_keys(texts)
        place, known = look_up(self.keys, keys)
        new, again = np.unique(keys[~known], return_inverse=True)
        place[~known] = len(self.keys) + again
        costs = np.concatenate((self.bits, self.cost(new))) if len(new) else self.bits
        sizes = np.diff(bounds)
        total = np.zeros((len(texts), len(self.languages)))
        if len(keys):
            for i in range(len(self.languages)):
                total[sizes > 0, i] = np.add.reduceat(costs[place, i], bounds[:-1][sizes > 0], dtype=np.float64)
        return total / np.maximum(sizes, 1)[:, None], sizes


# --- over tables ---------------------------------------------------------------------


def key_counts(documents: DataFrame) -> DataFrame:
    """(lang, key, n) over ``text`` of all rows, counted within tasks first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch, texts in text_chunks(batches, "text"):
            by_language: dict[str, list[str]] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), texts):
                by_language.setdefault(lang, []).append(text)
            for lang, own in by_language.items():
                new, n = np.unique(letter_keys(own)[0], return_counts=True)
                keys, old = counts.get(lang, (np.empty(0, np.int32), np.empty(0, np.int64)))
                merged, place = np.unique(np.concatenate((keys, new)), return_inverse=True)
                counts[lang] = merged, np.bincount(place, np.concatenate((old, n)), len(merged)).astype(np.int64)
        for lang, (keys, n) in counts.items():
            yield record_batch({"lang": [lang] * len(keys), "key": keys, "n": n}, {"lang": pa.string(), "key": pa.int32(), "n": pa.int64()})

    counted = documents.select("lang", "text").mapInArrow(run, "lang string, key int, n long")
    return counted.groupBy("lang", "key").agg(F.sum("n").alias("n"))


def fit(counts: DataFrame) -> LanguageModels | None:
    """One model per language, each estimated by a task of its own; None without counts."""

    def run(table: pa.Table) -> pa.Table:
        keys, n = table.column("key").to_numpy(), table.column("n").to_numpy()
        order = np.argsort(keys)
        rows = [
            {"lang": table.column("lang")[0].as_py(), "level": level, "keys": arrays[0].astype("<i4").tobytes(), "chances": arrays[1].tobytes(), "contexts": arrays[2].astype("<i4").tobytes(), "shares": arrays[3].tobytes()}
            for level, arrays in enumerate(estimate(keys[order], n[order]))
        ]
        return pa.Table.from_pylist(rows, fitted)

    fitted = pa.schema([("lang", pa.string()), ("level", pa.int32()), *((c, pa.binary()) for c in ("keys", "chances", "contexts", "shares"))])
    rows = counts.groupBy("lang").applyInArrow(run, "lang string, level int, keys binary, chances binary, contexts binary, shares binary")
    models: dict[str, list] = {}
    for row in sorted(rows.collect(), key=lambda r: (r.lang, r.level)):
        arrays = (np.frombuffer(d, k) for d, k in ((row["keys"], "<i4"), (row.chances, float), (row.contexts, "<i4"), (row.shares, float)))
        models.setdefault(row.lang, []).append(tuple(arrays))
    return LanguageModels(list(models), list(models.values())) if models else None


def best_language(documents: DataFrame, models: LanguageModels, keep: list[str]) -> DataFrame:
    """``keep`` columns, the cheapest language ``lang_pred`` (``und`` without
    letters), its bits per letter ``bits``, and ``lead``: the bits that the next
    language needs beyond it for the whole text."""
    shared = documents.sparkSession.sparkContext.broadcast(models)
    rows = documents.select(*keep, F.col("text"))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value
        for batch, texts in text_chunks(batches, "text"):
            bits, sizes = models.bits_per_letter(texts)
            best = bits.argmin(axis=1)
            cheapest = np.sort(bits, axis=1)
            lead = (cheapest[:, 1] - cheapest[:, 0]) * sizes if len(models.languages) > 1 else np.zeros(len(texts))
            found = {
                "lang_pred": [models.languages[i] if n else UNKNOWN for i, n in zip(best, sizes)],
                "bits": cheapest[:, 0],
                "lead": lead,
            }
            columns = {c: batch.column(c) for c in batch.schema.names[:-1]} | found
            yield record_batch(columns, {"lang_pred": pa.string(), "bits": pa.float64(), "lead": pa.float64()})

    return rows.mapInArrow(run, f"{kinds}, lang_pred string, bits double, lead double")


def lead_step(lead: Column | str) -> Column:
    """A lead's step on a logarithmic scale."""
    return F.least(F.floor(4 * F.log2(1 + F.col(lead))), F.lit(LEAD_STEPS - 1)).cast("int")


def calibrate(judged: DataFrame) -> tuple[list[float], DataFrame]:
    """From labelled documents kept out of the models: the share of right
    answers per step of the lead, made non-decreasing, and each language's
    limit of bits per letter."""
    right = F.sum((F.col("lang") == F.col("lang_pred")).cast("long"))
    steps = {r.step: (r.right, r.n) for r in judged.groupBy(lead_step("lead").alias("step")).agg(right.alias("right"), F.count("*").alias("n")).collect()}
    pools: list[list[float]] = []
    for step in range(LEAD_STEPS):
        if step not in steps and pools:
            pools[-1][2] += 1
            continue
        # Half a right answer is assumed per step, so rare steps stay uncertain.
        right_here, n = steps.get(step, (0, 0))
        pools.append([right_here + 0.5, n + 1, 1])
        while len(pools) > 1 and pools[-2][0] / pools[-2][1] >= pools[-1][0] / pools[-1][1]:
            last = pools.pop()
            pools[-1] = [x + y for x, y in zip(pools[-1], last)]
    scores = [right_ / n for right_, n, steps_ in pools for _ in range(int(steps_))]
    limits = judged.filter(F.col("lang") == F.col("lang_pred")).groupBy("lang_pred").agg(F.percentile_approx("bits", FOREIGN_QUANTILE, 10000).alias("limit"))
    return scores, limits


def identify_languages(documents: DataFrame, learn: Column, key: str = "doc_id") -> DataFrame:
    """Per document of (``key``, text, lang): ``lang_pred``, ``score`` (0 to 1, the
    probability that it is right), ``bits`` per letter and ``foreign``, whether
    that is more than texts of the language need.

    The models learn from rows for which ``learn`` holds and ``lang`` is given;
    a prediction reads the text alone.  A text without letters (null and empty
    ones too) is ``und`` with score 0, and so is every text if there is nothing
    to learn from.  Ties go to the language first in the alphabet; repeated rows
    are judged alike; other columns are not read."""
    rows = documents.select(F.col(key).alias("_key"), "text", F.col("lang").cast("string").alias("lang"), F.coalesce(learn, F.lit(False)).alias("_learn"))
    labelled = rows.filter(F.col("_learn") & F.col("lang").isNotNull())
    kept_out = F.pmod(F.xxhash64("text"), F.lit(KEPT_OUT)) == 0
    models = fit(key_counts(labelled.filter(~kept_out)))
    if models is None:
        nothing = F.lit(None).cast("double")
        return rows.select(F.col("_key").alias(key), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), nothing.alias("bits"), F.lit(False).alias("foreign"))
    judged = written(best_language(rows, models, ["_key", "lang", "_learn", kept_out.alias("_kept_out")]), "languages")
    scores, limits = calibrate(judged.filter("_learn AND _kept_out AND lang IS NOT NULL").filter(F.col("lang_pred") != UNKNOWN))
    score = F.when(F.col("lang_pred") == UNKNOWN, 0.0).otherwise(F.element_at(F.array(*map(F.lit, scores)), lead_step("lead") + 1))
    joined = judged.join(limits, "lang_pred", "left")
    foreign = F.coalesce(F.col("bits") > F.col("limit"), F.lit(False)) & (F.col("lang_pred") != UNKNOWN)
    return joined.select(F.col("_key").alias(key), "lang_pred", score.alias("score"), "bits", foreign.alias("foreign"))
