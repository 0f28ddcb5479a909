"""Phrases of two to four words that stand together more often than their parts
suggest, per language.

Words get ids by falling frequency, so the most frequent pairs lie in the first
tiles of the matrix of word ids.  Well-filled tiles are counted in a dense
array addressed by the two ids; pairs of the other tiles are sorted and counted
as coordinates.  Frequent pairs then get ids of their own in the same way, and
a pair followed by a word is again a pair of ids: so triples and quadruples are
counted by the same code.

A phrase is as rare as its rarest part, so only words and phrases that are
frequent enough take part in the next step.  The ``RANKED`` most frequent ones
travel to the tasks with their ids.  All others keep their hash as id, and a
filter of fixed size tells which hashes can be frequent; what it lets through
by mistake is dropped by its count.  Nothing sent to all tasks grows with the
corpus."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.tables import record_batch, split, text_chunks, written

UNKNOWN = "und"
LONGEST = 4
RANKED = 1 << 17
TILE = 1 << 10
FILLED_TILE = TILE * TILE // 16
FILTER_BITS = 1 << 25
HASHED = 1 << 62  # set in every hash, so ids below it are ranks
BREAK = b"."
BLOCK = 1_000_000
COUNTED_WORDS = 300_000
ROW_WORDS = 500
ROWS_AT_ONCE = 50_000

# Capitals in lower case, tabs as blanks, and every mark that ends a piece as BREAK.
CLEANED = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\x0b\x0c\r",
    b"abcdefghijklmnopqrstuvwxyz " + BREAK * 9,
)


def split_words(texts: list[str]) -> list[bytes]:
    """The words of all texts, with BREAK between pieces and texts."""
    return BREAK.join(t.encode() for t in texts).translate(CLEANED).replace(BREAK, b" . ").split()


def by_language(batch: pa.RecordBatch, texts: list[str]) -> dict[str, list[str]]:
    found: dict[str, list[str]] = {}
    for lang, text in zip(batch.column("lang").to_pylist(), texts):
        found.setdefault(lang, []).append(text)
    return found


def in_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in parts that are small to hand over."""
    return (batch.slice(first, ROWS_AT_ONCE) for first in range(0, len(batch), ROWS_AT_ONCE))


# --- ids by frequency ---------------------------------------------------------------


def pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of each ordered pair of keys, with ``HASHED`` set."""
    x = left.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + right.view(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x ^ (x >> np.uint64(31))).view(np.int64) & (HASHED - 1)) | HASHED


@dataclass
class FrequentKeys:
    """Ids of frequent words or phrases: the place in ``ranked`` (keys by falling
    frequency) or, beyond it, the key itself; -1 for what is surely not frequent."""

    ranked: np.ndarray
    filter: np.ndarray

    def __post_init__(self):
        self.order = np.argsort(self.ranked)
        self.sorted = self.ranked[self.order]

    def ids(self, keys: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.sorted, keys)
        at[at == len(self.sorted)] = 0
        known = self.sorted[at] == keys if len(self.sorted) else np.zeros(len(keys), bool)
        found = np.full(len(keys), -1)
        found[known] = self.order[at[known]]
        rest = np.flatnonzero(~known)
        bit = keys[rest] % FILTER_BITS
        rest = rest[(self.filter[bit >> 3] >> (bit & 7)) & 1 == 1]
        found[rest] = keys[rest]
        return found

    def keys(self, ids: np.ndarray) -> np.ndarray:
        found = ids.copy()
        low = ids < RANKED
        found[low] = self.ranked[ids[low]]
        return found


def by_frequency(rows: DataFrame, ranked: int, *columns: str) -> tuple[pa.Table, np.ndarray]:
    """``columns`` of the most frequent rows of (key, n, ...), at most ``ranked``,
    in falling order, and the filter of all other keys."""
    step = F.floor(8 * F.log2("n"))
    lowest, size = 1 << 10, 0
    for row in sorted(rows.groupBy(step.alias("step")).count().collect(), reverse=True):
        if (size := size + row["count"]) > ranked:
            break
        lowest = row.step
    top = rows.filter(step >= lowest).select("n", *columns).toArrow().sort_by([("n", "descending"), (columns[0], "ascending")])
    rest = rows.filter(step < lowest).groupBy(F.expr(f"key % {FILTER_BITS} div 8").alias("at"))
    bytes_set = rest.agg(F.expr("bit_or(shiftleft(1, cast(key % 8 as int)))").alias("bits")).toArrow()
    filled = np.zeros(FILTER_BITS // 8, np.uint8)
    filled[bytes_set.column("at").to_numpy()] = bytes_set.column("bits").to_numpy()
    return top, filled


# --- words ----------------------------------------------------------------------------


def word_counts(documents: DataFrame) -> DataFrame:
    """(lang, word, n) over all texts, counted within tasks first."""
    types = {"lang": pa.string(), "word": pa.string(), "n": pa.int64()}

    def rows(counts: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, words in counts.items():
            words.pop(BREAK, None)
            yield from in_parts(record_batch({"lang": [lang] * len(words), "word": [w.decode() for w in words], "n": list(words.values())}, types))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}
        for batch, texts in text_chunks(batches, "text"):
            for lang, own in by_language(batch, texts).items():
                counts.setdefault(lang, Counter()).update(split_words(own))
            if sum(map(len, counts.values())) > COUNTED_WORDS:
                yield from rows(counts)
                counts = {}
        yield from rows(counts)

    return documents.mapInArrow(run, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def word_key(lang: str, word: bytes) -> int:
    """The key that Spark's ``xxhash64(lang, word)`` gives, with ``HASHED`` set."""
    return (xxhash.xxh64_intdigest(word, xxhash.xxh64_intdigest(lang, 42)) & (HASHED - 1)) | HASHED


class WordIds(dict):
    """Words of one language to ids; words without a rank are not kept."""

    def __init__(self, lang: str, ranks: dict[bytes, int], frequent: FrequentKeys):
        super().__init__(ranks)
        self.lang, self.filter = lang, frequent.filter
        self[BREAK] = -1

    def __missing__(self, word: bytes) -> int:
        key = word_key(self.lang, word)
        bit = key % FILTER_BITS
        return key if self.filter[bit >> 3] >> (bit & 7) & 1 else -1


def word_runs(documents: DataFrame, words: DataFrame, ranked: int = RANKED) -> tuple[DataFrame, FrequentKeys]:
    """The corpus as ids of its frequent words, -1 wherever a phrase ends: rows
    ``ids`` of little-endian 64-bit integers, cut at the first phrase end after
    ``ROW_WORDS`` words, as readers take thousands of rows into memory at once."""
    top, filled = by_frequency(words, ranked, "key", "lang", "word")
    frequent = FrequentKeys(top.column("key").to_numpy(), filled)
    ranks: dict[str, dict[bytes, int]] = {}
    for rank, (lang, word) in enumerate(zip(top.column("lang").to_pylist(), top.column("word").to_pylist())):
        ranks.setdefault(lang, {})[word.encode()] = rank
    shared = documents.sparkSession.sparkContext.broadcast((ranks, frequent))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, frequent = shared.value
        ids_of: dict[str, WordIds] = {}
        for batch, texts in text_chunks(batches, "text"):
            for lang, own in by_language(batch, texts).items():
                if lang not in ids_of:
                    ids_of[lang] = WordIds(lang, ranks.get(lang, {}), frequent)
                tokens = split_words(own)
                ids = np.fromiter(map(ids_of[lang].__getitem__, tokens), np.int64, len(tokens))
                ids = np.append(ids[(ids >= 0) | (np.append(ids[1:], -1) >= 0)], -1)
                phrase_ends = np.flatnonzero(ids < 0) + 1
                row_ends = phrase_ends[np.searchsorted(phrase_ends, np.arange(ROW_WORDS, len(ids), ROW_WORDS))]
                yield record_batch({"ids": split(ids, np.union1d(row_ends, [0, len(ids)]), "<i8")}, {"ids": pa.binary()})

    return written(documents.mapInArrow(run, "ids binary"), "word-runs"), frequent


# --- phrases --------------------------------------------------------------------------


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of ids with their counts, in no order."""
    found = []
    ranked = (left < RANKED) & (right < RANKED)
    tiles = np.where(ranked, left // TILE * (RANKED // TILE) + right // TILE, -1)
    for tile in np.flatnonzero(np.bincount(tiles[ranked]) >= FILLED_TILE).tolist():
        inside = tiles == tile
        cells = np.bincount(left[inside] % TILE * TILE + right[inside] % TILE)
        hit = np.flatnonzero(cells)
        corner_left, corner_right = (x * TILE for x in divmod(tile, RANKED // TILE))
        found.append((corner_left + hit // TILE, corner_right + hit % TILE, cells[hit]))
        left, right, tiles = left[~inside], right[~inside], tiles[~inside]
    order = np.lexsort((right, left))
    left, right = left[order], right[order]
    first = np.flatnonzero(np.concatenate(([True], (left[1:] != left[:-1]) | (right[1:] != right[:-1])))[: len(left)])
    found.append((left[first], right[first], np.diff(np.append(first, len(left)))))
    return tuple(np.concatenate(part) for part in zip(*found))


def phrase_counts(runs: DataFrame, levels: list[FrequentKeys], min_count: int) -> DataFrame:
    """(left, right, key, n): phrases one word longer than the last of ``levels``
    (words, pairs, ...), as keys of the phrase without its last word and of that word."""
    shared = runs.sparkSession.sparkContext.broadcast(levels)
    types = dict.fromkeys(("left", "right", "key", "n"), pa.int64())
    small = {c: kind for c, kind in types.items() if c != "key"}

    def counted(words: np.ndarray) -> pa.RecordBatch:
        levels = shared.value
        ids = words
        for longer, level in enumerate(levels[1:], 1):
            whole = np.flatnonzero((ids[:-1] >= 0) & (ids[1:] >= 0))
            next_ids = np.full(max(len(ids) - 1, 0), -1)
            keys = pair_keys(levels[longer - 1].keys(ids[whole]), levels[0].keys(words[whole + longer]))
            next_ids[whole] = level.ids(keys)
            ids = next_ids
        whole = np.flatnonzero((ids[:-1] >= 0) & (ids[1:] >= 0))
        left, right, n = count_pairs(ids[whole], words[whole + len(levels)])
        return record_batch({"left": left, "right": right, "n": n}, small)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for ids in (x for batch in batches for x in batch.column("ids")):
            held.append(np.frombuffer(ids.as_buffer(), "<i8"))
            if (size := size + len(held[-1])) > BLOCK:
                yield from in_parts(counted(np.concatenate(held)))
                held, size = [], 0
        if held:
            yield from in_parts(counted(np.concatenate(held)))

    def with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = shared.value
        for batch in batches:
            left, right = levels[-1].keys(batch.column("left").to_numpy()), levels[0].keys(batch.column("right").to_numpy())
            yield record_batch({"left": left, "right": right, "key": pair_keys(left, right), "n": batch.column("n")}, types)

    # Ranks are shuffled, not keys: most are small numbers, which compress well.
    counts = runs.mapInArrow(run, "left long, right long, n long").groupBy("left", "right").agg(F.sum("n").alias("n"))
    return counts.filter(F.col("n") >= min_count).mapInArrow(with_keys, "left long, right long, key long, n long")


def frequent_phrases(documents: DataFrame, min_count: int, ranked: int = RANKED) -> tuple[DataFrame, DataFrame]:
    """(lang, words, a) of every word and phrase up to ``LONGEST`` words that
    occurs ``min_count`` times, and (lang, n) with the words of each language."""
    counts = written(word_counts(documents), "word-counts")
    key = F.xxhash64("lang", "word").bitwiseAND(F.lit(HASHED - 1)).bitwiseOR(F.lit(HASHED))
    words = counts.filter(F.col("n") >= min_count).withColumn("key", key)
    runs, frequent = word_runs(documents, words, ranked)
    levels, last = [frequent], words.select("key", "lang", F.array("word").alias("words"), "n")
    phrases = [last]
    for length in range(2, LONGEST + 1):
        longer = written(phrase_counts(runs, levels, min_count), f"phrases-{length}")
        starts = last.select(F.col("key").alias("left"), "lang", "words")
        ends = words.select(F.col("key").alias("right"), "word")
        named = longer.join(starts, "left").join(ends, "right")
        last = written(named.select("key", "lang", F.concat("words", F.array("word")).alias("words"), "n"), f"named-{length}")
        phrases.append(last)
        if length < LONGEST:
            top, filled = by_frequency(longer, ranked, "key")
            levels.append(FrequentKeys(top.column("key").to_numpy(), filled))
    every = phrases[0]
    for more in phrases[1:]:
        every = every.unionByName(more)
    return every.select("lang", "words", F.col("n").alias("a")), counts.groupBy("lang").agg(F.sum("n").alias("n"))


def phrase(words: str, start: int | str = 1, size: str | None = None):
    """Some words of the array column ``words`` joined by blanks."""
    return F.expr(f"array_join(slice({words}, {start}, {size or f'size({words})'}), ' ')")


def scored(phrases: DataFrame) -> DataFrame:
    """Phrases of two or more words with their weakest cut: ``l`` and ``r`` count
    its two parts, and ``score`` is 2,000,000 a / (l + r), rounded down."""
    parts = phrases.select("lang", phrase("words").alias("part"), F.col("a").alias("count"))
    cuts = phrases.filter(F.size("words") > 1).withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.withColumns({"first": phrase("words", 1, "k"), "rest": phrase("words", "k + 1")})
    for side, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(parts.select("lang", F.col("part").alias(side), F.col("count").alias(count)), ["lang", side])
    score = F.expr("cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r)")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "words", "a").agg(weakest).select("lang", "words", "a", "cut.l", "cut.r", "cut.score")


def mostly_inside_longer(phrases: DataFrame, share: int) -> DataFrame:
    """(lang, words) of phrases of which at least ``share`` percent of all
    occurrences could lie within one longer phrase."""
    longer = phrases.filter(F.size("words") > 2).select("lang", "words", F.col("a").alias("longer"))
    spans = F.expr("""flatten(transform(sequence(2, size(words) - 1),
        m -> transform(sequence(1, size(words) - m + 1), i -> slice(words, i, m))))""")
    inner = longer.select("lang", F.explode(spans).alias("words"), "longer").groupBy("lang", "words").agg(F.max("longer").alias("longer"))
    enough = F.expr(f"cast(longer as decimal(20,0)) * 100 >= cast(a as decimal(20,0)) * {share}")
    return phrases.join(inner, ["lang", "words"]).filter(enough).select("lang", "words")


def collocations(
    documents: DataFrame,
    min_count: int = 30,
    top: int = 2000,
    inside_share: int = 80,
    ranked: int = RANKED,
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of every language by score: (lang, rank, phrase, a, l, r, n, score).

    Words are lower-cased (A to Z) and cut at blanks and tabs; phrases do not
    cross punctuation, line ends or texts.  ``a`` counts the phrase, ``l`` and
    ``r`` the parts of its weakest cut, ``n`` all words of the language.  Phrases
    found ``min_count`` times count; those that mostly stand inside a longer one
    (``inside_share`` percent) are left out.  Ties go to the more frequent phrase,
    then to the first in byte order.  ``ranked``, at most ``RANKED``, says how many
    words and phrases get small ids; the result does not depend on it.  A null language is ``und``; null and empty
    texts have no words; repeated rows count each time; an empty table gives no rows."""
    rows = documents.select(F.coalesce(F.col(lang), F.lit(UNKNOWN)).alias("lang"), F.col(text).alias("text"))
    phrases, totals = frequent_phrases(rows, min_count, ranked)
    best = scored(phrases).join(mostly_inside_longer(phrases, inside_share), ["lang", "words"], "left_anti")
    best = best.withColumn("phrase", phrase("words"))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # First within slices of a language, so that no task sorts a whole one.
    slices = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = best.withColumn("_place", F.row_number().over(slices)).filter(F.col("_place") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).filter(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
