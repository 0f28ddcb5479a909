"""Passages of benchmark items inside training documents, copied or edited.

Where a document holds two word pairs of an item at about the same distance as
in the item, the words around them are aligned with it by Smith-Waterman; the
score, as a share of a full copy's, decides.  All pairs of an item take part,
however common, so it does not matter which words an edit destroyed.  Documents
stay where they are: the items travel to them, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from starmart.llm.tables import text_chunks, written

MIN_ITEM_WORDS = 3
# With a third of its words replaced or left out, an item of so many words keeps two pairs, a shorter one only one.
TWO_PAIR_WORDS = 7
MIN_SCORE = 0.5
BLOCK_CHARS = 20_000_000
ALIGNED_CELLS = 20_000
ITEMS_AT_ONCE = 2_000
CANDIDATES_AT_ONCE = 20_000
# Lower-cases A-Z and turns ASCII punctuation and control characters into blanks.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def plain_words(text: str) -> list[bytes]:
    return text.encode().translate(WORD_BYTES).split()


def word_pairs(words: np.ndarray) -> np.ndarray:
    """Each word number with the next one as a long, negative if either is."""
    return (words[:-1].astype(np.int64) << 32) | words[1:]


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``size`` successive numbers from each start."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def alignment_scores(passages: list[np.ndarray], items: list[np.ndarray]) -> np.ndarray:
    """The best local alignment of each passage with its item, as a share of
    the item's score against itself.  Equal words add 2, others and gaps take
    1.  All pairs advance together, one item word at a time; a gap inside a row
    is the running maximum of what a cell to the left carries over."""
    wide, deep = max(map(len, passages)), max(map(len, items))
    across = np.full((len(passages), wide), -1, np.int32)
    down = np.full((len(items), deep), -2, np.int32)
    for i, (passage, item) in enumerate(zip(passages, items)):
        across[i, : len(passage)] = passage
        down[i, : len(item)] = item
    steps = np.arange(wide + 1, dtype=np.int32)
    row = np.zeros((len(passages), wide + 1), np.int32)
    best = np.zeros(len(passages), np.int32)
    for j in range(deep):
        new = np.maximum(row - 1, 0)
        new[:, 1:] = np.maximum(new[:, 1:], row[:, :-1] + np.where(across == down[:, j, None], 2, -1))
        row = np.maximum.accumulate(new + steps, axis=1) - steps
        best = np.maximum(best, row.max(axis=1))
    return best / (2 * np.array([len(item) for item in items]))


class Items:
    """A block of benchmark items with an index from word pair to (item, offset)."""

    def __init__(self, keys: list, texts: list[str]):
        self.keys = keys
        self.vocabulary: dict[bytes, int] = {}
        self.words = [np.array([self.vocabulary.setdefault(w, len(self.vocabulary)) for w in plain_words(text)], np.int32) for text in texts]
        self.lengths = np.array([len(words) for words in self.words], np.int64)
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.flat = np.concatenate([*self.words, np.empty(0, np.int32)]).astype(np.int64)
        self.parts = []
        for first in range(0, len(texts), ITEMS_AT_ONCE):
            found = [(number, words) for number, words in enumerate(self.words[first : first + ITEMS_AT_ONCE], first) if len(words) >= MIN_ITEM_WORDS]
            if found:
                pairs = np.concatenate([word_pairs(words) for _, words in found])
                items = np.concatenate([np.full(len(words) - 1, number) for number, words in found])
                offsets = np.concatenate([np.arange(len(words) - 1) for _, words in found])
                order = np.argsort(pairs)
                self.parts.append((pairs[order], items[order], offsets[order]))

    def numbered(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The texts' words as numbers, -1 if no item has them, and where each text begins."""
        words = [[self.vocabulary.get(w, -1) for w in plain_words(text)] for text in texts]
        bounds = np.concatenate(([0], np.cumsum([len(w) for w in words]))).astype(np.int64)
        return np.fromiter((w for own in words for w in own), np.int32, bounds[-1]), bounds

    def shared_words(self, words: np.ndarray, first: np.ndarray, end: np.ndarray, item: np.ndarray) -> np.ndarray:
        """How many words of each item occur in its stretch."""
        rows, size = np.arange(len(item)) * len(self.vocabulary), end - first
        near = words[ranges(first, size)]
        held = np.sort((np.repeat(rows, size) + near)[near >= 0])
        own = np.repeat(rows, self.lengths[item]) + self.flat[ranges(self.begins[item], self.lengths[item])]
        found = held[np.minimum(np.searchsorted(held, own), len(held) - 1)] == own
        return np.bincount(np.repeat(np.arange(len(item)), self.lengths[item]), found, len(item))

    def passages(self, words: np.ndarray, bounds: np.ndarray, min_score: float) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, first word, end) of the stretches worth aligning.

        A pair found says where the item would begin.  These beginnings fall
        into bands that overlap by half, so two near ones share a band.  The
        stretch has room for as many inserted words as the item has.

        An alignment of m equal words, p of them right after another, has at
        least m - p - 1 breaks, so it scores m + p + 1 at most.  Stretches that
        cannot reach ``min_score`` by this bound are left out."""
        pairs = word_pairs(words)
        text_of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        at = np.flatnonzero((pairs >= 0) & (text_of[1:] == text_of[:-1]))
        for known, items, offsets in self.parts:
            low = np.searchsorted(known, pairs[at])
            n = np.searchsorted(known, pairs[at], "right") - low
            place = ranges(low, n)
            where, item = np.repeat(at, n), items[place]
            # Counted from one item length before the first word, so no band is negative.
            longest = self.lengths[items].max()
            band = (where - offsets[place] + longest) // (self.lengths[item] // 4 + 1) + 1
            bands = len(words) + longest + 2
            group = np.sort((text_of[where] * len(self.words) + item) * bands + band)
            found, hits = np.unique(np.concatenate((group, group - 1)), return_counts=True)
            item = found // bands % len(self.words)
            enough = hits >= np.where(self.lengths[item] < TWO_PAIR_WORDS, 1, 2)
            found, item = found[enough], item[enough]
            text, length = found // bands // len(self.words), self.lengths[item]
            half = length // 4 + 1
            start = (found % bands - 1) * half - longest
            first = np.maximum(start - length, bounds[text])
            end = np.minimum(start + 2 * half + 2 * length, bounds[text + 1])
            # Inserted and missing words shift a copy's pairs by less than five bands.
            near = np.searchsorted(group, found + 6, "right") - np.searchsorted(group, found - 5)
            for i in range(0, len(item), CANDIDATES_AT_ONCE):
                some = slice(i, i + CANDIDATES_AT_ONCE)
                most = self.shared_words(words, first[some], end[some], item[some]) + near[some] + 1
                kept = i + np.flatnonzero(most >= 2 * min_score * length[some])
                yield from zip(text[kept].tolist(), item[kept].tolist(), first[kept].tolist(), end[kept].tolist())


def benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """(key, item, score): every document holding a passage of an item whose
    alignment reaches ``min_score`` of a full copy's, with the best score.

    Words of a copy may be replaced, left out or added; one with new words
    between nearly all of its own can be missed.  Null and empty texts match
    nothing, nor do items of fewer than three words.  A repeated document or item gives one row.  Other columns are not
    read; an empty table on either side gives an empty result.  The benchmark
    is handled in blocks of at most about ``BLOCK_CHARS`` characters, each one
    pass over the documents, so no task holds more of it than a block."""
    spark = documents.sparkSession
    items = benchmark.select(F.col(item).alias("item"), F.coalesce(F.col(item_text), F.lit("")).alias("text")).distinct()
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    kinds = documents.schema[key].dataType.simpleString(), benchmark.schema[item].dataType.simpleString()
    texts = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    matches = None
    for block in range(blocks):
        chosen = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow().to_pydict()
        shared = spark.sparkContext.broadcast(chosen)
        item_type = to_arrow_type(benchmark.schema[item].dataType)

        def match(batches: Iterator[pa.RecordBatch], shared=shared, item_type=item_type) -> Iterator[pa.RecordBatch]:
            index = Items(shared.value["item"], shared.value["text"])
            for batch, parts in text_chunks(batches, "text"):
                words, bounds = index.numbered(parts)
                # Items of about the same length are aligned together.
                found = sorted(index.passages(words, bounds, min_score), key=lambda passage: index.lengths[passage[1]])
                best: dict[tuple[int, int], float] = {}
                step = max(1, ALIGNED_CELLS // max((end - first for _, _, first, end in found), default=1))
                for i in range(0, len(found), step):
                    some = found[i : i + step]
                    scores = alignment_scores([words[first:end] for _, _, first, end in some], [index.words[number] for _, number, _, _ in some])
                    for (row, number, _, _), score in zip(some, scores.tolist()):
                        best[row, number] = max(score, best.get((row, number), 0.0))
                kept = [(row, number, score) for (row, number), score in best.items() if score >= min_score]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("key").take(pa.array([k[0] for k in kept], pa.int64())),
                        pa.array([index.keys[k[1]] for k in kept], item_type),
                        pa.array([k[2] for k in kept], pa.float64()),
                    ],
                    names=["key", "item", "score"],
                )

        part = texts.mapInArrow(match, f"key {kinds[0]}, item {kinds[1]}, score double")
        matches = part if matches is None else matches.unionByName(part)
    return written(matches, "benchmark-matches").groupBy(F.col("key").alias(key), F.col("item").alias(item)).agg(F.max("score").alias("score"))
