"""Removal of long word sequences that occur more than once, by recompression.

A round first names runs (a word and its equal neighbour become one symbol)
and then pairs (a symbol of the left half of the alphabet and a following one
of the right half).  A name is a hash of what it stands for and a symbol's
half is a bit of it, so all tasks name alike without exchanging a dictionary,
and equal sequences get equal symbols except close to their ends.  Every
window of words takes the symbol of smallest name in its interior as its high
mark; windows that share a mark and the words around it reveal long repeats,
which are verified over their full length."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from starmart.llm.repeated_windows import WindowRule, cut_repeats
from starmart.llm.window_hashes import RollingHash, scrambled

MIN_WORDS = 35
# How many words before and after a symbol's first word can change its name or place.
BEFORE, AFTER = 5, 7
NOT_A_START = np.uint64(2**64 - 1)
BYTE_SYMBOLS = scrambled(np.arange(257, 513, dtype=np.uint64))


def word_symbols(text: str) -> np.ndarray:
    """One 64-bit number per word, equal for equal words."""
    data = np.frombuffer(text.encode(), np.uint8)
    inside = np.concatenate(([False], ~((data == 0x20) | ((data >= 0x09) & (data <= 0x0D))), [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return RollingHash(BYTE_SYMBOLS[data]).stretches(edges[::2], edges[1::2])


def named_symbols(words: np.ndarray) -> np.ndarray:
    """The name of the symbol that begins at each word after one round, and
    the largest number where none begins.

    Exactly two equal neighbours make a run; of longer runs every word stays a
    symbol, so a place inside them looks the same from everywhere."""
    n = len(words)
    same = np.concatenate(([False], words[1:] == words[:-1], [False, False]))
    second = same[:n] & ~same[1 : n + 1] & ~np.concatenate(([False], same[: n - 1]))
    starts = np.flatnonzero(~second)
    names = words[starts].copy()
    doubled = np.concatenate((second, [False]))[starts + 1]
    names[doubled] = scrambled(names[doubled] + np.uint64(1))

    left = (names >> np.uint64(17)) & np.uint64(1) == 0
    pairs = np.flatnonzero(left[:-1] & ~left[1:])
    names[pairs] = scrambled(names[pairs] * np.uint64(3) + names[pairs + 1])
    named = np.full(n, NOT_A_START)
    named[starts] = np.minimum(names, NOT_A_START - np.uint64(1))
    named[starts[pairs + 1]] = NOT_A_START
    return named


def drop_repeated_words(documents: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """(key, n_words, n_removed, kept): each text's words, joined by single
    spaces, without those covered by ``min_words`` consecutive words that occur
    anywhere else, in the same document included; no copy stays.

    Words are separated by ASCII white space and compared unchanged.  Null and
    empty texts have no words; rows of equal key and text count as one document
    and get the same result.  Other columns are not read; an empty table gives
    an empty result.  ``min_words`` must leave room for a symbol: 20 or more."""
    if min_words < BEFORE + AFTER + 8:
        raise ValueError(f"min_words must be at least {BEFORE + AFTER + 8}")

    def cut(body: str, covered: np.ndarray) -> tuple:
        words = body.encode().split()
        if removed := int(covered.sum()):
            words = [word for word, gone in zip(words, covered.tolist()) if not gone]
        return len(covered), removed, b" ".join(words).decode()

    rule = WindowRule(min_words, BEFORE, min_words - BEFORE - AFTER, BEFORE, AFTER, False, word_symbols, lambda words, _: named_symbols(words))
    return cut_repeats(documents, rule, cut, "n_words long, n_removed long, kept string", key, text)
