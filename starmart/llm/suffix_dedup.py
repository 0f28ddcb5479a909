"""Removal of long byte strings that occur earlier in the corpus.

The suffixes of all texts are ordered only as deep as the threshold, most
significant digits first: runs of suffixes by a digit of half the threshold,
those still tied by everything up to it.  Groups that stay equal are exactly
the repeated strings; what lies behind the threshold is never compared."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from starmart.llm.repeated_windows import WindowRule, cut_repeats
from starmart.llm.window_hashes import RollingHash, scrambled

MIN_BYTES = 100
BYTE_SYMBOLS = scrambled(np.arange(1, 257, dtype=np.uint64))


def text_bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode(), np.uint8)


def drop_repeated_bytes(documents: DataFrame, key: str = "doc_id", text: str = "text", min_bytes: int = MIN_BYTES) -> DataFrame:
    """(key, n_bytes, n_removed, n_spans, kept): each text's UTF-8 bytes
    without those covered by a string of ``min_bytes`` bytes that also starts
    earlier, in a document with a smaller key or before in the same one.

    ``kept`` is binary, since a cut can fall inside a character.  Strings never
    span documents and are judged on the input.  Null and empty texts give no
    bytes; rows of equal key and text count as one document and get the same
    result; rows of equal key and different text are ordered by a checksum.
    Other columns are not read; an empty table gives an empty result."""
    digit = min_bytes // 2

    def values(_: np.ndarray, hashes: RollingHash) -> np.ndarray:
        return hashes.windows(digit)

    def cut(body: str, covered: np.ndarray) -> tuple:
        spans = int(np.count_nonzero(covered[1:] & ~covered[:-1])) + int(covered[:1].sum())
        return len(covered), int(covered.sum()), spans, text_bytes(body)[~covered].tobytes()

    rule = WindowRule(min_bytes, 0, min_bytes - digit + 1, 0, digit, True, lambda body: BYTE_SYMBOLS[text_bytes(body)], values)
    return cut_repeats(documents, rule, cut, "n_bytes long, n_removed long, n_spans long, kept binary", key, text)
