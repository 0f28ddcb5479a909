"""Byte-level BPE encoding and decoding with a given rank file.

Splitting text into pieces follows the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

without running a regular expression.  Every codepoint is looked up in a class
array (letter, number, white space, other).  Its transition function is then
either constant (it opens a piece) or the identity (it continues the open
one).  Composing such functions keeps the last constant one, which is
associative, so a running maximum over the opening positions is the prefix
scan of all transitions.  Distinct pieces are merged by rank together and cached."""

from __future__ import annotations

import base64
import functools
import hashlib
import heapq
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import text_chunks

OTHER, LETTER, NUMBER, SPACE, EDGE = range(5)
# Codepoints with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
CACHED_PIECES = 400_000
LONG_PIECE = 100


@functools.cache
def class_table() -> np.ndarray:
    """The class of every codepoint, by its Unicode general category."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)), np.uint8, sys.maxunicode + 1)
    table[WHITE_SPACE] = SPACE
    return table


def piece_starts(text: str, text_starts: np.ndarray) -> np.ndarray:
    """Positions at which pieces begin in ``text``, the concatenation of
    several texts beginning at ``text_starts``; no piece spans two texts."""
    if not text:
        return np.empty(0, np.int64)
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    kind = class_table()[points]
    before = np.concatenate(([EDGE], kind[:-1])).astype(np.uint8)
    before[text_starts[text_starts < len(kind)]] = EDGE
    after = np.concatenate((kind[1:], [EDGE])).astype(np.uint8)
    ends = text_starts[text_starts > 0] - 1
    after[ends] = EDGE

    after_blank = np.concatenate(([False], points[:-1] == 0x20)) & (before == SPACE)
    opens = (kind != before) & ~(after_blank & (kind != SPACE))
    # The last white space before a word leaves its run: it joins the word or stands alone.
    opens |= (kind == SPACE) & (before == SPACE) & (after != SPACE) & (after != EDGE)

    # An apostrophe that opens a piece takes a contraction's letters with it.
    marks = np.flatnonzero((points == ord("'")) & opens & (after == LETTER))
    if len(marks):
        padded = np.concatenate((points, np.zeros(2, np.uint32)))
        first, second = padded[marks + 1], padded[marks + 2]
        second = np.where(np.concatenate((after, [EDGE]))[marks + 1] == EDGE, 0, second)
        one = np.isin(first, [ord(c) for c in "stmd"])
        two = np.zeros(len(marks), bool)
        for a, b in ("re", "ve", "ll"):
            two |= (first == ord(a)) & (second == ord(b))
        opens[marks[one | two] + 1] = False
        nexts = np.concatenate((marks[one] + 2, marks[two] + 3))
        opens[nexts[nexts < len(opens)]] = True

    positions = np.arange(len(points))
    opened_at = np.maximum.accumulate(np.where(opens, positions, 0))
    return positions[opened_at == positions]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from lines of base64 and number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PieceEncoder:
    """Pieces to their ids as little-endian unsigned 32-bit integers.

    Merged pieces are cached in two generations: when the younger is full it
    becomes the older one, so memory is bounded and frequent pieces stay."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {
            (left << 32) | right: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if (left := ranks.get(token[:cut])) is not None and (right := ranks.get(token[cut:])) is not None
        }
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int64)
        self.no_pair = len(ranks) + 1

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        if len(self.young) >= CACHED_PIECES:
            self.young, self.old = {}, self.young
        wanted = set(pieces).difference(self.young)
        missing = []
        for piece in wanted:
            if (found := self.old.get(piece)) is not None:
                self.young[piece] = found
            else:
                missing.append(piece)
        long = {p: np.array(merge_long(p.encode(), self.ranks), "<u4").tobytes() for p in missing if len(p) > LONG_PIECE}
        short = [p for p in missing if len(p) <= LONG_PIECE]
        self.young.update(zip(short, self.merge([p.encode() for p in short])))
        known = self.young if not long else {**self.young, **long}
        return list(map(known.__getitem__, pieces))

    def rank_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each joined pair, or ``no_pair``."""
        keys = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], self.no_pair)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """All pieces at once: each pass joins every piece's adjacent pair of
        lowest rank, leftmost first, until no piece has a pair left."""
        if not pieces:
            return []
        parts = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
        joined = np.full(len(parts), self.no_pair)
        inside = np.flatnonzero(owner[:-1] == owner[1:])
        joined[inside] = self.rank_pairs(parts[inside], parts[inside + 1])
        done_parts, done_owner = [], []
        while len(parts):
            first = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            sizes = np.diff(np.append(first, len(parts)))
            lowest = np.repeat(np.minimum.reduceat(joined, first), sizes)
            open_ = lowest < self.no_pair
            done_parts.append(parts[~open_])
            done_owner.append(owner[~open_])
            parts, owner, joined, lowest = parts[open_], owner[open_], joined[open_], lowest[open_]
            at = np.flatnonzero(joined == lowest)
            at = at[np.concatenate(([True], owner[at][1:] != owner[at][:-1]))] if len(at) else at
            parts[at] = joined[at]
            joined[at] = joined[at + 1]  # replaced below unless the piece ends here
            keep = np.ones(len(parts), bool)
            keep[at + 1] = False
            at = at - np.arange(len(at))
            parts, owner, joined = parts[keep], owner[keep], joined[keep]
            for i in (at, at - 1):
                i = i[(i >= 0) & (i < len(parts) - 1)]
                i = i[owner[i] == owner[i + 1]]
                joined[i] = self.rank_pairs(parts[i], parts[i + 1])
        order = np.argsort(np.concatenate(done_owner), kind="stable")
        data = np.concatenate(done_parts)[order].astype("<u4").tobytes()
        ends = (4 * np.cumsum(np.bincount(np.concatenate(done_owner), minlength=len(pieces)))).tolist()
        return [data[a:b] for a, b in zip([0, *ends], ends)]


@functools.cache
def piece_encoder(rank_file: str) -> PieceEncoder:
    """One encoder, with its cache, for all tasks of a Python worker."""
    return PieceEncoder(read_ranks(rank_file))


def merge_long(data: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same merges with a heap of pairs, for pieces of any length."""
    end = len(data)
    stop = list(range(1, end + 1))  # a live part at i covers data[i:stop[i]]
    left = list(range(-1, end - 1))
    heap = [(r, i, i + 2) for i in range(end - 1) if (r := ranks.get(data[i : i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, j = heapq.heappop(heap)
        middle = stop[i]
        if middle <= i or middle >= j or stop[middle] != j:
            continue  # one of the two parts has changed since
        stop[i], stop[middle] = j, 0
        if j < end:
            left[j] = i
            if (r := ranks.get(data[i : stop[j]])) is not None:
                heapq.heappush(heap, (r, i, stop[j]))
        if i and (r := ranks.get(data[left[i] : j])) is not None:
            heapq.heappush(heap, (r, left[i], j))
    ids, i = [], 0
    while i < end:
        ids.append(ranks[data[i : stop[i]]])
        i = stop[i]
    return ids


def encode_texts(texts: list[str], encoder: PieceEncoder) -> list[bytes]:
    """The ids of each text as little-endian unsigned 32-bit integers."""
    text = "".join(texts)
    text_starts = np.cumsum([0, *map(len, texts)])
    starts = piece_starts(text, text_starts[:-1])
    bounds = starts.tolist()
    found = encoder.encode_pieces([text[a:b] for a, b in zip(bounds, [*bounds[1:], len(text)])])
    firsts = np.searchsorted(starts, text_starts).tolist()
    return [b"".join(found[a:b]) for a, b in zip(firsts, firsts[1:])]


def encode(documents: DataFrame, rank_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``documents`` with a binary column ``ids``: the text's token ids as
    little-endian unsigned 32-bit integers.

    A null or empty text has no ids.  Every row is encoded by itself, so
    repeated rows and ties give equal ids; a column already named ``ids`` is
    replaced.  The rank file must be readable by every executor."""
    kept = documents.drop(ids)
    schema = kept.withColumn(ids, F.lit(b"")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(rank_file)
        for batch, texts in text_chunks(batches, text):
            found = pa.array(encode_texts(texts, encoder), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], names=[*batch.schema.names, ids])

    return kept.mapInArrow(run, schema)


def decode_ids(ids: bytes, tokens: list[bytes]) -> bytes:
    return b"".join([tokens[i] for i in np.frombuffer(ids, "<u4").tolist()])


def decode(encoded: DataFrame, rank_file: str, ids: str = "token_ids", data: str = "decoded") -> DataFrame:
    """``encoded`` with a binary column ``data``: the bytes its ids stand for;
    null ids decode to no bytes."""
    kept = encoded.drop(data)
    schema = kept.withColumn(data, F.lit(b"")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = read_ranks(rank_file)
        tokens = sorted(ranks, key=ranks.get)
        for batch in batches:
            found = pa.array([decode_ids(x or b"", tokens) for x in batch.column(ids).to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], names=[*batch.schema.names, data])

    return kept.mapInArrow(run, schema)


def encode_checked(documents: DataFrame, rank_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``documents`` with ``text`` replaced by ``ids`` (see :func:`encode`),
    ``n_tokens`` and ``decodes``, whether the ids give back the text's bytes.

    Encoding and decoding share one Python step that returns no text, so a task
    holds one worker and each text travels once.  Columns already named like the
    new ones are replaced."""
    kept = documents.drop(ids, "n_tokens", "decodes")
    others = [c for c in kept.columns if c != text]
    found = {ids: F.lit(b""), "n_tokens": F.lit(0).cast("long"), "decodes": F.lit(True)}
    schema = kept.select(*others, *(value.alias(name) for name, value in found.items())).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(rank_file)
        tokens = sorted(encoder.ranks, key=encoder.ranks.get)
        for batch, texts in text_chunks(batches, text):
            encoded = encode_texts(texts, encoder)
            columns = {
                ids: pa.array(encoded, pa.binary()),
                "n_tokens": pa.array([len(x) // 4 for x in encoded], pa.int64()),
                "decodes": pa.array([decode_ids(x, tokens) == t.encode() for x, t in zip(encoded, texts)], pa.bool_()),
            }
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), *columns.values()], names=[*others, *columns])

    return kept.select(*others, text).mapInArrow(run, schema)


def token_digests(encoded: DataFrame, rank_file: str, key: str = "doc_id", ids: str = "token_ids") -> DataFrame:
    """Per row the number of ids and SHA-256 digests of the ids and of the
    bytes decoded from them, to compare two encodings without moving them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = read_ranks(rank_file)
        tokens = sorted(ranks, key=ranks.get)
        for batch in batches:
            values = [x or b"" for x in batch.column(ids).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(key),
                    pa.array([len(x) // 4 for x in values], pa.int64()),
                    pa.array([hashlib.sha256(x).hexdigest() for x in values], pa.string()),
                    pa.array([hashlib.sha256(decode_ids(x, tokens)).hexdigest() for x in values], pa.string()),
                ],
                names=[key, "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = encoded.schema[key].dataType.simpleString()
    return encoded.select(key, ids).mapInArrow(run, f"{key} {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
