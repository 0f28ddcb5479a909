"""Which tokens of two tokenizers end together, over a whole corpus.

Every text is tokenised twice: by a byte-level BPE (A) and by a SentencePiece
model (B).  Where tokens of both end at the same byte, the text can be cut and
the two tokens are linked.  Corpus-wide link counts say which A token stands
for a B token best, which is what is needed to carry embeddings or scores from
one vocabulary to the other.

The two token rows are merged in lockstep: one vector holds the positions of
all documents of a batch, every step advances whichever side ends first, and
finished documents leave the vector.  Long documents enter as several
stretches, cut where both sides are seen to end, so a step always serves many
of them."""

from __future__ import annotations

import functools
import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import record_batch, split, text_chunks, written

# How byte-level BPE splits text before merging.
PIECE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLANK_MARK = "▁"
STRETCH_BYTES = 256
PROBED_TOKENS = 16


# --- the two tokenizers --------------------------------------------------------


@dataclass
class Vocabulary:
    """The bytes of every token id, with their lengths and decimal ids as text."""

    tokens: list[bytes]

    def __post_init__(self):
        self.lengths = np.array([len(t) for t in self.tokens], np.int64)
        digits = [str(i) for i in range(len(self.tokens))]
        width = len(digits[-1])
        # One row per id: its digits, then a comma.
        self.digits = np.frombuffer("".join(f"{d},".ljust(width + 1, "\0") for d in digits).encode(), np.uint8).reshape(-1, width + 1)
        self.n_digits = np.array([len(d) for d in digits], np.int64)


def byte_level_tokens(path: str) -> list[bytes]:
    """The vocabulary of a byte-level BPE file (JSON), by id, without added
    tokens.  Its merges must be listed in the order of their results' ids."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    added = {t["content"] for t in model["added_tokens"]}
    vocabulary, merges = model["model"]["vocab"], model["model"]["merges"]
    results = [vocabulary["".join(m) if isinstance(m, list) else m.replace(" ", "", 1)] for m in merges]
    if results != sorted(results):
        raise ValueError(f"{path}: merges are not in the order of their ids")
    # Bytes that print stand for themselves, the others for characters from 256 on.
    printing = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printing]
    byte_of = {chr(b): b for b in printing} | {chr(256 + i): b for i, b in enumerate(others)}
    ids = sorted((i, t) for t, i in vocabulary.items() if t not in added)
    if [i for i, _ in ids] != list(range(len(ids))):
        raise ValueError(f"{path}: ids have gaps")
    return [bytes(byte_of[c] for c in token) for _, token in ids]


def piece_tokens(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes each SentencePiece id stands for."""
    found = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        found.append(bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace(BLANK_MARK, " ").encode())
    return found


class TokenizerPair:
    """Both tokenizers with their vocabularies."""

    def __init__(self, bpe_file: str, piece_file: str):
        tokens = byte_level_tokens(bpe_file)
        ranks = {t: i for i, t in enumerate(tokens)}
        self.bpe = tiktoken.Encoding("bpe", pat_str=PIECE_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        self.a, self.b = Vocabulary(tokens), Vocabulary(piece_tokens(self.pieces))

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """Ids of both for a blank and ``text``; none if either loses bytes."""
        if not text:
            return [], []
        spaced = " " + text
        a, b = self.bpe.encode_ordinary(spaced), self.pieces.encode(text, num_threads=1)
        data = spaced.encode()
        if b"".join(map(self.a.tokens.__getitem__, a)) != data or b"".join(map(self.b.tokens.__getitem__, b)) != data:
            return [], []
        return a, b


@functools.cache
def tokenizer_pair(bpe_file: str, piece_file: str) -> TokenizerPair:
    """One pair for all tasks of a Python worker."""
    return TokenizerPair(bpe_file, piece_file)


# --- merging ends ----------------------------------------------------------------


def stretch_ends(ends_a: np.ndarray, ends_b: np.ndarray, document_ends: np.ndarray) -> np.ndarray:
    """Offsets at which stretches end: every document's end and, about every
    ``STRETCH_BYTES`` bytes, an end of A that is found to be one of B."""
    targets = np.arange(STRETCH_BYTES, ends_a[-1], STRETCH_BYTES)
    near = np.searchsorted(ends_a, targets)[:, None] + np.arange(PROBED_TOKENS)
    near = ends_a[np.minimum(near, len(ends_a) - 1)]
    shared = ends_b[np.minimum(np.searchsorted(ends_b, near), len(ends_b) - 1)] == near
    found = near[np.arange(len(near)), shared.argmax(axis=1)][shared.any(axis=1)]
    return np.union1d(found, document_ends)


def shared_ends(ends_a: np.ndarray, ends_b: np.ndarray, document_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the A tokens and of the B tokens that end together, paired.

    Ends are ascending offsets over all documents of a batch; both sides reach
    every document's end."""
    cut_a, cut_b = np.zeros(len(ends_a), bool), np.zeros(len(ends_b), bool)
    if len(ends_a):
        last = stretch_ends(ends_a, ends_b, document_ends)
        before = np.concatenate(([0], last[:-1]))
        a, b = np.searchsorted(ends_a, before, "right"), np.searchsorted(ends_b, before, "right")
        while len(last):
            end_a, end_b = ends_a[a], ends_b[b]
            together = end_a == end_b
            cut_a[a[together]] = True
            cut_b[b[together]] = True
            a, b = a + (end_a <= end_b), b + (end_b <= end_a)
            going = ~together | (end_a < last)
            if not going.all():
                a, b, last = a[going], b[going], last[going]
    return np.flatnonzero(cut_a), np.flatnonzero(cut_b)


def described_groups(pair: TokenizerPair, a: np.ndarray, b: np.ndarray, links_a: np.ndarray, links_b: np.ndarray) -> tuple[bytes, np.ndarray]:
    """All groups as ``a1,a2|b1;a3|b2,b3;`` and, for every link, where its group ends in that text."""
    group_a, group_b = np.diff(links_a, prepend=-1), np.diff(links_b, prepend=-1)
    groups = np.arange(len(links_a))
    place_a = np.arange(len(a)) + np.repeat(links_b + 1 - group_b, group_a)
    place_b = np.arange(len(b)) + np.repeat(links_a + 1, group_b)
    width = max(pair.a.digits.shape[1], pair.b.digits.shape[1])
    rows, sizes = np.zeros((len(a) + len(b), width), np.uint8), np.empty(len(a) + len(b), np.int64)
    for vocabulary, ids, place, links, mark in ((pair.a, a, place_a, links_a, "|"), (pair.b, b, place_b, links_b, ";")):
        rows[place, : vocabulary.digits.shape[1]] = vocabulary.digits[ids]
        sizes[place] = vocabulary.n_digits[ids] + 1
        rows[place[links], sizes[place[links]] - 1] = ord(mark)
    ends = np.cumsum(sizes)
    return rows[np.arange(width) < sizes[:, None]].tobytes(), ends[place_b[links_b[groups]]]


@dataclass
class Alignment:
    """The tokens of a batch of texts and the links between them; each
    ``*_bounds`` array says where a document's share begins and ends."""

    a: np.ndarray
    b: np.ndarray
    links_a: np.ndarray
    links_b: np.ndarray
    a_bounds: np.ndarray
    b_bounds: np.ndarray
    link_bounds: np.ndarray


def align(texts: list[str], pair: TokenizerPair) -> Alignment:
    """Tokenise the texts with both tokenizers and link the tokens that end together."""
    encoded = [pair.encode(t) for t in texts]
    a_bounds, b_bounds = (np.cumsum([0, *(len(e[side]) for e in encoded)]) for side in (0, 1))
    a, b = (np.fromiter((i for e in encoded for i in e[side]), np.int64) for side in (0, 1))
    ends_a, ends_b = np.cumsum(pair.a.lengths[a]), np.cumsum(pair.b.lengths[b])
    full = a_bounds[1:][np.diff(a_bounds) > 0]
    links_a, links_b = shared_ends(ends_a, ends_b, ends_a[full - 1])
    return Alignment(a, b, links_a, links_b, a_bounds, b_bounds, np.searchsorted(links_a, a_bounds))


# --- over tables -------------------------------------------------------------------


def aligned_tokens(documents: DataFrame, bpe_file: str, piece_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document the ids of both tokenizers (``a_ids``, ``b_ids``) and the
    positions of the tokens that end together (``a_links``, ``b_links``), all as
    little-endian unsigned 32-bit integers.

    Texts are read with a blank before them.  A null or empty text, and one of
    which a tokenizer loses bytes, has no tokens.  Every row is aligned by
    itself, whatever its key; other columns are not read."""
    kind = documents.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(bpe_file, piece_file)
        for batch, texts in text_chunks(batches, "text"):
            found = align(texts, pair)
            first_a, first_b = (np.repeat(x[:-1], np.diff(found.link_bounds)) for x in (found.a_bounds, found.b_bounds))
            columns = {
                "a_ids": split(found.a, found.a_bounds, "<u4"),
                "b_ids": split(found.b, found.b_bounds, "<u4"),
                "a_links": split(found.links_a - first_a, found.link_bounds, "<u4"),
                "b_links": split(found.links_b - first_b, found.link_bounds, "<u4"),
            }
            yield record_batch({"key": batch.column("key"), **columns}, dict.fromkeys(columns, pa.binary()))

    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    aligned = rows.mapInArrow(run, f"key {kind}, a_ids binary, b_ids binary, a_links binary, b_links binary")
    return aligned.withColumnRenamed("key", key)


def link_digests(documents: DataFrame, bpe_file: str, piece_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its numbers of tokens, groups and links, a digest of the
    groups, and ``pairs``: the linked ids as 64-bit integers (A id times the
    size of B's vocabulary, plus B id).  Odd texts as in :func:`aligned_tokens`."""
    kind = documents.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(bpe_file, piece_file)
        for batch, texts in text_chunks(batches, "text"):
            found = align(texts, pair)
            described, ends = described_groups(pair, found.a, found.b, found.links_a, found.links_b)
            ends = np.concatenate(([0], ends))[found.link_bounds].tolist()
            n_links = np.diff(found.link_bounds)
            linked = found.a[found.links_a] * len(pair.b.tokens) + found.b[found.links_b]
            columns = {
                "n_a": np.diff(found.a_bounds),
                "n_b": np.diff(found.b_bounds),
                "n_groups": n_links,
                "n_links": n_links,
                "groups_sha256": [hashlib.sha256(described[x : y - 1]).hexdigest() if y > x else "" for x, y in zip(ends, ends[1:])],
                "pairs": split(linked, found.link_bounds, "<i8"),
            }
            types = dict.fromkeys(columns, pa.int64()) | {"groups_sha256": pa.string(), "pairs": pa.binary()}
            yield record_batch({"key": batch.column("key"), **columns}, types)

    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary"
    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)


def pair_counts(digests: DataFrame) -> DataFrame:
    """(pair, n): how many links of all documents hold each id pair.

    Of two tokens that end together the shorter ends the longer, so there are
    fewer pairs than both vocabularies have bytes, however large the corpus."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            new, n = np.unique(np.frombuffer(b"".join(batch.column("pairs").to_pylist()), "<i8"), return_counts=True)
            merged, place = np.unique(np.concatenate((pairs, new)), return_inverse=True)
            counts = np.bincount(place, np.concatenate((counts, n)), len(merged)).astype(np.int64)
            pairs = merged
        yield record_batch({"pair": pairs, "n": counts}, {"pair": pa.int64(), "n": pa.int64()})

    return digests.select("pairs").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def token_links(documents: DataFrame, bpe_file: str, piece_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """:func:`link_digests` with two more figures per document instead of its
    pairs: ``n_best``, the links whose pair is the most frequent one of its B id
    in the whole corpus (ties included), and ``count_sum``, the sum of the
    corpus-wide counts of its links.  An empty table gives no rows."""
    spark = documents.sparkSession
    digests = written(link_digests(documents, bpe_file, piece_file, key, text), "token-links")
    n_b = len(tokenizer_pair(bpe_file, piece_file).b.tokens)
    # Bounded by the vocabularies, not by the corpus: see pair_counts.
    totals = pair_counts(digests).orderBy("pair").toArrow()
    pairs, counts = (totals.column(c).to_numpy() for c in ("pair", "n"))
    highest = np.zeros(n_b, np.int64)
    np.maximum.at(highest, pairs % n_b, counts)
    shared = spark.sparkContext.broadcast((pairs, counts, counts == highest[pairs % n_b]))
    names = [key, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = shared.value
        for batch in batches:
            own = [np.searchsorted(pairs, np.frombuffer(x, "<i8")) for x in batch.column("pairs").to_pylist()]
            found = {"n_best": [int(best[x].sum()) for x in own], "count_sum": [int(counts[x].sum()) for x in own]}
            columns = {c: batch.column(c) for c in batch.schema.names} | found
            yield record_batch({c: columns[c] for c in names}, dict.fromkeys(found, pa.int64()))

    kind = digests.schema[key].dataType.simpleString()
    numbers = ", ".join(f"{c} long" for c in names[1:-1])
    return digests.mapInArrow(run, f"`{key}` {kind}, {numbers}, groups_sha256 string")
