"""Near-duplicate texts by SimHash fingerprints, searched with multi-index hashing.

Two fingerprints that differ in at most ``max_bits`` bits differ in at most
``max_bits // segments`` bits in one of their segments.  So every fingerprint
is stored once per segment, every fingerprint asks for the whole Hamming ball
of that radius around its own segment value, and the matches' complete
distances are checked.  Work grows with the number of distinct fingerprints.

All these tables grow with the documents, so every join is a merge join: a
broadcast of millions of short rows would pass whole through the driver."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import written
from starmart.operators.grouping import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
SEGMENTS = 2
HASH_SEED = 42
# Lower-cases A-Z; every other byte stays.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of a text's word shingles: a bit is set if
    it is set in more than half of the shingles' hashes.  A text of fewer
    words is one shingle; a text without words has fingerprint 0."""
    words = text.encode().translate(LOWER).split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    shingles = iter(shingles)
    total, ones = 0, np.zeros(64, np.int64)
    while part := [xxhash.xxh64_intdigest(s, HASH_SEED) for s in itertools.islice(shingles, 50_000)]:
        bits = np.unpackbits(np.array(part, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
        total += len(part)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(key, fingerprint) of every row; null text counts as empty."""
    kind = documents.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py() or "", shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], names=[key, "fingerprint"])

    return documents.select(key, text).mapInArrow(run, f"{key} {kind}, fingerprint long")


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS, segments: int = SEGMENTS) -> DataFrame:
    """Pairs (src, dst) of the distinct values in ``prints.fingerprint`` that
    differ in 1 to ``max_bits`` bits, each once with src < dst."""
    width = 64 // segments
    ball = [sum(1 << b for b in flips) for r in range(max_bits // segments + 1) for flips in itertools.combinations(range(width), r)]
    value = [F.shiftrightunsigned("fingerprint", s * width).bitwiseAND(F.lit((1 << width) - 1)) for s in range(segments)]
    keys = F.inline(F.array(*[F.struct(F.lit(s).alias("segment"), v.alias("value")) for s, v in enumerate(value)]))
    stored = prints.select(F.col("fingerprint").alias("dst"), keys)
    asked = (
        prints.select(F.col("fingerprint").alias("src"), keys)
        .select("src", "segment", "value", F.explode(F.lit(ball).cast("array<bigint>")).alias("flip"))
        .select("src", "segment", F.col("value").bitwiseXOR(F.col("flip")).alias("value"))
    )
    near = (F.col("src") < F.col("dst")) & (F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_bits)
    return asked.join(stored.hint("merge"), ["segment", "value"]).filter(near).select("src", "dst").distinct()


def near_duplicates(
    documents: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row per document: its key, its fingerprint (16 hex digits) and
    ``component_id``, the smallest key of all documents it reaches over links
    of at most ``max_bits`` differing bits.

    Copies share a fingerprint, so a group of copies is one node however
    large it is.  Rows with a null key are grouped too; a component without
    any key has a null id.  Repeated rows stay repeated; other columns are
    not looked at; an empty table gives an empty result."""
    printed = written(fingerprints(documents, key, text, shingle_words), "fingerprints")
    nodes = printed.groupBy("fingerprint").agg(F.min(key).alias("smallest"))
    pairs = close_pairs(nodes.select("fingerprint"), max_bits)
    links = pairs.unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    labels = connected_components(links)
    labelled = nodes.join(labels.withColumnRenamed("node", "fingerprint").hint("merge"), "fingerprint", "left")
    named = labelled.withColumn("label", F.coalesce("label", "fingerprint"))
    smallest = named.groupBy("label").agg(F.min("smallest").alias("component_id"))
    components = named.join(smallest.hint("merge"), "label").select("fingerprint", "component_id")
    return printed.join(components.hint("merge"), "fingerprint").select(
        key, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
