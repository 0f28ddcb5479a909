"""Token ids of a corpus in binary files with constant-time access by document.

A store is a folder.  Each shard holds one range of document keys:

* ``*.ids``: the ids of its documents one after another, as little-endian
  unsigned integers of 2 or 4 bytes, in ascending order of the keys;
* ``*.idx``: NumPy arrays (``.npz``) with the keys and first positions in file
  order, and a minimal perfect hash over the keys whose slots hold a
  document's place and an 8-bit fingerprint of its key.

``manifest`` (Parquet) lists the shards that belong to the store, so files of
failed or repeated tasks are never read."""

from __future__ import annotations

import functools
import io
import string
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from starmart.llm.tables import text_chunks

CACHED_WORDS = 400_000
WORD_END = "</w>"
MARKS = ".,;:!?"
SLOTS_PER_KEY = 2
MANIFEST = "shard int, file string, id_bytes int, first_key long, last_key long, n_documents long, n_ids long"


# --- minimal perfect hashing -------------------------------------------------


def mixed(keys: np.ndarray, level: int) -> np.ndarray:
    """64 well-mixed bits of each key, different for every level."""
    x = keys.astype(np.int64).view(np.uint64) + np.uint64((0x9E3779B97F4A7C15 * (level + 1)) % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def build_index(keys: np.ndarray) -> dict[str, np.ndarray]:
    """A minimal perfect hash over the distinct ``keys``.

    On each level every key left picks a bit; keys that are alone on theirs
    stay, the others go on to the next level.  A key's slot is the number of
    set bits before its own, so slots run from 0 without gaps."""
    left, first = np.unique(keys, return_index=True)
    levels, bits = [], []
    while len(left):
        size = 64 * (1 + SLOTS_PER_KEY * len(left) // 64)
        place = mixed(left, len(levels)) % np.uint64(size)
        alone = np.bincount(place.astype(np.int64), minlength=size) == 1
        bits.append(np.packbits(alone, bitorder="little").view("<u8"))
        levels.append(size)
        left = left[~alone[place.astype(np.int64)]]
    index = {"levels": np.array(levels, np.int64), "bits": np.concatenate(bits) if bits else np.empty(0, "<u8")}
    index["before"] = np.concatenate(([0], np.cumsum(np.bitwise_count(index["bits"]), dtype=np.int64)))
    first = np.sort(first)
    slots = slots_of(index, keys[first])
    place, marks = np.empty(len(slots), np.int64), np.empty(len(slots), np.uint8)
    place[slots] = first
    marks[slots] = mixed(keys[first], -1) >> np.uint64(56)
    return index | {"place": place, "marks": marks}


def slots_of(index: dict[str, np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The slot of each key, or -1 where it is surely absent."""
    slots, left, base = np.full(len(keys), -1), np.arange(len(keys)), 0
    for level, size in enumerate(index["levels"].tolist()):
        at = base + (mixed(keys[left], level) % np.uint64(size)).astype(np.int64)
        word, bit = index["bits"][at // 64], (at % 64).astype(np.uint64)
        alone = (word >> bit) & np.uint64(1) == 1
        lower = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
        slots[left[alone]] = (index["before"][at // 64] + lower)[alone]
        left, base = left[~alone], base + size
    return slots


def find(index: dict[str, np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The place of each key in file order, or -1."""
    slots = slots_of(index, keys)
    known = np.flatnonzero(slots >= 0)
    known = known[index["marks"][slots[known]] == mixed(keys[known], -1) >> np.uint64(56)]
    places = np.full(len(keys), -1)
    places[known] = index["place"][slots[known]]
    return places


# --- encoding ----------------------------------------------------------------


class WordEncoder:
    """Texts to ids with a tokenizer that drops white space and never joins
    words across it, so a text's ids are those of its words in a row.  Each
    word is encoded by the tokenizer once and kept in two generations."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.kind = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self.closes = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.closes[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(WORD_END)]] = True
        self.merges = self.merges_alone()
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def merges_alone(self) -> Tokenizer:
        """The tokenizer without the steps before merging, if those leave small
        ASCII letters as they are."""
        letters, normalizer, splitter = string.ascii_lowercase, self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        same = normalizer is None or normalizer.normalize_str(letters) == letters
        if not same or splitter is None or [part for part, _ in splitter.pre_tokenize_str(letters)] != [letters]:
            return self.tokenizer
        alone = Tokenizer(self.tokenizer.model)
        alone.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        return alone

    def encode(self, texts: list[str], end_id: int) -> list[bytes]:
        words = [split_words(t.lower() if t.isascii() and "<|" not in t else t) for t in texts]
        if len(self.young) >= CACHED_WORDS:
            self.young, self.old = {}, self.young
        self.learn(set().union(*words))
        end = np.array([end_id], self.kind).tobytes()
        return [b"".join(map(self.young.__getitem__, part)) + end for part in words]

    def learn(self, words: set[str]) -> None:
        """Make sure that ``young`` holds all ``words``."""
        missing = []
        for word in words.difference(self.young):
            if (ids := self.old.get(word)) is not None:
                self.young[word] = ids
            else:
                missing.append(word)
        # Letters and the marks after them are encoded apart, so "end." needs only "end" and ".".
        marked = [(w, stem) for w in missing if w and w[-1] in MARKS and (stem := w.rstrip(MARKS)).isalpha()]
        if marked:
            self.learn({part for word, stem in marked for part in (stem, word[len(stem) :])})
            self.young.update((word, self.young[stem] + self.young[word[len(stem) :]]) for word, stem in marked)
            missing = [w for w in missing if w not in self.young]
        letters = [w for w in missing if w.isalpha()]
        small = [w for w in letters if w.isascii() and w.islower()]
        self.young.update(self.encode_letters(small, self.merges))
        self.young.update(self.encode_letters([w for w in letters if w not in self.young], self.tokenizer))
        missing = [w for w in missing if w not in self.young]
        found = self.tokenizer.encode_batch_fast(missing, add_special_tokens=False)
        self.young.update((w, np.array(e.ids, self.kind).tobytes()) for w, e in zip(missing, found))

    def encode_letters(self, words: list[str], tokenizer: Tokenizer) -> Iterator[tuple[str, bytes]]:
        """Words of letters alone, encoded as one text and cut after the tokens
        that close a word; nothing if that does not give one cut per word."""
        ids = np.array(tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, self.kind)
        ends = (ids.itemsize * (np.flatnonzero(self.closes[ids]) + 1)).tolist()
        data = ids.tobytes()
        return zip(words, (data[a:b] for a, b in zip([0, *ends], ends))) if len(ends) == len(words) else iter(())


def split_words(text: str) -> list[str]:
    """The text cut at ASCII white space, with an empty word between two blanks."""
    for blank in "\t\n\x0b\x0c\r":
        text = text.replace(blank, " ")
    return text.split(" ")


@functools.cache
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder, with its cache, for all tasks of a Python worker."""
    return WordEncoder(tokenizer_file)


# --- writing and reading -----------------------------------------------------


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system behind a path or URI that all executors can reach."""
    return fs.FileSystem.from_uri(path)


def write_store(documents: DataFrame, tokenizer_file: str, path: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode every text, add ``end_id`` to each, and write the store at
    ``path``, a new folder on storage that all executors share.

    ``key`` holds integers.  Rows with a null key come first and cannot be
    looked up; of repeated keys the first row is found, and all rows are kept.
    Null and empty texts hold only the end id.  Other columns are not read; an
    empty table gives a store without shards."""
    spark = documents.sparkSession
    rows = documents.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    n_shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(n_shards, "key").sortWithinPartitions("key")
    open_folder(path)[0].create_dir(open_folder(path)[1], recursive=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        system, folder = open_folder(path)
        shard = TaskContext.get().partitionId()
        name = f"{shard:06d}-{uuid.uuid4().hex}"
        width, keys, sizes, out = np.dtype(encoder.kind).itemsize, [], [], None
        for batch, texts in text_chunks(batches, "text"):
            out = out or system.open_output_stream(f"{folder}/{name}.ids")
            payload = encoder.encode(texts, end_id)
            out.write(b"".join(payload))
            keys.append(batch.column("key"))
            sizes += [len(p) // width for p in payload]
        if out is None:
            return
        out.close()
        column = pa.chunked_array(keys)
        n_null = column.null_count
        known = column.drop_null().to_numpy()
        starts = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
        data = io.BytesIO()
        np.savez(data, keys=known, n_null=np.array(n_null), starts=starts, **build_index(known))
        with system.open_output_stream(f"{folder}/{name}.idx") as index:
            index.write(data.getvalue())
        ends = known[[0, -1]].tolist() if len(known) else [None, None]
        row = shard, name, width, *ends, len(sizes), int(starts[-1])
        names = ["shard", "file", "id_bytes", "first_key", "last_key", "n_documents", "n_ids"]
        kinds = [pa.int32(), pa.string(), pa.int32(), *[pa.int64()] * 4]
        yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names=names)

    ordered.mapInArrow(run, MANIFEST).write.parquet(f"{path}/manifest")


def read_shard(path: str, name: str) -> tuple[dict[str, np.ndarray], fs.FileSystem, str]:
    system, folder = open_folder(path)
    with system.open_input_stream(f"{folder}/{name}.idx") as index:
        arrays = dict(np.load(io.BytesIO(index.read())))
    return arrays, system, f"{folder}/{name}.ids"


def stored_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per document, found through each shard's index: key, start (ids of
    all documents before it), n_tokens, and the CRC-32 of its ids as
    little-endian unsigned 32-bit integers."""
    shards = spark.read.schema(MANIFEST).parquet(f"{path}/manifest")
    # One row per shard, so the running sum over all of them is small.
    before = Window.partitionBy(F.lit(0)).orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = shards.select("shard", "file", "id_bytes", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))
    n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            arrays, system, ids_file = read_shard(path, shard["file"])
            starts, kind, n_null = arrays["starts"], f"<u{shard['id_bytes']}", int(arrays["n_null"])
            distinct, copies = np.unique(arrays["keys"], return_counts=True)
            found = find(arrays, distinct)
            if (found < 0).any():
                raise ValueError(f"{shard['file']}: the index does not hold all keys")
            # A key leads to its first document; the others of that key follow it.
            nth_copy = np.arange(len(arrays["keys"])) - np.repeat(np.cumsum(copies) - copies, copies)
            places = np.concatenate((np.arange(n_null), n_null + np.repeat(found, copies) + nth_copy))
            keys = pa.concat_arrays([pa.nulls(n_null, pa.int64()), pa.array(np.repeat(distinct, copies), pa.int64())])
            with system.open_input_file(ids_file) as ids:
                for first in range(0, len(keys), 1000):
                    own = places[first : first + 1000]
                    begins, sizes = starts[own], starts[own + 1] - starts[own]
                    low, high = int(begins.min()), int((begins + sizes).max())
                    block = np.frombuffer(ids.read_at((high - low) * shard["id_bytes"], low * shard["id_bytes"]), kind).astype("<u4")
                    sums = [zlib.crc32(block[x : x + n]) for x, n in zip((begins - low).tolist(), sizes.tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [keys.slice(first, len(own)), pa.array(begins + shard["start"]), pa.array(sizes), pa.array(sums, pa.int64())],
                        names=["key", "start", "n_tokens", "ids_crc32"],
                    )

    return placed.repartition(n_tasks, "file").mapInArrow(run, "key long, start long, n_tokens long, ids_crc32 long")


class TokenStore:
    """Keyed access to a store: one index probe and one read per document."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        shards = spark.read.schema(MANIFEST).parquet(f"{path}/manifest").filter("first_key IS NOT NULL")
        self.shards = shards.orderBy("shard").collect()
        self.firsts = np.array([s["first_key"] for s in self.shards], np.int64)
        self.open_shard = functools.lru_cache(maxsize=16)(functools.partial(read_shard, path))

    def get(self, key: int) -> np.ndarray | None:
        """The ids of document ``key``, or None if the store has no such
        document.  Equal keys lie in one shard."""
        at = int(np.searchsorted(self.firsts, key, side="right")) - 1
        if at < 0:
            return None
        shard = self.shards[at]
        arrays, system, ids_file = self.open_shard(shard["file"])
        place = int(find(arrays, np.array([key], np.int64))[0])
        if place < 0 or arrays["keys"][place] != key:
            return None
        start, end = (int(x) for x in arrays["starts"][place + int(arrays["n_null"]) :][:2])
        with system.open_input_file(ids_file) as ids:
            return np.frombuffer(ids.read_at((end - start) * shard["id_bytes"], start * shard["id_bytes"]), f"<u{shard['id_bytes']}")
