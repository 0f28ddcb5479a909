"""Finds every window of a fixed number of tokens that occurs more than once
in a corpus, and cuts the tokens such windows cover.

Ordering all windows would move the corpus many times over.  So windows are
taken in runs: neighbouring windows that choose the same position (see
``window_hashes.owners``) travel together, as one row with two digits, a hash at
that position and a hash of the whole run.

1. Runs are ordered by the first digit, then by the second.  A run alone in its
   first digit has no repeated window.  Equal runs repeat each other entirely.
2. Only where runs share the first digit but differ as a whole, their windows
   are ordered one by one by a hash of all their tokens.

Runs repeated inside one chunk of texts are settled there and sent on once, so
a text copied a million times puts no million rows into one group.  Hashes
have 64 bits.  Places are (document, mark, position), where the mark tells
apart texts that share a document key."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import text_chunks, written
from starmart.llm.window_hashes import RollingHash, owners

CHUNK_CHARS = 4_000_000
GROUPS_PER_PARTITION = 2
NO_KEY = -(2**63)
RUNS = {"digit": "bigint", "whole": "bigint", "document": "bigint", "mark": "int", "first": "int", "last": "int"}
MARKS = {"document": "bigint", "mark": "int", "first": "int", "last": "int", "open": "boolean"}
NUMPY = {"bigint": np.int64, "int": np.int32, "boolean": np.bool_}

Columns = dict[str, np.ndarray]


@dataclass(frozen=True)
class WindowRule:
    """How texts become tokens and which repeated windows count.

    ``symbols`` gives one unsigned 64-bit number per token; ``values`` those
    among which windows choose, looking at ``span`` positions from ``lead`` on.
    The first digit is a hash of ``before`` tokens before the chosen position and
    ``after`` from it on, all inside the window.  With ``keep_first`` the
    earliest of equal windows stays."""

    window: int
    lead: int
    span: int
    before: int
    after: int
    keep_first: bool
    symbols: Callable[[str], np.ndarray]
    values: Callable[[np.ndarray, RollingHash], np.ndarray]


def _ddl(columns: dict[str, str], group: str) -> str:
    return f"{group} int, " + ", ".join(f"{name} array<{kind}>" for name, kind in columns.items())


def _dealt(columns: Columns, groups: np.ndarray, kinds: dict[str, str], name: str) -> pa.RecordBatch:
    """One row per group with the values of all its members as lists."""
    order = np.argsort(groups, kind="stable")
    found, starts = np.unique(groups[order], return_index=True)
    offsets = pa.array(np.append(starts, len(groups)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(offsets, pa.array(columns[c][order].astype(NUMPY[kind]))) for c, kind in kinds.items()]
    return pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), *lists], names=[name, *kinds])


def _gathered(table: pa.Table, kinds: dict[str, str]) -> Columns:
    """The lists of all rows of a group, end to end."""
    return {c: np.concatenate([np.empty(0, NUMPY[kind]), *(part.flatten().to_numpy(zero_copy_only=False) for part in table.column(c).chunks)]) for c, kind in kinds.items()}


def _joined(parts: list[Columns], kinds: dict[str, str]) -> Columns:
    return {c: np.concatenate([np.empty(0, NUMPY[kind]), *(p[c] for p in parts)]) for c, kind in kinds.items()}


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a sorted row differs from the one before it in any column."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def text_runs(text: str, document: int, rule: WindowRule) -> Columns | None:
    """The runs of windows of one text; None if it is shorter than a window."""
    symbols = rule.symbols(text)
    count = len(symbols) - rule.window + 1
    if count <= 0:
        return None
    hashes = RollingHash(symbols)
    owner = owners(rule.values(symbols, hashes), count, rule.lead, rule.span)
    first = np.flatnonzero(_changes(owner))
    last = np.append(first[1:], count) - 1
    whole = hashes.stretches(first, last + rule.window) ^ (last - first).astype(np.uint64)
    size, owner = len(first), owner[first]
    return {
        "digit": hashes.stretches(owner - rule.before, owner + rule.after).view(np.int64),
        "whole": whole.view(np.int64),
        "document": np.full(size, document),
        "mark": np.full(size, zlib.crc32(text.encode()) - 2**31),
        "first": first,
        "last": last,
    }


def settle_runs(runs: Columns, keep_first: bool) -> tuple[Columns, np.ndarray, np.ndarray, np.ndarray]:
    """The runs in order, without repeated rows, and for each: whether it
    leads its equals, whether it is repeated, and whether its windows must
    still be compared with unequal runs of the same digit."""
    order = np.lexsort([runs[c] for c in ("first", "mark", "document", "whole", "digit")])
    runs = {c: v[order] for c, v in runs.items()}
    own = _changes(*(runs[c] for c in ("digit", "whole", "document", "mark", "first")))
    runs = {c: v[own] for c, v in runs.items()}
    if not len(runs["digit"]):
        return (runs, *[np.empty(0, bool)] * 3)
    new_digit = _changes(runs["digit"])
    leads = _changes(runs["digit"], runs["whole"])
    equals = np.cumsum(leads) - 1
    alike = np.bincount(equals)[equals] > 1
    digit = np.cumsum(new_digit) - 1
    mixed = np.bincount(digit, leads)[digit] > 1
    return runs, leads, (~leads if keep_first else alike), leads & mixed


def _documents(table: pa.Table) -> Iterator[tuple[int, int, str]]:
    for key, text in zip(table.column("document").to_pylist(), table.column("text").to_pylist()):
        yield key, zlib.crc32(text.encode()) - 2**31, text


def _by_document(marks: Columns) -> dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]:
    """(first, last) of the marked windows of each document."""
    order = np.lexsort((marks["mark"], marks["document"]))
    marks = {c: v[order] for c, v in marks.items()}
    starts = np.flatnonzero(_changes(marks["document"], marks["mark"])) if len(order) else np.empty(0, int)
    return {
        (int(marks["document"][a]), int(marks["mark"][a])): (marks["first"][a:b], marks["last"][a:b])
        for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(order)])
    }


def window_places(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All positions in the ranges from ``first`` to ``last``, both included."""
    sizes = last.astype(np.int64) - first + 1
    return np.arange(sizes.sum()) + np.repeat(first - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes) if len(sizes) else np.empty(0, np.int64)


def cut_repeats(documents: DataFrame, rule: WindowRule, cut: Callable[[str, np.ndarray], tuple], cut_schema: str, key: str, text: str) -> DataFrame:
    """``cut(text, covered)`` of every row as columns ``cut_schema`` after
    ``key``, where ``covered`` tells of each token whether a repeated window
    covers it.

    Rows with equal key and text are one document to the comparison, and each
    gets its result.  A null text is empty; null keys come before all others."""
    n_groups = GROUPS_PER_PARTITION * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")) | 1
    texts = documents.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("document"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, parts in text_chunks(batches, "text", CHUNK_CHARS):
            found = [text_runs(t, d, rule) for d, t in zip(batch.column("document").to_pylist(), parts)]
            runs, leads, repeated, _ = settle_runs(_joined([f for f in found if f], RUNS), rule.keep_first)
            sent = {c: v[leads] for c, v in runs.items()}
            here = {c: v[repeated] for c, v in runs.items()}
            # Settled runs travel along as runs without a digit of their own.
            settled = here | {"whole": here["document"], "last": -here["last"] - 1}
            both = _joined([sent, settled], RUNS)
            yield _dealt(both, both["digit"] % n_groups, RUNS, "shard")

    def order_runs(_: tuple, table: pa.Table) -> pa.Table:
        runs = _gathered(table, RUNS)
        settled = runs["last"] < 0
        done = {c: v[settled] for c, v in runs.items()}
        done |= {"last": -done["last"] - 1, "open": np.zeros(len(done["last"]), bool)}
        runs, _, repeated, open_ = settle_runs({c: v[~settled] for c, v in runs.items()}, rule.keep_first)
        parts = [done, *({c: v[chosen] for c, v in runs.items()} | {"open": np.full(chosen.sum(), state)} for chosen, state in ((repeated, False), (open_, True)))]
        marks = _joined(parts, MARKS)
        return pa.Table.from_batches([_dealt(marks, marks["document"] % n_groups, MARKS, "bucket")])

    runs = texts.mapInArrow(find_runs, _ddl(RUNS, "shard"))
    marks = written(runs.groupBy("shard").applyInArrow(order_runs, _ddl(MARKS, "bucket")), "repeated-runs")

    def open_windows(_: tuple, docs: pa.Table, marked: pa.Table) -> pa.Table:
        marks = _gathered(marked, MARKS)
        ranges = _by_document({c: v[marks["open"]] for c, v in marks.items()})
        parts = []
        for document, mark, body in _documents(docs):
            if (own := ranges.pop((document, mark), None)) is not None:
                at = window_places(*own)
                digit = RollingHash(rule.symbols(body)).stretches(at, at + rule.window).view(np.int64)
                parts.append({"digit": digit, "document": np.full(len(at), document), "mark": np.full(len(at), mark), "first": at})
        windows = _joined(parts, WINDOWS)
        return pa.Table.from_batches([_dealt(windows, windows["digit"] % n_groups, WINDOWS, "shard")])

    def order_windows(_: tuple, table: pa.Table) -> pa.Table:
        windows = _gathered(table, WINDOWS)
        order = np.lexsort([windows[c] for c in ("first", "mark", "document", "digit")])
        windows = {c: v[order] for c, v in windows.items()}
        leads = _changes(windows["digit"]) if len(order) else np.empty(0, bool)
        equals = np.cumsum(leads) - 1
        chosen = ~leads if rule.keep_first else np.bincount(equals, minlength=1)[equals] > 1
        marks = {c: v[chosen] for c, v in windows.items()}
        marks |= {"last": marks["first"], "open": np.zeros(len(marks["first"]), bool)}
        return pa.Table.from_batches([_dealt(marks, marks["document"] % n_groups, MARKS, "bucket")])

    def finish(_: tuple, docs: pa.Table, marked: pa.Table) -> pa.Table:
        marks = _gathered(marked, MARKS)
        ranges = _by_document({c: v[~marks["open"]] for c, v in marks.items()})
        rows = []
        for document, mark, body in _documents(docs):
            size = len(rule.symbols(body))
            edges = np.zeros(size + 1, np.int64)
            if (own := ranges.get((document, mark))) is not None:
                np.add.at(edges, own[0], 1)
                np.add.at(edges, own[1] + rule.window, -1)
            rows.append((None if document == NO_KEY else document, *cut(body, np.cumsum(edges[:-1]) > 0)))
        names = [key, *(field.split()[0] for field in cut_schema.split(", "))]
        return pa.table(dict(zip(names, zip(*rows)))) if rows else pa.table({name: [] for name in names})

    dealt = texts.withColumn("bucket", F.expr(f"int(pmod(document, {n_groups}))")).groupBy("bucket")
    windows = dealt.cogroup(marks.groupBy("bucket")).applyInArrow(open_windows, _ddl(WINDOWS, "shard"))
    more = windows.groupBy("shard").applyInArrow(order_windows, _ddl(MARKS, "bucket"))
    return dealt.cogroup(marks.unionByName(more).groupBy("bucket")).applyInArrow(finish, f"{key} long, {cut_schema}")


WINDOWS = {"digit": "bigint", "document": "bigint", "mark": "int", "first": "int"}
