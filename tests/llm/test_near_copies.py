"""Fingerprints, shared lines and repeated passages against brute force on made-up rows."""

from __future__ import annotations

import collections
import itertools
import random
import re

import pytest
import xxhash

import corpus_pipeline
from starmart.llm.line_dedup import drop_shared_lines
from starmart.llm.recompression import drop_repeated_words
from starmart.llm.simhash import close_pairs, near_duplicates
from starmart.llm.suffix_dedup import drop_repeated_bytes

SCHEMA = "doc_id long, text string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def print_of(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_components(spark):
    random.seed(3)
    words = [f"w{i}" for i in range(300)]
    base = [random.choices(words, k=200) for _ in range(12)]
    rows = [(i, " ".join(w if random.random() > 0.01 else "x" for w in base[i % 12])) for i in range(90)]
    rows += [(100, None), (101, " \n"), (102, "One"), (103, "one\x0b"), (None, "one"), (90, rows[0][1]), (90, rows[0][1])]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    prints = {i: print_of(t) for i, t in rows}
    assert collections.Counter((r.doc_id, r.fingerprint) for r in got) == collections.Counter((i, f"{print_of(t):016x}") for i, t in rows)
    label = {i: i for i in prints if i is not None}
    for _ in label:
        for a, b in itertools.combinations(label, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                label[a] = label[b] = min(label[a], label[b])
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == label
    assert [r.component_id for r in got if r.doc_id is None] == [102]


def test_near_copies_are_found_without_broadcasts(spark, capsys):
    near_duplicates(spark.createDataFrame([(1, "a b c d"), (2, "a b c d"), (3, "e f g h")], SCHEMA)).explain()
    close_pairs(spark.range(5).withColumnRenamed("id", "fingerprint")).explain()
    rows = spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA)
    corpus_pipeline.without(rows, "doc_id", rows.filter("doc_id = 1")).explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans


def test_shared_lines_stay_in_one_document(spark):
    shared = "A line that many documents hold, long enough to count"
    rows = [(i, f"own {i}\n {shared.upper() if i % 2 else shared}\t\nshort") for i in range(7)]
    rows += [(20, f"{shared}\n{shared}"), (21, None), (22, ""), (None, shared), (3, rows[3][1])]
    table = spark.createDataFrame([(i, t, "z") for i, t in rows], SCHEMA + ", dropped string")
    got = collections.Counter((r.doc_id, r.text, r.n_lines, r.n_dropped, r.dropped) for r in drop_shared_lines(table).collect())
    want = [(i, f"own {i}\nshort", 3, 1, "z") for i in [*range(7), 3]]
    want += [(20, f"{shared}\n{shared}", 2, 0, "z"), (21, "", 1, 0, "z"), (22, "", 1, 0, "z"), (None, "", 1, 1, "z")]
    assert got == collections.Counter(want)


def covered(tokens, starts, window):
    marks = [False] * len(tokens)
    for start in starts:
        marks[start : start + window] = [True] * window
    return marks


@pytest.fixture(scope="module")
def passages():
    random.seed(5)
    base = [" ".join(random.choices(["a", "b", "a a", "aa", "c"], k=150)) for _ in range(4)]
    rows = []
    for i in range(60):
        head, tail = random.choice(base), random.choice(base)
        middle = random.choice(["", " ", "é\n", "q", "a " * random.randint(0, 60)])
        rows.append((i - 3, head[random.randint(0, 299) :] + middle + tail[random.randint(0, 299) :]))
    return [*rows, (500, None), (501, "")]


def test_repeated_bytes_keep_the_earliest(spark, passages):
    seen, want = set(), {}
    for i, text in sorted(passages):
        data, starts = (text or "").encode(), []
        for p in range(len(data) - 39):
            if data[p : p + 40] in seen:
                starts.append(p)
            seen.add(data[p : p + 40])
        gone = covered(data, starts, 40)
        spans = sum(1 for is_gone, _ in itertools.groupby(gone) if is_gone)
        want[i] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    got = drop_repeated_bytes(spark.createDataFrame(passages, SCHEMA).repartition(4), min_bytes=40).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == want


def test_repeated_words_keep_no_copy(spark, passages):
    words = {i: WORD.findall(t or "") for i, t in passages}
    found = collections.Counter(tuple(w[p : p + 20]) for w in words.values() for p in range(len(w) - 19))
    want = {}
    for i, w in words.items():
        gone = covered(w, [p for p in range(len(w) - 19) if found[tuple(w[p : p + 20])] > 1], 20)
        want[i] = (len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g))
    got = drop_repeated_words(spark.createDataFrame(passages, SCHEMA).repartition(4), min_words=20).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got} == want


@pytest.mark.parametrize("operator", [near_duplicates, drop_shared_lines, drop_repeated_bytes, drop_repeated_words])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).collect() == []


def test_different_texts_with_the_same_or_no_id_stay(spark):
    # Texts are made up for the test.
    random.seed(5)
    texts = [" ".join("".join(random.choices("abcdefgh", k=5)) for _ in range(80)) for _ in range(5)]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (7, texts[3]), (8, texts[2]), (None, texts[3]), (9, texts[4])]
    kept = corpus_pipeline.keep_one_of_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert collections.Counter(map(tuple, kept.collect())) == collections.Counter([(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (9, texts[4])])


def test_columns_may_be_named_like_those_used_inside(spark):
    line = "This made-up line is long enough to be counted as shared."
    rows = [(i, f"{line}\nown {i}", "a", "b", "c") for i in range(6)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, _key string, _hash string, _Dropped string")
    kept = {r.doc_id: r for r in drop_shared_lines(documents).collect()}
    assert [kept[i].text for i in range(6)] == [f"own {i}" for i in range(5)] + [f"{line}\nown 5"]
    assert (kept[0]["_key"], kept[0]["_hash"], kept[0]["_Dropped"]) == ("a", "b", "c")
