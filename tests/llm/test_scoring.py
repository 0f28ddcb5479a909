"""Quality, fluency and benchmark matches on made-up texts."""

from __future__ import annotations

import collections
import random
import re

from pyspark.sql import functions as F

from starmart.llm.decontaminate import benchmark_matches
from starmart.llm.perplexity import fit_model, judge_fluency, log_perplexities
from starmart.llm.quality_rules import judge_quality, text_signals

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = ["ba", "re", "to", "lin", "sa", "mo", "ke", "dur"]


def prose(seed, n=120):
    random.seed(seed)
    return " ".join("".join(random.choices(SYLLABLES, k=random.randint(1, 3))) for _ in range(n)) + "."


def test_signals_match_a_plain_count(spark):
    texts = [None, "", " \n\t", "a b c a b c", "a a a a a", "x | y # z\nx | y # z\n \nÉa!", prose(1) + "\n" + prose(1), "one\x0btwo"]
    got = text_signals(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    for row in got:
        text = texts[row.doc_id] or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        want = len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want


def test_rules_reject_symbol_noise_and_keep_prose(spark):
    rows = [(i, prose(i)) for i in range(60)] + [(100 + i, prose(i).replace(" ", "### ")) for i in range(8)] + [(200, None)]
    kept = {r.doc_id: r.kept for r in judge_quality(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert kept == {i: i < 100 for i, _ in rows}


def test_model_shares_sum_to_one(spark):
    texts = spark.createDataFrame([(prose(i),) for i in range(30)], "text string")
    model = fit_model(texts)
    one = model.filter("kind IN (0, 1)").agg(F.sum(F.exp("value"))).first()[0]
    assert abs(one - 1) < 1e-9


def test_unlike_texts_are_rejected_on_held_out_rows(spark):
    rows = [(i, prose(i), "xx") for i in range(300)] + [(1000 + i, prose(i)[::-1].upper(), "xx") for i in range(20)]
    rows += [(2000, None, None), (2001, "", "xx")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("kept", F.lit("clash"))
    trusted = spark.createDataFrame([(i,) for i in range(0, 300, 2)], "doc_id long")
    kept = {r.doc_id: r.kept for r in judge_fluency(documents, trusted).collect()}
    assert len(kept) == len(rows)
    assert sum(kept[i] for i in range(1, 300, 2)) >= 148
    assert not any(kept[i] for i, *_ in rows if i >= 1000)
    nothing = judge_fluency(documents, trusted.limit(0)).filter("n_chars > 0 AND NOT kept")
    assert nothing.isEmpty()


def test_a_few_foreign_words_in_long_prose_are_rejected(spark):
    # Prose and the foreign word are made up for the test.
    rows = [(i, prose(i, 600), "xx") for i in range(200)] + [(1000 + i, f"{prose(300 + i, 300)} zwyxq {prose(400 + i, 300)}", "xx") for i in range(10)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id: r.kept for r in judge_fluency(documents, spark.range(0, 200, 2).toDF("doc_id")).collect()}
    assert not any(kept[1000 + i] for i in range(10))
    assert sum(kept[i] for i in range(1, 200, 2)) >= 95


def test_shards_do_not_change_scores(spark):
    documents = spark.createDataFrame([(i, prose(i, 20 * i), "xx") for i in range(12)] + [(50, None, None)], "doc_id long, text string, lang string")
    model = fit_model(documents.filter("doc_id < 6"))
    one, many = (sorted(log_perplexities(documents, model, "doc_id", "text", "lang", n).collect()) for n in (10**6, model.count() // 2))
    assert one == many and len(one) == 13


def test_copied_and_edited_items_are_found(spark):
    items = [(i, prose(500 + i, 36)) for i in range(20)] + [(90, None), (91, "two words")]
    edited = " ".join(w for i, w in enumerate(items[3][1].split()) if i % 9)
    rows = [(1, prose(1) + items[2][1] + prose(2)), (2, prose(3) + " " + edited.upper() + " " + prose(4)), (3, prose(5)), (4, None), (5, "")]
    documents, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id int, text string")
    found = {(r.doc_id, r.item_id): r.score for r in benchmark_matches(documents, benchmark).collect()}
    assert found.keys() == {(1, 2), (2, 3)}
    assert found[1, 2] > 0.9 > found[2, 3]
    assert benchmark_matches(documents, benchmark.limit(0)).isEmpty()


def test_copies_with_many_words_replaced_are_found(spark):
    # Items and their damaged copies are made up for the test.
    long, short, third = prose(700, 36), prose(701, 10), prose(702, 36)

    def replaced(text, places):
        return " ".join(f"new{i}" if i in places else w for i, w in enumerate(text.split()))

    rows = [(1, replaced(long, range(4, 36, 5))), (2, replaced(short, (3, 7))), (3, replaced(third, range(2, 36, 3))), (4, long + " " + short + " " + third)]
    rows = [(i, f"{prose(10 + i)} {text} {prose(20 + i)}") for i, text in rows] + [(5, prose(30))]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, long), (2, short), (3, third)], "item_id int, text string")
    found = {(r.doc_id, r.item_id): r.score for r in benchmark_matches(documents, benchmark).collect()}
    assert found.keys() == {(1, 1), (2, 2), (3, 3), (4, 1), (4, 2), (4, 3)}
    assert all((score == 1) == (doc == 4) for (doc, _), score in found.items())
