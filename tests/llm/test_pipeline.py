"""All stages in a row over a small made-up corpus."""

from __future__ import annotations

import random

import numpy as np

import corpus_pipeline
from starmart.llm import bpe
from starmart.llm.queries import tokenizer_path


def made_up_text(pick: random.Random, n: int) -> str:
    words = ["river", "stone", "under", "bright", "morning", "carries", "small", "boats", "again", "towards", "the", "old", "harbour", "and", "slowly"]
    return " ".join(pick.choice(words) for _ in range(n)) + "."


def test_documents_are_told_apart_by_id_and_text(spark, tmp_path):
    pick = random.Random(3)
    good = [made_up_text(pick, 120) for _ in range(80)]
    shared = "This line of a made-up licence stands in many of the documents."
    rows = [(i, f"{t}\n{shared}" if i < 9 else t, "en") for i, t in enumerate(good)]
    junk = "xq zzkw 99 ## qqqq vvw jjx " * 20
    leak = " ".join(f"item{i}" for i in range(30))
    rows += [
        (5, junk, "en"),  # junk under the id of a good document
        (None, junk, "en"),
        (None, made_up_text(pick, 130), "en"),
        (None, made_up_text(pick, 140), None),
        (100, good[50], "en"),  # an exact copy
        (101, None, "en"),
        (102, "", "en"),
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars int, _row int, n_lines string"
    docs = spark.createDataFrame([(i, t, lang, "s", len(t or ""), 1, "x") for i, t, lang in rows], schema)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(80) if i != 5], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ranks = bpe.read_ranks(tokenizer_path("byte_bpe_50k.tiktoken"))
    tokens = sorted(ranks, key=ranks.get)
    texts = [(r.doc_id, b"".join(tokens[i] for i in np.frombuffer(r.token_ids, "<u4")).decode()) for r in found]
    assert all(r.decodes and r.n_tokens * 4 == len(r.token_ids) for r in found)
    ids = [i for i, _ in texts if i is not None]
    assert junk not in [t for _, t in texts]
    assert ids.count(5) == 1 and 100 not in ids and 101 not in ids and 102 not in ids
    assert len(ids) >= 76 and sum(i is None for i, _ in texts) >= 1
    assert sum(shared in t for _, t in texts) == 1

    nothing = corpus_pipeline.drop_benchmark_leaks(spark, docs.limit(0), str(tmp_path))
    assert nothing.columns == docs.columns and nothing.count() == 0
    leaked = spark.createDataFrame([(7, leak, "en", "s", 1, 1, "x"), (7, good[0], "en", "s", 1, 1, "x")], schema)
    assert [r.text for r in corpus_pipeline.drop_benchmark_leaks(spark, leaked, str(tmp_path)).collect()] == [good[0]]
