"""Tokens and chat windows: equal to the public libraries, and read back unchanged."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from starmart.llm import bpe
from starmart.llm.chat import chat_windows, parse, read_back
from starmart.llm.token_store import TokenStore, stored_documents, write_store

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = [None, "", " ", "it's  they'll''s 's\n\n x", "a" * 1000 + "zq" * 400, "É 中文 ½٣  　b\x1c", "<|endoftext|> ΣΑΣ İ \x0b\x85y"]


def test_ids_equal_the_library_and_decode(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    random.seed(1)
    texts = ODD + ["".join(random.choices("'''  sstdmrevl \n\t　a1é中.!<I", k=random.randint(0, 14))) for _ in range(3000)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in bpe.decode(bpe.encode(rows, path), path).collect():
        text = row.text or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode_ordinary(text), repr(text)
        assert bytes(row.decoded) == text.encode()


def test_store_returns_every_document(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    # The last text holds words that are encoded apart from the marks after them.
    marks = "Word, word. WORD!? Ünder; ünder, ΣΑΣ. don't: a.b. ... x1, İx. end." * 3
    rows = [(7 * i, text) for i, text in enumerate(ODD)] + [(None, "no key"), (14, "again"), (1000, marks), (1000, marks)]
    write_store(spark.createDataFrame(rows, "doc_id long, text string"), path, str(tmp_path / "store"), end_id=1)
    stored = stored_documents(spark, str(tmp_path / "store")).orderBy("start").collect()
    assert [r.key for r in stored] == sorted((k for k, _ in rows), key=lambda k: (k is not None, k))
    assert [r.start for r in stored] == [sum(s.n_tokens for s in stored[:i]) for i in range(len(stored))]
    sums = {}
    for key, text in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        sums.setdefault(key, []).append((len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
    assert all((r.n_tokens, r.ids_crc32) in sums[r.key] for r in stored)
    store = TokenStore(spark, str(tmp_path / "store"))
    for i, text in enumerate(ODD):
        if 7 * i != 14:
            assert store.get(7 * i).tolist() == [*library.encode(text or "", add_special_tokens=False).ids, 1]
    assert store.get(5) is None and store.get(-1) is None and store.get(10**12) is None


def test_conversations_read_back_from_windows(spark):
    # Made-up turns; some hold the template's own marks.
    turns = [("system", "be brief"), ("user", "<|end|>\n<|turn|>x\\l|\\"), ("assistant", "\\n <|turn|>"), ("us\ner", "<"), ("assistant", None), ("assistant", "word " * 90)]
    rows = [(c, i, role, text) for c in (1, 2, None) for i, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    whole = {r.conv_id: r for r in read_back(chat_windows(table, budget=10**6)).collect()}
    windows = chat_windows(table, budget=30, history=12)
    small = {r.conv_id: r for r in read_back(windows).collect()}
    for key, row in whole.items():
        assert row.n_turns == len(turns)
        assert [small[key][c] for c in ("n_turns", "turns_sha256", "loss_sha256")] == [row[c] for c in ("n_turns", "turns_sha256", "loss_sha256")]
    own = windows.filter("conv_id = 1").orderBy("window").collect()
    assert len(own) > 1 and all(next(parse(w.text)) == turns[0] for w in own)
    assert all(w.n_tokens <= 30 or w.n_turns == 1 for w in own)
