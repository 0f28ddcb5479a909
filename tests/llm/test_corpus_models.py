"""Token links, languages and phrases against plain versions over small made-up texts."""

from __future__ import annotations

import collections
import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm import language_id, phrases, token_alignment
from starmart.llm.queries import tokenizer_path

BPE, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"

# Made-up texts with what tokenizers treat in their own ways.
ODD_TEXTS = [
    None, "", " ", "a", "  two  blanks \n\n and lines\t", "▁ a mark that one side loses", "<s> </s> <|endoftext|> <0x41>",
    "naïve café, 東京 2024!", "\0 and \x07", "x" * 5000, "it's they'll DON'T " * 400, "twice", "twice",
]


def plain_groups(text, bpe, pieces, tokens_b):
    """Both token rows cut wherever two tokens end at the same byte."""
    if not text:
        return []
    a = bpe.encode(" " + text, add_special_tokens=False)
    b = pieces.encode(text)
    data = (" " + text).encode()
    if b"".join(tokens_b[i] for i in b) != data:
        return []
    # The library's offsets count characters, so bytes come from the vocabulary.
    lengths = [len(bpe.id_to_token(i)) for i in a.ids]
    ends_a, ends_b = np.cumsum(lengths).tolist(), np.cumsum([len(tokens_b[i]) for i in b]).tolist()
    groups, i, j = [], 0, 0
    for end in sorted(set(ends_a) & set(ends_b)):
        to_i, to_j = ends_a.index(end) + 1, ends_b.index(end) + 1
        groups.append((a.ids[i:to_i], b[j:to_j]))
        i, j = to_i, to_j
    return groups


def test_token_links_equal_a_plain_version(spark):
    rows = [(f"d{i}", t, 1) for i, t in enumerate(ODD_TEXTS)]
    # Columns that the operator uses inside must not disturb it.
    found = token_alignment.token_links(
        spark.createDataFrame(rows, "doc_id string, text string, pairs int").repartition(3), tokenizer_path(BPE), tokenizer_path(PIECES)
    )
    bpe = Tokenizer.from_file(tokenizer_path(BPE))
    bpe.encode_special_tokens = True
    pieces = token_alignment.sentencepiece.SentencePieceProcessor(model_file=tokenizer_path(PIECES))
    tokens_b = token_alignment.piece_tokens(pieces)
    groups = {key: plain_groups(text, bpe, pieces, tokens_b) for key, text, _ in rows}
    links = {key: [(a[-1], b[-1]) for a, b in own] for key, own in groups.items()}
    counts = collections.Counter(link for own in links.values() for link in own)
    best = collections.defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    want = {}
    for key, own in groups.items():
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in own)
        want[key] = (
            sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), len(own),
            sum(counts[x] == best[x[1]] for x in links[key]), sum(counts[x] for x in links[key]),
            hashlib.sha256(text.encode()).hexdigest() if own else "",
        )
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == want
    assert want["d5"][0] == 0 and want["d10"][0] > 1000


def test_aligned_tokens_give_back_both_encodings(spark):
    documents = spark.createDataFrame([(1, "Some words, twice."), (2, None)], "doc_id long, text string")
    first, empty = token_alignment.aligned_tokens(documents, tokenizer_path(BPE), tokenizer_path(PIECES)).orderBy("doc_id").collect()
    pair = token_alignment.tokenizer_pair(tokenizer_path(BPE), tokenizer_path(PIECES))
    a, b, links_a, links_b = (np.frombuffer(x, "<u4") for x in first[1:])
    assert b"".join(pair.a.tokens[i] for i in a) == b"".join(pair.b.tokens[i] for i in b) == b" Some words, twice."
    for i, j in zip(links_a, links_b):
        assert b"".join(pair.a.tokens[k] for k in a[: i + 1]) == b"".join(pair.b.tokens[k] for k in b[: j + 1])
    assert [bytes(x) for x in empty[1:]] == [b""] * 4


def test_empty_table_has_no_links(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.token_links(nothing, tokenizer_path(BPE), tokenizer_path(PIECES)).count() == 0


# --- languages ---------------------------------------------------------------------------


def plain_chance(counts, context, symbol):
    """Interpolated modified Kneser-Ney straight from its definition, with tuples."""
    def level(order):
        if order == language_id.ORDER:
            return counts
        return collections.Counter(gram[1:] for gram in level(order + 1))

    def chance(order, gram):
        if order == 0:
            return 1 / 2**language_id.SYMBOL_BITS
        grams = level(order)
        taken = language_id.discounts(np.array(list(grams.values())))
        own = [n for g, n in grams.items() if g[:-1] == gram[:-1]]
        below = chance(order - 1, gram[1:])
        if not own:
            return below
        n = grams.get(gram, 0)
        return (n - taken[min(n, 3)] + sum(taken[min(x, 3)] for x in own) * below) / sum(own)

    return chance(language_id.ORDER, (*context, symbol))


def test_character_model_equals_its_definition():
    texts = ["the cat and the hat", "That is the other one, then.", "Ça et là"]
    keys, _ = language_id.letter_keys(texts)
    distinct, n = np.unique(keys, return_counts=True)
    model = language_id.estimate(distinct, n)
    grams = collections.Counter()
    for text in texts:
        symbols = [0, 0, 0]
        for char in text + " ":
            symbol = int(language_id.symbol_table()[ord(char)])
            if symbol or symbols[-1]:
                symbols.append(symbol)
                grams[tuple(symbols[-4:])] += 1
    wanted = [(0, 0, 0, 20), (20, 8, 5, 0), (20, 8, 5, 14), (1, 2, 3, 4), (0, 20, 8, 1), (5, 0, 20, 9)]
    got = language_id.log_chance(model, np.array([sum(s << 6 * (3 - i) for i, s in enumerate(w)) for w in wanted], np.int32))
    assert got == pytest.approx([np.log2(plain_chance(grams, w[:3], w[3])) for w in wanted])


def made_up_language(seed: str, n: int) -> list[str]:
    pick = random.Random(seed)
    parts = ["".join(pick.choices("aeioubcdfglmnprst", k=3)) for _ in range(30)]
    return [" ".join("".join(pick.choices(parts, k=2)) for _ in range(pick.randint(3, 60))) + "." for _ in range(n)]


def test_languages_are_found_on_texts_held_out(spark):
    rows = [(f"{lang}{i}", t, lang, 0.5) for lang in ("aa", "bb", "cc") for i, t in enumerate(made_up_language(lang, 120))]
    odd = [("null", None, "aa", 1.0), ("empty", "", None, 1.0), ("digits", "12 -- 5", "bb", 1.0), ("long", made_up_language("bb", 1)[0] * 3000, None, 1.0), ("cc0", rows[240][1], "cc", 1.0)]
    documents = spark.createDataFrame(rows + odd, "doc_id string, text string, lang string, score double")
    held_out = F.crc32(F.col("doc_id").cast("binary")) % 3 == 1
    found = {r.doc_id: r for r in language_id.identify_languages(documents, learn=~held_out).collect()}
    assert len(found) == len(rows) + len(odd) - 1
    assert all(found[key].lang_pred == lang for key, _, lang, _ in rows)
    assert all(0 < found[key].score <= 1 for key, *_ in rows)
    assert [found[k].lang_pred for k in ("null", "empty", "digits", "long")] == ["und", "und", "und", "bb"]
    assert [found[k].score for k in ("null", "empty", "digits")] == [0, 0, 0]


def test_nothing_to_learn_from_gives_no_language(spark):
    documents = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    assert [r.lang_pred for r in language_id.identify_languages(documents, F.lit(True)).collect()] == ["und"]
    assert language_id.identify_languages(documents.limit(0), F.lit(True)).count() == 0


# --- phrases ------------------------------------------------------------------------------


def plain_collocations(rows, min_count, top):
    """Every phrase of one to four words counted in one dictionary per language."""
    counts, totals = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= min_count}
        inside = {
            p[i : i + size] for p, a in frequent.items() for size in range(2, len(p)) for i in range(len(p) - size + 1)
            if 100 * a >= 80 * own[p[i : i + size]]
        }
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, cut = min((2_000_000 * a // (own[p[:k]] + own[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), own[p[:cut]], own[p[cut:]]))
        for rank, (score, a, text, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, text.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("ranked", [phrases.RANKED, 6])
def test_phrases_equal_a_plain_version(spark, ranked):
    pick = random.Random(5)
    words = ["The", "old", "Ölmühle", "of", "a", "river", "b", "É"]
    texts = ["".join(pick.choice(words) + pick.choice([" ", " ", " ", "\t", "  ", ", ", "\n", " "]) for _ in range(n)) for n in [30] * 60 + [9000]]
    rows = [(pick.choice(["en", "de", None, "und"]), t) for t in texts] + [("en", None), ("xx", ""), ("en", texts[0]), ("en", texts[0])]
    documents = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, text string, n int, key int").repartition(3)
    found = phrases.collocations(documents, min_count=12, top=40, ranked=ranked)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 12, 40)


def test_well_filled_tiles_are_counted_like_others():
    pick = np.random.default_rng(1)
    left, right = (np.concatenate((pick.integers(0, 40, 90_000), pick.integers(0, phrases.RANKED, 500), [phrases.HASHED + 3] * 2)) for _ in range(2))
    found = {(int(a), int(b)): int(n) for a, b, n in zip(*phrases.count_pairs(left, right))}
    assert found == collections.Counter(zip(left.tolist(), right.tolist()))


def test_empty_table_has_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
