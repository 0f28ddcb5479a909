"""How unlike trusted text a document's worst passages read, by a Kneser-Ney language model.

The model is an interpolated modified Kneser-Ney model over characters, so one
model serves every script and its tables grow far slower than word tables.
Counts come from all trusted texts; discounts, continuation counts and
interpolation weights are aggregations and joins of the count tables.  For
scoring, the tables are cut into shards of bounded size by an n-gram's middle
character; each shard adds the log-probabilities of its own characters.  A few
foreign words move no average over a long text, so the least likely passage of
a word's and of a paragraph's length decide.

An n-gram of up to three characters is one long: 21 bits per code point."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import text_chunks, written

BITS = 21
ONE, TWO = (1 << BITS) - 1, (1 << 2 * BITS) - 1
SHARD_GRAMS = 2_000_000
WORD_CHARS, PARAGRAPH_CHARS = 4, 200
# A document is rejected if either passage is less likely than in this share of its language's trusted texts.
TRUSTED_SHARE = 0.995
MIN_TRUSTED = 50
SCORES = ["whole", "word", "paragraph", "unseen_word", "unseen_paragraph"]


def character_grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Every character of the texts with the two before it (0 before a text's
    start), as longs, and where each text's grams begin."""
    points = np.frombuffer("".join("\0\0" + t for t in texts).encode("utf-32-le"), np.uint32).astype(np.int64)
    grams = (points[:-2] << 2 * BITS) | (points[1:-1] << BITS) | points[2:]
    sizes = np.array([len(t) for t in texts])
    firsts = np.concatenate(([0], np.cumsum(sizes + 2)[:-1])) if len(texts) else np.empty(0, int)
    inside = np.ones(len(grams), bool)
    for gap in (firsts[1:] - 2, firsts[1:] - 1):
        inside[gap] = False
    return grams[inside], np.concatenate(([0], np.cumsum(sizes)))


def count_grams(documents: DataFrame, text: str) -> DataFrame:
    """(gram, n, texts): how often each three-character gram occurs and in how
    many texts, counted within the tasks first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_chunks(batches, text, 4_000_000):
            grams, bounds = character_grams(texts)
            order = np.argsort(grams, kind="stable")
            text_of = np.repeat(np.arange(len(texts)), np.diff(bounds))[order]
            grams, first, n = np.unique(grams[order], return_index=True, return_counts=True)
            changes = np.concatenate(([0], np.cumsum(text_of[1:] != text_of[:-1])))[: len(text_of)]
            held = changes[first + n - 1] - changes[first] + 1
            yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(n.astype(np.int64)), pa.array(held.astype(np.int64))], names=["gram", "n", "texts"])

    return documents.select(text).mapInArrow(run, "gram long, n long, texts long").groupBy("gram").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts"))


def _discounts(counts: DataFrame) -> list[float]:
    """What modified Kneser-Ney takes from counts of 1, 2 and 3 or more."""
    seen = {row["n"]: row["count"] for row in counts.filter("n <= 4").groupBy("n").count().collect()}
    n1, n2, n3, n4 = (seen.get(i, 0) for i in range(1, 5))
    if not (n1 and n2 and n3):
        return [0.5, 1.0, 1.5]
    y = n1 / (n1 + 2 * n2)
    raw = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return [min(max(d, 0.1), i + 0.9) for i, d in enumerate(raw)]


def _level(counts: DataFrame, context: Column) -> tuple[DataFrame, DataFrame]:
    """(gram, context, share) with discounted shares of the context's count,
    and (context, rest) with what the discounts leave to the lower order."""
    d1, d2, d3 = _discounts(counts)
    cut = F.when(F.col("n") == 1, d1).when(F.col("n") == 2, d2).otherwise(d3)
    placed = counts.withColumn("context", context)
    totals = placed.groupBy("context").agg(F.sum("n").alias("total"), F.sum(cut).alias("cut"))
    shares = placed.join(totals, "context").select("gram", "context", ((F.col("n") - cut) / F.col("total")).alias("share"))
    return shares, totals.select("context", (F.col("cut") / F.col("total")).alias("rest"))


def fit_model(trusted: DataFrame, text: str = "text") -> DataFrame:
    """The model's log-probabilities as (kind, gram, value): kinds 1 to 3 hold
    the natural log-probability of a gram's last character after the others,
    kinds 12 and 13 the log-weight a context of one or two characters gives to
    the lower order, and kind 0 one row for a character never seen.  Kind 4
    lists the grams that only one text holds."""
    threes = written(count_grams(trusted, text), "gram-counts")
    twos = written(threes.groupBy(F.col("gram").bitwiseAND(F.lit(TWO)).alias("gram")).agg(F.count(F.lit(1)).alias("n")), "gram-counts")
    ones = twos.groupBy(F.col("gram").bitwiseAND(F.lit(ONE)).alias("gram")).agg(F.count(F.lit(1)).alias("n"))
    before = F.shiftright("gram", BITS)

    shares1, rest1 = _level(ones, F.lit(0).cast("long"))
    left_over = rest1.first()
    unseen = (left_over["rest"] if left_over else 1.0) / (ones.count() + 1)
    p1 = shares1.select("gram", (F.col("share") + F.lit(unseen)).alias("p"))
    shares2, rest2 = _level(twos, before)
    lower = p1.select(F.col("gram").alias("last"), F.col("p").alias("below"))
    p2 = shares2.join(rest2, "context").withColumn("last", F.col("gram").bitwiseAND(F.lit(ONE))).join(lower, "last").select("gram", (F.col("share") + F.col("rest") * F.col("below")).alias("p"))
    shares3, rest3 = _level(threes, before)
    lower = p2.select(F.col("gram").alias("last"), F.col("p").alias("below"))
    p3 = shares3.join(rest3, "context").withColumn("last", F.col("gram").bitwiseAND(F.lit(TWO))).join(lower, "last").select("gram", (F.col("share") + F.col("rest") * F.col("below")).alias("p"))

    parts = [(0, trusted.sparkSession.createDataFrame([(0, unseen)], "gram long, p double")), (1, p1), (2, p2), (3, p3), (4, threes.filter("texts = 1").select("gram", F.lit(1.0))), (12, rest2), (13, rest3)]
    tables = [part.toDF("gram", "p").select(F.lit(kind).alias("kind"), "gram", F.log("p").alias("value")) for kind, part in parts]
    model = tables[0]
    for table in tables[1:]:
        model = model.unionByName(table)
    return written(model, "language-model")


class Scorer:
    """Log-probabilities of grams from one shard of the model's rows."""

    def __init__(self, kinds: np.ndarray, grams: np.ndarray, values: np.ndarray):
        self.tables = {}
        for kind in (0, 1, 2, 3, 4, 12, 13):
            rows = np.flatnonzero(kinds == kind)
            rows = rows[np.argsort(grams[rows])]
            self.tables[kind] = grams[rows], values[rows]

    def look_up(self, kind: int, grams: np.ndarray, missing: float) -> np.ndarray:
        keys, values = self.tables[kind]
        if not len(keys):
            return np.full(len(grams), missing)
        at = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
        return np.where(keys[at] == grams, values[at], missing)

    def lower_order(self, grams: np.ndarray) -> np.ndarray:
        """Log-probabilities of grams as if no text held them."""
        weight = self.look_up(13, grams >> BITS, 0.0)
        pair = self.look_up(2, grams & TWO, np.nan)
        single = self.look_up(12, (grams >> BITS) & ONE, 0.0) + self.look_up(1, grams & ONE, self.tables[0][1][0])
        return weight + np.where(np.isnan(pair), single, pair)

    def score(self, grams: np.ndarray) -> np.ndarray:
        """Two rows of log-probabilities: as the model has them, and without
        the grams that it owes to one text alone."""
        found = self.look_up(3, grams, np.nan)
        gaps = np.flatnonzero(np.isnan(found))
        found[gaps] = self.lower_order(grams[gaps])
        without = found.copy()
        alone = np.flatnonzero(~np.isnan(self.look_up(4, grams, np.nan)))
        without[alone] = self.lower_order(grams[alone])
        return np.stack((found, without))


def worst_passages(logs: np.ndarray, bounds: np.ndarray, length: int) -> list[float | None]:
    """For each text the highest mean of -log p over ``length`` successive
    characters, or over all of a shorter text."""
    sums = np.concatenate(([0.0], np.cumsum(-logs, dtype=float)))
    worst = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        size = min(length, end - start)
        worst.append(float((sums[start + size : end + 1] - sums[start : end + 1 - size]).max()) / size if size else None)
    return worst


def log_perplexities(documents: DataFrame, model: DataFrame, key: str, text: str, language: str, shard_grams: int = SHARD_GRAMS) -> DataFrame:
    """(key, text_hash, language, n_chars, whole, word, paragraph, unseen_word,
    unseen_paragraph), one row per distinct key and text: the mean of -log p
    over the text and over its worst passages, and the latter for a text of the
    model as if it had been left out.  With several shards, the characters' log-probabilities are
    written between them."""
    spark = documents.sparkSession
    n_shards = 1 + model.count() // shard_grams
    middle = F.when(F.col("kind") == 12, F.col("gram")).when(F.col("kind") == 13, F.col("gram").bitwiseAND(F.lit(ONE))).otherwise(F.shiftright("gram", BITS).bitwiseAND(F.lit(ONE)))
    kind = documents.schema[key].dataType.simpleString()
    columns = f"key {kind}, text_hash long, language string"
    rows = documents.select(F.col(key).alias("key"), F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("text_hash"), F.col(language).cast("string").alias("language"), F.col(text).cast("string").alias("text"), F.lit(b"").alias("logs"))
    for shard in range(n_shards):
        chosen = model.filter((F.col("kind") <= 1) | (middle % n_shards == shard)).toArrow()
        tables = spark.sparkContext.broadcast([chosen.column(c).to_numpy() for c in ("kind", "gram", "value")])
        last = shard == n_shards - 1

        def run(batches: Iterator[pa.RecordBatch], tables=tables, shard=shard, last=last) -> Iterator[pa.RecordBatch]:
            scorer = Scorer(*tables.value)
            for batch, texts in text_chunks(batches, "text"):
                grams, bounds = character_grams(texts)
                own = ((grams >> BITS) & ONE) % n_shards == shard
                logs = np.zeros((2, len(grams)), np.float32)
                if shard:
                    for start, end, part in zip(bounds[:-1], bounds[1:], batch.column("logs").to_pylist()):
                        logs[:, start:end] = np.frombuffer(part, np.float32).reshape(2, -1)
                logs[:, own] = scorer.score(grams[own])
                if last:
                    passages = [(0, max(len(grams), 1)), (0, WORD_CHARS), (0, PARAGRAPH_CHARS), (1, WORD_CHARS), (1, PARAGRAPH_CHARS)]
                    scores = [pa.array(worst_passages(logs[row], bounds, n), pa.float64()) for row, n in passages]
                    yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(np.diff(bounds).astype(np.int64)), *scores], names=["key", "text_hash", "language", "n_chars", *SCORES])
                else:
                    parts = [logs[:, start:end].tobytes() for start, end in zip(bounds[:-1], bounds[1:])]
                    yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(parts, pa.binary())], names=["key", "text_hash", "language", "text", "logs"])

        if last:
            rows = rows.mapInArrow(run, f"{columns}, n_chars long, " + ", ".join(f"{name} double" for name in SCORES))
        else:
            rows = written(rows.mapInArrow(run, f"{columns}, text string, logs binary"), "character-logs")
    return rows.dropDuplicates(["key", "text_hash", "language"])


def judge_fluency(documents: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang", trusted_share: float = TRUSTED_SHARE) -> DataFrame:
    """One row per distinct key and text: perplexity per character under a
    model of the trusted documents, that of its worst passages of a word's and
    of a paragraph's length with their language's limits, and ``kept``.

    ``trusted`` lists the keys of documents known to be good; the limits are
    quantiles of their scores, each as if the model had not seen that text.  A language with too few of them (and a null
    language) takes the limits of all trusted documents.  A text without
    characters has no perplexity and is not kept; without any trusted document
    nothing can be judged and the rest is kept.  Other columns are not read, so
    they cannot clash."""
    keys = trusted.select(F.col(key)).distinct()
    # The keys grow with the corpus, so both sides are shuffled at every size.
    model = fit_model(documents.select(key, text).join(keys.hint("merge"), key, "left_semi"), text)
    scored = written(log_perplexities(documents, model, key, text, language), "log-perplexities")
    judged = scored.filter("n_chars > 0").join(keys.withColumnRenamed(key, "key"), "key", "left_semi")
    # A text shorter than a passage says little: average characters fill it up.
    middle = judged.agg(F.percentile_approx("whole", 0.5)).first()[0] or 0.0
    lengths = {"word": WORD_CHARS, "paragraph": PARAGRAPH_CHARS}
    filled = {seen + name: F.col(seen + name) + (F.lit(middle) - F.col(seen + name)) * F.greatest(1 - F.col("n_chars") / length, F.lit(0.0)) for name, length in lengths.items() for seen in ("", "unseen_")}
    scored, judged = (rows.withColumns(filled) for rows in (scored, judged))
    limits = [F.percentile_approx(f"unseen_{name}", trusted_share, 10_000).alias(f"{name}_limit") for name in lengths]
    everywhere = judged.agg(*limits).first()
    by_language = judged.groupBy(F.col("language").alias("of")).agg(*limits, F.count(F.lit(1)).alias("n")).filter(F.col("n") >= MIN_TRUSTED)
    found = scored.join(by_language, F.col("language").eqNullSafe(F.col("of")), "left")
    bounds = {name: F.coalesce(f"{name}_limit", F.lit(everywhere[f"{name}_limit"]).cast("double")) for name in lengths}
    usual = [F.coalesce(F.col(name) <= bound, F.lit(True)) for name, bound in bounds.items()]
    return found.select(
        F.col("key").alias(key),
        "text_hash",
        F.col("language").alias(language),
        "n_chars",
        F.exp("whole").alias("perplexity"),
        *(F.exp(column).alias(f"{prefix}{name}_perplexity") for name, bound in bounds.items() for prefix, column in (("", F.col(name)), ("max_", bound))),
        ((F.col("n_chars") > 0) & usual[0] & usual[1]).alias("kept"),
    )
