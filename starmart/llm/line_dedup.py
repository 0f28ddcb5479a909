"""Removal of lines that many documents share, such as menus and notices.

Lines are compared by hash.  The hashes are dealt out by range, together with
a slice number of their document, and sorted by document and position within
each slice, so the lines of one hash stream past in order and only the first
of each slice goes on.  A line found in a third of all documents fills many
slices, which lie in neighbouring ranges, instead of one task.  The result is
a bitmap of the lines to keep per document; texts are not moved until it is
applied.  Everything is built from DataFrame functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.tables import free_name, written

BLANKS = " \t\n\x0b\x0c\r"
MIN_CHARS = 40
MIN_DOCUMENTS = 5
SLICES = 4096
WORD_BITS = 64
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The line without blanks at its ends and with A-Z lower-cased."""
    bare = F.trim(line, F.lit(BLANKS))
    return F.when(F.length(bare) == F.octet_length(bare), F.lower(bare)).otherwise(F.translate(bare, CAPITALS, SMALL))


def _text_hash(text: str) -> Column:
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def shared_lines(
    documents: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Bitmaps of the lines to drop: (key, text_hash, dropped), one row per
    document that loses a line.  Bit ``i % 64`` of element ``i // 64`` stands
    for line ``i``; elements after the last drop are left out.

    A line is dropped if its key has at least ``min_chars`` code points and is
    found in at least ``min_documents`` documents, unless its document has the
    largest ``key`` of them.  Rows with a null key are documents below all others."""
    lines = documents.select(
        F.col(key).alias("document"), _text_hash(text).alias("text_hash"), F.posexplode(F.split(F.coalesce(F.col(text), F.lit("")), "\n")).alias("at", "line")
    ).select("document", "text_hash", "at", line_key(F.col("line")).alias("line"))
    hashed = written(
        lines.filter(F.length("line") >= min_chars).select(
            "document", "text_hash", "at", F.xxhash64("line").alias("hash"), F.hash("line").alias("check"), F.pmod("text_hash", F.lit(SLICES)).cast("int").alias("slice")
        ),
        "line-hashes",
    )
    line, part = ["hash", "check"], ["hash", "check", "slice"]
    ordered = Window.partitionBy(*part).orderBy(F.col("document").desc_nulls_last(), "text_hash", "at")
    before = F.lag(F.struct("document", "text_hash")).over(ordered)
    firsts = hashed.repartitionByRange(*part).select(*part, "document", (~before.eqNullSafe(F.struct("document", "text_hash"))).alias("first"))
    found = firsts.filter("first").groupBy(*line).agg(F.count(F.lit(1)).alias("n_documents"), F.max("document").alias("keeper"))
    repeated = found.filter(F.col("n_documents") >= min_documents).drop("n_documents")
    drops = hashed.join(repeated, line).filter(~F.col("document").eqNullSafe(F.col("keeper")))
    bits = drops.groupBy("document", "text_hash", F.expr(f"at div {WORD_BITS}").cast("int").alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, at % {WORD_BITS})")).alias("bits")
    )
    words = F.map_from_entries(F.collect_list(F.struct("word", "bits")))
    return bits.groupBy("document", "text_hash").agg(words.alias("words"), F.max("word").alias("last")).select(
        F.col("document").alias(key),
        "text_hash",
        F.expr("transform(sequence(0, last), w -> coalesce(try_element_at(words, w), 0L))").alias("dropped"),
    )


def drop_shared_lines(documents: DataFrame, key: str = "doc_id", text: str = "text", n_lines: str = "n_lines", n_dropped: str = "n_dropped", **limits: int) -> DataFrame:
    """``documents`` without their shared lines (see ``shared_lines``), the
    rest joined by line breaks, and with the number of lines before dropping
    and of lines dropped.

    A null or empty text is one empty line and becomes ''.  Repeated rows lose
    the same lines.  Other columns stay; columns already named like the two
    counts are replaced."""
    own_key, own_hash, dropped = (free_name(documents, name) for name in ("_key", "_hash", "_dropped"))
    bitmaps = shared_lines(documents, key, text, **limits).select(F.col(key).alias(own_key), F.col("text_hash").alias(own_hash), F.col("dropped").alias(dropped))
    joined = documents.join(bitmaps, F.col(key).eqNullSafe(F.col(own_key)) & (_text_hash(text) == F.col(own_hash)), "left")
    kept = F.expr(f"filter(split(`{text}`, '\\n'), (line, i) -> coalesce(shiftright(try_element_at(`{dropped}`, int(i div {WORD_BITS}) + 1), i % {WORD_BITS}) & 1, 0) = 0)")
    body = F.coalesce(F.col(text), F.lit(""))
    lost = F.aggregate(dropped, F.lit(0), lambda n, bits: n + F.bit_count(bits))
    changed = {
        text: F.when(F.col(dropped).isNull(), body).otherwise(F.array_join(kept, "\n")),
        n_lines: F.size(F.split(body, "\n")).cast("long"),
        n_dropped: F.coalesce(lost, F.lit(0)).cast("long"),
    }
    return joined.withColumns(changed).select(*[c for c in documents.columns if c not in (n_lines, n_dropped)], n_lines, n_dropped)
