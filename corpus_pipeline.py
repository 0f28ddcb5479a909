"""From raw documents to token ids: the corpus operators as stages.

Each stage takes the documents its predecessor kept and returns what it keeps
with the same columns; the last returns token ids.  ``run`` writes every
stage's result to the session's shared checkpoint folder before the next one
reads it, so a lost executor never costs more than one stage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import bpe, decontaminate, line_dedup, perplexity, simhash
from starmart.llm.queries import read_table, tokenizer_path, trusted_keys
from starmart.llm.tables import free_name, written


def row_id(key: str = "doc_id", text_hash: str = "text_hash") -> Column:
    """What tells documents apart: the id, or its absence, and a hash of the text."""
    return F.struct(F.col(key).isNull().alias("nameless"), F.col(key).alias("doc_id"), F.col(text_hash).alias("text_hash"))


def with_row_id(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a column of :func:`row_id` and its name."""
    name, text_hash = free_name(docs, "_row"), free_name(docs, "_text_hash")
    hashed = docs.withColumn(text_hash, F.xxhash64(F.coalesce("text", F.lit(""))))
    return hashed.withColumn(name, row_id(text_hash=text_hash)).drop(text_hash), name


def without(docs: DataFrame, row: str, rejected: DataFrame) -> DataFrame:
    """``docs`` whose ``row`` is not in ``rejected``, which may grow with the
    documents and is therefore never broadcast through the driver."""
    return docs.join(rejected.select(row).distinct().hint("merge"), row, "left_anti")


def keep_fluent(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that read unlike the trusted ones of their language,
    and those without text."""
    judged = perplexity.judge_fluency(docs, trusted_keys(read_table(spark, sf_dir, "labels")))
    marked, row = with_row_id(docs)
    return without(marked, row, judged.filter(~F.col("kept")).select(row_id().alias(row))).select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes lines that many documents share out of all but one of them."""
    kept = line_dedup.drop_shared_lines(docs, n_lines=free_name(docs, "n_lines"), n_dropped=free_name(docs, "n_dropped"))
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies: that of smallest id,
    or by text hash if several share it or none has one.  Other documents
    stay, also if they share an id."""
    marked, row = with_row_id(docs)
    copies = simhash.near_duplicates(marked, row).filter(F.col(row) != F.col("component_id"))
    return without(marked, row, copies).dropDuplicates([row]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a copied or edited benchmark item."""
    marked, row = with_row_id(docs)
    leaks = decontaminate.benchmark_matches(marked, read_table(spark, sf_dir, "benchmark"), key=row)
    return without(marked, row, leaks).select(*docs.columns)


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document (little-endian unsigned 32-bit integers), their number, and
    whether they decode to the text."""
    encoded = bpe.encode_checked(docs.select("doc_id", "lang", "source", "text"), tokenizer_path("byte_bpe_50k.tiktoken"))
    return encoded.select("doc_id", "lang", "source", "n_tokens", "token_ids", "decodes")


STAGES = [
    ("quality classifier", keep_fluent),
    ("line dedup", drop_shared_lines),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
