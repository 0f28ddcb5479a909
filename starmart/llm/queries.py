"""The corpus operators applied to the tables of a folder: ``documents``,
``labels`` and ``benchmark``, with the settings meant for production.

Each function returns one row per document (or per match) with counts and
digests, so results of any size can be compared without moving texts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (
    bpe,
    decontaminate,
    language_id,
    line_dedup,
    perplexity,
    phrases,
    quality_rules,
    recompression,
    simhash,
    suffix_dedup,
    token_alignment,
    token_store,
)
from starmart.sources.workspace import new_work_folder

END_OF_DOCUMENT = 1


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def trusted_keys(labels: DataFrame) -> DataFrame:
    """Keys of documents labelled as good and not toxic."""
    return labels.filter("quality = 1 AND toxic = 0").select("doc_id")


def document_fluency(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of the trusted ones, and whether it is kept."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return perplexity.judge_fluency(documents, trusted_keys(labels)).drop("text_hash")


def stored_token_ids(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Writes all documents to a token store and reads back where each lies."""
    store = new_work_folder(spark, "token-store")
    token_store.write_store(read_table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json", tokenizers), store, END_OF_DOCUMENT)
    return token_store.stored_documents(spark, store).withColumnRenamed("key", "doc_id")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near copies."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a copied or edited benchmark item, with the alignment score."""
    return decontaminate.benchmark_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's count of lines, of shared lines dropped, and a digest of the rest."""
    kept = line_dedup.drop_shared_lines(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality signals and the verdict of the voting rules."""
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"]
    return quality_rules.judge_quality(read_table(spark, folder, "documents")).select(*first)


def byte_pair_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text decoded from them."""
    ranks = tokenizer_path("byte_bpe_50k.tiktoken", tokenizers)
    return bpe.token_digests(bpe.encode(read_table(spark, folder, "documents").select("doc_id", "text"), ranks), ranks)


def repeated_byte_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's bytes covered by strings found earlier, and a digest of the rest."""
    cut = suffix_dedup.drop_repeated_bytes(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_word_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words covered by passages found elsewhere, and a digest of the rest."""
    cut = recompression.drop_repeated_words(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def linked_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How every document's tokens in two vocabularies line up."""
    files = (tokenizer_path(name, tokenizers) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return token_alignment.token_links(read_table(spark, folder, "documents"), *files)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from two thirds of them and held out on the rest."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = language_id.identify_languages(read_table(spark, folder, "documents"), learn=~held_out)
    return found.withColumn("held_out", held_out).select("doc_id", "held_out", "lang_pred", "score", "foreign")


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of every language whose words belong together."""
    return phrases.collocations(read_table(spark, folder, "documents"))
