"""Corpus jobs over a folder of tables: each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import centroid_clusters, decontamination, language_id, minhash_dedup, packing, quality_rules, simhash_dedup, source_divergence, subword_lattice, substring_dedup, suffix_dedup, token_counts, url_filter
from tessera.llm.staging import stored
from tessera.session import read_table

URL_RULES = [
    url_filter.Rule("com", "/", "allow"),
    url_filter.Rule("example.com", "/en/", "block"),
    url_filter.Rule("www.example.com", "/en/", "allow"),
    url_filter.Rule("net", "/es/", "block"),
    url_filter.Rule("net", "/fr/", "block"),
]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> Column:
    """A document's fold, from the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled documents of two folds in three."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(fold(3) == 1, F.lit(False))
    model = language_id.fit(docs.filter(fold(3) != 1))
    return language_id.predict(docs, model).withColumn("held_out", held_out).select("doc_id", "held_out", "lang_pred", "score")


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every crawled page by host and path rules."""
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document under a 32,000-piece vocabulary, for budgeting a training run."""
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in training sequences of 2,048 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition, symbol and tokenizer-fertility measures of every document, and whether it is kept."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    measured = stored(quality_rules.measure(docs, tokenizer_file("piece_bpe_32k.model")).drop("text"), "quality-measures")
    return quality_rules.judge(measured).drop("lang", "script")


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of documents that it nearly copies."""
    prints = stored(simhash_dedup.fingerprints(read_table(spark, tables_dir, "documents")), "fingerprints")
    grouped = simhash_dedup.group_documents(prints)
    return grouped.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that are left once passages of earlier documents are removed."""
    cleaned = substring_dedup.remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under word counts and a subword lattice learned from nine folds in ten."""
    docs = read_table(spark, tables_dir, "documents")
    learn = fold(10) != 0
    counts = stored(subword_lattice.word_counts(docs, learn), "word-counts")
    n_docs = docs.filter(learn).count()
    n_words, distinct, once = counts.filter("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n"), F.count_if(F.col("n") == 1)).first()
    total = n_words + n_docs
    end_share = (n_docs + 0.1) / (total + 1)
    start = subword_lattice.Lattice.ranked(tokenizer_file("piece_bpe_32k.model"), end_share)
    lattice = subword_lattice.fit(counts, start, end_share)
    words = stored(subword_lattice.scored_words(counts, lattice, total, (once + 1) / (n_words + 2)), "word-scores")
    scored = subword_lattice.score_documents(docs, words, total, distinct + (n_docs > 0), n_docs, float(lattice.end / np.log(10)))
    return scored.select("doc_id", F.coalesce(fold(10) == 0, F.lit(False)).alias("held_out"), "n_tokens", "n_known",
                         F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark questions, with their numbers, names and units as they were or changed."""
    return decontamination.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def repeated_byte_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of every document in strings of 400 bytes that the corpus holds more than once."""
    return suffix_dedup.find_repeats(read_table(spark, tables_dir, "documents")).drop("spans")


def document_jaccard_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word runs."""
    return minhash_dedup.group_documents(read_table(spark, tables_dir, "documents"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen clusters of the embeddings, started from vectors picked by the checksum of their ids."""
    order = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    return centroid_clusters.cluster_vectors(read_table(spark, tables_dir, "embeddings"), order)


def source_word_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the word use of each source differs from others in its language, and the words that set it apart."""
    return source_divergence.audit_sources(read_table(spark, tables_dir, "documents"))
