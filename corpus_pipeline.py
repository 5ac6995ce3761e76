"""From raw documents to packed training sequences, as stages that each write their result before the next.

``run`` applies the stages to the ``documents`` table. All but the last return documents with the same
columns: quality rules and benchmark decontamination drop documents, near-duplicate detection keeps one
of each group, and passage removal shortens texts (and corrects ``n_chars``). Any further column, whatever
its name, leaves each of these stages as it came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontamination, packing, quality_rules, simhash_dedup, substring_dedup
from tessera.llm.jobs import stored, tokenizer_file
from tessera.session import read_table


# Benchmark questions with fewer tokens stand in ordinary prose by chance.
LEAST_LEAKED_TOKENS = 5
# Columns that the operators read by name.
READ = ("doc_id", "text", "lang")


def apart(docs: DataFrame) -> DataFrame:
    """``docs`` with numbers as names of the columns that no operator reads, so that none clashes with a result's."""
    return docs.toDF(*(c if c in READ else f"column_{i}" for i, c in enumerate(docs.columns)))


def named_as(found: DataFrame, docs: DataFrame) -> DataFrame:
    """Only the columns of ``docs`` out of a result on :func:`apart`, under their own names."""
    return found.select(apart(docs).columns).toDF(*docs.columns)


def with_key(docs: DataFrame) -> DataFrame:
    """Add a key that equal rows share and different texts under one id, or without one, don't."""
    return docs.withColumn("document_key", F.xxhash64("doc_id", "text"))


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the repetition rules and whose tokenizer fertility is usual for their language."""
    measured = stored(quality_rules.measure(apart(docs), tokenizer_file("piece_bpe_32k.model")), "quality-measures")
    return named_as(quality_rules.judge(measured).filter("kept"), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents whose fingerprints are linked, the one with the smallest id; of equal rows, one."""
    prints = stored(simhash_dedup.fingerprints(docs), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first")
    chosen = simhash_dedup.group_documents(prints).groupBy("component").agg(first).select(F.col("first.row_key").alias("document_key"))
    return named_as(with_key(apart(docs)).join(chosen, "document_key", "left_semi").dropDuplicates(["document_key"]), docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts without the passages that an earlier document has; documents left without words go."""
    cleaned = substring_dedup.remove_repeats(apart(docs)).filter("n_removed = 0 OR n_words > n_removed")
    shorter = named_as(cleaned.withColumn("text", F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))), docs)
    return shorter.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else shorter


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without benchmark questions."""
    rows = with_key(apart(docs))
    by_key = rows.select(F.col("document_key").alias("doc_id"), "text")
    leaks = decontamination.find_leaks(by_key, read_table(spark, tables_dir, "benchmark"))
    leaked = leaks.filter(F.col("n_tokens") >= LEAST_LEAKED_TOKENS).select(F.col("doc_id").alias("document_key")).distinct()
    return named_as(rows.join(leaked, "document_key", "left_anti"), docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place of every document in training sequences."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated passages", drop_repeated_passages),
    ("benchmark leaks", drop_leaked_benchmarks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in turn over the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
