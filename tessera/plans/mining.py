"""Pattern mining over click baskets: frequent page sets, rules and sequential patterns.

A basket is the set of distinct URLs one user viewed on one UTC day; a
sequence is a user's baskets in day order.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import read_table

MIN_SUPPORT = 0.3
MIN_CONFIDENCE = 0.8
SEQUENCE_SUPPORT = 0.5
MAX_PATTERN_ITEMS = 5


def utc_day(ts) -> F.Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts) / 86400).cast("int"))


def user_day_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(user_id, day, items)`` with items the sorted distinct URLs viewed that day."""
    views = read_table(spark, tables_dir, "page_views").dropDuplicates(["view_id"]).where(F.col("user_id").isNotNull())
    return views.groupBy("user_id", utc_day("view_ts").alias("day")).agg(F.array_sort(F.collect_set("url")).alias("items"))


def _model(spark: SparkSession, tables_dir: str):
    baskets = user_day_baskets(spark, tables_dir).select("items").persist()
    return FPGrowth(itemsCol="items", minSupport=MIN_SUPPORT, minConfidence=MIN_CONFIDENCE).fit(baskets), baskets


def frequent_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page sets in at least 30% of user-day baskets, with their basket counts."""
    model, _ = _model(spark, tables_dir)
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("long").alias("freq"))


def association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules with one-page consequents and confidence of at least 0.8 from the frequent page sets."""
    model, _ = _model(spark, tables_dir)
    rules = model.associationRules
    return rules.select(F.array_sort("antecedent").alias("antecedent"), F.col("consequent")[0].alias("consequent"),
                        "confidence", "support")


def frequent_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequential page-set patterns contained in at least half of the users' day sequences."""
    baskets = user_day_baskets(spark, tables_dir)
    seqs = baskets.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("day", "items"))).alias("_d")).select(
        F.transform("_d", lambda e: e["items"]).alias("sequence"))
    ps = PrefixSpan(minSupport=SEQUENCE_SUPPORT, maxPatternLength=MAX_PATTERN_ITEMS, sequenceCol="sequence")
    out = ps.findFrequentSequentialPatterns(seqs)
    return out.select(F.transform("sequence", lambda s: F.array_sort(s)).alias("pattern"), F.col("freq").cast("long").alias("freq"))
