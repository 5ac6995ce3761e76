"""Jobs over ``short_posts``: tokens, hashtags, per-batch and sliding word counts, sketches.

Posts repeating a ``post_id`` count once; windows follow ``posted_at`` and
every row counts however late. Words are the pieces of a body between single
spaces (trailing empty pieces dropped, an empty body giving one empty word).
"""

from __future__ import annotations

from math import ceil, e, log

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import hashtags, space_tokens
from tessera.session import read_table
from tessera.streaming.panes import fold_windows, read_panes, run_pane_stream
from tessera.streaming.runner import run_batches, run_distinct_batches, stream_paths, table_stream, write_batch_partition
from tessera.streaming.sketches import count_min_estimates, count_min_table
from tessera.streaming.state import MergedState
from tessera.streaming.windows import tumbling_start


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "short_posts").dropDuplicates(["post_id"])


def _post_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_stream(spark, tables_dir, "short_posts")


def _words(posts: DataFrame) -> DataFrame:
    return posts.where(F.col("body").isNotNull()).select(
        "post_id", "posted_at", F.posexplode(space_tokens("body")).alias("_p", "word")
    ).withColumn("pos", (F.col("_p") + 1).cast("int")).drop("_p")


def hashtag_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Space-separated tokens starting with '#', with their 1-based positions."""
    posts = _posts(spark, tables_dir).where(F.col("body").isNotNull())
    tags = posts.select("post_id", F.explode(hashtags(space_tokens("body"))).alias("t"))
    return tags.select("post_id", F.col("t.pos").alias("pos"), F.col("t.tag").alias("tag"))


def top_k_counts(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most active users by post count, ties broken by user id."""
    counts = _posts(spark, tables_dir).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("n").desc(), F.col("user_id").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "user_id", "n")


def recoverable_post_word_counts(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Word counts per 1-second window, each micro-batch's counts appended to a folder by batch.

    A replayed micro-batch overwrites its own folder, so restarts never
    duplicate output; windows spanning several micro-batches are summed on read.
    A later run on the same ``state_dir`` goes on where the last one stopped.
    """
    sink, checkpoint = stream_paths(spark, "recoverable-word-counts", state_dir)
    run_pane_stream(_post_stream(spark, tables_dir), "posted_at", ["word"], 1, 1, sink, checkpoint, once=["post_id"], prepare=_words)
    panes = read_panes(spark, sink)
    return panes.groupBy(F.col("pane").alias("window_start"), "word").agg(F.sum("n").cast("long").alias("n"))


def post_sliding_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts over 10-minute windows ending every 2 seconds, zero counts omitted."""
    sink, checkpoint = stream_paths(spark, "sliding-word-counts")
    run_pane_stream(_post_stream(spark, tables_dir), "posted_at", ["word"], 600, 2, sink, checkpoint, once=["post_id"], prepare=_words)
    return fold_windows(read_panes(spark, sink), ["word"], 600, 2)


POST_BATCH_SQL = """
SELECT batch_start, lang, user_id, count(*) AS posts
FROM post_batch
GROUP BY batch_start, lang, user_id
"""


def post_batch_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 10-second batch and language: posts and distinct users, via SQL over each micro-batch.

    Each micro-batch is registered as a view on its own session and queried;
    the per-user partial rows it writes merge exactly across micro-batches.
    """
    sink, checkpoint = stream_paths(spark, "post-batch-sql")
    stream = _post_stream(spark, tables_dir).withColumn("batch_start", tumbling_start("posted_at", 10))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.createOrReplaceTempView("post_batch")
        write_batch_partition(batch.sparkSession.sql(POST_BATCH_SQL), sink, batch_id)

    run_distinct_batches(stream, handle, checkpoint, ["post_id"], "posted_at")
    partial = spark.read.parquet(sink)
    return partial.groupBy("batch_start", "lang").agg(
        F.sum("posts").cast("long").alias("posts"), F.count_distinct("user_id").alias("users")
    )


# Running totals present before the first post is read.
RUNNING_SEED = {"the": 1000, "and": 1}


# Length of the time chunks that a word's occurrences are numbered in.
RUNNING_CHUNK_S = 60


def running_totals(words: DataFrame, chunks: DataFrame, before: DataFrame) -> DataFrame:
    """Number each word's occurrences in stream order (posted_at, post_id, pos), going on from the totals ``before``.

    A hot word is not ranked in one task: occurrences are cut into time chunks (``_chunk``), each chunk's count in ``chunks``
    gets a prefix sum over this (small) per-word table, and occurrences are numbered within their (word, chunk) only.
    """
    earlier = Window.partitionBy("word").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunks.join(before, "word", "left").select(
        "word", "_chunk", (F.coalesce(F.col("n"), F.lit(0)) + F.coalesce(F.sum("_n").over(earlier), F.lit(0))).alias("_off"))
    within = Window.partitionBy("word", "_chunk").orderBy("posted_at", "post_id", "pos")
    numbered = words.withColumn("_i", F.row_number().over(within)).join(offsets, ["word", "_chunk"])
    return numbered.select("post_id", "pos", "word", (F.col("_off") + F.col("_i")).cast("long").alias("running"))


def running_word_counts(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """For every word occurrence, the seeded running total of that word, counted by a stream.

    Totals are kept per word across micro-batches and restarts and never expire. Each batch counts on from them in the
    order of posting; a post that comes in a later batch than its neighbours is counted there. A later run on the same
    ``state_dir`` goes on with the stored totals and reads new posts only.
    """
    sink, checkpoint = stream_paths(spark, "running-word-counts", state_dir)
    totals = MergedState(spark, f"{checkpoint}-totals", ["word"], {"n": F.sum})
    totals.seed(spark.createDataFrame(list(RUNNING_SEED.items()), "word string, n long"))

    def handle(posts: DataFrame, batch_id: int) -> None:
        words = _words(posts).withColumn("_chunk", tumbling_start("posted_at", RUNNING_CHUNK_S))
        # Counted once, for the numbering and for the totals.
        chunks = words.groupBy("word", "_chunk").agg(F.count(F.lit(1)).alias("_n")).persist()
        write_batch_partition(running_totals(words, chunks, totals.before(batch_id)), sink, batch_id)
        totals.add(chunks.select("word", F.col("_n").alias("n")), batch_id)
        chunks.unpersist()

    run_distinct_batches(_post_stream(spark, tables_dir), handle, checkpoint, ["post_id"], "posted_at")
    return spark.read.parquet(sink).drop("batch_id")


TREND_LENGTHS = (60, 10)
TREND_STEP = 2
TREND_TOP = 10


def trending_hashtags(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Top 10 hashtags and the number of distinct tags over 60 s and 10 s windows every 2 s.

    A stream counts tags per 2-second pane, batch by batch; windows are folded from the panes when read, so a late post
    still counts. A later run on the same ``state_dir`` reads new posts only.
    """
    sink, checkpoint = stream_paths(spark, "trending-hashtags", state_dir)

    def tags(posts: DataFrame) -> DataFrame:
        found = posts.where(F.col("body").isNotNull()).select("posted_at", F.explode(hashtags(space_tokens("body"))).alias("t"))
        return found.select("posted_at", F.col("t.tag").alias("tag"))

    run_pane_stream(_post_stream(spark, tables_dir), "posted_at", ["tag"], 2, TREND_STEP, sink, checkpoint, once=["post_id"], prepare=tags)
    results = []
    for length in TREND_LENGTHS:
        w = Window.partitionBy("window_end")
        ranked = fold_windows(read_panes(spark, sink), ["tag"], length, TREND_STEP).select(
            "window_end", "tag", "n",
            F.row_number().over(w.orderBy(F.col("n").desc(), F.col("tag").asc())).alias("rank"),
            F.count(F.lit(1)).over(w).alias("distinct_tags"),
        ).where(F.col("rank") <= TREND_TOP)
        results.append(ranked.select(
            F.lit(length).cast("int").alias("length_s"), "window_end", F.col("rank").cast("int").alias("rank"),
            "tag", "n", F.col("distinct_tags").cast("long").alias("distinct_tags"),
        ))
    return results[0].unionByName(results[1])


# Count-Min parameters: error share, failure probability, seed, heavy-hitter share.
CMS_EPS, CMS_DELTA, CMS_SEED, HEAVY_SHARE = 0.01, 0.001, 1, 0.001
HEAVY_TOP = 10


def heavy_hitter_users(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Approximate top 10 users per 10-second batch and overall from Count-Min sketches, with exact counts.

    A stream adds each micro-batch's counters to the overall sketch, which is kept across batches and restarts, and counts
    posts per user beside it for comparison. At most 1 / ``HEAVY_SHARE`` users can hold the least share, and only those are
    looked up in the sketch. A later run on the same ``state_dir`` merges into the stored sketch and reads new posts only.
    Scope -1 stands for the whole stream.
    """
    width, depth = ceil(e / CMS_EPS), ceil(log(1 / CMS_DELTA))
    _, checkpoint = stream_paths(spark, "heavy-hitters", state_dir)
    counted = MergedState(spark, f"{checkpoint}-counts", ["scope", "user_id"], {"exact": F.sum})
    sketch = MergedState(spark, f"{checkpoint}-sketch", ["d", "b"], {"c": F.sum})

    def handle(posts: DataFrame, batch_id: int) -> None:
        batches = posts.groupBy(F.unix_micros(tumbling_start("posted_at", 10)).alias("scope"), "user_id").agg(F.count(F.lit(1)).alias("exact"))
        both = F.explode(F.array(F.col("scope"), F.lit(-1).cast("long"))).alias("scope")
        counted.add(batches.select(both, "user_id", "exact"), batch_id)
        sketch.add(count_min_table(batches, [], "user_id", width, depth, CMS_SEED, F.col("exact")), batch_id)

    run_distinct_batches(_post_stream(spark, tables_dir), handle, checkpoint, ["post_id"], "posted_at")
    exact = counted.before()
    sizes = exact.groupBy("scope").agg(F.sum("exact").alias("_N"))
    heavy = exact.join(sizes, "scope").where(F.col("exact") >= HEAVY_SHARE * F.col("_N"))
    batch_sketches = count_min_table(exact.where("scope >= 0"), ["scope"], "user_id", width, depth, CMS_SEED, F.col("exact"))
    sketches = batch_sketches.unionByName(sketch.before().withColumn("scope", F.lit(-1).cast("long")))
    estimates = count_min_estimates(heavy.select("scope", "user_id"), sketches, ["scope"], "user_id", width, depth, CMS_SEED)
    w = Window.partitionBy("scope").orderBy(F.col("estimate").desc(), F.col("user_id").asc())
    ranked = estimates.join(heavy, ["scope", "user_id"]).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= HEAVY_TOP)
    return ranked.select(
        F.when(F.col("scope") >= 0, F.timestamp_micros("scope")).alias("batch_start"),
        F.col("rank").cast("int").alias("rank"), "user_id",
        F.col("estimate").cast("long").alias("estimate"), F.col("exact").cast("long").alias("exact"),
    )


HLL_LG_K = 12


def distinct_user_sketch(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Distinct users per 5-second batch and overall from 12-bit HyperLogLog sketches, beside exact counts.

    A stream keeps a sketch per 5-second batch and one for everything so far, and merges each micro-batch into them. The
    exact counts come from the sets of users, kept in the same way. Repeated posts change neither. A later run on the
    same ``state_dir`` merges into the stored sketches and reads new posts only.
    """
    _, checkpoint = stream_paths(spark, "distinct-users", state_dir)
    union = {"sketch": F.hll_union_agg}
    batches, overall = MergedState(spark, f"{checkpoint}-batches", ["batch_start"], union), MergedState(spark, f"{checkpoint}-overall", [], union)
    pairs, users = MergedState(spark, f"{checkpoint}-pairs", ["batch_start", "user_id"], {}), MergedState(spark, f"{checkpoint}-users", ["user_id"], {})

    def handle(posts: DataFrame, batch_id: int) -> None:
        keyed = posts.where(F.col("user_id").isNotNull()).select(tumbling_start("posted_at", 5).alias("batch_start"), "user_id")
        keyed = keyed.distinct().persist()
        sketches = keyed.groupBy("batch_start").agg(F.hll_sketch_agg("user_id", HLL_LG_K).alias("sketch"))
        for state, rows in ((batches, sketches), (overall, sketches), (pairs, keyed), (users, keyed)):
            state.add(rows, batch_id)
        keyed.unpersist()

    run_batches(_post_stream(spark, tables_dir), handle, checkpoint)
    per_batch = batches.before().join(pairs.before().groupBy("batch_start").agg(F.count("user_id").alias("exact")), "batch_start")
    # One row each.
    total = overall.before().crossJoin(users.before().agg(F.count("user_id").alias("exact"))).withColumn("batch_start", F.lit(None).cast("timestamp"))
    estimate = F.hll_sketch_estimate("sketch")
    return per_batch.unionByName(total).where("exact > 0").select(
        "batch_start", F.col("exact").cast("long").alias("exact"), estimate.cast("long").alias("estimate"),
        ((estimate / F.col("exact") - 1) * 100).cast("double").alias("error_pct"),
    )


TOP_K_COUNTS_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY n DESC, user_id)::INT AS rank, user_id, n FROM (
    SELECT user_id, count(*)::BIGINT AS n FROM (SELECT DISTINCT ON (post_id) * FROM short_posts) GROUP BY user_id))
WHERE rank <= 10
"""


HASHTAG_EXTRACT_SQL = """
SELECT post_id, pos::INT AS pos, tag FROM (
  SELECT post_id, unnest(range(1, len(l) + 1)) AS pos, unnest(l) AS tag FROM (
    SELECT post_id, CASE WHEN body = '' THEN [''] WHEN rtrim(body, ' ') = '' THEN []::VARCHAR[]
                         ELSE string_split(rtrim(body, ' '), ' ') END AS l
    FROM (SELECT DISTINCT ON (post_id) * FROM short_posts) WHERE body IS NOT NULL))
WHERE starts_with(tag, '#')
"""

DISTINCT_USER_EXACT_SQL = """
SELECT time_bucket(INTERVAL 5 SECOND, posted_at) AS batch_start, count(DISTINCT user_id)::BIGINT AS exact
FROM short_posts WHERE user_id IS NOT NULL GROUP BY 1
"""

RUNNING_WORD_COUNTS_SQL = """
WITH w AS (
  SELECT post_id, posted_at, unnest(range(1, len(l) + 1)) AS pos, unnest(l) AS word FROM (
    SELECT post_id, posted_at, CASE WHEN body = '' THEN [''] WHEN rtrim(body, ' ') = '' THEN []::VARCHAR[]
                                    ELSE string_split(rtrim(body, ' '), ' ') END AS l
    FROM (SELECT DISTINCT ON (post_id) * FROM short_posts) WHERE body IS NOT NULL))
SELECT post_id, pos::INT AS pos, word,
       (coalesce(s.seed, 0) + row_number() OVER (PARTITION BY word ORDER BY posted_at, post_id, pos))::BIGINT AS running
FROM w LEFT JOIN (VALUES ('the', 1000), ('and', 1)) s(sword, seed) ON w.word = s.sword
"""

TRENDING_HASHTAGS_SQL = """
WITH t AS (
  SELECT posted_at, unnest(CASE WHEN body = '' THEN [''] WHEN rtrim(body, ' ') = '' THEN []::VARCHAR[]
                                ELSE string_split(rtrim(body, ' '), ' ') END) AS tag
  FROM (SELECT DISTINCT ON (post_id) * FROM short_posts) WHERE body IS NOT NULL),
h AS (SELECT posted_at, tag FROM t WHERE starts_with(tag, '#')),
w AS (
  SELECT L, tag, unnest(range((epoch_us(posted_at) // 2000000 + 1) * 2000000,
                              (epoch_us(posted_at) + L * 1000000) // 2000000 * 2000000 + 1, 2000000)) AS e
  FROM h CROSS JOIN (VALUES (60), (10)) lens(L)),
c AS (SELECT L, e, tag, count(*)::BIGINT AS n FROM w GROUP BY L, e, tag),
r AS (SELECT L, e, tag, n, row_number() OVER (PARTITION BY L, e ORDER BY n DESC, tag) AS rank,
             count(*) OVER (PARTITION BY L, e) AS distinct_tags FROM c)
SELECT L::INT AS length_s, make_timestamp(e) AS window_end, rank::INT AS rank, tag, n, distinct_tags::BIGINT AS distinct_tags
FROM r WHERE rank <= 10
"""
