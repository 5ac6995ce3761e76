"""Relational jobs: joins, aggregates, SQL, ordering, set operations, sampling, text and logs."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import space_tokens
from tessera.functions.weblog import access_log_stats, parse_access_log
from tessera.operators import sampling as S
from tessera.operators.relational import left_join_defaults, null_safe_subtract, top_n, with_row_index
from tessera.session import bounded_broadcast, read_table, work_dir


def customer_orders_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inner equi-join of orders to customers; repeated keys multiply, null keys match nothing."""
    orders = read_table(spark, tables_dir, "orders")
    customers = read_table(spark, tables_dir, "customer")
    joined = orders.join(customers, orders["o_custkey"] == customers["c_custkey"])
    return joined.select("o_orderkey", "c_custkey", "c_name", "o_totalprice")


CUSTOMER_ORDERS_JOIN_SQL = """
SELECT o_orderkey, c_custkey, c_name, o_totalprice FROM orders JOIN customer ON o_custkey = c_custkey
"""


def customer_order_totals_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer with its order count and total; zero defaults when it has no orders.

    Orders are summed per customer before the join (partial aggregation), so the
    join sees one row per customer on each side.
    """
    orders = read_table(spark, tables_dir, "orders").where(F.col("o_custkey").isNotNull())
    totals = orders.groupBy(F.col("o_custkey").alias("c_custkey")).agg(
        F.count(F.lit(1)).alias("n_orders"), F.coalesce(F.sum("o_totalprice"), F.lit(0.0)).alias("total")
    )
    customers = read_table(spark, tables_dir, "customer").select("c_custkey")
    return left_join_defaults(customers, totals, ["c_custkey"], {"n_orders": 0, "total": 0.0}).select(
        "c_custkey", F.col("n_orders").cast("long").alias("n_orders"), F.col("total").cast("double").alias("total")
    )


CUSTOMER_ORDER_TOTALS_LEFT_SQL = """
SELECT c.c_custkey, count(o.o_orderkey)::BIGINT AS n_orders, coalesce(sum(o.o_totalprice), 0.0)::DOUBLE AS total
FROM customer c LEFT JOIN orders o ON o.o_custkey = c.c_custkey
GROUP BY c.c_custkey
"""


def global_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-table count, priced rows, sum, mean and maximum of the extended price."""
    li = read_table(spark, tables_dir, "lineitem")
    p = F.col("l_extendedprice")
    return li.agg(
        F.count(F.lit(1)).alias("n"), F.count(p).alias("priced"), F.sum(p).alias("total"), F.avg(p).alias("mean"),
        F.max(p).alias("max"),
    )


GLOBAL_TOTALS_SQL = """
SELECT count(*)::BIGINT AS n, count(l_extendedprice)::BIGINT AS priced, sum(l_extendedprice) AS total,
       avg(l_extendedprice) AS mean, max(l_extendedprice) AS max FROM lineitem
"""


def rating_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings, distinct users and distinct movies of the ratings table."""
    r = read_table(spark, tables_dir, "film_ratings")
    return r.agg(
        F.count(F.lit(1)).alias("ratings"), F.count_distinct("user_id").alias("users"),
        F.count_distinct("movie_id").alias("movies"),
    )


RATING_PROFILE_SQL = """
SELECT count(*)::BIGINT AS ratings, count(DISTINCT user_id)::BIGINT AS users, count(DISTINCT movie_id)::BIGINT AS movies
FROM film_ratings
"""

# Rating at which implicit feedback turns positive.
IMPLICIT_PIVOT = 2.5


def rating_implicit_feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explicit ratings turned into implicit-feedback confidence and relevance."""
    r = read_table(spark, tables_dir, "film_ratings")
    conf = F.col("rating").cast("double") - F.lit(IMPLICIT_PIVOT)
    return r.select("user_id", "movie_id", "rated_at", conf.alias("confidence"), (conf > 0).alias("relevant"))


RATING_IMPLICIT_FEEDBACK_SQL = """
SELECT user_id, movie_id, rated_at, rating::DOUBLE - 2.5 AS confidence, rating::DOUBLE - 2.5 > 0 AS relevant
FROM film_ratings
"""


def sql_customer_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SQL over a registered customer view: range and equality predicates and a formatted label."""
    read_table(spark, tables_dir, "customer").createOrReplaceTempView("customer_records")
    return spark.sql(
        """
        SELECT c_custkey, concat('Key: ', CAST(c_custkey AS STRING), ', Name: ', c_name) AS label
        FROM customer_records
        WHERE c_nationkey BETWEEN 13 AND 19 AND c_acctbal > 0
        """
    )


SQL_CUSTOMER_FILTER_SQL = """
SELECT c_custkey, 'Key: ' || c_custkey::VARCHAR || ', Name: ' || c_name AS label
FROM customer WHERE c_nationkey BETWEEN 13 AND 19 AND c_acctbal > 0
"""


def nested_field_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build people with a nested address record, then filter and select on nested fields."""
    customers = read_table(spark, tables_dir, "customer")
    nations = bounded_broadcast(read_table(spark, tables_dir, "nation"))
    regions = bounded_broadcast(read_table(spark, tables_dir, "region"))
    people = (
        customers.join(nations, customers["c_nationkey"] == nations["n_nationkey"], "left")
        .join(regions, F.col("n_regionkey") == regions["r_regionkey"], "left")
        .select("c_custkey", "c_name", F.struct(F.col("n_name").alias("nation"), F.col("r_name").alias("region")).alias("address"))
    )
    return people.where(F.col("address.region") == "ASIA").select("c_custkey", "c_name", F.col("address.nation").alias("nation"))


NESTED_FIELD_SELECT_SQL = """
SELECT c_custkey, c_name, n_name AS nation FROM customer
LEFT JOIN nation ON c_nationkey = n_nationkey LEFT JOIN region ON n_regionkey = r_regionkey
WHERE r_name = 'ASIA'
"""


def top_rows_sorted(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The 10 most expensive orders, nulls last, ties by order key."""
    orders = read_table(spark, tables_dir, "orders")
    order = [F.col("o_totalprice").desc_nulls_last(), F.col("o_orderkey").asc()]
    return top_n(orders, order, n).select("pos", "o_orderkey", "o_totalprice")


TOP_ROWS_SORTED_SQL = """
SELECT * FROM (SELECT row_number() OVER (ORDER BY o_totalprice DESC NULLS LAST, o_orderkey) ::INT AS pos,
  o_orderkey, o_totalprice FROM orders) WHERE pos <= 10
"""


def row_indexing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contiguous 0-based positions of documents by id, then text (nulls first)."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    indexed = with_row_index(docs, [F.col("doc_id").asc(), F.col("text").asc_nulls_first()])
    return indexed.select("doc_id", "idx")


ROW_INDEXING_SQL = """
SELECT doc_id, (row_number() OVER (ORDER BY doc_id, text NULLS FIRST) - 1)::BIGINT AS idx FROM documents
"""


def distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct line items over all columns, nulls equal."""
    return read_table(spark, tables_dir, "lineitem").distinct()


DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM lineitem"


def bag_subtract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links whose reverse link does not exist; surviving repeats stay."""
    edges = read_table(spark, tables_dir, "link_edges").select("src", "dst")
    reverse = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return null_safe_subtract(edges, reverse)


BAG_SUBTRACT_SQL = """
SELECT src, dst FROM link_edges e
WHERE NOT EXISTS (SELECT 1 FROM link_edges r WHERE r.dst IS NOT DISTINCT FROM e.src AND r.src IS NOT DISTINCT FROM e.dst)
"""

SAMPLE_SEED = 7


def fraction_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable 10% Bernoulli sample of orders."""
    orders = read_table(spark, tables_dir, "orders")
    return S.sample_fraction(orders, 0.1, SAMPLE_SEED, ["o_orderkey"]).select("o_orderkey", "o_custkey", "o_totalprice")


def fixed_size_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly 100 orders, uniformly and repeatably."""
    orders = read_table(spark, tables_dir, "orders")
    return S.sample_exact(orders, 100, SAMPLE_SEED, ["o_orderkey"]).select("o_orderkey", "o_custkey", "o_totalprice")


def stratified_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 10% sample of each event type, kept as a table, with each type's sampled share."""
    events = read_table(spark, tables_dir, "events")
    sampled = S.sample_by_key(events, "event_type", 0.1, SAMPLE_SEED)
    path = work_dir(spark, "stratified-sample")
    sampled.write.parquet(path)
    return _share_report(events, spark.read.parquet(path), with_share=True)


def stratified_sample_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly ceil(10% of n) events of each type, kept as a table, with the sizes."""
    events = read_table(spark, tables_dir, "events")
    sampled = S.sample_by_key_exact(events, "event_type", 0.1, SAMPLE_SEED)
    path = work_dir(spark, "stratified-sample-exact")
    sampled.write.parquet(path)
    return _share_report(events, spark.read.parquet(path), with_share=False)


def replacement_sample_report(spark: SparkSession, tables_dir: str, fraction: float = 0.1) -> DataFrame:
    """Each event type's share in samples drawn with replacement, beside its share in all events.

    Four samples are kept as tables: a tenth of all events and a tenth of each type, each once at random size and once exact.
    """
    base = work_dir(spark, "replacement-samples")
    S.numbered(read_table(spark, tables_dir, "events"), "event_type").write.parquet(f"{base}/events")
    events = spark.read.parquet(f"{base}/events")
    samples = {
        "plain": S.draw_fraction(events, fraction, SAMPLE_SEED), "plain_exact": S.draw_exact(events, int(events.count() * Decimal(str(fraction))), SAMPLE_SEED),
        "by_type": S.draw_fraction(events, fraction, SAMPLE_SEED + 1), "by_type_exact": S.draw_exact(events, fraction, SAMPLE_SEED, "event_type"),
    }
    for name, sample in samples.items():
        sample.write.parquet(f"{base}/{name}")
    no, one = F.lit(0), F.lit(1)
    counts = events.select("event_type", one.alias("total"), no.alias("approx_n"), no.alias("exact_n"), no.alias("exact_rows"))
    approx, exact = (spark.read.parquet(f"{base}/{name}") for name in ("by_type", "by_type_exact"))
    counts = counts.unionByName(approx.select("event_type", no.alias("total"), one.alias("approx_n"), no.alias("exact_n"), no.alias("exact_rows")))
    drawn = exact.groupBy("event_type", "row").agg(F.count(one).alias("exact_n"))
    counts = counts.unionByName(drawn.select("event_type", no.alias("total"), no.alias("approx_n"), "exact_n", one.alias("exact_rows")))
    report = counts.groupBy("event_type").agg(*[F.sum(c).alias(c) for c in ("total", "approx_n", "exact_n", "exact_rows")])
    # One row of sums.
    sums = F.broadcast(report.agg(*[F.sum(c).alias(f"_{c}") for c in ("total", "approx_n", "exact_n")]))
    share = lambda c: F.when(F.col(f"_{c}") > 0, F.col(c) / F.col(f"_{c}")).otherwise(0.0)
    return report.crossJoin(sums).select(
        "event_type", "total", "approx_n", "exact_n", "exact_rows", share("total").alias("share"), share("approx_n").alias("approx_share"), share("exact_n").alias("exact_share"))


def _share_report(full: DataFrame, sampled: DataFrame, with_share: bool) -> DataFrame:
    totals = full.groupBy("event_type").agg(F.count(F.lit(1)).alias("total"))
    drawn = sampled.groupBy("event_type").agg(F.count(F.lit(1)).alias("sampled"))
    out = totals.join(drawn, totals["event_type"].eqNullSafe(drawn["event_type"]), "left").select(
        totals["event_type"], "total", F.coalesce(F.col("sampled"), F.lit(0)).cast("long").alias("sampled")
    )
    if with_share:
        out = out.withColumn("share", F.col("sampled") / F.col("total"))
    return out


def weighted_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders split 80/20 into disjoint, complete, repeatable parts."""
    orders = read_table(spark, tables_dir, "orders")
    return orders.select("o_orderkey", S.weighted_split(orders, [0.8, 0.2], SAMPLE_SEED, ["o_orderkey"]).alias("part"))


def token_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per space-separated token of each document, with its 1-based position."""
    docs = read_table(spark, tables_dir, "documents").where(F.col("text").isNotNull())
    return docs.select("doc_id", F.posexplode(space_tokens("text")).alias("_p", "token")).select(
        "doc_id", (F.col("_p") + 1).cast("int").alias("pos"), "token"
    )


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each space-separated word over all documents."""
    docs = read_table(spark, tables_dir, "documents").where(F.col("text").isNotNull())
    return docs.select(F.explode(space_tokens("text")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def weblog_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Access-log lines parsed into typed fields; unmatched lines keep nulls."""
    parsed = parse_access_log(read_table(spark, tables_dir, "weblog_lines"))
    return parsed.select(
        "log_file", "line_no", "matched", "ip", "ident", "user", "time_text", "ts", "request", "status", "bytes",
        "referer", "agent",
    )


def weblog_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and bytes per (ip, user, request); anonymous and unparsable lines share the null key."""
    return access_log_stats(parse_access_log(read_table(spark, tables_dir, "weblog_lines")))


def rating_false_positives_from(ratings: DataFrame, films: DataFrame, predictions: DataFrame,
                                low: float = 1.0, high: float = 4.0) -> DataFrame:
    """Ratings at or below ``low`` whose prediction is at or above ``high``, with film titles.

    ``predictions`` is ``(user_id, movie_id, prediction)`` or ``(movie_id, prediction)``.
    """
    keys = [c for c in ("user_id", "movie_id") if c in predictions.columns]
    scored = ratings.join(predictions, keys)
    hits = scored.where((F.col("rating") <= low) & (F.col("prediction") >= high))
    return hits.join(films.select("movie_id", "title"), "movie_id").select(
        "user_id", "movie_id", "title", "rating", "prediction", "rated_at"
    )


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label counts and shares with a dense index in ascending label order."""
    from tessera.operators.stats import class_balance as balance

    return balance(read_table(spark, tables_dir, "embeddings"), "label")


CLASS_BALANCE_SQL = """
SELECT label, (row_number() OVER (ORDER BY label) - 1)::INT AS index, n, n / sum(n) OVER () AS fraction
FROM (SELECT label, count(*)::BIGINT AS n FROM embeddings WHERE label IS NOT NULL GROUP BY label)
"""


def column_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of three line-item measures."""
    from tessera.operators.stats import describe

    return describe(read_table(spark, tables_dir, "lineitem"), ["l_quantity", "l_extendedprice", "l_discount"])


COLUMN_DESCRIBE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count({c})::BIGINT AS count, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"min({c})::DOUBLE AS min, max({c})::DOUBLE AS max FROM lineitem"
    for c in ["l_quantity", "l_extendedprice", "l_discount"]
)


def _nonblank_lines(batch):
    """Lines of each text (split at LF), numbered from 1, kept when not blank after trimming."""
    import pandas as pd

    out = []
    for doc_id, text in zip(batch["doc_id"], batch["text"]):
        if text is None:
            continue
        for i, line in enumerate(text.split("\n"), start=1):
            trimmed = line.strip(" \t\r")
            if trimmed:
                out.append((doc_id, i, trimmed))
    return pd.DataFrame(out, columns=["doc_id", "line_no", "line"])


def flat_map_udf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A user function emitting each non-blank line of a document, with its line number."""
    from tessera.operators.udf import flat_map

    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return flat_map(docs, _nonblank_lines, "doc_id long, line_no int, line string")


def _space_pieces_sql(col: str) -> str:
    """DuckDB list of the pieces of ``col`` between single spaces, trailing empty pieces removed."""
    return (f"CASE WHEN {col} = '' THEN [''] WHEN rtrim({col}, ' ') = '' THEN []::VARCHAR[] "
            f"ELSE string_split(rtrim({col}, ' '), ' ') END")


WORD_COUNTS_SQL = f"""
SELECT word, count(*)::BIGINT AS n FROM (
  SELECT unnest({_space_pieces_sql('text')}) AS word FROM documents WHERE text IS NOT NULL) GROUP BY word
"""

TOKEN_EXPLODE_SQL = f"""
SELECT doc_id, unnest(range(1, len(l) + 1))::INT AS pos, unnest(l) AS token FROM (
  SELECT doc_id, {_space_pieces_sql('text')} AS l FROM documents WHERE text IS NOT NULL)
"""

WEBLOG_STATS_SQL = r"""
WITH p AS (
  SELECT regexp_matches(line, '^([\d.]+) (\S+) (\S+) \[([\w\d:/]+\s[+\-]\d{4})\] "(.+?)" (\d{3}) ([\d\-]+) "([^"]+)" "([^"]+)"') AS m,
         regexp_extract(line, '^([\d.]+) (\S+) (\S+) \[([\w\d:/]+\s[+\-]\d{4})\] "(.+?)" (\d{3}) ([\d\-]+) "([^"]+)" "([^"]+)"',
                        ['ip', 'ident', 'usr', 't', 'req', 'st', 'b', 'ref', 'ag']) AS g
  FROM weblog_lines),
k AS (
  SELECT CASE WHEN m AND g.usr NOT IN ('-', '"-"') THEN g.ip END AS ip,
         CASE WHEN m AND g.usr NOT IN ('-', '"-"') THEN g.usr END AS "user",
         CASE WHEN m AND g.usr NOT IN ('-', '"-"') THEN g.req END AS request,
         CASE WHEN m AND regexp_full_match(g.b, '[0-9]+') THEN TRY_CAST(g.b AS BIGINT) END AS b
  FROM p)
SELECT ip, "user", request, count(*)::BIGINT AS n, coalesce(sum(b), 0)::BIGINT AS bytes FROM k GROUP BY ALL
"""
