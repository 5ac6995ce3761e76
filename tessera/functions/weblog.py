"""Access-log lines in combined log format, parsed with one fixed pattern."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The access-log pattern: ip, ident, user, [time], "request", status, bytes, "referer", "agent".
ACCESS_LOG_PATTERN = (
    r'^([\d.]+) (\S+) (\S+) \[([\w\d:/]+\s[+\-]\d{4})\] "(.+?)" (\d{3}) ([\d\-]+) "([^"]+)" "([^"]+)"'
)
ACCESS_LOG_FIELDS = ["ip", "ident", "user", "time_text", "request", "status", "bytes", "referer", "agent"]
TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
# User values that mark an anonymous request.
ANONYMOUS_USERS = ["-", '"-"']


def parse_access_log(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``matched`` and the typed log fields; unmatched lines keep nulls."""
    matched = F.coalesce(F.col(line).rlike(ACCESS_LOG_PATTERN), F.lit(False))
    out = lines.withColumn("matched", matched)
    for i, name in enumerate(ACCESS_LOG_FIELDS, start=1):
        out = out.withColumn(name, F.when(F.col("matched"), F.regexp_extract(F.col(line), ACCESS_LOG_PATTERN, i)))
    return (
        out.withColumn("ts", F.try_to_timestamp(F.col("time_text"), F.lit(TIME_FORMAT)))
        .withColumn("status", (F.col("status")).try_cast("int"))
        .withColumn("bytes", F.when(F.col("bytes").rlike("^[0-9]+\\z"), (F.col("bytes")).try_cast("bigint")))
    )


def access_log_stats(parsed: DataFrame) -> DataFrame:
    """Lines and bytes per (ip, user, request); anonymous and unmatched lines share the null key."""
    named = F.col("matched") & ~F.col("user").isin(ANONYMOUS_USERS)
    keyed = parsed.select(
        *[F.when(named, F.col(c)).alias(c) for c in ["ip", "user", "request"]],
        F.when(F.col("matched"), F.col("bytes")).alias("b"),
    )
    return keyed.groupBy("ip", "user", "request").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("b"), F.lit(0)).cast("long").alias("bytes")
    )
