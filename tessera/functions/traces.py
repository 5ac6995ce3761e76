"""Item-trace envelopes: ``(user, item)`` events carried in broker messages.

A message value holds envelopes separated by single spaces. An envelope is a
JSON object whose string field ``Data`` is URL-encoded ``0=<user>:<item>``.
The pair is the text between the first and second '=', split at ':' with
trailing empty parts dropped; exactly two parts must remain (the user may be
empty). Envelopes failing any step are malformed and counted, never raised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import space_tokens, split_keep_inner


def envelopes(records: DataFrame, value: str = "msg_value") -> DataFrame:
    """One row per envelope with its 1-based ``pos``; null values give none."""
    return records.select(
        "*", F.posexplode(space_tokens(F.col(value))).alias("_pos0", "envelope")
    ).withColumn("pos", (F.col("_pos0") + 1).cast("int")).drop("_pos0")


def classify_envelopes(env: DataFrame) -> DataFrame:
    """Add ``user_id``, ``item_id`` (text) and ``status``: 'ok', 'malformed' or 'bad_pair'.

    Every step is a column of its own, so that an envelope is parsed and decoded once, however often a later step uses it.
    """
    # The parser stops after the first value, so whatever follows it is checked apart.
    alone = F.json_array_length(F.concat(F.lit("["), F.col("envelope"), F.lit("]"))) == 1
    parsed = F.when(alone, F.try_parse_json(F.col("envelope")))
    steps = env.withColumn("_node", F.try_variant_get(parsed, "$.Data", "variant"))
    is_text = F.schema_of_variant("_node") == "STRING"
    steps = steps.withColumn("_data", F.when(is_text, F.try_variant_get("_node", "$", "string")))
    steps = steps.withColumn("_segment", F.try_element_at(F.split(F.try_url_decode("_data"), "=", -1), F.lit(2)))
    steps = steps.withColumn("_parts", split_keep_inner("_segment", "[:]"))
    status = (
        F.when(F.col("_data").isNull(), F.lit("malformed"))
        .when(F.coalesce(F.size("_parts") == 2, F.lit(False)), F.lit("ok"))
        .otherwise(F.lit("bad_pair"))
    )
    return steps.withColumn("status", status).select(
        "*",
        F.when(F.col("status") == "ok", F.col("_parts")[0]).alias("user_id"),
        F.when(F.col("status") == "ok", F.col("_parts")[1]).alias("item_id"),
    ).drop("_node", "_data", "_segment", "_parts")


def decimal_id(text) -> F.Column:
    """A decimal integer id as bigint; anything else is null."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike("^[0-9]+\\z"), (c).try_cast("bigint"))
