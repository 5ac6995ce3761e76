"""Request-log records: the 19-field JSON request message, decoded and encoded.

Decoding never infers a schema: every field is read with an explicit type.
Ports are ints when the JSON holds an integer or a string of digits; the other
sixteen fields are kept as the JSON string exactly. ``visitDate`` is read as
``yyyy-MM-dd HH:mm:ss.SSS`` in UTC and is null in any other form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

PORT_FIELDS = ["serverPort", "localPort", "remotePort"]
# The request record's fields in their documented order.
REQUEST_FIELDS = [
    "requestHeaderMap", "responseHeaderMap", "serverName", "serverPort", "serverPath", "localName",
    "localAddr", "localPort", "remoteHost", "remoteAddr", "remotePort", "protocol", "schema", "method",
    "parameterMap", "queryString", "requestURI", "requestURL", "visitDate",
]
VISIT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"

_TEXT_SCHEMA = StructType([StructField(f, StringType()) for f in REQUEST_FIELDS])
_PORT_SCHEMA = StructType([StructField(f, IntegerType()) for f in PORT_FIELDS])


def is_json_object(text) -> Column:
    """True when the text is one complete JSON object (null, empty or truncated text, or text after it, is not)."""
    s = F.col(text) if isinstance(text, str) else text
    alone = F.json_array_length(F.concat(F.lit("["), s, F.lit("]"))) == 1
    return F.coalesce(F.json_object_keys(s).isNotNull() & s.rlike("\\}\\s*\\z") & alone, F.lit(False))


def parse_utc_millis(text) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss.SSS`` as a UTC instant; any other form gives null."""
    s = F.col(text) if isinstance(text, str) else text
    strict = s.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\.[0-9]{3}\\z")
    return F.when(strict, F.try_to_timestamp(F.concat(s, F.lit(" +0000")), F.lit(VISIT_FORMAT + " Z")))


def format_utc_millis(ts) -> Column:
    """Render an instant as ``yyyy-MM-dd HH:mm:ss.SSS`` UTC whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(F.to_utc_timestamp(c, F.current_timezone()), VISIT_FORMAT)


def decode_requests(messages: DataFrame, value: str = "msg_value") -> DataFrame:
    """Add the 19 typed request fields and ``visit_ts`` to records whose value is a JSON object.

    Returns ``(accepted, rejected)`` where rejected rows carry ``reason``.
    """
    ok = is_json_object(value)
    text = F.from_json(F.col(value), _TEXT_SCHEMA)
    ints = F.from_json(F.col(value), _PORT_SCHEMA)
    fields = []
    for f in REQUEST_FIELDS:
        if f in PORT_FIELDS:
            raw = text[f]
            from_string = F.when(raw.rlike("^[0-9]+\\z"), (raw).try_cast("int"))
            fields.append(F.coalesce(ints[f], from_string).alias(f))
        else:
            fields.append(text[f].alias(f))
    accepted = messages.where(ok).select("*", *fields).withColumn("visit_ts", parse_utc_millis("visitDate"))
    reason = (
        F.when(F.col(value).isNull(), F.lit("tombstone"))
        .when(F.col(value) == "", F.lit("empty"))
        .otherwise(F.lit("malformed"))
    )
    rejected = messages.where(~ok).withColumn("reason", reason)
    return accepted, rejected


def encode_request_value(df: DataFrame) -> Column:
    """The JSON request message of a decoded row: ports as numbers, nulls as JSON null.

    ``visitDate`` is rewritten from ``visit_ts`` when set, else the original text.
    """
    visit = F.coalesce(format_utc_millis("visit_ts"), F.col("visitDate"))
    cols = [visit.alias(f) if f == "visitDate" else F.col(f) for f in REQUEST_FIELDS]
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
