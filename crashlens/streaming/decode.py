"""Decode and encode accident event messages.

A message value is UTF-8 JSON holding one object with the keys ``City``,
``Severity`` and ``Timestamp``. Producers have written a missing value as a
bare ``NaN`` (not valid JSON), severities as floats (``2.0``) and sometimes
leave ``Timestamp`` out. Decoding accepts all of those and rejects anything
but one JSON object (not JSON, cut off, empty, text after the object, bytes
that are not UTF-8).

The same functions serve a batch table of messages and a stream: they are
column expressions evaluated inside each task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.functions import wall_clock, whole_number
from crashlens.sources.schemas import EVENT_PAYLOAD_SCHEMA

# JSON parser options: a bare NaN is read as a number token, and text that is
# not an object is kept in the corrupt-record field instead of failing.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "allowNonNumericNumbers": "true",
    "allowSingleQuotes": "false",
}

_MESSAGE_SCHEMA = T.StructType([*EVENT_PAYLOAD_SCHEMA.fields, T.StructField("_corrupt_record", T.StringType())])

# A quoted JSON string.
_STRING = r'(?s)"(?:[^"\\]++|\\.)*+"'

# How a bare NaN token comes back when its field is read as text, and the token in the message.
_READ_NAN = '"NaN"'
_BARE_NAN_CITY = r'"City"\s*:\s*NaN'


def message_text(value: str = "value") -> Column:
    """The message value read as UTF-8 text."""
    return F.col(value).cast("string")


def _one_object(text: Column) -> Column:
    """Whether text that starts with a valid JSON object holds nothing else.

    The parser stops at the object's end. Outside strings, that end is where
    as many braces were closed as opened, so it must be the last character.
    """
    trimmed = F.btrim(text, F.lit(" \t\r\n"))
    plain = F.regexp_replace(trimmed, _STRING, "")
    braces = F.regexp_replace(plain, r"[^{}]++", "")

    def follow(depth: Column, brace: Column) -> Column:
        return F.when((depth == 0) | (brace == ""), depth).otherwise(depth + F.when(brace == "{", 1).otherwise(-1))

    inner = F.split(F.substring(braces, F.lit(2), F.length(braces) - 2), "")
    closed_last = (braces == "{}") | (F.aggregate(inner, F.lit(1), follow) == 1)
    # The parser also takes bare infinities for numbers.
    return trimmed.startswith("{") & trimmed.endswith("}") & closed_last & ~plain.contains("I")


def payload(value: str = "value") -> Column:
    """The parsed JSON object, or NULL for anything but one object in UTF-8."""
    text = message_text(value)
    parsed = F.from_json(text, _MESSAGE_SCHEMA, JSON_OPTIONS)
    return F.when(F.is_valid_utf8(text) & _one_object(text) & parsed["_corrupt_record"].isNull(), parsed)


def decode_payload(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``accepted``, ``City``, ``Severity`` and ``Timestamp`` decoded from ``value``.

    City is NULL when null, NaN or absent; Severity is the whole number a
    numeric value denotes (``2.0`` gives 2), else NULL; Timestamp is the
    wall-clock time ``yyyy-MM-dd HH:mm:ss[.f]``, else NULL. All three are
    NULL for rejected messages.
    """
    p = df.withColumn("_payload", payload(value))
    j = F.col("_payload")
    p = p.withColumn("accepted", j.isNotNull())
    ok = F.col("accepted")
    missing = (j["City"] == F.lit(_READ_NAN)) & message_text(value).rlike(_BARE_NAN_CITY)
    city = F.when(ok & ~missing, j["City"])
    # Read as a number, a severity written as text is missing.
    number = F.from_json(message_text(value), "Severity double", JSON_OPTIONS)["Severity"]
    severity = F.when(ok & number.isNotNull(), whole_number(j["Severity"]))
    ts = F.when(ok, wall_clock(j["Timestamp"], allow_t=False))
    return (
        p.withColumn("City", city)
        .withColumn("Severity", severity)
        .withColumn("Timestamp", ts)
        .drop("_payload")
    )


def decode_messages(feed: DataFrame) -> DataFrame:
    """One row per message: partition, offset, broker_time, accepted, City, Severity, Timestamp."""
    return decode_payload(feed).select(
        "partition", "offset", "broker_time", "accepted", "City", "Severity", "Timestamp"
    )


def rejected_messages(feed: DataFrame) -> DataFrame:
    """Messages that are not a JSON object, with their raw text."""
    return (
        decode_payload(feed)
        .where(~F.col("accepted"))
        .select("partition", "offset", "broker_time", F.coalesce(message_text(), F.lit("")).alias("raw"))
    )


def accepted_events(feed: DataFrame) -> DataFrame:
    """Decoded fields of accepted messages only, keeping the message columns."""
    return decode_payload(feed).where(F.col("accepted"))


def encode_events(accidents: DataFrame) -> DataFrame:
    """One keyless message per accident row: UTF-8 JSON of City, Severity and Timestamp.

    Missing values are written as JSON null (never a bare NaN); Timestamp is
    the Start_Time text unchanged.
    """
    body = F.struct(
        F.col("City").alias("City"),
        F.col("Severity").alias("Severity"),
        F.col("Start_Time").alias("Timestamp"),
    )
    return accidents.select(F.encode(F.to_json(body, {"ignoreNullFields": "false"}), "UTF-8").alias("value"))
