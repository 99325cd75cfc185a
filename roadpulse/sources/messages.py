"""Decoding and validating reading messages (the classifier's input side).

A message value is a UTF-8 JSON object and nothing else. It is decoded in one parse with
a fixed schema, as the middle one of three array elements. The outer two hold a hash of
the value, so text that follows the object, whatever it is, can't pass for part of it:
it would have to contain its own hash. A field of another type than the schema's is
null: text fields take JSON strings, ``vehicles`` integers (not ``140.0`` or ``"140"``),
the others numbers or one of the strings ``NaN``, ``Infinity`` and ``-Infinity``. Only
values that may come from another type are looked at again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.config import DEFAULT_THRESHOLDS, READING_FIELDS, Thresholds
from roadpulse.functions.congestion import congestion_level
from roadpulse.functions.materialize import with_computed_once
from roadpulse.functions.timefmt import parse_iso_local
from roadpulse.schemas import READING_SCHEMA

_CORRUPT = "_corrupt_record"
_TEXT_FIELDS = tuple(f.name for f in READING_SCHEMA if isinstance(f.dataType, T.StringType))
_DECODE_SCHEMA = T.StructType().add("values", T.ArrayType(READING_SCHEMA)).add(_CORRUPT, T.StringType())
# What a number, boolean, list or object looks like when it is read as text.
_NOT_TEXT = r"(?s)^(-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?|true|false|[\[{].*)$"
# A JSON text; possessive repeats keep long ones off the stack.
_JSON_TEXT = r'(?s)"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
_DECODE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowNonNumericNumbers": "false",
}

# Reasons a message is not a reading, in the order they are tested.
NOT_JSON, NO_LOCATION, BAD_VEHICLES, NO_RATIO = "not_json", "no_location", "bad_vehicles", "no_ratio"

MESSAGE_KEY = ("msg_partition", "msg_offset")
CLASSIFIED_COLUMNS = MESSAGE_KEY + READING_FIELDS


def _mark(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def _parse(text: Column) -> Column:
    mark = F.concat(F.lit('{"timestamp":"'), _mark(text), F.lit('"}'))
    return F.from_json(F.concat(F.lit('{"values":['), mark, F.lit(","), text, F.lit(","), mark, F.lit("]}")), _DECODE_SCHEMA, _DECODE_OPTIONS)


def _is_object(parsed: Column, text: Column) -> Column:
    """Whether the value is one JSON object and nothing else."""
    values = parsed["values"]
    alone = (F.size(values) == 3) & (F.get(values, F.lit(0))["timestamp"] == _mark(text)) & (F.get(values, F.lit(2))["timestamp"] == _mark(text))
    return F.coalesce(alone & F.is_valid_utf8(text) & text.rlike(r"^\s*\{"), F.lit(False))


def _fields_from_parse(parsed: Column, text: Column, is_object: Column) -> dict[str, Column]:
    """The eight reading fields; all null if the value is no JSON object."""

    def typed(field: T.StructField) -> Column:
        value = F.get(parsed["values"], F.lit(1))[field.name]
        if field.name in _TEXT_FIELDS:
            kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(text), f"$.{field.name}", "variant"))
            return F.when(~value.rlike(_NOT_TEXT), value).when(kind == "STRING", value)
        if isinstance(field.dataType, T.DoubleType):
            word = F.get_json_object(text, f"$.{field.name}")
            return F.when(value.isNull() & parsed[_CORRUPT].isNotNull() & word.isin("NaN", "Infinity", "-Infinity"), word.try_cast("double")).otherwise(value)
        return value

    return {f.name: F.when(is_object, typed(f)) for f in READING_SCHEMA}


def reject_reason(d: Mapping[str, Column]) -> Column:
    """First failing rule of the classifier's validity filter, null when
    the message is a valid reading. A blank but non-empty location passes;
    nothing is trimmed."""
    return (
        F.when(~d["is_object"], F.lit(NOT_JSON))
        .when(d["location"].isNull() | (d["location"] == F.lit("")), F.lit(NO_LOCATION))
        .when(d["vehicles"].isNull() | (d["vehicles"] <= F.lit(0)), F.lit(BAD_VEHICLES))
        .when(d["ratio"].isNull(), F.lit(NO_RATIO))
    )


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Messages with their decoded fields and reject reason.

    The JSON parse, the test for an object and the fields are each computed
    once per row (see :mod:`roadpulse.functions.materialize`); later filters
    and projections read their output, so no value is looked at again.
    """
    kept = [*MESSAGE_KEY, *keep]
    text, parsed, is_object = F.col("_t"), F.col("_p"), F.col("_is_object")
    value = F.col("msg_value").cast("string")
    rows = with_computed_once(messages, kept, _p=_parse(value), _t=value)
    rows = with_computed_once(rows, [*kept, "_p", "_t"], _is_object=_is_object(parsed, text))
    rows = with_computed_once(rows, [*kept, "_is_object"], **_fields_from_parse(parsed, text, is_object))
    reason = reject_reason({**{f: F.col(f) for f in READING_FIELDS}, "is_object": is_object})
    return rows.select(*kept, *READING_FIELDS, reason.alias("reason"))


def classify_messages(
    messages: DataFrame,
    keep: tuple[str, ...] = (),
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """The classifier: decode, keep valid readings, recompute the level from
    the speed and the published ratio (the sent level is ignored), and
    project the reading fields in payload order. Stateless and narrow: no
    shuffle, so it runs unchanged on a stream."""
    decoded = decode_messages(messages, keep)
    valid = decoded.filter(F.col("reason").isNull())
    return valid.select(
        *MESSAGE_KEY,
        *keep,
        "location",
        "vehicles",
        congestion_level(F.col("current_speed"), F.col("ratio"), thresholds).alias("congestion_level"),
        "current_speed",
        "freeflow_speed",
        "ratio",
        "confidence",
        "timestamp",
    )


def invalid_messages(messages: DataFrame) -> DataFrame:
    """The quarantine: every message the classifier drops, with the first
    rule it fails and its raw value."""
    decoded = decode_messages(messages, keep=("msg_value",))
    return decoded.filter(F.col("reason").isNotNull()).select(*MESSAGE_KEY, "reason", "msg_value")


def message_fields(messages: DataFrame) -> DataFrame:
    """The fields and kinds of value that senders use, with the number of messages and of
    values that the classifier's schema loses.

    Each text in a message gets a letter in front, so that it can't be taken for a number,
    object or constant once all values are read as text."""
    decoded = decode_messages(messages, keep=("msg_ts", "msg_value")).filter(~F.col("reason").eqNullSafe(F.lit(NOT_JSON)))
    marked = F.regexp_replace(F.col("msg_value").cast("string"), _JSON_TEXT, '"s$1"')
    options = {k: v for k, v in _DECODE_OPTIONS.items() if k != "columnNameOfCorruptRecord"}
    empty = F.array_compact(F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in READING_FIELDS if f != "congestion_level"]))
    read = with_computed_once(decoded, ["msg_ts"], _fields=F.from_json(marked, "map<string,string>", options), _empty=empty)

    def kind(value: Column) -> Column:
        return (
            F.when(value.isNull(), F.lit("null"))
            .when(value.startswith("s"), F.lit("string"))
            .when(value.startswith("{"), F.lit("object"))
            .when(value.startswith("["), F.lit("array"))
            .when(value.isin("true", "false"), F.lit("boolean"))
            .when(value.rlike("^-?[0-9]+$"), F.lit("integer"))
            .otherwise(F.lit("decimal"))
        )

    entry = lambda field, kind: F.struct(field.alias("field"), kind.alias("kind"))
    sent = F.transform(F.map_entries("_fields"), lambda e: entry(F.substring(e["key"], F.lit(2), F.length(e["key"])), kind(e["value"])))
    names = F.transform(F.map_keys("_fields"), lambda k: F.substring(k, F.lit(2), F.length(k)))
    absent = F.transform(F.array_except(F.array(*map(F.lit, READING_FIELDS)), names), lambda f: entry(f, F.lit("absent")))
    rows = read.select("msg_ts", "_empty", F.inline(F.array_distinct(F.concat(sent, absent))))
    lost = F.array_contains(F.col("_empty"), F.col("field")) & ~F.col("kind").isin("null", "absent")
    return rows.groupBy("field", "kind").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(lost).alias("lost"), F.min("msg_ts").alias("first_seen"), F.max("msg_ts").alias("last_seen")
    )


def with_event_time(readings: DataFrame, name: str = "event_time") -> DataFrame:
    """Add the parsed payload time (null when the text does not parse), in place of a column
    of that name. It is parsed once per row, however often order keys and filters use it."""
    return with_computed_once(readings, [c for c in readings.columns if c != name], **{name: parse_iso_local(F.col("timestamp"))})


def topic_order_key(event_time: str = "event_time") -> Column:
    """Total order of readings from the topic: payload time (unparseable
    first), then broker arrival time, partition and offset."""
    return F.struct(
        F.col(event_time).alias("t"),
        F.col("msg_ts").alias("ts"),
        F.col("msg_partition").alias("p"),
        F.col("msg_offset").alias("o"),
    )
