"""Landed JSON payloads of the history and live feeds.

A payload holds ``hourly.time`` and one parallel array per measure.  Bodies
are parsed with a declared schema in which every array is ``array<string>``:
one bad element then spoils only itself, and values are cast after the
explode.  A corrupt-record column tells unparseable text from valid JSON
that lacks a field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerocast.config import TIME_LABEL_FORMAT

CORRUPT = "_corrupt_record"
REASONS = ["missing", "unparseable", "no_hourly", "empty", "missing_array", "unequal_lengths"]


def payload_schema(fields: Sequence[str]) -> T.StructType:
    arrays = [T.StructField("time", T.ArrayType(T.StringType()))]
    arrays += [T.StructField(f, T.ArrayType(T.StringType())) for f in fields]
    return T.StructType([T.StructField("hourly", T.StructType(arrays)),
                         T.StructField(CORRUPT, T.StringType())])


def all_fields_schema() -> T.StructType:
    """Schema covering the arrays of both feeds (a live poll may carry either)."""
    from aerocast.config import AIR_FIELDS, WEATHER_FIELDS
    return payload_schema([s for s, _ in AIR_FIELDS + WEATHER_FIELDS])


def parse(json_col: Column, fields: Sequence[str]) -> Column:
    return F.from_json(json_col, payload_schema(fields),
                       {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})


def with_parsed(df: DataFrame, json: str, fields: Sequence[str], name: str = "j") -> DataFrame:
    """``df`` with the parsed payloads of column ``json`` as ``name``.

    The result leaves a generator of one row each: later filters and checks read it,
    while they would parse the text again for every field if it were a plain column.
    """
    return df.select("*", F.explode(F.array(parse(F.col(json), fields))).alias(name))


def parseable(json_col: Column, parsed: Column) -> Column:
    return json_col.isNotNull() & parsed[CORRUPT].isNull()


def rejection_reason(json_col: Column, parsed: Column, fields: Sequence[str]) -> Column:
    """The first failing check, in order, or NULL for a valid payload."""
    time = parsed["hourly"]["time"]
    expr = (F.when(json_col.isNull(), "missing")
            .when(parsed[CORRUPT].isNotNull(), "unparseable")
            .when(parsed["hourly"].isNull() | time.isNull(), "no_hourly")
            .when(F.size(time) == 0, "empty"))
    absent = F.lit(False)
    unequal = F.lit(False)
    for f in fields:
        arr = parsed["hourly"][f]
        absent = absent | arr.isNull()
        unequal = unequal | (F.size(arr) != F.size(time))
    return expr.when(absent, "missing_array").when(unequal, "unequal_lengths")


def to_number(text: Column) -> Column:
    """A finite double from an element's text; NULL for JSON null, text that is
    not a number, NaN and infinities."""
    v = text.try_cast("double")
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def to_instant(label: Column) -> Column:
    """A ``yyyy-MM-ddTHH:mm`` label read as a UTC instant; NULL if unreadable."""
    return F.try_to_timestamp(label, F.lit(TIME_LABEL_FORMAT))


def current_hour_label(ts: Column) -> Column:
    """The label of the hour an instant falls in, ``yyyy-MM-ddTHH:00`` (UTC)."""
    return F.date_format(F.date_trunc("hour", ts), "yyyy-MM-dd'T'HH:00")


def hour_position(time: Column, label: Column) -> Column:
    """Zero-based index of the first element equal to ``label``, else the last
    index; NULL for an empty array."""
    p = F.array_position(time, label)
    return (F.when(F.size(time) == 0, F.lit(None).cast("int"))
            .when(p > 0, (p - 1).cast("int"))
            .otherwise((F.size(time) - 1).cast("int")))
