"""Column expressions reused across analyses.  All are built-in Spark SQL expressions, so they stay inside
whole-stage code generation."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_SECOND = 1_000_000

# Payload fields read from an audit record.  Every leaf is declared as text so that an unexpected JSON type
# (a quoted boolean, an object where a string was expected) never turns a readable record into a corrupt one.
AUDIT_PAYLOAD = T.StructType([
    T.StructField("userIdentity", T.StringType()),
    T.StructField("sourceIPAddress", T.StringType()),
    T.StructField("errorCode", T.StringType()),
    T.StructField("readOnly", T.StringType()),
    T.StructField("cloudRegion", T.StringType()),
    T.StructField("_corrupt_record", T.StringType()),
])
USER_IDENTITY = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("userName", T.StringType()),
])


def parse_audit_payload(text: Column) -> Column:
    """Parse an audit record; unreadable text sets ``_corrupt_record``, NULL text gives a NULL struct."""
    return F.from_json(text, AUDIT_PAYLOAD, {"columnNameOfCorruptRecord": "_corrupt_record", "mode": "PERMISSIVE"})


def valid_json(text: Column | str) -> Column:
    """Whether a text is one JSON value and nothing else; false for NULL.  An object may repeat a key."""
    return F.coalesce(F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>")) == 1, F.lit(False))


def parse_user_identity(text: Column) -> Column:
    return F.from_json(text, USER_IDENTITY)


def epoch_micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def utc_hour(ts: Column) -> Column:
    """Hour of day (0-23) in UTC, whatever the session time zone."""
    return (F.pmod(F.unix_seconds(ts), F.lit(86_400)) / F.lit(3_600)).cast("int")


def utc_date(ts: Column) -> Column:
    """Calendar date in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86_400)).cast("int"))


def time_bucket(ts: Column, seconds: int) -> Column:
    """Index of the fixed, epoch-aligned time bucket of ``seconds`` that holds ``ts``."""
    return F.floor(epoch_micros(ts) / F.lit(seconds * MICROS_PER_SECOND)).cast("long")


def yes_no(flag: Column) -> Column:
    return F.when(flag, F.lit("Yes")).otherwise(F.lit("No"))


def list_or_none(arr: Column) -> Column:
    """Join a string list with ', ', or the string 'None' for an empty list."""
    return F.when(F.size(arr) > 0, F.array_join(arr, ", ")).otherwise(F.lit("None"))


def unit_hash(seed: int, *cols: Column) -> Column:
    """A repeatable pseudo-random number in [0, 1) from the given key columns and a seed."""
    h = F.xxhash64(F.lit(seed), *cols)
    return (F.pmod(h, F.lit(1 << 52)).cast("double") / F.lit(float(1 << 52)))


def fold_case(text: Column | str) -> Column:
    """Lower-case A to Z only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def call_name(source: str = "event_source", name: str = "event_name") -> Column:
    """What an audit event called, as policies write it: the service, a colon and the event's name, in lower case."""
    return fold_case(F.concat(F.substring_index(source, ".", 1), F.lit(":"), name))


def like_pattern(entry: Column | str) -> Column:
    """A policy entry, in which ``*`` and ``?`` are wildcards, in LIKE syntax with its own special characters escaped."""
    return F.translate(F.regexp_replace(entry, r"([%_\\])", r"\\$1"), "*?", "%_")
