"""Audit-log analyses: flattening and de-duplication, per-event features and the brute-force login rule.

Users are identified by ``(account_id, user_name)`` everywhere, so one job serves a whole fleet.

Scale notes
-----------
* De-duplication is one aggregate on ``event_id`` with a map-side partial step, so a burst of redeliveries
  of one event collapses before the shuffle.
* Per-user windows never put one user's whole history into one task.  Events are cut into fixed time buckets
  per user; each bucket also receives the few earlier events its window can reach (the logins of the last
  120 s before it, or the last four events before it), so a very active user spreads over many tasks and the
  answers stay exact.
* Rarity is a small aggregate joined back on ``(account_id, event_name)``; adaptive execution broadcasts it
  when it is small and splits skewed keys otherwise.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cirrusguard import rules
from cirrusguard.functions.columns import (
    epoch_micros, parse_audit_payload, parse_user_identity, time_bucket, utc_date, utc_hour, MICROS_PER_SECOND)

FLAT_COLUMNS = ["event_id", "account_id", "event_time", "user_name", "event_source", "event_name",
                "source_ip", "error_code", "read_only"]
CURATED_COLUMNS = ["event_id", "account_id", "event_time", "delivered_at", "event_date", "event_source",
                   "event_name", "user_name", "source_ip", "error_code", "read_only", "user_type", "payload_valid"]


def delivery_order() -> F.Column:
    """Which copy of a redelivered event wins: earliest delivery, then the smallest payload (NULL last)."""
    return F.struct(F.col("delivered_at"), F.col("cloud_trail_event").isNull(), F.col("cloud_trail_event"))


def dedupe_deliveries(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``event_id``: the copy that was delivered first, with ``columns`` (default: all)."""
    keep = columns or [c for c in raw.columns if c != "event_id"]
    # The order's columns lead the struct, so that the long payload crosses the shuffle once.
    rest = [c for c in keep if c not in ("delivered_at", "cloud_trail_event")]
    first = F.min(F.struct("delivered_at", F.col("cloud_trail_event").isNull().alias("_no_payload"),
                           "cloud_trail_event", *rest))
    return (raw.groupBy("event_id").agg(first.alias("_copy"))
            .select("event_id", *[f"_copy.{c}" for c in keep]))


def parse_payloads(events: DataFrame) -> DataFrame:
    """Typed fields of the embedded JSON record.

    ``user_name`` is the flat ``username`` field, else the record's ``userIdentity.userName``.  A NULL,
    unreadable or non-object record leaves the payload fields NULL and ``read_only`` false.
    """
    # Later columns name the parsed record instead of repeating its expression, so each payload is parsed once.
    return (events
            .withColumn("_p", parse_audit_payload(F.col("cloud_trail_event")))
            .withColumn("_valid", F.col("_p").isNotNull() & F.col("_p._corrupt_record").isNull())
            .withColumn("_ident", parse_user_identity(F.when(F.col("_valid"), F.col("_p.userIdentity"))))
            .withColumn("user_name", F.coalesce(F.col("username"), F.when(F.col("_valid"), F.col("_ident.userName"))))
            .withColumn("source_ip", F.when(F.col("_valid"), F.col("_p.sourceIPAddress")))
            .withColumn("error_code", F.when(F.col("_valid"), F.col("_p.errorCode")))
            .withColumn("read_only", F.coalesce(F.col("_valid") & (F.col("_p.readOnly") == F.lit("true")), F.lit(False)))
            .withColumn("region", F.when(F.col("_valid"), F.col("_p.cloudRegion")))
            .withColumn("user_type", F.when(F.col("_valid"), F.col("_ident.type")))
            .withColumn("payload_valid", F.col("_valid"))
            .drop("_p", "_ident", "_valid"))


RAW_EVENT_COLUMNS = ["account_id", "event_time", "delivered_at", "event_source", "event_name", "username",
                     "cloud_trail_event"]


def flatten_audit(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Raw audit export -> one flat typed row per distinct event (the audit event schema and ``extra`` payload fields).

    Copies are removed first and each surviving payload is parsed once, in parallel after the shuffle.  Jobs
    that read the flat events several times materialize them, so the JSON is never parsed twice."""
    return parse_payloads(dedupe_deliveries(raw, RAW_EVENT_COLUMNS)).select(*FLAT_COLUMNS, *extra)


def curate_audit(raw: DataFrame, keep_payload: bool = False) -> DataFrame:
    """Raw audit export -> the curated event table (flat fields plus delivery, date and payload validity).
    ``keep_payload`` also keeps the raw ``cloud_trail_event``, which later merges need to pick a winner."""
    extra = ["cloud_trail_event"] if keep_payload else []
    return (parse_payloads(dedupe_deliveries(raw, RAW_EVENT_COLUMNS))
            .withColumn("event_date", utc_date(F.col("event_time")))
            .select(*CURATED_COLUMNS, *extra))


def event_hour(events: DataFrame) -> DataFrame:
    return events.withColumn("hour_of_day", utc_hour(F.col("event_time")))


def event_flags(events: DataFrame) -> DataFrame:
    return (events
            .withColumn("is_error", F.col("error_code").isNotNull().cast("int"))
            .withColumn("is_readonly", F.coalesce(F.col("read_only"), F.lit(False)).cast("int")))


def event_rarity(events: DataFrame, scope: tuple[str, ...] = ("account_id",)) -> DataFrame:
    """``1 / (events with the same name in the same scope)``; NULL for a NULL name."""
    keys = [*scope, "event_name"]
    counts = (events.filter(F.col("event_name").isNotNull())
              .groupBy(*keys).agg(F.count(F.lit(1)).alias("_name_events")))
    return (events.join(counts, keys, "left")
            .withColumn("event_rarity", F.lit(1.0) / F.col("_name_events"))
            .drop("_name_events"))


def recent_failed_count(events: DataFrame, rows: int = rules.RECENT_FAILED_ROWS, bucket_seconds: int = 3_600,
                        scope: tuple[str, ...] = ("account_id",)) -> DataFrame:
    """Sum of ``is_error`` over each user's event and the ``rows - 1`` events right before it.

    Order is ``(event_time, event_id)`` per user.  NULL for events without a user.  Exact for any bucket size:
    each time bucket of a user gets the last ``rows - 1`` events that precede it as read-only context.
    """
    back = rows - 1
    user = [*scope, "user_name"]
    has_user = F.col("user_name").isNotNull()
    keyed = events.filter(has_user).withColumn("_bucket", time_bucket(F.col("event_time"), bucket_seconds))
    order = [F.col("event_time"), F.col("event_id")]

    # The last `back` events of every (user, bucket); Spark limits each group before the shuffle.
    newest_first = Window.partitionBy(*user, "_bucket").orderBy(*[c.desc() for c in order])
    tails = (keyed.select(*user, "_bucket", "event_time", "event_id", "is_error")
             .withColumn("_from_end", F.row_number().over(newest_first))
             .filter(F.col("_from_end") <= back))
    # For the earliest tail row of each bucket, the `back` tail rows before it are the events that precede the
    # bucket.  This window only sees at most `back` rows per active bucket of a user.
    along = Window.partitionBy(*user).orderBy(*order)
    context = (tails
               .withColumn("_prev_bucket", F.lag("_bucket").over(along))
               .withColumn("_before", F.collect_list(F.struct("event_time", "event_id", "is_error"))
                           .over(along.rowsBetween(-back, -1)))
               .filter(F.col("_prev_bucket").isNull() | (F.col("_prev_bucket") != F.col("_bucket")))
               .select(*user, "_bucket", F.explode("_before").alias("_e"))
               .select(*user, "_bucket", "_e.event_time", "_e.event_id", "_e.is_error",
                       F.lit(True).alias("_context")))
    own = keyed.withColumn("_context", F.lit(False))
    merged = own.unionByName(context, allowMissingColumns=True)
    frame = Window.partitionBy(*user, "_bucket").orderBy(*order).rowsBetween(-back, 0)
    counted = (merged.withColumn("recent_failed_count", F.sum(F.col("is_error").cast("long")).over(frame))
               .filter(~F.col("_context")).drop("_context", "_bucket"))
    no_user = events.filter(~has_user).withColumn("recent_failed_count", F.lit(None).cast("long"))
    return counted.unionByName(no_user)


def audit_features(events: DataFrame, scope: tuple[str, ...] = ("account_id",)) -> DataFrame:
    """The five unscaled model features of every event; a NULL rarity or recent count becomes 0."""
    featured = recent_failed_count(event_rarity(event_flags(event_hour(events)), scope), scope=scope)
    return (featured
            .withColumn("event_rarity", F.coalesce(F.col("event_rarity"), F.lit(0.0)))
            .withColumn("recent_failed_count", F.coalesce(F.col("recent_failed_count"), F.lit(0).cast("long"))))


def brute_force_flags(events: DataFrame, window_seconds: int = rules.BRUTE_FORCE_WINDOW_SECONDS,
                      min_events: int = rules.BRUTE_FORCE_MIN_EVENTS, bucket_seconds: int = 3_600,
                      scope: tuple[str, ...] = ("account_id",)) -> DataFrame:
    """Add ``brute_force_detected``: a console login that completes ``min_events`` logins of its user within
    ``[t - window, t]`` (both bounds, the login itself and its ties count).  Every other event is false.

    Counting subtracts two growing frames, which costs O(1) per row even inside a long burst.  Each hour
    bucket of a user also receives the logins of the last ``window`` seconds before it, so no task holds a
    user's whole history.
    """
    if bucket_seconds < window_seconds:
        raise ValueError("bucket_seconds must be at least window_seconds")
    user = [*scope, "user_name"]
    candidate = ((F.col("event_name") == F.lit(rules.CONSOLE_LOGIN)) & F.col("user_name").isNotNull()
                 & F.col("event_time").isNotNull())
    window_us = window_seconds * MICROS_PER_SECOND
    bucket_us = bucket_seconds * MICROS_PER_SECOND
    logins = (events.filter(candidate)
              .withColumn("_us", epoch_micros(F.col("event_time")))
              .withColumn("_bucket", F.floor(F.col("_us") / F.lit(bucket_us)).cast("long")))
    reaches_next = F.col("_us") >= (F.col("_bucket") + 1) * F.lit(bucket_us) - F.lit(window_us)
    copies = F.when(reaches_next, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    spread = (logins.withColumn("_context", F.explode(copies))
              .withColumn("_key", F.col("_bucket") + F.col("_context").cast("long")))
    w = Window.partitionBy(*user, "_key").orderBy("_us")
    upto_now = F.count(F.lit(1)).over(w.rangeBetween(Window.unboundedPreceding, 0))
    too_old = F.count(F.lit(1)).over(w.rangeBetween(Window.unboundedPreceding, -(window_us + 1)))
    flagged = (spread.withColumn("brute_force_detected", (upto_now - too_old) >= F.lit(min_events))
               .filter(~F.col("_context"))
               .drop("_us", "_bucket", "_context", "_key"))
    others = events.filter(~F.coalesce(candidate, F.lit(False))).withColumn("brute_force_detected", F.lit(False))
    return flagged.unionByName(others)


def brute_force_users(flagged_events: DataFrame, scope: tuple[str, ...] = ("account_id",)) -> DataFrame:
    """Users with at least one flagged login and their number of flagged logins."""
    return (flagged_events.groupBy(*scope, "user_name")
            .agg(F.count(F.lit(1)).alias("flagged_events")))


def first_events(events: DataFrame, n: int = 5, scope: tuple[str, ...] = ("account_id",)) -> DataFrame:
    """The ``n`` earliest events of each scope (ties by ``event_id``) with their ``position``."""
    w = Window.partitionBy(*scope).orderBy("event_time", "event_id")
    return events.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= n)


def event_name_counts(events: DataFrame, scope: tuple[str, ...] = ("account_id",)) -> DataFrame:
    return (events.filter(F.col("event_name").isNotNull())
            .groupBy(*scope, "event_name").agg(F.count(F.lit(1)).alias("n")))


def brute_force_bursts(flagged_events: DataFrame, gap_seconds: int = rules.BRUTE_FORCE_WINDOW_SECONDS,
                       bucket_seconds: int = 3_600, scope: tuple[str, ...] = ("account_id",)) -> DataFrame:
    """Group each user's flagged logins into bursts: a gap of more than ``gap_seconds`` starts a new burst.

    Starts are found inside hour buckets that also receive the last ``gap_seconds`` before them.  Only the number of
    starts of each hour is added up over a user's whole history, so no task holds all logins of one user."""
    if bucket_seconds < gap_seconds:
        raise ValueError("bucket_seconds must be at least gap_seconds")
    user = [*scope, "user_name"]
    gap_us, bucket_us = gap_seconds * MICROS_PER_SECOND, bucket_seconds * MICROS_PER_SECOND
    bucket = F.floor(F.col("_us") / F.lit(bucket_us)).cast("long")
    reaches_next = F.col("_us") >= (bucket + 1) * F.lit(bucket_us) - F.lit(gap_us)
    spread = (flagged_events.withColumn("_us", epoch_micros(F.col("event_time")))
              .withColumn("_ahead", F.explode(F.when(reaches_next, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))))
              .withColumn("_hour", bucket + F.col("_ahead")))
    w = Window.partitionBy(*user, "_hour").orderBy("event_time", "event_id")
    starts = (F.col("_ahead") == 0) & F.coalesce(F.col("_us") - F.lag("_us").over(w) > F.lit(gap_us), F.lit(True))
    logins = (spread.withColumn("_start", starts.cast("int"))
              .withColumn("_nth", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
              .filter("_ahead = 0"))

    before = Window.partitionBy(*user).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (logins.groupBy(*user, "_hour").agg(F.sum("_start").alias("_starts"))
             .select(*[F.col(c).alias(f"_of_{c}") for c in (*user, "_hour")],
                     F.coalesce(F.sum("_starts").over(before), F.lit(0)).alias("_earlier")))
    same_hour = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in (*user, "_hour")])
    return (logins.join(hours, same_hour).withColumn("burst", (F.col("_earlier") + F.col("_nth")).cast("int"))
            .groupBy(*user, "burst").agg(
                F.min("event_time").alias("burst_start"), F.max("event_time").alias("burst_end"),
                F.count(F.lit(1)).alias("flagged_logins"), F.count_distinct("source_ip").alias("source_addresses"),
                F.min_by("event_id", F.struct("event_time", "event_id")).alias("first_event_id")))
