"""Audit-log jobs: flat events, per-event features, brute-force logins, previews and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrusguard.operators import audit as ops
from cirrusguard.session import materialize
from cirrusguard.sources import tables


def audit_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat, de-duplicated audit events of a data folder."""
    return ops.flatten_audit(tables.audit_log(spark, data_dir))


def shared_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat events written once, for jobs whose plan reads them in several branches (joins to their own
    aggregates, window context), so the payloads are parsed once."""
    return materialize(audit_events(spark, data_dir), "audit_events")


def audit_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_events(spark, data_dir)


def event_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.event_hour(audit_events(spark, data_dir)).select("event_id", "hour_of_day")


def event_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.event_flags(audit_events(spark, data_dir)).select("event_id", "is_error", "is_readonly")


def event_rarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.event_rarity(shared_events(spark, data_dir)).select("event_id", "event_rarity")


def recent_failed_count(spark: SparkSession, data_dir: str) -> DataFrame:
    events = ops.event_flags(shared_events(spark, data_dir))
    return ops.recent_failed_count(events).select("event_id", "recent_failed_count")


def audit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.audit_features(shared_events(spark, data_dir)).select(
        "event_id", "account_id", "hour_of_day", "is_error", "is_readonly", "event_rarity", "recent_failed_count")


def flagged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """All flat events with ``brute_force_detected``."""
    return ops.brute_force_flags(audit_events(spark, data_dir))


def brute_force_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.brute_force_flags(shared_events(spark, data_dir)).select(
        "event_id", "account_id", "user_name", "event_time", "brute_force_detected")


def brute_force_event_rows(flagged: DataFrame) -> DataFrame:
    return flagged.filter(F.col("brute_force_detected")).select(
        "event_id", "event_time", "account_id", "user_name", "event_name", "source_ip")


def brute_force_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return brute_force_event_rows(flagged_events(spark, data_dir))


def brute_force_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.brute_force_users(brute_force_events(spark, data_dir))


def brute_force_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of flagged console logins per user, with their span, size and number of source addresses."""
    return ops.brute_force_bursts(brute_force_events(spark, data_dir)).select(
        "account_id", "user_name", "burst", "burst_start", "burst_end", "flagged_logins", "source_addresses",
        "first_event_id")


def audit_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.first_events(audit_events(spark, data_dir)).select(*ops.FLAT_COLUMNS, "position")


def event_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.event_name_counts(audit_events(spark, data_dir))


# Expected results as SQL (DuckDB dialect) over views named like the tables.

AUDIT_EVENTS_CTE = """
audit_dedup AS (
  SELECT * FROM audit_log
  QUALIFY row_number() OVER (PARTITION BY event_id
                             ORDER BY delivered_at, cloud_trail_event IS NULL, cloud_trail_event) = 1
),
audit_checked AS (
  SELECT *, CASE WHEN json_valid(cloud_trail_event) THEN cloud_trail_event END AS valid_json FROM audit_dedup
),
audit_parsed AS (
  SELECT *, CASE WHEN json_type(valid_json) = 'OBJECT' THEN valid_json END AS payload FROM audit_checked
),
audit_events AS (
  SELECT event_id, account_id, event_time,
    coalesce(username, json_extract_string(payload, '$.userIdentity.userName')) AS user_name,
    event_source, event_name,
    json_extract_string(payload, '$.sourceIPAddress') AS source_ip,
    json_extract_string(payload, '$.errorCode') AS error_code,
    coalesce(json_extract_string(payload, '$.readOnly') = 'true', false) AS read_only
  FROM audit_parsed
)"""

AUDIT_FLATTEN_SQL = f"WITH {AUDIT_EVENTS_CTE} SELECT * FROM audit_events"

EVENT_HOUR_SQL = f"""WITH {AUDIT_EVENTS_CTE}
SELECT event_id, CAST(hour(timezone('UTC', event_time)) AS INTEGER) AS hour_of_day FROM audit_events"""

EVENT_FLAGS_SQL = f"""WITH {AUDIT_EVENTS_CTE}
SELECT event_id, CAST(error_code IS NOT NULL AS INTEGER) AS is_error,
       CAST(coalesce(read_only, false) AS INTEGER) AS is_readonly FROM audit_events"""

EVENT_RARITY_SQL = f"""WITH {AUDIT_EVENTS_CTE}
SELECT event_id, CASE WHEN event_name IS NOT NULL
  THEN 1.0 / count(*) OVER (PARTITION BY account_id, event_name) END AS event_rarity FROM audit_events"""

RECENT_FAILED_COUNT_SQL = f"""WITH {AUDIT_EVENTS_CTE}
SELECT event_id, CASE WHEN user_name IS NOT NULL THEN
  sum(CAST(error_code IS NOT NULL AS BIGINT)) OVER (PARTITION BY account_id, user_name ORDER BY event_time, event_id
                                                    ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS recent_failed_count
FROM audit_events"""

AUDIT_FEATURES_CTE = f"""{AUDIT_EVENTS_CTE},
audit_features AS (
  SELECT event_id, account_id,
    CAST(hour(timezone('UTC', event_time)) AS INTEGER) AS hour_of_day,
    CAST(error_code IS NOT NULL AS INTEGER) AS is_error,
    CAST(coalesce(read_only, false) AS INTEGER) AS is_readonly,
    coalesce(CASE WHEN event_name IS NOT NULL
      THEN 1.0 / count(*) OVER (PARTITION BY account_id, event_name) END, 0.0) AS event_rarity,
    coalesce(CASE WHEN user_name IS NOT NULL THEN
      sum(CAST(error_code IS NOT NULL AS BIGINT)) OVER (PARTITION BY account_id, user_name ORDER BY event_time, event_id
                                                        ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END, 0) AS recent_failed_count
  FROM audit_events
)"""

AUDIT_FEATURES_SQL = f"WITH {AUDIT_FEATURES_CTE} SELECT * FROM audit_features"

BRUTE_FORCE_CTE = f"""{AUDIT_EVENTS_CTE},
login_counts AS (
  SELECT event_id, count(*) OVER (PARTITION BY account_id, user_name ORDER BY epoch_us(event_time)
                                  RANGE BETWEEN 120000000 PRECEDING AND CURRENT ROW) AS n
  FROM audit_events WHERE event_name = 'ConsoleLogin' AND user_name IS NOT NULL
),
flagged AS (
  SELECT e.*, coalesce(c.n >= 3, false) AS brute_force_detected
  FROM audit_events e LEFT JOIN login_counts c USING (event_id)
)"""

BRUTE_FORCE_FLAGS_SQL = f"""WITH {BRUTE_FORCE_CTE}
SELECT event_id, account_id, user_name, event_time, brute_force_detected FROM flagged"""

BRUTE_FORCE_EVENTS_SQL = f"""WITH {BRUTE_FORCE_CTE}
SELECT event_id, event_time, account_id, user_name, event_name, source_ip FROM flagged WHERE brute_force_detected"""

BRUTE_FORCE_USERS_SQL = f"""WITH {BRUTE_FORCE_CTE}
SELECT account_id, user_name, count(*) AS flagged_events FROM flagged WHERE brute_force_detected
GROUP BY account_id, user_name"""

AUDIT_PREVIEW_SQL = f"""WITH {AUDIT_EVENTS_CTE}
SELECT *, CAST(row_number() OVER (PARTITION BY account_id ORDER BY event_time, event_id) AS INTEGER) AS position
FROM audit_events QUALIFY position <= 5"""

EVENT_NAME_COUNTS_SQL = f"""WITH {AUDIT_EVENTS_CTE}
SELECT account_id, event_name, count(*) AS n FROM audit_events WHERE event_name IS NOT NULL
GROUP BY account_id, event_name"""

BRUTE_FORCE_BURSTS_SQL = f"""WITH {BRUTE_FORCE_CTE},
logins AS (
  SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                   OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 120000000 THEN 1 ELSE 0 END AS s
  FROM flagged WHERE brute_force_detected
  WINDOW w AS (PARTITION BY account_id, user_name ORDER BY event_time, event_id)
),
numbered AS (
  SELECT *, CAST(sum(s) OVER (PARTITION BY account_id, user_name ORDER BY event_time, event_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS burst
  FROM logins
)
SELECT account_id, user_name, burst, min(event_time) AS burst_start, max(event_time) AS burst_end,
       count(*) AS flagged_logins, count(DISTINCT source_ip) AS source_addresses,
       arg_min(event_id, (event_time, event_id)) AS first_event_id
FROM numbered GROUP BY account_id, user_name, burst"""

ACTIVITY_SESSIONS_SQL = f"""WITH {AUDIT_EVENTS_CTE},
marked AS (SELECT *, coalesce(event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE, true) AS starts FROM audit_events
           WHERE user_name IS NOT NULL WINDOW w AS (PARTITION BY account_id, user_name ORDER BY event_time)),
numbered AS (SELECT *, count_if(starts) OVER (PARTITION BY account_id, user_name ORDER BY event_time) AS session FROM marked)
SELECT account_id, user_name, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS events,
       count(error_code) AS failed, count(DISTINCT source_ip) AS addresses
FROM numbered GROUP BY account_id, user_name, session"""
