"""Jobs over dated snapshots: how long findings stay open, and how each account's risk develops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrusguard.functions.columns import utc_date
from cirrusguard.operators import audit as audit_ops
from cirrusguard.operators import history as ops
from cirrusguard.plans.audit import shared_events
from cirrusguard.plans.iam import SHADOW_CTE
from cirrusguard.plans.posture import BUCKET_EXPOSURE_CTE, SG_RULES_CTE
from cirrusguard.plans.trust import TRUST_CTE
from cirrusguard.session import materialize
from cirrusguard.sources import tables

HISTORIES = ("iam_user_history", "bucket_history", "security_group_history")


def finding_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.finding_lifecycle(*(tables.read_table(spark, data_dir, name) for name in HISTORIES))


def daily_account_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account on every day from the first to the last audit event of the fleet."""
    events = shared_events(spark, data_dir)
    snapshots = [tables.read_table(spark, data_dir, name) for name in HISTORIES]
    accounts = tables.audit_log(spark, data_dir).select("account_id")
    for history in snapshots:
        accounts = accounts.union(history.select("account_id"))
    span = events.agg(F.min("event_time"), F.max("event_time")).first()
    days = F.explode(F.sequence(utc_date(F.lit(span[0]).cast("timestamp")), utc_date(F.lit(span[1]).cast("timestamp"))))
    calendar = materialize(accounts.distinct().select("account_id", days.alias("day")), "calendar")
    attacks = materialize(audit_ops.brute_force_flags(events).where("brute_force_detected")
                          .select("account_id", "user_name", "event_time"), "attacks")
    return ops.daily_risk(calendar, attacks, *snapshots, tables.managed_policies(spark, data_dir))


def privilege_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.privilege_changes(*(tables.read_table(spark, data_dir, name) for name in ("iam_user_history", "iam_group_history")))


# Expected results as SQL (DuckDB dialect) over views named like the tables.  The rules for one snapshot are reused with the
# account id replaced by the account id and the snapshot's time or day.

def _dated(cte: str, suffix: str) -> str:
    for name in ("iam_users", "buckets", "security_groups"):
        cte = cte.replace(f"FROM {name}", f"FROM {name}_{suffix}")
    return cte


FINDING_LIFECYCLE_SQL = f"""WITH
iam_users_taken AS (SELECT * REPLACE (account_id || '@' || epoch_us(snapshot_at) AS account_id) FROM iam_user_history),
buckets_taken AS (SELECT * REPLACE (account_id || '@' || epoch_us(snapshot_at) AS account_id) FROM bucket_history),
security_groups_taken AS (SELECT * REPLACE (account_id || '@' || epoch_us(snapshot_at) AS account_id, NULL AS group_name)
                          FROM security_group_history),
{_dated(SHADOW_CTE, 'taken')}, {_dated(BUCKET_EXPOSURE_CTE, 'taken')}, {_dated(SG_RULES_CTE, 'taken')},
taken AS (
  SELECT DISTINCT 'user' AS source, account_id, epoch_us(snapshot_at) AS us, snapshot_at FROM iam_user_history
  UNION SELECT 'bucket', account_id, epoch_us(snapshot_at), snapshot_at FROM bucket_history
  UNION SELECT 'group', account_id, epoch_us(snapshot_at), snapshot_at FROM security_group_history),
numbered AS (SELECT *, row_number() OVER w AS n, lead(snapshot_at) OVER w AS following FROM taken
             WINDOW w AS (PARTITION BY source, account_id ORDER BY us)),
shown AS (
  SELECT 'user' AS source, account_id AS scope, 'high_risk_user' AS kind, user_name AS resource FROM iam_findings
  WHERE risk_level = 'HIGH'
  UNION SELECT 'user', account_id, 'no_mfa', user_name FROM iam_users_taken WHERE len(mfa_devices) = 0
  UNION SELECT 'bucket', account_id, 'exposed_bucket', bucket_name FROM bucket_findings WHERE risk_level = 'HIGH'
  UNION SELECT 'group', account_id, 'open_port', regexp_extract(security_group, '^Unnamed .(.*).$', 1) FROM open_ports),
runs AS (
  SELECT s.kind, s.resource, t.*, t.n - row_number() OVER (PARTITION BY t.account_id, s.kind, s.resource ORDER BY t.n) AS run
  FROM shown s JOIN numbered t ON s.source = t.source AND s.scope = t.account_id || '@' || t.us)
SELECT account_id, kind, resource, min(snapshot_at) AS opened_at, max(snapshot_at) AS last_seen_at, count(*) AS snapshots,
       arg_max(struct_pack(t := following), n).t AS resolved_at
FROM runs GROUP BY account_id, kind, resource, run"""


def _day_snapshot(name: str, history: str) -> str:
    """The last snapshot of each account by the end of each day, with the day as part of the account id."""
    return f"""{name}_day AS (
  SELECT h.* REPLACE (h.account_id || '@' || c.day AS account_id) FROM calendar c JOIN {history} h USING (account_id)
  WHERE h.snapshot_at = (SELECT max(snapshot_at) FROM {history} x WHERE x.account_id = c.account_id
                         AND CAST(timezone('UTC', x.snapshot_at) AS DATE) <= c.day))"""


DAILY_ACCOUNT_RISK_SQL = f"""WITH RECURSIVE
span AS (SELECT CAST(timezone('UTC', min(event_time)) AS DATE) AS first, CAST(timezone('UTC', max(event_time)) AS DATE) AS last
         FROM audit_log),
calendar AS (
  SELECT account_id, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day
  FROM (SELECT account_id FROM audit_log UNION SELECT account_id FROM iam_user_history
        UNION SELECT account_id FROM bucket_history UNION SELECT account_id FROM security_group_history), span),
{_day_snapshot('iam_users', 'iam_user_history')}, {_day_snapshot('buckets', 'bucket_history')},
{_day_snapshot('security_groups', 'security_group_history')},
{_dated(TRUST_CTE, 'day').replace("SELECT DISTINCT account_id, user_name FROM flagged",
    "SELECT DISTINCT account_id || '@' || CAST(timezone('UTC', event_time) AS DATE) AS account_id, user_name FROM flagged")},
{_dated(SHADOW_CTE, 'day')}, {_dated(BUCKET_EXPOSURE_CTE, 'day')}, {_dated(SG_RULES_CTE, 'day')},
found AS (
  SELECT account_id || '@' || CAST(timezone('UTC', event_time) AS DATE) AS scope, 'b' AS metric FROM flagged
  WHERE brute_force_detected
  UNION ALL SELECT account_id, 'h' FROM iam_findings WHERE risk_level = 'HIGH'
  UNION ALL SELECT account_id, 's' FROM iam_findings WHERE shadow_admin_risk <> 'No'
  UNION ALL SELECT account_id, 'e' FROM bucket_findings WHERE risk_level = 'HIGH'
  UNION ALL SELECT account_id, 'p' FROM open_ports
  UNION ALL SELECT account_id, 'u' FROM levels WHERE trust_level = 'Untrusted'
  UNION ALL SELECT account_id, 'm' FROM levels WHERE mfa_enabled = 'No'),
counts AS (
  SELECT c.account_id, c.day, count_if(metric = 'b') AS brute_force_events, count_if(metric = 'h') AS high_risk_users,
         count_if(metric = 's') AS shadow_admins, count_if(metric = 'e') AS exposed_buckets,
         count_if(metric = 'p') AS open_port_findings, count_if(metric = 'u') AS untrusted_users,
         count_if(metric = 'm') AS no_mfa_users
  FROM calendar c LEFT JOIN found f ON f.scope = c.account_id || '@' || c.day GROUP BY ALL),
scored AS (
  SELECT *, CAST(15 * brute_force_events + 20 * high_risk_users + 15 * shadow_admins + 15 * exposed_buckets
                 + 10 * open_port_findings + 15 * untrusted_users + 5 * no_mfa_users AS BIGINT) AS raw_score FROM counts)
SELECT *, CAST(least(100, raw_score) AS INTEGER) AS risk_score,
       CAST(raw_score - lag(raw_score) OVER (PARTITION BY account_id ORDER BY day) AS BIGINT) AS change FROM scored"""

PRIVILEGE_CHANGES_SQL = """WITH members AS (SELECT * EXCLUDE (members), unnest(members) AS user_name FROM iam_group_history),
owners AS (
  SELECT 'u' AS source, account_id, snapshot_at, user_name, 'direct' AS via, attached_policies, inline_policies FROM iam_user_history
  UNION ALL
  SELECT 'g', account_id, snapshot_at, user_name, group_id, attached_policies, inline_policies FROM members),
held AS (
  SELECT source, account_id, snapshot_at, user_name, via, 'attached' AS kind, unnest(attached_policies).policy_arn AS item,
         NULL AS document FROM owners
  UNION
  SELECT source, account_id, snapshot_at, user_name, via, 'inline', p.policy_name, p.document
  FROM (SELECT *, unnest(inline_policies) AS p FROM owners)
  UNION
  SELECT 'g', account_id, snapshot_at, user_name, group_id, 'group', group_id, NULL FROM members),
known AS (SELECT * FROM held WHERE user_name IS NOT NULL AND item IS NOT NULL),
snapshots AS (SELECT DISTINCT 'u' AS source, account_id, snapshot_at FROM iam_user_history
              UNION SELECT DISTINCT 'g', account_id, snapshot_at FROM iam_group_history),
pairs AS (SELECT *, lag(snapshot_at) OVER (PARTITION BY source, account_id ORDER BY snapshot_at) AS previous_at FROM snapshots),
gained AS (SELECT k.* EXCLUDE (snapshot_at), 'gained' AS change, p.snapshot_at AS changed_at, p.previous_at
           FROM known k JOIN pairs p USING (source, account_id, snapshot_at) WHERE p.previous_at IS NOT NULL),
lost AS (SELECT k.* EXCLUDE (snapshot_at), 'lost' AS change, p.snapshot_at AS changed_at, p.previous_at
         FROM known k JOIN pairs p ON k.source = p.source AND k.account_id = p.account_id AND k.snapshot_at = p.previous_at)
SELECT DISTINCT account_id, user_name, via, kind, item, change, changed_at, previous_at
FROM (SELECT * FROM gained UNION ALL SELECT * FROM lost) c
WHERE NOT EXISTS (SELECT 1 FROM known k WHERE (k.source, k.account_id, k.user_name, k.via, k.kind, k.item)
                    = (c.source, c.account_id, c.user_name, c.via, c.kind, c.item)
                  AND k.document IS NOT DISTINCT FROM c.document
                  AND k.snapshot_at = CASE c.change WHEN 'gained' THEN c.previous_at ELSE c.changed_at END)"""
