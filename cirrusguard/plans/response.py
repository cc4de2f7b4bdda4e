"""Incident response: what attackers did after a login, what got through after a scan, which permissions to revoke."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cirrusguard import rules
from cirrusguard.functions.columns import MICROS_PER_SECOND, call_name, epoch_micros, fold_case, like_pattern
from cirrusguard.operators import audit as audit_ops
from cirrusguard.operators import behaviour
from cirrusguard.operators import flows as flow_ops
from cirrusguard.operators import iam as iam_ops
from cirrusguard.operators.behaviour import PRIVATE
from cirrusguard.plans.audit import BRUTE_FORCE_CTE, shared_events
from cirrusguard.plans.flows import FLOWS_CTE
from cirrusguard.plans.iam import ESCALATION_LIST, USER_ACTIONS_CTE
from cirrusguard.session import fresh_dir, materialize
from cirrusguard.sources import tables
from cirrusguard.sources.outputs import write_and_read, write_table

USER = ["account_id", "user_name"]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def latest_before(events: DataFrame, marks: DataFrame, seconds: int, same_time: bool, carry: str = "event_id") -> DataFrame:
    """Events that have a mark of the same user at most ``seconds`` before them, with ``mark``: its time ``us`` and its
    ``carry`` column for the latest one, at equal times the smallest.  ``same_time`` says whether a mark at the event's own
    time counts.

    Users are cut into spans of an hour, or an eighth of the reach if that is longer.  Later spans only need the last mark
    of a span, so only that one is copied, and no task holds the whole history of a user."""
    span = max(3600, seconds // 8) * MICROS_PER_SECOND

    def placed(rows: DataFrame) -> DataFrame:
        us = epoch_micros(F.col("event_time"))
        return rows.withColumn("_us", us).withColumn("_span", F.floor(us / F.lit(span)))

    own = (placed(marks).groupBy(*USER, "_us", "_span").agg(F.min(carry).alias("_carried"))
           .select(*USER, "_us", "_span", F.struct(F.col("_us").alias("us"), F.col("_carried").alias(carry)).alias("_mark")))
    reach = F.floor((F.col("_mark.us") + F.lit(seconds * MICROS_PER_SECOND)) / F.lit(span))
    later = (own.groupBy(*USER, "_span").agg(F.max("_mark").alias("_mark")).where(reach > F.col("_span"))
             .select(*USER, F.col("_mark.us").alias("_us"), F.explode(F.sequence(F.col("_span") + 1, reach)).alias("_span"),
                     "_mark"))
    before = (Window.partitionBy(*USER, "_span").orderBy("_us")
              .rangeBetween(Window.unboundedPreceding, 0 if same_time else -1))
    return (placed(events).unionByName(own.unionByName(later), allowMissingColumns=True)
            .withColumn("mark", F.max("_mark").over(before))
            .where(F.col("_mark").isNull() & (F.col("_us") - F.col("mark.us") <= seconds * MICROS_PER_SECOND))
            .drop("_mark", "_span"))


def takeovers(events: DataFrame) -> DataFrame:
    """Successful logins of a brute-force burst that follow a failed login of the same user within the burst window."""
    logins = audit_ops.brute_force_flags(events).where(F.col("event_name") == rules.CONSOLE_LOGIN)
    return latest_before(logins.where("brute_force_detected AND error_code IS NULL"),
                         logins.where("error_code IS NOT NULL AND user_name IS NOT NULL"),
                         rules.BRUTE_FORCE_WINDOW_SECONDS, same_time=True).drop("mark", "_us")


def trail(events: DataFrame, hours: int = 24) -> DataFrame:
    """What each user did in the ``hours`` after a takeover, each event with the latest takeover before it."""
    others = events.where(F.col("user_name").isNotNull()
                          & ~F.coalesce(F.col("event_name") == rules.CONSOLE_LOGIN, F.lit(False)))
    followed = latest_before(others, takeovers(events), hours * 3600, same_time=False)
    escalates = F.col("event_source").startswith("iam.") & F.concat(F.lit("iam:"), "event_name").isin(
        *rules.ESCALATION_ACTIONS)
    return followed.select(
        "event_id", *USER, "event_time", "event_name", "source_ip", F.col("mark.event_id").alias("takeover_id"),
        F.floor((F.col("_us") - F.col("mark.us")) / MICROS_PER_SECOND).cast("bigint").alias("seconds_after"),
        F.coalesce(escalates, F.lit(False)).alias("escalation"))


def takeover_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    return trail(shared_events(spark, data_dir))


def attack_chains(events: DataFrame, days: int = 7) -> DataFrame:
    """Policy changes that end a takeover: a failed login, a successful one, a new access key and the change, in this order
    and within ``days``.

    Each step takes the latest step before it.  That also gives the latest possible failed login, so a chain that is too
    long this way has no shorter one."""
    reach = days * 86_400
    logins = events.where((F.col("event_name") == rules.CONSOLE_LOGIN) & F.col("user_name").isNotNull())
    changes = events.where(F.col("event_source").startswith("iam.") & F.col("error_code").isNull()
                           & F.col("user_name").isNotNull())
    keys = changes.where(F.col("event_name") == "CreateAccessKey")
    policy_events = [name.removeprefix("iam:") for name in rules.ESCALATION_ACTIONS if "Policy" in name]

    def step(later: DataFrame, earlier: DataFrame, carry: str) -> DataFrame:
        """The later events with what came before; ``steps`` lists the times of all steps so far, the latest first."""
        found = latest_before(later, earlier, reach, same_time=False, carry=carry)
        known = F.array(F.col("mark.us")) if carry == "event_id" else F.concat(F.array(F.col("mark.us")), F.col("mark.steps"))
        return found.withColumn("steps", known).drop("mark", "_us")

    logged_in = step(logins.where("error_code IS NULL"), logins.where("error_code IS NOT NULL"), "event_id")
    chains = step(changes.where(F.col("event_name").isin(policy_events)), step(keys, logged_in, "steps"), "steps")
    us, at = epoch_micros(F.col("event_time")), lambda k: F.timestamp_micros(F.col("steps")[k])
    return chains.where(us - F.col("steps")[2] <= reach * MICROS_PER_SECOND).select(
        "event_id", *USER, "event_name", at(2).alias("login_failed_at"), at(1).alias("logged_in_at"),
        at(0).alias("key_created_at"), F.col("event_time").alias("changed_at"))


def takeover_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    return attack_chains(shared_events(spark, data_dir))


def new_user_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.new_user_behaviour(audit_ops.flatten_audit(tables.audit_log(spark, data_dir), ("region",)))


def usage_of(granted: DataFrame, events: DataFrame) -> DataFrame:
    """How often and when each granted action was last used by its user; ``*`` and ``?`` in an action are wildcards.

    Calls are counted per user and name first, so that only distinct names meet the grants."""
    calls = (events.where("error_code IS NULL AND user_name IS NOT NULL AND event_name IS NOT NULL")
             .groupBy(*USER, call_name().alias("call"))
             .agg(F.count(F.lit(1)).alias("n"), F.max("event_time").alias("last")))
    calls = materialize(calls, "calls")
    wild = F.col("action").rlike(r"[*?]")
    exact = granted.where(~wild).withColumn("call", fold_case("action")).join(calls, [*USER, "call"])
    matched = granted.where(wild).withColumn("_pattern", like_pattern(fold_case("action"))).join(calls, USER).where("call LIKE _pattern")
    used = (exact.select(*USER, "action", "n", "last").unionByName(matched.select(*USER, "action", "n", "last"))
            .groupBy(*USER, "action").agg(F.sum("n").alias("uses"), F.max("last").alias("last_used")))
    return granted.join(used, [*USER, "action"], "left").select(
        *USER, "action", F.coalesce("uses", F.lit(0)).cast("bigint").alias("uses"), "last_used")


def run_permission_usage(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the use of every granted action, and the unused ones of each user as a list of what to revoke."""
    granted = materialize(iam_ops.user_actions(tables.iam_users(spark, data_dir),
                                               tables.managed_policies(spark, data_dir)), "granted")
    usage = write_and_read(spark, usage_of(granted, shared_events(spark, data_dir)), f"{out_dir}/usage")
    unused = usage.where("uses = 0").groupBy(*USER).agg(F.array_sort(F.collect_list("action")).alias("revoke"))
    write_table(unused, f"{out_dir}/revocations")
    return usage


def permission_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_permission_usage(spark, data_dir, fresh_dir(spark, "permission_usage"))


def breakthroughs(lines: DataFrame, min_rejects: int = rules.SCANNER_MIN_REJECTS) -> DataFrame:
    """Connections accepted from a public source after its ``min_rejects``-th reject anywhere in the fleet."""
    parsed = flow_ops.parse_flows(flow_ops.distinct_lines(lines)).select(
        "account_token", "src_ip", "dst_ip", "dst_port", "action", "event_ts",
        flow_ops.flow_bytes().alias("bytes"))
    flows = materialize(parsed.where(~F.col("src_ip").rlike(PRIVATE)), "public_flows")
    # Spark keeps only the first rejects of each source in every task before it shuffles them.
    nth = F.row_number().over(Window.partitionBy("src_ip").orderBy("event_ts"))
    caught = (flows.where(F.col("action") == flow_ops.REJECT).select("src_ip", "event_ts").withColumn("_n", nth)
              .where(F.col("_n") <= min_rejects).where(F.col("_n") == min_rejects)
              .select("src_ip", F.col("event_ts").alias("caught_at")))
    return (flows.where("action = 'ACCEPT'").join(caught, "src_ip").where("event_ts > caught_at")
            .groupBy("account_token", "src_ip", "dst_ip", "dst_port", "caught_at")
            .agg(F.count(F.lit(1)).alias("accepted"), F.min("event_ts").alias("first_accepted_at"),
                 F.sum("bytes").alias("bytes")))


def scanner_breakthroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakthroughs(tables.flow_log(spark, data_dir))


# Expected results as SQL (DuckDB dialect) over views named like the tables.

TAKEOVER_TRAIL_SQL = f"""WITH {BRUTE_FORCE_CTE},
takeovers AS (
  SELECT * FROM flagged t WHERE brute_force_detected AND error_code IS NULL AND EXISTS (
    SELECT 1 FROM flagged f WHERE f.account_id = t.account_id AND f.user_name = t.user_name
      AND f.event_name = 'ConsoleLogin' AND f.error_code IS NOT NULL
      AND epoch_us(t.event_time) - epoch_us(f.event_time) BETWEEN 0 AND 120000000)),
pairs AS (
  SELECT e.*, t.event_id AS takeover_id, epoch_us(e.event_time) - epoch_us(t.event_time) AS us
  FROM flagged e JOIN takeovers t ON e.account_id = t.account_id AND e.user_name = t.user_name
  WHERE e.event_name IS DISTINCT FROM 'ConsoleLogin' AND us BETWEEN 1 AND 86400000000)
SELECT event_id, account_id, user_name, event_time, event_name, source_ip, takeover_id, us // 1000000 AS seconds_after,
       coalesce(starts_with(event_source, 'iam.') AND 'iam:' || event_name IN {ESCALATION_LIST}, false) AS escalation
FROM pairs QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY us, takeover_id) = 1"""

ATTACK_CHAINS_SQL = f"""WITH {BRUTE_FORCE_CTE},
steps AS (SELECT *, error_code IS NULL AS ok, starts_with(event_source, 'iam.') AS iam FROM audit_events WHERE user_name IS NOT NULL),
chains AS (
  SELECT c.event_id, c.account_id, c.user_name, c.event_name, f.event_time AS login_failed_at, l.event_time AS logged_in_at,
         k.event_time AS key_created_at, c.event_time AS changed_at
  FROM steps c JOIN steps k USING (account_id, user_name) JOIN steps l USING (account_id, user_name)
    JOIN steps f USING (account_id, user_name)
  WHERE f.event_name = 'ConsoleLogin' AND NOT f.ok AND l.event_name = 'ConsoleLogin' AND l.ok
    AND k.event_name = 'CreateAccessKey' AND k.ok AND k.iam
    AND 'iam:' || c.event_name IN {ESCALATION_LIST} AND c.event_name LIKE '%Policy%' AND c.ok AND c.iam
    AND f.event_time < l.event_time AND l.event_time < k.event_time AND k.event_time < c.event_time
    AND c.event_time - f.event_time <= INTERVAL 7 DAY)
SELECT DISTINCT * FROM chains
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY key_created_at DESC, logged_in_at DESC, login_failed_at DESC) = 1"""

NEW_USER_BEHAVIOUR_SQL = f"""WITH {BRUTE_FORCE_CTE},
located AS (SELECT e.*, json_extract_string(payload, '$.cloudRegion') AS region
            FROM audit_events e JOIN audit_parsed USING (event_id)),
used AS (SELECT account_id, user_name, event_time, 'service' AS kind, event_source AS value FROM located
         UNION ALL SELECT account_id, user_name, event_time, 'address', source_ip FROM located
         UNION ALL SELECT account_id, user_name, event_time, 'region', region FROM located),
starts AS (SELECT account_id, user_name, min(event_time) AS begun FROM located GROUP BY ALL),
known AS (SELECT account_id, kind, value, min(event_time) AS known_since FROM used GROUP BY ALL)
SELECT u.account_id, u.user_name, u.kind, u.value, min(event_time) AS first_seen_at, count(*) AS uses,
       min(event_time) = any_value(known_since) AS new_to_account
FROM used u JOIN starts s ON u.account_id = s.account_id AND u.user_name = s.user_name
  JOIN known k ON u.account_id = k.account_id AND u.kind = k.kind AND u.value = k.value
GROUP BY u.account_id, u.user_name, u.kind, u.value HAVING min(event_time) >= any_value(begun) + INTERVAL 7 DAY"""

PERMISSION_USAGE_SQL = f"""WITH {BRUTE_FORCE_CTE}, {USER_ACTIONS_CTE},
calls AS (SELECT account_id, user_name, event_time,
                 translate(split_part(event_source, '.', 1) || ':' || event_name, '{UPPER}', '{LOWER}') AS call
          FROM audit_events WHERE error_code IS NULL AND user_name IS NOT NULL AND event_name IS NOT NULL),
patterns AS (SELECT *, translate(replace(replace(replace(action, '!', '!!'), '%', '!%'), '_', '!_'),
                                 '{UPPER}*?', '{LOWER}%_') AS pattern FROM user_actions)
SELECT p.account_id, p.user_name, p.action, count(c.call) AS uses, max(c.event_time) AS last_used
FROM patterns p LEFT JOIN calls c
  ON c.account_id = p.account_id AND c.user_name = p.user_name AND c.call LIKE p.pattern ESCAPE '!'
GROUP BY ALL"""

SCANNER_BREAKTHROUGHS_SQL = f"""WITH {FLOWS_CTE},
timed AS (SELECT f.*, l.event_ts, regexp_extract_all(l.message, '[^ \\t\\n\\r\\f\\x0B]+')[10] AS size
          FROM flows f JOIN (SELECT DISTINCT line_id, event_ts, message FROM flow_log) l USING (line_id)
          WHERE NOT regexp_matches(src_ip, '{PRIVATE}')),
caught AS (SELECT src_ip, event_ts AS caught_at FROM timed WHERE action = 'REJECT'
           QUALIFY row_number() OVER (PARTITION BY src_ip ORDER BY event_ts) = 5)
SELECT account_token, src_ip, dst_ip, dst_port, caught_at, count(*) AS accepted, min(event_ts) AS first_accepted_at,
       CAST(sum(CASE WHEN regexp_full_match(size, '[0-9]{{1,18}}') THEN CAST(size AS BIGINT) ELSE 0 END) AS BIGINT) AS bytes
FROM timed JOIN caught USING (src_ip) WHERE action = 'ACCEPT' AND event_ts > caught_at GROUP BY ALL"""
