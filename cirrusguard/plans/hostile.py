"""One list of hostile addresses from login attacks and port scans together, to decide what to block."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrusguard.operators import flows as flow_ops
from cirrusguard.operators.behaviour import PRIVATE
from cirrusguard.plans import audit, flows
from cirrusguard.session import materialize


def hostile_addresses(attacks: DataFrame, parsed: DataFrame) -> DataFrame:
    """One row per public address that made brute-force logins or scanned ports in any account.

    ``attacks`` are brute-force login rows, ``parsed`` all parsed flows.  Counts are 0 where one log has nothing."""
    logins = attacks.select(F.col("source_ip").alias("source"), "account_id", F.lit(1).alias("login"),
                            F.struct("account_id", "user_name").alias("user"))
    scans = flow_ops.port_scanners(parsed).select(F.col("src_ip").alias("source"), F.col("account_token").alias("account_id"),
                                                  "rejected_attempts")
    hostile = (logins.unionByName(scans, allowMissingColumns=True)
               .where(F.col("source").isNotNull() & ~F.col("source").rlike(PRIVATE)).groupBy("source")
               .agg(F.count("login").alias("brute_force_logins"), F.countDistinct("user").alias("users_attacked"),
                    F.count("rejected_attempts").alias("accounts_scanned"),
                    F.coalesce(F.sum("rejected_attempts"), F.lit(0)).alias("rejected_attempts"),
                    F.countDistinct("account_id").alias("accounts")))
    accepted = (parsed.where("action = 'ACCEPT'").groupBy(F.col("src_ip").alias("source"))
                .agg(F.count(F.lit(1)).alias("accepted_flows")))
    return hostile.join(accepted, "source", "left").select(
        "source", "brute_force_logins", "users_attacked", "accounts_scanned", "rejected_attempts",
        F.coalesce("accepted_flows", F.lit(0)).cast("bigint").alias("accepted_flows"), "accounts")


def hostile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = materialize(flows.parsed_flows(spark, data_dir).select("account_token", "src_ip", "action"), "parsed_flows")
    return hostile_addresses(audit.brute_force_events(spark, data_dir), parsed)


HOSTILE_SOURCES_SQL = f"""
WITH attacks AS ({audit.BRUTE_FORCE_EVENTS_SQL}), scans AS ({flows.PORT_SCANNERS_SQL}), parsed AS ({flows.PARSE_FLOWS_SQL}),
seen AS (SELECT source_ip AS source, account_id FROM attacks UNION SELECT src_ip, account_token FROM scans)
SELECT source,
  (SELECT count(*) FROM attacks a WHERE a.source_ip = source) AS brute_force_logins,
  (SELECT count(DISTINCT (a.account_id, a.user_name)) FROM attacks a WHERE a.source_ip = source) AS users_attacked,
  (SELECT count(*) FROM scans s WHERE s.src_ip = source) AS accounts_scanned,
  (SELECT CAST(coalesce(sum(s.rejected_attempts), 0) AS BIGINT) FROM scans s WHERE s.src_ip = source) AS rejected_attempts,
  (SELECT count(*) FROM parsed p WHERE p.src_ip = source AND p.action = 'ACCEPT') AS accepted_flows,
  count(DISTINCT account_id) AS accounts
FROM seen WHERE source IS NOT NULL AND NOT regexp_matches(source, '{PRIVATE}') GROUP BY source"""
