"""Account risk jobs: every module's findings rolled up per account into scores, key findings and reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrusguard import rules, schemas
from cirrusguard.functions.ranking import global_row_number
from cirrusguard.operators import audit as audit_ops
from cirrusguard.operators import flows as flow_ops
from cirrusguard.operators import iam as iam_ops
from cirrusguard.operators import posture as posture_ops
from cirrusguard.operators import risk as ops
from cirrusguard.operators import trust as trust_ops
from cirrusguard.operators.enrich import briefings
from cirrusguard.operators.threats import score_events
from cirrusguard.plans.iam import iam_findings
from cirrusguard.session import fresh_dir, materialize
from cirrusguard.sources import tables
from cirrusguard.sources.outputs import path_exists, write_and_read, write_table


MODULE_TABLES = {"threats": "audit_log", "iam": "iam_users", "buckets": "buckets",
                 "security_groups": "security_groups", "flows": "flow_log", "trust": "iam_users"}


def modules_run(spark: SparkSession, data_dir: str) -> dict[str, bool]:
    """Which modules can run: a module whose export is missing from the data folder is not run."""
    present = {name: path_exists(spark, tables.table_path(data_dir, name)) for name in set(MODULE_TABLES.values())}
    return {module: present[name] for module, name in MODULE_TABLES.items()}


def _optional(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the data folder, or an empty one with its schema when the export is missing."""
    if path_exists(spark, tables.table_path(data_dir, name)):
        return tables.read_table(spark, data_dir, name)
    return spark.createDataFrame([], schemas.TABLES[name])


def fleet_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account that appears in the audit log or a configuration snapshot."""
    parts = [_optional(spark, data_dir, name).select("account_id")
             for name in ("audit_log", "iam_users", "buckets", "security_groups")]
    return parts[0].union(parts[1]).union(parts[2]).union(parts[3]).distinct()


def flat_events(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """The flat audit events, written once because the brute-force rule, the trust signals and the forest all read
    them; None without an audit log."""
    if not path_exists(spark, tables.table_path(data_dir, "audit_log")):
        return None
    return materialize(audit_ops.flatten_audit(tables.audit_log(spark, data_dir)), "audit_events")


def identity_scores(spark: SparkSession, data_dir: str, events: DataFrame | None) -> DataFrame:
    """Trust scores of all users; without an audit log nobody counts as attacked."""
    attacked = None if events is None else audit_ops.brute_force_flags(events).filter("brute_force_detected")
    return trust_ops.trust_scores(trust_ops.trust_signals(_optional(spark, data_dir, "iam_users"), attacked))


def finding_rows(spark: SparkSession, data_dir: str, events: DataFrame | None,
                 metrics=tuple(ops.METRICS)) -> dict[str, DataFrame]:
    """Each module's findings by metric, one row (account_id, kind, resource) per finding.

    A module whose export is missing did not run and has no findings.  Only ``metrics`` are looked for."""
    def rows(found: DataFrame, kind: str, resource: str) -> DataFrame:
        return found.select("account_id", F.lit(kind).alias("kind"), F.col(resource).alias("resource"))

    ran, found = modules_run(spark, data_dir), {}
    if events is not None:
        found["brute_force_events"] = rows(
            audit_ops.brute_force_flags(events).filter("brute_force_detected"), "user", "user_name")
        if "anomalous_events" in metrics:
            found["anomalous_events"] = rows(score_events(events).filter("anomaly = -1"), "event", "event_id")
    if ran["iam"]:
        users = tables.iam_users(spark, data_dir)
        policies = _optional(spark, data_dir, "builtin_policies").unionByName(
            _optional(spark, data_dir, "account_policies"))
        found["high_risk_users"] = rows(iam_ops.iam_audit(users).filter("risk_level = 'HIGH'"), "user", "user_name")
        found["shadow_admins"] = rows(iam_findings(users, policies).filter(
            F.col("shadow_admin_risk") == iam_ops.YES_SHADOW), "user", "user_name")
        trust = identity_scores(spark, data_dir, events)
        found["untrusted_users"] = rows(trust.filter("trust_level = 'Untrusted'"), "user", "user_name")
        found["no_mfa_users"] = rows(trust.filter("mfa_enabled = 'No'"), "user", "user_name")
    if ran["buckets"]:
        exposure = posture_ops.bucket_exposure(tables.buckets(spark, data_dir))
        found["exposed_buckets"] = rows(exposure.filter("risk_level = 'HIGH'"), "bucket", "bucket_name")
    if ran["security_groups"]:
        ranges = posture_ops.ingress_ranges(tables.security_groups(spark, data_dir))
        found["open_port_findings"] = rows(posture_ops.dangerous_open_ports(posture_ops.world_open(ranges)),
                                           "security_group", "security_group")
    return {metric: found[metric] for metric in metrics if metric in found}


def module_counts(spark: SparkSession, data_dir: str, metrics=tuple(ops.SCORED_METRICS),
                  events: DataFrame | None = None) -> DataFrame:
    """Per-account counts of the findings behind ``metrics``; 0 where there are none."""
    events = flat_events(spark, data_dir) if events is None else events
    found = finding_rows(spark, data_dir, events, metrics)
    return ops.account_counts(fleet_accounts(spark, data_dir),
                              [ops.count_rows(rows, metric) for metric, rows in found.items()], tuple(metrics))


def findings_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """All findings behind the overall risk score by account, region and kind.  Only buckets and logins have a region."""
    events = materialize(audit_ops.flatten_audit(tables.audit_log(spark, data_dir), ("region",)), "audit_events")
    others = [metric for metric in ops.SCORED_METRICS if metric not in ("brute_force_events", "exposed_buckets")]
    buckets = tables.buckets(spark, data_dir)
    exposed = posture_ops.bucket_exposure(buckets).where("risk_level = 'HIGH'").select("bucket_name").join(buckets, "bucket_name")

    def rows(found: DataFrame, region: Column, kind: str) -> DataFrame:
        return found.select("account_id", F.coalesce(region, F.lit("none")).alias("region"), F.lit(kind).alias("kind"))

    parts = [rows(found, F.lit("none"), metric) for metric, found in finding_rows(spark, data_dir, events, others).items()]
    parts += [rows(audit_ops.brute_force_flags(events).where("brute_force_detected"), F.col("region"), "brute_force_events"),
              rows(exposed, F.col("bucket_region"), "exposed_buckets")]
    return ops.findings_cube(reduce(DataFrame.unionByName, parts))


def overall_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.overall_risk(module_counts(spark, data_dir))


def unified_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.unified_risk(module_counts(spark, data_dir, [metric for metric, _ in rules.UNIFIED_WEIGHTS]))


def overview_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.overview(module_counts(spark, data_dir, ops.METRICS))


def key_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.key_findings(overview_metrics(spark, data_dir))


def risk_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The resources behind each account's risk score, those that cost most points first."""
    return ops.risk_drivers(finding_rows(spark, data_dir, flat_events(spark, data_dir), ops.SCORED_METRICS))


def account_totals(spark: SparkSession, data_dir: str, events: DataFrame | None) -> DataFrame:
    """What was examined per account: the denominators of its finding counts.  NULL where there was nothing."""
    flows = flow_ops.parse_flows(flow_ops.distinct_lines(_optional(spark, data_dir, "flow_log")))
    examined = {"users_scanned": _optional(spark, data_dir, "iam_users"),
                "buckets_scanned": _optional(spark, data_dir, "buckets"),
                "groups_scanned": _optional(spark, data_dir, "security_groups"),
                "flow_entries": flows.withColumnRenamed("account_token", "account_id")}
    if events is not None:
        examined["events_analysed"] = events
    trust = trust_ops.trust_summary(identity_scores(spark, data_dir, events)).select(
        "account_id", F.col("avg_trust").alias("average_trust"))
    return ops.totals(fleet_accounts(spark, data_dir), examined).join(trust, "account_id", "left")


def incident_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return account_totals(spark, data_dir, flat_events(spark, data_dir))


def rank_fleet(scores: DataFrame) -> DataFrame:
    """Rank accounts by risk score, then unified score (both descending), then account id."""
    ranked = global_row_number(
        scores,
        coarse=[("_risk", F.col("risk_score"), False), ("_unified", F.col("unified_score"), False),
                ("_prefix", F.substring(F.coalesce(F.col("account_id"), F.lit("")), 1, 4), True)],
        fine=[F.col("account_id").asc()], out="rank")
    return ranked.select("account_id", "risk_score", "unified_score", F.col("rank").cast("long"),
                         (F.col("risk_score") == 100).alias("at_cap"))


def fleet_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_fleet(ops.with_scores(module_counts(spark, data_dir)))


def flow_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    flows = flow_ops.parse_flows(flow_ops.distinct_lines(_optional(spark, data_dir, "flow_log")))
    summary = flow_ops.flow_summary(flows, flow_ops.port_scanners(flows))
    return summary.select(F.col("account_token").alias("account_id"), F.col("rejected").alias("flow_rejected"),
                          F.col("scanners").alias("flow_scanners"))


def report_rows(spark: SparkSession, data_dir: str, generated_at: Column | None = None) -> DataFrame:
    """One row per account: overview counts, both scores, totals, flow figures and the report text."""
    events = flat_events(spark, data_dir)
    stamp = generated_at if generated_at is not None else F.date_format(
        F.current_timestamp(), "yyyy-MM-dd HH:mm:ss 'UTC'")
    rows = (ops.with_scores(ops.overview(module_counts(spark, data_dir, ops.METRICS, events)))
            .join(account_totals(spark, data_dir, events), "account_id")
            .join(flow_figures(spark, data_dir), "account_id", "left"))
    return (rows.withColumn("report", ops.report_text(stamp, modules_run(spark, data_dir)))
            .withColumn("summary", ops.executive_summary()))


def executive_briefing(spark: SparkSession, data_dir: str, generate, min_interval: float = 2.0) -> DataFrame:
    """Executive summaries written by the text model ``generate``, from each account's key findings."""
    return briefings(overview_metrics(spark, data_dir), generate, min_interval)


def incident_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_rows(spark, data_dir).select("account_id", "report")


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_rows(spark, data_dir).select("account_id", "summary")


def export_reports(spark: SparkSession, reports: DataFrame, out_dir: str) -> DataFrame:
    """Write one text document per account (summary above report) into a new folder
    ``out_dir/account_id=<id>/`` and return the documents read back: (account_id, document)."""
    document = F.concat_ws("\n\n", F.lit("EXECUTIVE SUMMARY"), F.col("summary"), F.col("report"))
    (reports.select("account_id", document.alias("value"))
     .repartition("account_id")
     .write.partitionBy("account_id").text(out_dir))
    back = spark.read.schema("value string, account_id string").text(out_dir, wholetext=True)
    return back.select("account_id", F.regexp_replace("value", "\n$", "").alias("document"))


def report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_reports(spark, report_rows(spark, data_dir), f"{fresh_dir(spark, 'report_export')}/reports")


def run_account_risk_report(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Run every module, write per-account reports (summary above report) and per-account scores."""
    rows = write_and_read(spark, report_rows(spark, data_dir), f"{out_dir}/accounts")
    export_reports(spark, rows, f"{out_dir}/reports")
    write_table(rows.select("account_id", "risk_score", "unified_score"), f"{out_dir}/scores")
    return rows.select("account_id", "risk_score", "unified_score", "report")


def account_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_account_risk_report(spark, data_dir, fresh_dir(spark, "account_risk_report"))


# Expected results as SQL (DuckDB dialect) over views named like the tables.

def _risk_cte() -> str:
    from cirrusguard.plans.iam import SHADOW_CTE
    from cirrusguard.plans.posture import BUCKET_EXPOSURE_CTE, SG_RULES_CTE
    from cirrusguard.plans.trust import TRUST_CTE
    return f"""{TRUST_CTE}, {SHADOW_CTE}, {BUCKET_EXPOSURE_CTE}, {SG_RULES_CTE},
accounts AS (SELECT account_id FROM audit_log UNION SELECT account_id FROM iam_users
             UNION SELECT account_id FROM buckets UNION SELECT account_id FROM security_groups),
c_b AS (SELECT account_id, count(*) AS n FROM flagged WHERE brute_force_detected GROUP BY ALL),
c_h AS (SELECT account_id, count(*) AS n FROM iam_findings WHERE risk_level = 'HIGH' GROUP BY ALL),
c_s AS (SELECT account_id, count(*) AS n FROM iam_findings
        WHERE shadow_admin_risk = 'YES - Potential Escalation Path' GROUP BY ALL),
c_e AS (SELECT account_id, count(*) AS n FROM bucket_findings WHERE risk_level = 'HIGH' GROUP BY ALL),
c_p AS (SELECT account_id, count(*) AS n FROM open_ports GROUP BY ALL),
c_u AS (SELECT account_id, count(*) AS n FROM levels WHERE trust_level = 'Untrusted' GROUP BY ALL),
c_m AS (SELECT account_id, count(*) AS n FROM levels WHERE mfa_enabled = 'No' GROUP BY ALL),
risk_counts AS (
  SELECT a.account_id, coalesce(c_b.n, 0) AS brute_force_events, coalesce(c_h.n, 0) AS high_risk_users,
         coalesce(c_s.n, 0) AS shadow_admins, coalesce(c_e.n, 0) AS exposed_buckets,
         coalesce(c_p.n, 0) AS open_port_findings, coalesce(c_u.n, 0) AS untrusted_users,
         coalesce(c_m.n, 0) AS no_mfa_users
  FROM accounts a LEFT JOIN c_b USING (account_id) LEFT JOIN c_h USING (account_id) LEFT JOIN c_s USING (account_id)
       LEFT JOIN c_e USING (account_id) LEFT JOIN c_p USING (account_id) LEFT JOIN c_u USING (account_id)
       LEFT JOIN c_m USING (account_id)
),
risk_scores AS (
  SELECT *, CAST(least(100, 15 * brute_force_events + 20 * high_risk_users + 15 * shadow_admins
                       + 15 * exposed_buckets + 10 * open_port_findings + 15 * untrusted_users
                       + 5 * no_mfa_users) AS INTEGER) AS risk_score,
            CAST(least(100, 40 * high_risk_users + 15 * brute_force_events) AS INTEGER) AS unified_score
  FROM risk_counts
)"""


RISK_CTE = _risk_cte()
OVERALL_RISK_SQL = f"WITH {RISK_CTE} SELECT * EXCLUDE (unified_score) FROM risk_scores"
UNIFIED_RISK_SQL = f"WITH {RISK_CTE} SELECT account_id, unified_score FROM risk_scores"
FLEET_RISK_RANKING_SQL = f"""WITH {RISK_CTE}
SELECT account_id, risk_score, unified_score,
       row_number() OVER (ORDER BY risk_score DESC, unified_score DESC, account_id) AS rank,
       risk_score = 100 AS at_cap
FROM risk_scores"""

RISK_DRIVERS_SQL = f"""WITH {RISK_CTE},
parts AS (
  SELECT account_id, 'user' AS kind, user_name AS resource, 15 AS points FROM flagged WHERE brute_force_detected
  UNION ALL SELECT account_id, 'user', user_name, 20 FROM iam_findings WHERE risk_level = 'HIGH'
  UNION ALL SELECT account_id, 'user', user_name, 15 FROM iam_findings
            WHERE shadow_admin_risk = 'YES - Potential Escalation Path'
  UNION ALL SELECT account_id, 'user', user_name, 15 FROM levels WHERE trust_level = 'Untrusted'
  UNION ALL SELECT account_id, 'user', user_name, 5 FROM levels WHERE mfa_enabled = 'No'
  UNION ALL SELECT account_id, 'bucket', bucket_name, 15 FROM bucket_findings WHERE risk_level = 'HIGH'
  UNION ALL SELECT account_id, 'security_group', security_group, 10 FROM open_ports),
drivers AS (SELECT account_id, kind, resource, CAST(sum(points) AS BIGINT) AS points FROM parts GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY points DESC, kind, resource) AS rank,
       CAST(least(100, sum(points) OVER (PARTITION BY account_id) - points) AS INTEGER) AS score_if_fixed
FROM drivers"""


def _incident_totals_sql() -> str:
    from cirrusguard.plans.flows import FLOWS_CTE
    return f"""WITH {RISK_CTE}, {FLOWS_CTE}
SELECT account_id,
  (SELECT nullif(count(*), 0) FROM audit_events e WHERE e.account_id = a.account_id) AS events_analysed,
  (SELECT nullif(count(*), 0) FROM iam_users u WHERE u.account_id = a.account_id) AS users_scanned,
  (SELECT nullif(count(*), 0) FROM buckets b WHERE b.account_id = a.account_id) AS buckets_scanned,
  (SELECT nullif(count(*), 0) FROM security_groups g WHERE g.account_id = a.account_id) AS groups_scanned,
  (SELECT nullif(count(*), 0) FROM flows f WHERE f.account_token = a.account_id) AS flow_entries,
  (SELECT round_even(avg(trust_score), 1) FROM levels l WHERE l.account_id = a.account_id) AS average_trust
FROM accounts a"""


INCIDENT_TOTALS_SQL = _incident_totals_sql()

FINDINGS_CUBE_SQL = f"""WITH {RISK_CTE},
found AS (
  SELECT f.account_id, coalesce(json_extract_string(payload, '$.cloudRegion'), 'none') AS region, 'brute_force_events' AS kind, 1 AS n
  FROM flagged f JOIN audit_parsed USING (event_id) WHERE brute_force_detected
  UNION ALL
  SELECT f.account_id, coalesce(bucket_region, 'none'), 'exposed_buckets', 1
  FROM bucket_findings f JOIN buckets USING (bucket_name) WHERE risk_level = 'HIGH'
  UNION ALL
  SELECT account_id, 'none', kind, n
  FROM (UNPIVOT risk_counts ON high_risk_users, shadow_admins, open_port_findings, untrusted_users, no_mfa_users
        INTO NAME kind VALUE n) WHERE n > 0)
SELECT concat_ws(',', CASE WHEN grouping(account_id) = 0 THEN 'account_id' END, CASE WHEN grouping(region) = 0 THEN 'region' END,
                 CASE WHEN grouping(kind) = 0 THEN 'kind' END) AS grouped_by,
       CASE WHEN grouping(account_id) = 1 THEN 'ALL' ELSE account_id END AS account_id,
       CASE WHEN grouping(region) = 1 THEN 'ALL' ELSE region END AS region,
       CASE WHEN grouping(kind) = 1 THEN 'ALL' ELSE kind END AS kind, CAST(sum(n) AS BIGINT) AS findings
FROM found GROUP BY CUBE (account_id, region, kind)"""
