"""Account risk roll-ups: finding counts per account, the two risk scores, key findings and report text.

Counts arrive as a long table of (account_id, metric, value) rows from each module and are pivoted on a fixed
metric list, so one job scores every account of a fleet and a module that produced nothing counts 0.  As
defined, anomalies, classifier verdicts and port scanners carry no weight in the scores.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cirrusguard import rules
from cirrusguard.functions.ranking import global_row_number

METRICS = ["brute_force_events", "anomalous_events", "high_risk_users", "shadow_admins", "exposed_buckets",
           "open_port_findings", "untrusted_users", "no_mfa_users"]
SCORED_METRICS = [m for m, _ in rules.RISK_WEIGHTS]
TOTALS = ["events_analysed", "users_scanned", "buckets_scanned", "groups_scanned", "flow_entries"]
OVERVIEW_COLUMNS = ["account_id", "threat_alerts", "iam_issues", "config_risks", "identity_risks",
                    "brute_force_events", "anomalous_events", "high_risk_users", "shadow_admins", "exposed_buckets",
                    "open_port_findings", "untrusted_users", "no_mfa_users"]

# Order and wording of key findings; each sentence receives the count.
KEY_FINDINGS = (
    ("anomalous_events", "%d audit events were labelled anomalous by the isolation forest."),
    ("brute_force_events", "%d console logins belong to brute-force bursts."),
    ("high_risk_users", "%d users hold a high-risk managed policy."),
    ("shadow_admins", "%d users without a high-risk policy can still escalate their privileges."),
    ("exposed_buckets", "%d storage buckets are or may be publicly accessible."),
    ("open_port_findings", "%d dangerous service ports are open to the whole internet."),
    ("untrusted_users", "%d identities are rated Untrusted."),
    ("no_mfa_users", "%d identities have no MFA device."),
)


ALL_CLEAR = "All clear: no security findings were detected for this account."


def count_rows(df: DataFrame, metric: str) -> DataFrame:
    """Per-account row count of ``df`` as (account_id, metric, value)."""
    return (df.groupBy("account_id").agg(F.count(F.lit(1)).alias("value"))
            .withColumn("metric", F.lit(metric)).select("account_id", "metric", "value"))


def account_counts(accounts: DataFrame, parts: list[DataFrame], metrics=tuple(METRICS)) -> DataFrame:
    """Wide table: one row per account of ``accounts`` with one 0-filled bigint column per metric."""
    if not parts:
        return accounts.select("account_id", *[F.lit(0).cast("long").alias(m) for m in metrics])
    long = reduce(DataFrame.unionByName, parts)
    wide = long.groupBy("account_id").pivot("metric", list(metrics)).agg(F.sum("value"))
    out = accounts.join(wide, "account_id", "left")
    return out.select("account_id", *[F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m) for m in metrics])


def weighted(weights) -> Column:
    return reduce(lambda a, b: a + b, [F.lit(w) * F.col(m) for m, w in weights])


def overall_risk(counts: DataFrame) -> DataFrame:
    score = F.least(F.lit(100), weighted(rules.RISK_WEIGHTS)).cast("int")
    return counts.select("account_id", *SCORED_METRICS, score.alias("risk_score"))


def unified_risk(counts: DataFrame) -> DataFrame:
    score = F.least(F.lit(100), weighted(rules.UNIFIED_WEIGHTS)).cast("int")
    return counts.select("account_id", score.alias("unified_score"))


def with_scores(counts: DataFrame) -> DataFrame:
    """``counts`` with both scores, which need no join: they are sums over the row."""
    return counts.withColumns({
        "risk_score": F.least(F.lit(100), weighted(rules.RISK_WEIGHTS)).cast("int"),
        "unified_score": F.least(F.lit(100), weighted(rules.UNIFIED_WEIGHTS)).cast("int")})


def totals(accounts: DataFrame, examined: dict[str, DataFrame]) -> DataFrame:
    """One row per account with its row count in each examined table; NULL, not 0, where it has none."""
    long = reduce(DataFrame.unionByName, [count_rows(rows, name) for name, rows in examined.items()])
    wide = long.groupBy("account_id").pivot("metric", TOTALS).agg(F.sum("value"))
    return accounts.join(wide, "account_id", "left").select("account_id", *TOTALS)


def risk_drivers(findings: dict[str, DataFrame]) -> DataFrame:
    """Points that each resource adds to its account's uncapped risk score, ranked within the account, with the score
    that the account would have without them.

    ``findings`` maps each scored metric to its rows (account_id, kind, resource)."""
    if not findings:
        raise ValueError("no module has run")
    weights = dict(rules.RISK_WEIGHTS)
    parts = [rows.groupBy("account_id", "kind", "resource").agg((F.count(F.lit(1)) * weights[metric]).alias("points"))
             for metric, rows in findings.items()]
    drivers = (reduce(DataFrame.unionByName, parts).groupBy("account_id", "kind", "resource")
               .agg(F.sum("points").alias("points")))
    sums = drivers.groupBy("account_id").agg(F.sum("points").alias("_sum"))
    ranked = global_row_number(drivers, [("_points", F.col("points"), False), ("_kind", F.col("kind"), True)],
                               [F.col("resource")], "rank", by=("account_id",))
    return ranked.join(sums, "account_id").select(
        "account_id", "kind", "resource", "points", F.col("rank").cast("bigint").alias("rank"),
        F.least(F.lit(100), F.col("_sum") - F.col("points")).cast("int").alias("score_if_fixed"))


def findings_cube(findings: DataFrame) -> DataFrame:
    """Numbers of findings (account_id, region, kind) with the subtotals over any of the three, marked 'ALL'."""
    by = ["account_id", "region", "kind"]
    counted = findings.groupBy(*by).agg(F.count(F.lit(1)).alias("n"))
    cube = counted.cube(*by).agg(F.sum("n").alias("findings"), *(F.grouping(name).alias(f"_{name}") for name in by))
    kept = F.concat_ws(",", *(F.when(F.col(f"_{name}") == 0, F.lit(name)) for name in by))
    return cube.select(kept.alias("grouped_by"),
                       *(F.when(F.col(f"_{name}") == 1, "ALL").otherwise(F.col(name)).alias(name) for name in by), "findings")


def overview(counts: DataFrame) -> DataFrame:
    c = F.col
    return counts.select(
        "account_id",
        (c("brute_force_events") + c("anomalous_events")).alias("threat_alerts"),
        (c("high_risk_users") + c("shadow_admins")).alias("iam_issues"),
        (c("exposed_buckets") + c("open_port_findings")).alias("config_risks"),
        (c("untrusted_users") + c("no_mfa_users")).alias("identity_risks"),
        *METRICS)


def key_finding_array() -> Column:
    """Array of (metric, value, finding) structs for the positive counts, in report order."""
    items = [F.when(F.col(m) > 0, F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"),
                                           F.format_string(text, F.col(m)).alias("finding")))
             for m, text in KEY_FINDINGS]
    return F.array_compact(F.array(*items))


def key_findings(overview_df: DataFrame) -> DataFrame:
    return (overview_df.select("account_id", F.posexplode(key_finding_array()).alias("_pos", "_k"))
            .select("account_id", (F.col("_pos") + 1).cast("int").alias("ord"), "_k.metric", "_k.value",
                    "_k.finding"))


def report_text(generated_at: Column, ran: dict[str, bool] | None = None) -> Column:
    """Plain-text incident report of one account row holding the overview counts, both scores, the totals examined and
    the flow-log figures (``flow_rejected``, ``flow_scanners``; NULL when no flow logs).

    ``ran`` names the modules that ran; a module that did not run reads "not run", which is not the same as
    finding nothing."""
    ran = ran or {}
    c = F.col

    def section(module: str, *lines: Column) -> list[Column]:
        if ran.get(module, True):
            return list(lines)
        return [F.lit("Not run: its export was not available.")]

    def total(label: str, name: str) -> Column:
        return F.concat(F.lit(f"{label}: "), F.coalesce(c(name).cast("string"), F.lit("not run")))

    findings = key_finding_array()
    numbered = F.transform(findings, lambda k, i: F.format_string("%d. %s", i + 1, k["finding"]))
    flows = F.when(c("flow_entries").isNull(), F.lit("No flow logs were delivered for this account.")).otherwise(
        F.format_string("Flow entries: %d; rejected connections: %d; likely port scanners: %d.",
                        c("flow_entries"), c("flow_rejected"), c("flow_scanners")))
    return F.concat_ws(
        "\n",
        F.format_string("SECURITY INCIDENT REPORT - account %s", c("account_id")),
        F.concat(F.lit("Generated: "), generated_at),
        F.format_string("Overall risk score: %d/100 (unified score %d/100)", c("risk_score"), c("unified_score")),
        F.lit(""),
        F.lit("1. Threat detection (audit logs)"),
        *section("threats", total("Events analysed", "events_analysed"),
                 F.format_string("Brute-force login events: %d", c("brute_force_events")),
                 F.format_string("Anomalous audit events: %d", c("anomalous_events")),
                 F.format_string("Threat alerts in total: %d", c("threat_alerts"))),
        F.lit("2. Identity and access"),
        *section("iam", total("Users scanned", "users_scanned"),
                 F.format_string("High-risk users: %d", c("high_risk_users")),
                 F.format_string("Shadow admins: %d", c("shadow_admins"))),
        F.lit("3. Storage buckets"),
        *section("buckets", total("Buckets scanned", "buckets_scanned"),
                 F.format_string("Exposed buckets: %d", c("exposed_buckets"))),
        F.lit("4. Security groups"),
        *section("security_groups", total("Security groups scanned", "groups_scanned"),
                 F.format_string("Dangerous open-port findings: %d", c("open_port_findings"))),
        F.lit("5. Network flows"),
        *section("flows", flows),
        F.lit("6. Identity trust"),
        *section("trust", total("Average trust score", "average_trust"),
                 F.format_string("Untrusted identities: %d", c("untrusted_users")),
                 F.format_string("Identities without MFA: %d", c("no_mfa_users"))),
        F.lit(""),
        F.lit("Key findings:"),
        F.when(F.size(findings) > 0, F.array_join(numbered, "\n"))
         .otherwise(F.lit("None - every module came back clear.")))


def executive_summary(generated: Column | None = None) -> Column:
    """Fixed texts when there is nothing to summarise or no text model; ``generated`` otherwise."""
    findings = key_finding_array()
    none_found = F.lit(ALL_CLEAR)
    no_model = F.lit("Findings were detected; see the report below. No text model was configured for an "
                     "executive summary.")
    if generated is None:
        return F.when(F.size(findings) == 0, none_found).otherwise(no_model)
    return F.when(F.size(findings) == 0, none_found).otherwise(generated)
