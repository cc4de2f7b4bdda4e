"""Network flow-log analysis: parse raw flow lines, count actions, find rejected sources and likely scanners.

A "port scanner" is a source with at least ``rules.SCANNER_MIN_REJECTS`` rejected flows in an account over
the whole input; distinct ports are not counted (kept as the rule is defined).

Tokenising uses ``regexp_extract_all`` on runs of non-whitespace, so tabs, repeated and leading blanks never
produce empty tokens, and ``get`` returns NULL instead of failing on short lines.  Counting is a map-side
combined aggregate per (account, source); the hot scanner of an account collapses to one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cirrusguard import rules

# Zero-based token positions of a flow record: version account interface srcaddr dstaddr srcport dstport
# protocol packets bytes start end action log-status.
TOKEN_FIELDS = (("account_token", 1), ("interface_id", 2), ("src_ip", 3), ("dst_ip", 4), ("src_port", 5),
                ("dst_port", 6), ("protocol", 7), ("action", 12), ("log_status", 13))
PARSED_COLUMNS = ["line_id", "log_stream", "account_token", "src_ip", "dst_ip", "src_port", "dst_port", "protocol",
                  "action"]
REJECT = "REJECT"


def tokens(message) -> F.Column:
    return F.regexp_extract_all(message, F.lit(r"\S+"), 0)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``line_id``; a re-read line is an exact copy."""
    return lines.dropDuplicates(["line_id"])


def tokenize(lines: DataFrame, min_tokens: int = rules.FLOW_MIN_TOKENS) -> DataFrame:
    """Adds the token fields and ``_n_tokens``; does not filter."""
    with_tokens = lines.withColumn("_tokens", tokens(F.col("message")))
    fields = {name: F.get(F.col("_tokens"), pos) for name, pos in TOKEN_FIELDS}
    return (with_tokens.withColumn("_n_tokens", F.size("_tokens"))
            .withColumns(fields).drop("_tokens"))


def flow_bytes() -> F.Column:
    """The size of a flow line; 0 where it is no number of up to 18 digits."""
    size = F.get(tokens(F.col("message")), 9)
    return F.when(size.rlike(r"^[0-9]{1,18}$"), size.cast("bigint")).otherwise(F.lit(0))


def parse_flows(lines: DataFrame, min_tokens: int = rules.FLOW_MIN_TOKENS) -> DataFrame:
    """Flow lines with at least ``min_tokens`` tokens, split into fields (exact token text)."""
    return tokenize(lines, min_tokens).filter(F.col("_n_tokens") >= min_tokens).drop("_n_tokens")


def action_breakdown(flows: DataFrame) -> DataFrame:
    return flows.groupBy("account_token", "action").agg(F.count(F.lit(1)).alias("n"))


def rejected_by_source(flows: DataFrame) -> DataFrame:
    return (flows.filter(F.col("action") == F.lit(REJECT))
            .groupBy("account_token", "src_ip").agg(F.count(F.lit(1)).alias("rejected_attempts")))


def top_rejected_sources(flows: DataFrame, k: int = 10) -> DataFrame:
    w = Window.partitionBy("account_token").orderBy(F.col("rejected_attempts").desc(), F.col("src_ip"))
    return (rejected_by_source(flows).withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k))


def port_scanners(flows: DataFrame, min_rejects: int = rules.SCANNER_MIN_REJECTS) -> DataFrame:
    return rejected_by_source(flows).filter(F.col("rejected_attempts") >= min_rejects)


def flow_summary(flows: DataFrame, scanners: DataFrame) -> DataFrame:
    totals = flows.groupBy("account_token").agg(
        F.count(F.lit(1)).alias("entries"), F.count_if(F.col("action") == F.lit(REJECT)).alias("rejected"))
    found = scanners.groupBy("account_token").agg(F.count(F.lit(1)).alias("scanners"))
    return (totals.join(found, "account_token", "left")
            .withColumn("scanners", F.coalesce(F.col("scanners"), F.lit(0).cast("long"))))


def latest_sample(lines: DataFrame, streams: int = 5, per_stream: int = 200) -> DataFrame:
    """Per log group, the ``streams`` most recently active streams and the ``per_stream`` newest lines of each.

    Stream activity is a small aggregate; the per-stream limit is a ranked window that Spark limits per task
    before the shuffle, so a very large stream never moves more than ``per_stream`` rows per task.
    """
    activity = lines.groupBy("log_group", "log_stream").agg(F.max("event_ts").alias("_last"))
    kept = (activity
            .withColumn("stream_rank", F.row_number().over(
                Window.partitionBy("log_group").orderBy(F.col("_last").desc(), F.col("log_stream"))))
            .filter(F.col("stream_rank") <= streams).drop("_last"))
    newest = Window.partitionBy("log_group", "log_stream").orderBy(F.col("event_ts").desc(), F.col("line_id").desc())
    ranked = (lines.join(kept.select("log_group", "log_stream"), ["log_group", "log_stream"], "left_semi")
              .withColumn("line_rank", F.row_number().over(newest))
              .filter(F.col("line_rank") <= per_stream))
    return ranked.join(kept, ["log_group", "log_stream"])


def sensitive_port_rejects(flows: DataFrame, ports=rules.DANGEROUS_PORTS) -> DataFrame:
    """Rejected flows aimed at a dangerous service port, per account, source and port.

    The port list is a constant array, so matching is a row-local lookup with no join."""
    catalogue = F.map_from_arrays(F.array(*[F.lit(str(p)) for p, _ in ports]),
                                  F.array(*[F.lit(name) for _, name in ports]))
    return (flows.filter((F.col("action") == F.lit(REJECT)) & F.col("dst_port").isNotNull())
            .withColumn("service", F.element_at(catalogue, F.col("dst_port")))
            .filter(F.col("service").isNotNull())
            .groupBy("account_token", "src_ip", "dst_port", "service")
            .agg(F.count(F.lit(1)).alias("rejected_attempts")))


def scanner_port_spread(flows: DataFrame, min_rejects: int = rules.SCANNER_MIN_REJECTS) -> DataFrame:
    """For every likely port scanner, how many distinct destination ports and hosts rejected it: a scan touches
    many ports or hosts, a retry storm hits one.  Exact distinct counts, aggregated per (account, source)."""
    rejected = flows.filter(F.col("action") == F.lit(REJECT))
    return (rejected.groupBy("account_token", "src_ip").agg(
        F.count(F.lit(1)).alias("rejected_attempts"),
        F.count_distinct("dst_port").alias("distinct_ports"),
        F.count_distinct("dst_ip").alias("distinct_hosts"))
        .filter(F.col("rejected_attempts") >= min_rejects))
