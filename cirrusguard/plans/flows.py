"""Flow-log jobs: parsing, action counts, rejected sources, port scanners and recent-activity samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cirrusguard.operators import behaviour, scans
from cirrusguard.operators import flows as ops
from cirrusguard.session import fresh_dir
from cirrusguard.sources import tables
from cirrusguard.sources.outputs import write_and_read, write_table


def parsed_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.parse_flows(ops.distinct_lines(tables.flow_log(spark, data_dir)))


def parse_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_flows(spark, data_dir).select(*ops.PARSED_COLUMNS)


def flow_action_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.action_breakdown(parsed_flows(spark, data_dir))


def top_rejected_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_rejected_sources(parsed_flows(spark, data_dir))


def port_scanners(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.port_scanners(parsed_flows(spark, data_dir))


def flow_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    flows = parsed_flows(spark, data_dir)
    return ops.flow_summary(flows, ops.port_scanners(flows))


def sensitive_port_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected connection attempts to dangerous service ports, per account, source and port."""
    return ops.sensitive_port_rejects(parsed_flows(spark, data_dir))


def scanner_port_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likely port scanners with the number of distinct ports and hosts they were rejected on."""
    return ops.scanner_port_spread(parsed_flows(spark, data_dir))


def outbound_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    return behaviour.outbound_surges(tables.flow_log(spark, data_dir))


def run_scan_summaries(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the hourly rejects of each source, by day.  ``scans.slow_scans`` answers any period from them."""
    return write_and_read(spark, scans.hourly_rejects(tables.flow_log(spark, data_dir)), f"{out_dir}/hourly_rejects", ["day"])


def slow_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slow scans over the whole log."""
    return scans.slow_scans(run_scan_summaries(spark, data_dir, fresh_dir(spark, "slow_scans")))


def flow_latest_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.latest_sample(ops.distinct_lines(tables.flow_log(spark, data_dir))).select(
        "log_group", "log_stream", "line_id", "event_ts", "message", "stream_rank", "line_rank")


def run_flow_log_scan(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Parse once, then write the action breakdown, top rejected sources, scanners and the summary."""
    flows = write_and_read(spark, parsed_flows(spark, data_dir).select(*ops.PARSED_COLUMNS), f"{out_dir}/flows")
    write_table(ops.action_breakdown(flows), f"{out_dir}/action_breakdown")
    write_table(ops.top_rejected_sources(flows), f"{out_dir}/top_rejected_sources")
    scanners = write_and_read(spark, ops.port_scanners(flows), f"{out_dir}/port_scanners")
    write_table(ops.flow_summary(flows, scanners), f"{out_dir}/flow_summary")
    return scanners


def flow_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_flow_log_scan(spark, data_dir, fresh_dir(spark, "flow_log_scan"))


# Expected results as SQL (DuckDB dialect) over views named like the tables.

FLOWS_CTE = """
flow_lines AS (SELECT * FROM flow_log QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY ingested_at) = 1),
flow_tokens AS (SELECT *, regexp_extract_all(message, '[^ \\t\\n\\r\\f\\x0B]+') AS t FROM flow_lines),
flows AS (
  SELECT line_id, log_stream, t[2] AS account_token, t[4] AS src_ip, t[5] AS dst_ip, t[6] AS src_port,
         t[7] AS dst_port, t[8] AS protocol, t[13] AS action
  FROM flow_tokens WHERE len(t) >= 13
),
rejects AS (
  SELECT account_token, src_ip, count(*) AS rejected_attempts FROM flows WHERE action = 'REJECT'
  GROUP BY account_token, src_ip
)"""

PARSE_FLOWS_SQL = f"WITH {FLOWS_CTE} SELECT * FROM flows"
FLOW_ACTION_BREAKDOWN_SQL = f"WITH {FLOWS_CTE} SELECT account_token, action, count(*) AS n FROM flows GROUP BY ALL"
TOP_REJECTED_SOURCES_SQL = f"""WITH {FLOWS_CTE}
SELECT *, CAST(row_number() OVER (PARTITION BY account_token ORDER BY rejected_attempts DESC, src_ip) AS INTEGER) AS rank
FROM rejects QUALIFY rank <= 10"""
PORT_SCANNERS_SQL = f"WITH {FLOWS_CTE} SELECT * FROM rejects WHERE rejected_attempts >= 5"
FLOW_LOG_SCAN_SQL = PORT_SCANNERS_SQL
FLOW_SUMMARY_SQL = f"""WITH {FLOWS_CTE},
sc AS (SELECT account_token, count(*) AS scanners FROM rejects WHERE rejected_attempts >= 5 GROUP BY ALL)
SELECT account_token, count(*) AS entries, count_if(action = 'REJECT') AS rejected,
       coalesce(any_value(sc.scanners), 0) AS scanners
FROM flows LEFT JOIN sc USING (account_token) GROUP BY account_token"""
FLOW_LATEST_SAMPLE_SQL = """
WITH lines AS (SELECT * FROM flow_log QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY ingested_at) = 1),
streams AS (
  SELECT log_group, log_stream,
         CAST(row_number() OVER (PARTITION BY log_group ORDER BY max(event_ts) DESC, log_stream) AS INTEGER) AS stream_rank
  FROM lines GROUP BY log_group, log_stream QUALIFY stream_rank <= 5
)
SELECT l.log_group, l.log_stream, l.line_id, l.event_ts, l.message, s.stream_rank,
       CAST(row_number() OVER (PARTITION BY l.log_group, l.log_stream ORDER BY l.event_ts DESC, l.line_id DESC) AS INTEGER)
         AS line_rank
FROM lines l JOIN streams s USING (log_group, log_stream) QUALIFY line_rank <= 200"""
SENSITIVE_PORT_REJECTS_SQL = f"""WITH {FLOWS_CTE},
dangerous(port, service) AS (VALUES ('22', 'SSH'), ('23', 'Telnet'), ('3389', 'RDP'), ('3306', 'MySQL'),
                                    ('5432', 'PostgreSQL'), ('27017', 'MongoDB'), ('6379', 'Redis'))
SELECT account_token, src_ip, dst_port, service, count(*) AS rejected_attempts
FROM flows JOIN dangerous ON dst_port = port WHERE action = 'REJECT'
GROUP BY account_token, src_ip, dst_port, service"""
SCANNER_PORT_SPREAD_SQL = f"""WITH {FLOWS_CTE}
SELECT account_token, src_ip, count(*) AS rejected_attempts, count(DISTINCT dst_port) AS distinct_ports,
       count(DISTINCT dst_ip) AS distinct_hosts
FROM flows WHERE action = 'REJECT' GROUP BY account_token, src_ip HAVING count(*) >= 5"""

_TIMED_CTE = f"""{FLOWS_CTE},
timed AS (SELECT f.*, l.event_ts, t[3] AS interface, regexp_matches(f.src_ip, '{behaviour.PRIVATE}') AS inside,
                 CASE WHEN regexp_full_match(t[10], '[0-9]{{1,18}}') THEN CAST(t[10] AS BIGINT) ELSE 0 END AS bytes
          FROM flows f JOIN flow_tokens l USING (line_id))"""

# Distinct ports and hosts are exact here.
SLOW_SCANS_SQL = f"""WITH {_TIMED_CTE},
hours AS (SELECT src_ip, date_trunc('hour', event_ts) AS hour, count(*) AS n FROM timed
          WHERE action = 'REJECT' AND NOT inside GROUP BY ALL),
slow AS (SELECT src_ip, count(*) AS active_hours FROM hours GROUP BY src_ip HAVING sum(n) >= 5 AND max(n) < 5)
SELECT src_ip, count(*) AS rejected_attempts, active_hours, min(event_ts) AS first_seen_at, max(event_ts) AS last_seen_at,
       count(DISTINCT dst_port) AS ports, count(DISTINCT dst_ip) AS hosts
FROM timed JOIN slow USING (src_ip) WHERE action = 'REJECT' GROUP BY ALL"""

OUTBOUND_SURGES_SQL = f"""WITH {_TIMED_CTE},
sent AS (SELECT account_token, interface, CAST(event_ts AS DATE) AS day, dst_ip, sum(bytes) AS bytes FROM timed
         WHERE action = 'ACCEPT' AND inside AND NOT regexp_matches(dst_ip, '{behaviour.PRIVATE}') GROUP BY ALL),
daily AS (SELECT account_token, interface, day, CAST(sum(bytes) AS BIGINT) AS bytes_out FROM sent GROUP BY ALL),
days AS (SELECT unnest(generate_series(min(CAST(event_ts AS DATE)), max(CAST(event_ts AS DATE)), INTERVAL 1 DAY)) AS day FROM flow_log),
every AS (SELECT account_token, interface, CAST(days.day AS DATE) AS day, coalesce(bytes_out, 0) AS bytes_out
          FROM (SELECT DISTINCT account_token, interface FROM daily) CROSS JOIN days
               LEFT JOIN daily USING (account_token, interface, day)),
rated AS (SELECT *, median(bytes_out) OVER w AS usual, count(*) OVER w AS n FROM every
          WINDOW w AS (PARTITION BY account_token, interface ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT account_token, interface, day, bytes_out, CAST(usual AS BIGINT) AS usual, dst_ip AS top_destination,
       CAST(bytes AS BIGINT) AS top_bytes
FROM rated JOIN sent USING (account_token, interface, day) WHERE n = 7 AND bytes_out > 5 * usual
QUALIFY row_number() OVER (PARTITION BY account_token, interface, day ORDER BY bytes DESC, dst_ip) = 1"""
