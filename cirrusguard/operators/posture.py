"""Configuration posture: public storage buckets and security-group rules open to the whole internet.

Rules as audited: a public ACL grant (grantee URI containing ``AllUsers`` or ``AuthenticatedUsers``) makes a
bucket public whatever its block settings; bucket policies are not read.  Only ingress IPv4 ranges equal to
exactly ``0.0.0.0/0`` count; protocol and IPv6 ranges are ignored.

Everything here is row-local array work (``posexplode``, ``exists``, ``forall``, ``filter``): the dangerous
ports are a constant array matched per rule, so no join and no shuffle is needed until the per-account counts.
"""

from __future__ import annotations

import ipaddress
import re
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cirrusguard import rules

FULLY_BLOCKED = "Fully Blocked"
PARTIALLY_OPEN = "Partially Open"
NOT_CONFIGURED = "Not Configured"
PUBLIC_GRANT = "YES - Public Grant Found"
WRITTEN_RANGE = re.compile(r"[0-9A-Fa-f:.]+/[0-9]+", re.ASCII)
PRIVATE_NETWORKS = [ipaddress.IPv4Network(text) for text in ("10.0.0.0/8", "172.16.0.0/12", "192.168.0.0/16")]
FINDING_COLUMNS = ["account_id", "security_group", "open_port", "service", "open_to", "risk_level"]


def block_status(buckets: DataFrame) -> DataFrame:
    """``block_public_access``: every setting true (an empty map too), some not true, or lookup failed."""
    settings = F.col("public_access_block")
    all_on = F.forall(F.map_values(settings), lambda v: F.coalesce(v, F.lit(False)))
    return buckets.withColumn(
        "block_public_access",
        F.when(settings.isNull(), F.lit(NOT_CONFIGURED))
         .when(all_on, F.lit(FULLY_BLOCKED))
         .otherwise(F.lit(PARTIALLY_OPEN)))


def bucket_exposure(buckets: DataFrame, public_grantees=rules.PUBLIC_GRANTEES) -> DataFrame:
    def is_public(g):
        uri = g["grantee_uri"]
        return F.coalesce(reduce(lambda a, b: a | b, [uri.contains(p) for p in public_grantees]), F.lit(False))

    public = F.coalesce(F.exists(F.col("grants"), is_public), F.lit(False))
    exposure = (F.when(public, F.lit(PUBLIC_GRANT))
                .when(F.col("block_public_access") != F.lit(FULLY_BLOCKED), F.lit("Possible"))
                .otherwise(F.lit("No")))
    return (block_status(buckets)
            .withColumn("publicly_accessible", exposure)
            .withColumn("risk_level", F.when(F.col("publicly_accessible") == "No", F.lit("Low"))
                        .otherwise(F.lit("HIGH"))))


def bucket_summary(exposure: DataFrame) -> DataFrame:
    return exposure.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("scanned"), F.count_if(F.col("risk_level") == "HIGH").alias("exposed"))


def bucket_grants(buckets: DataFrame) -> DataFrame:
    return (buckets.select("bucket_name", "account_id", F.posexplode("grants").alias("ord", "_g"))
            .select("bucket_name", "account_id", "ord", "_g.grantee_type", "_g.grantee_uri", "_g.grantee_id",
                    "_g.permission"))


def ingress_ranges(groups: DataFrame) -> DataFrame:
    """One row per ingress rule and IPv4 range, with the rule and range positions."""
    rules_ = groups.select("group_id", "account_id", "group_name",
                           F.posexplode("ip_permissions").alias("rule_ord", "_r"))
    return (rules_.select("group_id", "account_id", "group_name", "rule_ord", "_r.ip_protocol", "_r.from_port",
                          "_r.to_port", F.posexplode("_r.ip_ranges").alias("range_ord", "_x"))
            .select("group_id", "account_id", "group_name", "rule_ord", "range_ord", "ip_protocol", "from_port",
                    "to_port", F.col("_x.cidr_ip").alias("cidr")))


def world_open(ranges: DataFrame) -> DataFrame:
    label = F.concat(F.coalesce(F.col("group_name"), F.lit("Unnamed")), F.lit(" ("), F.col("group_id"), F.lit(")"))
    return (ranges.filter(F.col("cidr") == F.lit(rules.WORLD_CIDR))
            .withColumn("security_group", label)
            .select("group_id", "account_id", "security_group", "rule_ord", "range_ord", "ip_protocol",
                    "from_port", "to_port"))


def all_ports_open(open_rules: DataFrame) -> DataFrame:
    return (open_rules.filter(F.col("from_port").isNull())
            .select("account_id", "security_group", F.lit("ALL PORTS").alias("open_port"),
                    F.lit("ALL").alias("service"), F.lit(rules.WORLD_CIDR).alias("open_to"),
                    F.lit("HIGH").alias("risk_level")))


def dangerous_open_ports(open_rules: DataFrame, ports=rules.DANGEROUS_PORTS) -> DataFrame:
    """All-ports findings plus one finding per world-open rule and dangerous port inside its range."""
    catalogue = F.array(*[F.struct(F.lit(p).alias("port"), F.lit(s).alias("service")) for p, s in ports])
    hits = F.filter(catalogue, lambda d: (d["port"] >= F.col("from_port")) & (d["port"] <= F.col("to_port")))
    per_port = (open_rules.filter(F.col("from_port").isNotNull())
                .select("account_id", "security_group", F.explode(hits).alias("_d"))
                .select("account_id", "security_group", F.col("_d.port").cast("string").alias("open_port"),
                        F.col("_d.service").alias("service"), F.lit(rules.WORLD_CIDR).alias("open_to"),
                        F.lit("HIGH").alias("risk_level")))
    return all_ports_open(open_rules).unionByName(per_port)


def united_share(ranges: list[str], version: int) -> tuple[float, bool] | None:
    """The share of all addresses that the public ranges cover together, and whether none is missing."""
    kind = ipaddress.IPv4Network if version == 4 else ipaddress.IPv6Network
    networks = []
    for text in ranges:
        if text is not None and WRITTEN_RANGE.fullmatch(text):
            try:
                network = kind(text, strict=False)
            except ValueError:
                continue
            if version == 6 or not any(network.subnet_of(private) for private in PRIVATE_NETWORKS):
                networks.append(network)
    if not networks:
        return None
    covered = sum(network.num_addresses for network in ipaddress.collapse_addresses(networks))
    everything = 1 << networks[0].max_prefixlen
    return covered / everything, covered == everything


def open_address_space(groups: DataFrame, ports=rules.DANGEROUS_PORTS) -> DataFrame:
    """How much of each address space a group's rules let in on each dangerous port, all rules taken together.

    A group's rules lie in one row, so this never shuffles."""
    def covering(port: int, version: int) -> Column:
        holds = lambda r: F.coalesce(r["from_port"].isNull() | F.lit(port).between(r["from_port"], r["to_port"]), F.lit(False))
        listed, name = ("ip_ranges", "cidr_ip") if version == 4 else ("ipv6_ranges", "cidr_ipv6")
        texts = F.transform(F.filter("ip_permissions", holds), lambda r: F.coalesce(r[listed][name], F.array().cast("array<string>")))
        return F.struct(F.lit(port).alias("port"), F.lit(version).alias("ip_version"),
                        F.array_distinct(F.flatten(texts)).alias("ranges"))

    @F.pandas_udf("struct<share: double, open_to_all: boolean>")
    def united(ranges: pd.Series, versions: pd.Series) -> pd.DataFrame:
        found = [united_share(texts, version) or (None, None) for texts, version in zip(ranges, versions)]
        return pd.DataFrame(found, columns=["share", "open_to_all"]).astype({"share": "float64", "open_to_all": "boolean"})

    per_port = F.explode(F.array(*(covering(port, version) for port, _ in ports for version in (4, 6))))
    return (groups.select("group_id", "account_id", per_port.alias("_p")).select("group_id", "account_id", "_p.*")
            .where(F.size("ranges") > 0).withColumn("_u", united("ranges", "ip_version"))
            .select("group_id", "account_id", "port", "ip_version", "_u.share", "_u.open_to_all").where("share IS NOT NULL"))


def group_summary(groups: DataFrame, findings: DataFrame) -> DataFrame:
    scanned = groups.groupBy("account_id").agg(F.count(F.lit(1)).alias("groups"))
    found = findings.groupBy("account_id").agg(F.count(F.lit(1)).alias("findings"))
    return (scanned.join(found, "account_id", "left")
            .withColumn("findings", F.coalesce(F.col("findings"), F.lit(0).cast("long"))))
