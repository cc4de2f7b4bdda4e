"""Export jobs: findings tables as CSV that later steps and other tools read back unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cirrusguard.plans.iam import FINDING_COLUMNS, iam_findings
from cirrusguard.session import fresh_dir
from cirrusguard.sources import tables
from cirrusguard.sources.csv import read_csv_text, write_csv


def export_findings(spark: SparkSession, findings: DataFrame, path: str) -> DataFrame:
    """Write ``findings`` as CSV with a header and return the rows read back (all text)."""
    write_csv(findings, path)
    return read_csv_text(spark, path, findings.columns)


def findings_export(spark: SparkSession, data_dir: str) -> DataFrame:
    findings = iam_findings(tables.iam_users(spark, data_dir), tables.managed_policies(spark, data_dir))
    return export_findings(spark, findings.select(*FINDING_COLUMNS), f"{fresh_dir(spark, 'findings_export')}/csv")
