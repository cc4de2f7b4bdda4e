"""CSV readers and writers, table profiles and routing."""

import datetime
import uuid

import pytest
from pyspark.sql import functions as F

from cirrusguard import schemas
from cirrusguard.plans import exports, iam, profile
from cirrusguard.session import fresh_dir
from cirrusguard.sources.csv import read_audit_csv, read_csv_text, read_login_csv, write_csv
from cirrusguard.sources.outputs import write_table
from tests import compare

WHEN = datetime.datetime(2026, 9, 1, 8, 30, 15, 123456, tzinfo=datetime.timezone.utc)


@pytest.mark.parametrize("name", ["table_profile", "threat_router"])
def test_matches_expected_sql(spark, table_dir, name):
    df = getattr(profile, name)(spark, table_dir)
    compare.assert_same(df, compare.duck(table_dir), getattr(profile, name.upper() + "_SQL"))


def write_text(spark, path, lines):
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(path)


def test_audit_csv_binds_by_header_name(spark):
    out = fresh_dir(spark, "audit-csv-test") + "/export"
    # Made-up export rows; columns in a non-standard order with an extra column.
    write_text(spark, out, [
        'Notes,Read-only,Event name,Event time,User name,Event source,Source IP address,Error code',
        '"quoted, with ""quotes""",True,ConsoleLogin,2026-09-01T08:30:15Z,alice,signin,192.0.2.1,',
        ',False,GetObject,not a time,,s3,,AccessDenied',
    ])
    rows = read_audit_csv(spark, out).orderBy("event_name").collect()
    login, get = rows[0], rows[1]
    assert login["user_name"] == "alice" and login["read_only"] is True and login["error_code"] is None
    assert login["event_time"] == WHEN.replace(microsecond=0, tzinfo=None)
    assert login["extra_columns"] == {"Notes": 'quoted, with "quotes"'}
    assert get["event_time"] is None and get["user_name"] is None and get["read_only"] is False


def test_login_csv_files_with_different_orders(spark):
    out = fresh_dir(spark, "login-csv-test")
    write_text(spark, f"{out}/a", ["event_id,is_attack,hour_of_day,failed_attempts,extra",
                                   "1,1,3.25,7,x", "2,,14.0,,y"])
    write_text(spark, f"{out}/b", ["failed_attempts,event_id,hour_of_day", "0,3,oops"])
    rows = {r["event_id"]: r for r in read_login_csv(spark, [f"{out}/a", f"{out}/b"]).collect()}
    assert rows[1]["is_attack"] == 1 and rows[1]["hour_of_day"] == 3.25 and rows[1]["failed_attempts"] == 7
    assert rows[2]["is_attack"] is None and rows[2]["failed_attempts"] is None
    assert rows[3]["is_attack"] is None and rows[3]["hour_of_day"] is None and rows[3]["failed_attempts"] == 0
    assert rows[1]["extra_columns"] == {"extra": "x"}


def test_empty_names_and_missing_ones_stay_apart(spark):
    rows = [(1, "", 2.5), (2, None, None), (3, " ", 0.0)]
    path = fresh_dir(spark, "empty-names") + "/csv"
    write_csv(spark.createDataFrame(rows, "event_id bigint, user_name string, hour_of_day double"), path)
    back = read_login_csv(spark, path).orderBy("event_id")
    assert [(r["event_id"], r["user_name"], r["hour_of_day"]) for r in back.collect()] == rows


def test_files_without_line_breaks_in_values_are_split(spark):
    path = fresh_dir(spark, "one large file") + "/csv"
    write_csv(spark.range(20_000).select(F.col("id").alias("event_id"), F.lit('a, "b"').alias("user_name")).coalesce(1), path)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        whole, split = read_login_csv(spark, path), read_login_csv(spark, path, line_breaks=False)
        assert whole.rdd.getNumPartitions() == 1 < split.rdd.getNumPartitions()
        assert split.agg(F.count_distinct("event_id"), F.count("*"), F.min("user_name")).first()[:] == (20_000, 20_000, 'a, "b"')
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_compressed_and_empty_files_are_read(spark):
    path = fresh_dir(spark, "compressed") + "/csv"
    spark.createDataFrame([("event_id,user_name",), ("5,eve",)], "value string").coalesce(1).write.option(
        "compression", "gzip").text(path)
    spark.createDataFrame([], "value string").write.mode("append").text(path)
    assert [(r["event_id"], r["user_name"]) for r in read_login_csv(spark, path).collect()] == [(5, "eve")]


def test_findings_round_trip(spark, data_root):
    findings = iam.iam_risk_audit(spark, f"{data_root}/sf0.01")
    back = exports.export_findings(spark, findings, f"{fresh_dir(spark, 'export-test')}/csv")
    assert compare.spark_rows(back) == compare.spark_rows(findings)


def test_csv_writer_keeps_awkward_values(spark):
    rows = [("a,b", 'say "hi"', "line\nbreak", None, "")]
    df = spark.createDataFrame(rows, "c1 string, c2 string, c3 string, c4 string, c5 string")
    path = fresh_dir(spark, "awkward") + "/export"
    write_csv(df, path)
    back = read_csv_text(spark, path, df.columns).first()
    assert tuple(back) == rows[0]


def test_values_like_headers_line_breaks_and_outer_blanks_survive(spark):
    values = ["Event time", "two\nlines", " padded ", 'a "quoted", word']
    df = spark.createDataFrame([(str(k), value) for k, value in enumerate(values)], "`Event name` string, Notes string")
    path = fresh_dir(spark, "lossless") + "/csv"
    write_csv(df, path)
    back = {r["event_name"]: r["extra_columns"]["Notes"] for r in read_audit_csv(spark, path).collect()}
    assert back == {str(k): value for k, value in enumerate(values)}


def test_missing_column_is_named(spark, small_dir):
    from cirrusguard.sources import tables
    folder = fresh_dir(spark, "no-grants")
    tables.buckets(spark, small_dir).drop("grants").write.parquet(f"{folder}/buckets.parquet")
    with pytest.raises(ValueError, match="grants"):
        tables.buckets(spark, folder)


@pytest.mark.parametrize("summary", [False, True])
def test_partitioned_tables_have_one_file_for_each_partition(spark, summary):
    path = fresh_dir(spark, "partitioned-write") + "/table"
    rows = spark.range(0, 600, 1, 6).select("id", (F.col("id") % 5).cast("string").alias("account_id"))
    write_table(rows, path, ["account_id"], summary=summary)
    written = spark.read.parquet(path)
    assert written.count() == 600
    assert len(written.inputFiles()) == 5
