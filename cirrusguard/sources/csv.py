"""CSV exports: audit-event and login-feature readers that bind columns by header name, and a findings writer.

Spark's CSV reader takes the column order of one header for all files.  Exports from different tools list
columns in different orders, so the readers here bind every row to the header of *its own file*: files are grouped by
their first line, and each group is read by Spark with that header's columns.  Quoted values may contain line breaks,
so one file is one task unless the caller rules them out.  Any Hadoop file system URI works.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


# Human-readable audit export headers and the flat event columns they bind to.
AUDIT_HEADERS = {
    "Event time": "event_time",
    "User name": "user_name",
    "Event source": "event_source",
    "Event name": "event_name",
    "Source IP address": "source_ip",
    "Error code": "error_code",
    "Read-only": "read_only",
}

LOGIN_TYPES = {
    "event_id": "bigint", "account_id": "string", "user_name": "string", "event_time": "timestamp",
    "hour_of_day": "double", "failed_attempts": "int", "is_new_country": "int", "data_transferred_mb": "double",
    "session_duration_min": "double", "is_attack": "int",
}


# What the readers take a bare empty field for, so that it differs from a quoted one: NULL, not an empty text.
BARE = "\x00bare\x00"

HEADER_READERS = 32     # files whose first lines are fetched at once


def first_line(spark: SparkSession, file: str) -> str | None:
    """The first line of a text file that isn't empty.  No more than one buffer of the file is read for it."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(file)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
    stream = path.getFileSystem(conf).open(path)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(
        codec.createInputStream(stream) if codec else stream, "UTF-8"))
    try:
        line = reader.readLine()
        while line == "":
            line = reader.readLine()
        return line
    finally:
        reader.close()


def rows_by_header(spark: SparkSession, paths, line_breaks: bool = True) -> DataFrame:
    """Every data row of the CSV files as ``fields`` (map header name -> raw text).

    A file's header is its first line.  Only the headers and file names reach the driver.  If no quoted value contains
    a line break, ``line_breaks=False`` lets large files be read by several tasks each."""
    files = [unquote(file) for file in spark.read.text([paths] if isinstance(paths, str) else list(paths)).inputFiles()]
    with ThreadPoolExecutor(HEADER_READERS) as pool:
        headers = list(pool.map(lambda file: first_line(spark, file), files))
    by_names = defaultdict(list)
    for file, header in zip(files, headers):
        if header is not None:
            by_names[tuple(next(csv.reader([header])))].append(file)
    groups = []
    for names, same in by_names.items():
        schema = ", ".join(f"c{k} string" for k in range(len(names)))
        named = {name: F.col(f"c{k}") for k, name in enumerate(names) if name}
        read = (spark.read.schema(schema).option("header", True).option("multiLine", line_breaks).option("quote", '"')
                .option("escape", '"').option("nullValue", BARE).csv(same))
        groups.append(read.select(
            F.map_from_arrays(F.array(*map(F.lit, named)), F.array(*named.values())).alias("fields")))
    return reduce(DataFrame.union, groups) if groups else spark.createDataFrame([], "fields map<string,string>")


def field(name: str, dtype: str = "string") -> Column:
    raw = F.col("fields").getItem(name)
    if dtype == "string":
        return raw
    if dtype == "timestamp":
        return F.try_to_timestamp(raw)
    if dtype == "boolean":
        low = F.lower(raw)
        return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    return raw.try_cast(dtype)


def extra_fields(known) -> Column:
    """The fields of the other columns, passed through unchanged."""
    known_arr = F.array(*[F.lit(k) for k in known])
    return F.map_filter(F.col("fields"), lambda k, v: ~F.array_contains(known_arr, k))


def read_audit_csv(spark: SparkSession, paths, line_breaks: bool = True) -> DataFrame:
    """Audit event exports with spaced headers -> flat event columns plus ``extra_columns`` (the rest).
    A time that does not parse gives NULL, and so does an empty text; ``Read-only`` accepts True/False in any case."""
    rows = rows_by_header(spark, paths, line_breaks)
    typed = {target: field(header, "timestamp" if target == "event_time" else
                           "boolean" if target == "read_only" else "string")
             for header, target in AUDIT_HEADERS.items()}
    texts = {t for t in typed if t not in ("event_time", "read_only")}
    return rows.select(*[(F.nullif(typed[t], F.lit("")) if t in texts else typed[t]).alias(t) for t in AUDIT_HEADERS.values()],
                       extra_fields(AUDIT_HEADERS.keys()).alias("extra_columns"))


def read_login_csv(spark: SparkSession, paths, line_breaks: bool = True) -> DataFrame:
    """Labelled or unlabelled login-feature files -> the typed feature schema (``is_attack`` NULL when the file
    has no label column) plus ``extra_columns``.  Values that do not convert give NULL; a quoted empty text stays one."""
    rows = rows_by_header(spark, paths, line_breaks)
    return rows.select(*[field(name, dtype).alias(name) for name, dtype in LOGIN_TYPES.items()],
                       extra_fields(LOGIN_TYPES.keys()).alias("extra_columns"))


def write_csv(df: DataFrame, path: str, timestamp_format: str = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX") -> None:
    """CSV with one header line per file into a new folder; values with commas, quotes or line breaks are quoted
    (quotes doubled), NULL is an empty field and an empty string is ``""``."""
    (df.write
     .option("header", True).option("quote", '"').option("escape", '"')
     .option("nullValue", "").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", timestamp_format)
     .csv(path))


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read files written by ``write_csv`` back, every column as text (quoted line breaks allowed)."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return (spark.read.schema(schema).option("header", True).option("quote", '"').option("escape", '"')
            .option("multiLine", True).option("nullValue", BARE).csv(path))
