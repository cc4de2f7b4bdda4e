"""Corpus jobs over a data folder: each takes ``(spark, data_dir)``, works on the whole tables and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cirrusguard.llm import (bin_packing, decontamination, importance_sampling, kd_sharding, license_scan, ngram_join,
                             quality_classifier, quality_rules, secret_scan, suffix_dedup, token_matrices)


def _read(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet").select(*columns)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "documents", "doc_id", "text")


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold credentials."""
    return secret_scan.secret_report(_documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their five-word runs."""
    return ngram_join.near_duplicate_groups(_documents(spark, data_dir))


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 2,048 tokens."""
    return bin_packing.packing_index(_documents(spark, data_dir))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and threshold rules of text quality."""
    return quality_rules.quality_report(_documents(spark, data_dir))


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in 24 shards of near-equal bytes."""
    return kd_sharding.shard_plan(_documents(spark, data_dir))


def learned_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of a classifier that is trained on the labelled documents."""
    return quality_classifier.quality_scores(_documents(spark, data_dir),
                                             _read(spark, data_dir, "labels", "doc_id", "quality"))


def matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus as packed matrices of token ids."""
    return token_matrices.packed_matrices(_documents(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    return decontamination.leaked_passages(_documents(spark, data_dir),
                                           _read(spark, data_dir, "benchmark", "item_id", "text"))


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License statements in documents."""
    return license_scan.license_report(_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages that occur elsewhere too."""
    return suffix_dedup.without_repeats(_documents(spark, data_dir))


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn for their likeness to the benchmark."""
    return importance_sampling.resample(_documents(spark, data_dir), _read(spark, data_dir, "benchmark", "text"))
