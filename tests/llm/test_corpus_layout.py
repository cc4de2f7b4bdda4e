"""Packing, sharding, token matrices and the fixity audit: exact round trips and invariants on made-up texts."""
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cirrusguard.llm import bin_packing, fixity, kd_sharding, token_matrices, tokens
from cirrusguard.session import materialize

ODD = [None, "", "a", "a", "<|endoftext|> is text", "two  spaces\n\n and\ttabs ", "日本語 🙂 don't", " " * 5000, "z" * 5000]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = ["river", "stone", "and", "the", "grain", "Winter", "coast", "of", "barge", "mill"]
    made = [" ".join(rng.choices(words, k=rng.randint(1, 300))) for _ in range(150)]
    return ODD + made + [" ".join(rng.choices(words, k=9000))] + made[:5] * 3


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("length", F.lit("x"))


@pytest.fixture(scope="module")
def ids(texts):
    tokenizer = Tokenizer.from_file(tokens.default_tokenizer())
    return {k: tokenizer.encode(text or "", add_special_tokens=False).ids + [0] for k, text in enumerate(texts)}


def test_packed_pieces_hold_every_token_once(docs, ids):
    rows = bin_packing.pack_documents(docs, 512).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for row in rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
        pieces[row["doc_id"]].append((row["piece"], row["start"], np.frombuffer(row["ids"], "<u4").tolist()))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 512
    for doc_id, wanted in ids.items():
        parts = sorted(pieces[doc_id])
        assert sum((part[2] for part in parts), []) == wanted
        assert all(len(part[2]) == 512 for part in parts[1:])
    assert len(sequences) <= -(-sum(map(len, ids.values())) // 512) + 1


def test_fullest_combination_equals_a_search_of_all():
    rng = random.Random(5)
    for _ in range(200):
        counts = {rng.randint(1, 30): rng.randint(1, 3) for _ in range(4)}
        room = rng.randint(0, 60)
        sums = {0}
        for length, n in counts.items():
            sums = {s + length * k for s in sums for k in range(n + 1)}
        chosen = bin_packing.fullest(counts, room)
        assert sum(length * n for length, n in chosen.items()) == max(s for s in sums if s <= room)
        assert all(n <= counts[length] for length, n in chosen.items())


def test_matrices_give_back_every_document(docs, ids):
    found = defaultdict(dict)
    for row in token_matrices.packed_matrices(docs, 256).collect():
        assert len(row["ids"]) == row["n_rows"] * 256 * 2 and row["cu_seqlens"][-1] == row["n_rows"] * 256
        assert row["position_resets"] == row["cu_seqlens"][:-1]
        for doc_id, start, part in token_matrices.read_documents(row["ids"], row["cu_seqlens"], row["doc_ids"],
                                                                 row["doc_starts"]):
            found[doc_id][start] = part.tolist()
    assert {k: sum((parts[s] for s in sorted(parts)), []) for k, parts in found.items()} == ids


def test_best_fit_takes_the_tightest_row():
    rng = random.Random(8)
    lengths = [rng.randint(1, 100) for _ in range(400)]
    rooms, wanted = [], 0
    for length in sorted(lengths, reverse=True):
        fitting = [room for room in rooms if room >= length]
        if fitting:
            rooms.remove(min(fitting))
        else:
            wanted += 1
        rooms.append((min(fitting) if fitting else 100) - length)
    rows = token_matrices.best_fit_rows(lengths, 100)
    assert len(rows) == wanted and sorted(sum(rows, [])) == list(range(400))
    assert all(sum(lengths[k] for k in row) <= 100 for row in rows)


def test_shards_are_even_and_keep_copies_together(spark, docs, texts):
    many = docs.select("doc_id", "text").union(
        spark.range(1000, 1400).select("id", F.lit("one text that makes up a large share of all rows")))
    rows = kd_sharding.shard_documents(many, 6).collect()
    assert len(rows) == len(texts) + 400
    shards = defaultdict(list)
    for row in rows:
        shards[row["shard"]].append(row)
    assert set(shards) == set(range(6))
    for members in shards.values():
        assert sorted(row["slot"] for row in members) == list(range(len(members)))
    small = [k for k, text in enumerate(texts) if text == texts[len(ODD)]]
    assert len({row["shard"] for row in rows if row["doc_id"] in small}) == 1
    sizes = [sum(row["size"] for row in members) for members in shards.values()]
    assert max(sizes) - min(sizes) <= max(row["size"] for row in rows)


def test_no_group_smaller_than_a_shard_is_split(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    rows = kd_sharding.shard_documents(docs, 24).collect()
    groups = defaultdict(list)
    for row in rows:
        groups[row["text_crc32"], row["size"]].append(row)
    shard_size = sum(row["size"] for row in rows) / 24
    copies = [members for members in groups.values() if len(members) > 1]
    assert copies and all(len({row["shard"] for row in members}) == 1 for members in copies
                          if sum(row["size"] for row in members) <= shard_size)
    sizes = Counter()
    for row in rows:
        sizes[row["shard"]] += row["size"]
    assert max(sizes.values()) <= 1.5 * shard_size and min(sizes.values()) >= 0.5 * shard_size


def test_shards_follow_the_metadata_that_differs_most(spark):
    texts = [f"{k:04d}" + ("a" * 296 if k < 100 else "é" * 148) for k in range(200)]      # 300 bytes each
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = kd_sharding.shard_documents(docs, 2).collect()
    assert {(row["doc_id"] < 100, row["shard"]) for row in rows} == {(True, 1), (False, 0)}


def test_shards_of_an_empty_table(docs):
    assert kd_sharding.shard_documents(docs.limit(0), 4).count() == 0
    assert bin_packing.pack_documents(docs.limit(0)).count() == 0
    assert token_matrices.packed_matrices(docs.limit(0)).count() == 0


def test_equal_and_empty_archives_have_no_faults(spark):
    """Repeated rows, missing addresses and more columns than the audit reads."""
    pages = spark.createDataFrame([(1, None, "text", "x"), (1, None, "text", "x"), (2, "u", None, "x")],
                                  "page_id bigint, url string, html string, digest string")
    for rows in (pages, pages.limit(0)):
        archive = materialize(fixity.lay_out_archives(rows.select("page_id", "url", "html")), "archive")
        assert fixity.audit_replicas(archive, archive).collect() == []


def test_audit_names_exactly_the_damaged_records(spark):
    pages = spark.range(3000).select(F.col("id").alias("page_id"), F.concat(F.lit("http://a.example/"), "id").alias("url"),
                                     F.when(F.col("id") % 7 > 0, F.repeat(F.lit("text "), (F.col("id") % 90).cast("int")))
                                     .alias("html"))
    original = materialize(fixity.lay_out_archives(pages, 100_000), "original")
    assert original.agg(F.sum("length")).first()[0] == pages.select(
        F.sum(F.octet_length(fixity.warc_record(F.col("url"), F.col("html"))) + 4)).first()[0]
    assert fixity.audit_replicas(original, original).count() == 0
    damaged = original.where("page_id <> 17").withColumn(
        "digest", F.when(F.col("page_id").isin(5, 2999), F.lit("0")).otherwise(F.col("digest")))
    replica = materialize(damaged.union(original.where("page_id = 40").withColumn("offset", F.lit(1 << 30))), "replica")
    faults = {(row["page_id"], row["fault"]) for row in fixity.audit_replicas(original, replica).collect()}
    assert faults == {(5, "changed"), (2999, "changed"), (17, "missing"), (40, "extra")}
