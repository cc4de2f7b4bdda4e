"""Near duplicates against all pairs, the quality classifier on held-out labels, and the whole pipeline."""
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cirrusguard.llm import ngram_join, quality_classifier


def shingles(text):
    words = (text or "").lower().split()
    width = min(5, len(words))
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if words else set()


@pytest.fixture(scope="module")
def similar_texts():
    rng = random.Random(11)
    words = [f"w{k}" for k in range(300)]
    texts = [None, "", "  ", "one", "one", "two words"]
    for size in (6, 40, 120, 400):
        base = rng.choices(words, k=size)
        for _ in range(25):
            variant = list(base)
            for _ in range(rng.randint(0, max(1, size // 40))):
                variant[rng.randrange(size)] = rng.choice(words)
            texts.append(" ".join(variant))
    return texts


@pytest.mark.parametrize("block", [1_500, 20])
def test_links_and_groups_equal_a_comparison_of_all_pairs(spark, similar_texts, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK_TEXTS", block)
    sets = [shingles(text) for text in similar_texts]
    linked = {k: {j for j, other in enumerate(sets) if j != k and s and len(s & other) >= 0.8 * len(s | other)}
              for k, s in enumerate(sets)}
    docs = spark.createDataFrame(list(enumerate(similar_texts)), "doc_id bigint, text string")
    found = {row["doc_id"]: row for row in ngram_join.near_duplicate_groups(docs, recall=0.99999).collect()}
    assert {k: row["n_links"] for k, row in found.items()} == {k: len(near) for k, near in linked.items()}
    groups = {}
    for k in linked:
        front = [k] if k not in groups else []
        while front:
            j = front.pop()
            groups[j] = k
            front += [x for x in linked[j] if x not in groups]
    assert {k: row["group_id"] for k, row in found.items()} == groups
    kept = ngram_join.keep_one_per_group(docs.withColumn("id", F.lit(1)))
    assert {row["doc_id"] for row in kept.collect()} >= set(groups.values())


def test_links_inside_one_block_count_once_if_the_other_block_is_empty(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", 50)       # two blocks for each pair of texts
    texts = [" ".join(f"w{pair}x{k}" for k in range(40 + more)) for pair in range(12) for more in (0, 1)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert [row["n_links"] for row in ngram_join.near_duplicate_groups(docs).collect()] == [1] * len(texts)


def test_banding_reaches_the_wanted_recall():
    for threshold in (0.02, 0.1, 0.5, 0.8, 0.95):
        bands, rows = ngram_join.choose_bands(threshold, 0.995)
        assert 1 - (1 - threshold ** rows) ** bands >= 0.995


def test_repeated_rows_are_copies_and_rows_without_an_id_stay(spark, similar_texts):
    text = similar_texts[-1]
    rows = [(5, text), (5, text), (7, text + " more"), (8, None), (8, None), (9, "alone"), (None, text), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("group_id", F.lit("own"))
    found = sorted(map(tuple, ngram_join.near_duplicate_groups(docs).collect()))
    assert found == [(5, 5, 5, 2, 2), (5, 5, 5, 2, 2), (7, 5, 7, 1, 2), (8, 8, 8, 2, 1), (8, 8, 8, 2, 1), (9, 9, 9, 1, 0)]
    kept = ngram_join.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(row["doc_id"] or 0 for row in kept.collect()) == [0, 0, 5, 8, 9]


def test_near_duplicates_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert ngram_join.near_duplicate_groups(docs).count() == 0


def test_classifier_is_right_on_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    scores = quality_classifier.quality_scores(docs, labels)
    right = scores.join(labels, "doc_id").where("held_out").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")))
    assert right.first()[0] > 0.95


def test_very_long_training_texts_stay_in_the_tasks(spark, monkeypatch):
    monkeypatch.setattr(quality_classifier, "fit", lambda features, good: (features, good))
    docs = spark.range(12).select(F.col("id").alias("doc_id"), F.repeat(F.lit("same words "), 200_000).alias("text"))
    features, good = quality_classifier.quality_model(docs, docs.select("doc_id", F.lit(1).alias("quality")))
    assert len(features) == len(good) > 0
    assert all(len(rows) < 100 and shares.sum() == pytest.approx(1) for rows, shares in features)


@pytest.mark.parametrize("text", ["some words, some more words", "x", "", None])
def test_packed_features_come_back_whole(text):
    rows, counts = quality_classifier._feature_counts(text)
    packed = quality_classifier.PackedFeatures([quality_classifier.PackedFeatures.pack(rows, counts)], [len(rows)])
    for found, wanted in zip(packed[0], quality_classifier.document_features(text), strict=True):
        assert found.tolist() == wanted.tolist()


def test_a_repeated_id_is_one_training_document(spark, monkeypatch):
    monkeypatch.setattr(quality_classifier, "fit", lambda features, good: (features, good))
    docs = spark.createDataFrame([(1, f"text {k}") for k in range(50)] + [(3, "other")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(9)], "doc_id bigint, quality int")
    features, _ = quality_classifier.quality_model(docs, labels.where(~quality_classifier.held_out()))
    assert len(features) == len({rows.tobytes() for rows, _ in features}) <= 2


def test_without_training_labels_all_documents_stay(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id bigint, text string")
    for rows in ([], [(77, 1)]):
        labels = spark.createDataFrame(rows, "doc_id bigint, quality int")
        assert quality_classifier.keep_good(docs, labels).count() == 2
        assert [row["score"] for row in quality_classifier.quality_scores(docs, labels).collect()] == [None, None]


def test_scores_do_not_depend_on_neighbouring_texts(spark):
    learned = map(quality_classifier.document_features, ["good plain words here", "BAD!! BAD!!", None])
    model = quality_classifier.fit(list(learned), [1, 0, 0])
    texts = ["plain words", None, "", "BAD!! words", "x", "plain words"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    score = quality_classifier.quality_score(spark, model)
    together = [row[1] for row in docs.coalesce(1).select("doc_id", score).orderBy("doc_id").collect()]
    alone = [docs.where(F.col("doc_id") == k).select(score).first()[0] for k in range(6)]
    assert together == pytest.approx(alone) and together[0] == together[5] and together[1] == together[2]
    assert all(0 <= score <= 1 for score in together)


def test_pipeline_stages_keep_the_columns_and_pack_what_is_left(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, small_dir)
        assert left.columns == docs.columns, name
        assert left.count() <= docs.count()
    packed = corpus_pipeline.run(spark, small_dir)
    assert 0 < packed.select("doc_id").distinct().count() < docs.count()
