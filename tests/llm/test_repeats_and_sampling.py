"""Repeated passages, periodic runs and importance resampling against brute-force versions.

All texts are made up for the tests."""
import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from cirrusguard.llm import importance_sampling, periodic_runs, recompression, suffix_dedup


def frame(spark, texts):
    rows = [(k, text, "clash", 0) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, data string, size int").repartition(3)


def sha(data):
    return hashlib.sha256(data).hexdigest()


def letters(rng, n):
    return "".join(rng.choices("abcdefgh é日", k=n))


def passages():
    rng = random.Random(5)
    shared, other = letters(rng, 900), letters(rng, 700)
    return [None, "", "short", letters(rng, 3000), shared, "x" + shared, letters(rng, 50) + shared[100:] + other,
            other[:420], other[5:405], other[:399], letters(rng, 399), "a" * 5000, "ab" * 700, shared[:450] + "!" + shared[450:],
            letters(rng, 2000) + other + letters(rng, 100) + other, shared, "a" * 400, "日" * 200,
            letters(rng, 1_200_000) + shared[:600]]


def plain_removal(texts, depth=suffix_dedup.DEPTH):
    data = [(text or "").encode() for text in texts]
    seen = Counter(text[k:k + depth] for text in data for k in range(len(text) - depth + 1))
    for text in data:
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - depth + 1):
            if seen[text[k:k + depth]] > 1:
                gone[k:k + depth] = True
        edges = np.diff(np.append(0, gone.astype(int)))
        yield len(text), int(gone.sum()), int((edges == 1).sum()), sha(np.frombuffer(text, np.uint8)[~gone].tobytes())


def test_passages_found_elsewhere_are_removed(spark):
    texts = passages()
    found = {row[0]: tuple(row)[1:] for row in suffix_dedup.remove_repeats(frame(spark, texts)).collect()}
    assert [found[k] for k in range(len(texts))] == list(plain_removal(texts))


def test_blocks_agree_on_passages_that_each_holds_only_once(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", 1)
    texts = passages()[:-1]
    found = {row[0]: tuple(row)[1:] for row in suffix_dedup.remove_repeats(frame(spark, texts)).collect()}
    assert [found[k] for k in range(len(texts))] == list(plain_removal(texts))


def test_the_text_that_is_left_is_returned(spark):
    rng = random.Random(6)
    own, other, shared = letters(rng, 500), letters(rng, 450), "".join(rng.choices("abcdefgh", k=600))
    texts = [f"{own}1{shared}2{other}", f"3{shared}4", other[:300], None, "é" + "b" * 399 + "!", "ũ" + "b" * 399 + "?"]
    # The passage that the last two share begins with the second byte of their first letters.
    found = {row["doc_id"]: row["text"] for row in suffix_dedup.without_repeats(frame(spark, texts)).collect()}
    assert [found[k] for k in range(4)] == [f"{own}12{other}", "34", other[:300], ""]
    assert [found[4], found[5]] == ["!", "?"]


def test_all_differences_are_covered():
    cover, modulus = suffix_dedup.COVER, suffix_dedup.MODULUS
    assert {(a - b) % modulus for a in cover for b in cover} == set(range(modulus))


def test_the_grammar_tells_how_far_two_places_agree():
    rng = random.Random(3)
    for alphabet in (1, 2, 3, 30):
        words = [rng.randrange(alphabet) for _ in range(150)] + [1] * 40 + [2, 3] * 30
        words = np.array([-1, *words, *words[20:90], -2])
        levels = recompression.compress(words)
        i, j = np.triu_indices(len(words), 1)

        def agree(a, b, step):
            n = 0
            while 0 <= a < len(words) and 0 <= b < len(words) and words[a] == words[b]:
                a, b, n = a + step, b + step, n + 1
            return n

        assert recompression.common_extension(levels, i, j).tolist() == [agree(a, b, 1) for a, b in zip(i, j)]
        last = len(words) - 1
        assert recompression.common_extension(recompression.mirrored(levels), last - i, last - j).tolist() == [
            agree(a, b, -1) for a, b in zip(i, j)]


def plain_runs(words):
    runs = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                runs.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted((start, length, period) for (start, length), period in runs.items())


def run_texts():
    rng = random.Random(8)
    texts = [None, "", " \n", "one", "a a a a a", "a a a a a a", "a b a b a b a b", "x" + " a b" * 4 + " a c", "a b c " * 9,
             "a a a a a a b " * 6, "tab\tno break " * 5, "a b a b a b a b b a b a b a b a", "very long " * 60_000]
    for _ in range(150):
        unit = [rng.choice("abc") for _ in range(rng.randint(1, 9))]
        texts.append(" ".join(rng.choices("abc", k=rng.randint(0, 12)) + unit * rng.randint(1, 7) + rng.choices("ab", k=9)))
    return texts


def test_runs_equal_those_of_a_plain_search(spark):
    texts = run_texts()
    rows = {row["doc_id"]: row for row in periodic_runs.collapse_runs(frame(spark, texts)).collect()}
    report = {row["doc_id"]: row for row in periodic_runs.run_report(frame(spark, texts)).collect()}
    assert len(rows) == len(report) == len(texts)
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words) if len(words) < 1000 else [(0, len(words), 2)]
        assert [tuple(run) for run in rows[k]["runs"]] == runs
        kept = [w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs)]
        assert rows[k]["collapsed"] == " ".join(kept)
        start, length, period = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        assert tuple(report[k])[1:] == (
            len(runs), start, length, period, length and 1000 * length // period,
            sha("".join("%d,%d,%d\n" % run for run in runs).encode()), sha(" ".join(kept).encode()))


def test_words_common_to_neighbouring_texts_make_no_runs():
    texts = [np.arange(100)] + [np.append(np.arange(18), 7) for _ in range(6)]      # 7 stands at every 20th place
    rng = np.random.default_rng(4)
    assert all(len(runs) == 0 for runs in periodic_runs.find_runs(texts))
    texts += [rng.integers(0, 3, n) if n % 3 else rng.integers(0, 10_000, n) for n in rng.integers(0, 60, 800).tolist()]
    assert [[tuple(run) for run in runs.tolist()] for runs in periodic_runs.find_runs(texts)] == [
        plain_runs(text.tolist()) for text in texts]


@pytest.mark.parametrize("longest", [1, 2])
def test_resampling_follows_its_formula(spark, longest):
    rng = random.Random(2)
    texts = [None, "", "...", "Ünïcode ÉCOLE école K2 don't", "same words " * 15, "same words " * 15] + [
        " ".join(rng.choices("the River turned, slowly past old MILLS and nobody knew".split(), k=rng.randint(5, 60)))
        for _ in range(80)]
    target = ["The river turned", None, "old mills, old mills", "école"]

    def grams(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return words, [" ".join(words[k:k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]

    def bucket(gram):
        return zlib.crc32(gram.encode()) % 10_000

    s, t = (Counter(bucket(g) for text in part for g in grams(text)[1]) for part in (texts, target))
    wanted = {}
    for k, text in enumerate(texts):
        gains = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
                 for b in map(bucket, grams(text)[1])]
        h = int(hashlib.sha256(f"2024:{k}".encode()).hexdigest()[:8], 16)
        weight = sum(gains) // len(gains) if gains else 0
        wanted[k] = [len(gains), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    may_win = sorted((k for k in wanted if len(grams(texts[k])[0]) >= 20), key=lambda k: (-wanted[k][2], k))
    for rank, k in enumerate(may_win[:len(may_win) * 10 // 100], 1):
        wanted[k][3] = rank
    rows = importance_sampling.resample(frame(spark, texts), frame(spark, target), longest=longest).collect()
    assert {row[0]: list(row)[1:] for row in rows} == wanted


def test_empty_tables_and_rows_without_an_id(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    lost = spark.createDataFrame([(None, "a b " * 300), (None, "a b " * 300)], "doc_id bigint, text string")
    for operator in (suffix_dedup.remove_repeats, periodic_runs.run_report,
                     lambda docs: importance_sampling.resample(docs, empty, percent=50)):
        assert operator(empty).collect() == []
        assert [row["doc_id"] for row in operator(lost).collect()] == [None, None]
