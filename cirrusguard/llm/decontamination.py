"""Find training documents that contain passages of a benchmark, by spaced-seed hashing.

A seed is a window of consecutive words of which a fixed mask ignores some, so that a passage is still found when
single words were replaced.  Seeds of benchmark items and documents are joined on their hash.  Every hit says where the
item would lie in the document; there the words are compared one by one, ``PLACES`` places at a time, so that a text of few
different words, which items fit in very many places, takes no more memory than others.  A document leaks an item if a stretch of
``STRETCH`` words (the whole item, if that is shorter) agrees in at least ``AGREEMENT`` of its words.

Items and documents shorter than a window have no seeds and never count as leaks, null and empty texts included.  Of
items with equal words only the one with the smallest id is reported.  Documents without an id are told apart by their
text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cirrusguard.llm.expressions import let, plain_words, row_key, text_or_empty, windows
from cirrusguard.session import materialize

# 1: the word counts, 0: it may differ.  Together they find windows with a replaced word at most places.
MASKS = ("11101011", "11011101")
SPAN = 8
STRETCH, AGREEMENT = 13, 0.8
PLACES = 5000
BROADCAST_ROWS = 1_000_000     # benchmark seeds (about 40 bytes each) up to which they are sent to every executor


def seed_hashes(words: Column) -> Column:
    """The hashes of all windows under the first mask, then all under the second."""
    def hashed(w: Column, k: int) -> Column:
        used = [place for place, flag in enumerate(MASKS[k]) if flag == "1"]
        return windows(w, SPAN, lambda i: F.xxhash64(F.lit(k), *(w[i - 1 + place] for place in used)))

    return let(words, lambda w: F.concat(*(hashed(w, k) for k in range(len(MASKS)))))


def _seeds(texts: DataFrame, *columns: str) -> DataFrame:
    """(columns, start word, seed) for every window of every text, and one row without a seed for shorter texts.

    An inner explode would hash everything twice: Spark first filters its input by the size of the array."""
    hashed = texts.select(*columns, seed_hashes(F.col("words")).alias("_seeds"))
    exploded = hashed.select(*columns, (F.size("_seeds") / len(MASKS)).cast("int").alias("_windows"),
                             F.posexplode_outer("_seeds").alias("_place", "seed"))
    return exploded.select(*columns, (F.col("_place") % F.col("_windows")).alias("at"), "seed")


def _agreement(found: Column, wanted: Column) -> Column:
    """The largest number of equal words in any stretch of the aligned words."""
    def best(equal: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(equal) - STRETCH + 1, F.lit(1)))
        sums = F.transform(starts, lambda s: F.aggregate(F.slice(equal, s, STRETCH), F.lit(0), lambda a, b: a + b))
        return F.array_max(sums)

    return let(F.zip_with(found, wanted, lambda a, b: F.coalesce(a == b, F.lit(False)).cast("int")), best)


def leaked_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, first_word, n_equal): each document that holds a passage of an item, where the item would
    begin in it (in words from 0; negative if its beginning is missing), and the words equal in the best stretch."""
    leaks = _leaks(docs.select(row_key().alias("doc_id"), "text"), benchmark)
    return leaks.withColumn("doc_id", F.col("doc_id.doc_id"))


def _leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The leaked passages of documents whose ``doc_id`` is never null."""
    items = (benchmark.select("item_id", plain_words(text_or_empty()).alias("words"))
             .groupBy("words").agg(F.min("item_id").alias("item_id")))
    items = materialize(items.where(F.size("words") >= SPAN), "items")
    item_seeds = materialize(_seeds(items.withColumn("length", F.size("words")), "item_id", "length")
                             .withColumnRenamed("at", "item_at"), "item_seeds")
    fits = item_seeds.count() <= BROADCAST_ROWS
    doc_seeds = _seeds(docs.select("doc_id", plain_words(text_or_empty()).alias("words")), "doc_id")
    places = (doc_seeds.join(F.broadcast(item_seeds) if fits else item_seeds, "seed")
              .select("doc_id", "item_id", "length", (F.col("at") - F.col("item_at")).alias("first_word")).distinct())
    hits = materialize(places.groupBy("doc_id").agg(
        F.collect_list(F.struct("item_id", "length", "first_word")).alias("places")), "hits")

    def aligned(words: Column, place: Column) -> Column:
        """The document's words where the item would lie, and how many of the item's words come before them."""
        missing = F.greatest(-place["first_word"], F.lit(0))
        begin = F.greatest(place["first_word"], F.lit(0))
        return F.struct(place["item_id"].alias("item_id"), place["first_word"].alias("first_word"),
                        missing.alias("missing"),
                        F.slice(words, begin + 1, place["length"] - missing).alias("found"))

    # Hits grow with the corpus, so they are never broadcast.
    parts = F.transform(F.sequence(F.lit(1), F.size("places"), F.lit(PLACES)), lambda start: F.slice("places", start, PLACES))
    joined = docs.select("doc_id", "text").join(hits.hint("merge"), "doc_id").select("doc_id", "text", F.explode(parts).alias("places"))
    near = joined.select("doc_id", F.explode(let(
        plain_words(text_or_empty()), lambda w: F.transform("places", lambda place: aligned(w, place)))).alias("hit"))
    wanted = F.slice("words", F.col("missing") + 1, F.size("found"))
    compared = (near.select("doc_id", "hit.*").join(F.broadcast(items) if fits else items, "item_id")
                .select("doc_id", "item_id", "first_word", _agreement(F.col("found"), wanted).alias("n_equal"),
                        F.least(F.size("words"), F.lit(STRETCH)).alias("stretch")))
    return (compared.where(F.col("n_equal") >= AGREEMENT * F.col("stretch"))
            .groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("n_equal", -F.col("first_word"))).alias("best"))
            .select("doc_id", "item_id", (-F.col("best.col2")).alias("first_word"), "best.n_equal"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage.  Columns stay."""
    leaks = _leaks(docs.select(row_key().alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("_key")).distinct()
    return docs.withColumn("_key", row_key()).join(leaks.hint("merge"), "_key", "left_anti").select(*docs.columns)
