"""Find license statements and passages of license texts by diagonal voting.

Templates are short notices and the whole texts in ``licenses``, cut into passages.  All runs of three words of every
text are joined by hash with the places where templates hold them.  Each match votes for a diagonal: the word at which
the template would begin in the text.  A statement that was copied with small changes spreads its votes over
neighbouring diagonals, which are merged into one span.

Spans are then verified by the set of template places whose words stand in the text.  A span counts if it covers enough
of its template's runs, and where spans overlap, the template with the most of them in the text is kept.  Related
licenses share most of their wording, so the words that tell them apart decide: a notice needs them, and a passage
without them names its license only if nothing else in the document decides between the related ones.  A passage that
is the same in several licenses names them all.  Short phrases count only where all their words stand in a row.

Null and empty texts have no words and no labels.  Repeated rows get equal results.  The report tells rows without a
document id apart by their text.
"""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cirrusguard.llm.expressions import let, plain_words, row_key, text_or_empty, windows

GRAM = 3
LARGEST_GAP = 4        # words that may be added or missing between two parts of one statement
COVERAGE = 0.6
PASSAGE = 32           # runs of a passage at most; a template's places are the bits of one number, so 63 is the limit
LEAST_WORDS, SHORT = 12, 8     # shorter sentences are too common to name a license; SHORT ones explain quoted names
NEAR = 128             # words between the beginnings of two spans up to which they are compared

PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}

# Usual notices of common licenses, of at most 63 runs each.
STATEMENTS = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files to deal in the software without restriction"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at "
                 "http www apache org licenses license 2 0"),
    ("gpl", "licensed under the gnu general public license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
            "public license as published by the free software foundation"),
    ("lgpl", "under the terms of the gnu lesser general public license"),
    ("lgpl", "licensed under the gnu lesser general public license"),
    ("agpl", "under the terms of the gnu affero general public license"),
    ("agpl", "licensed under the gnu affero general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
            "the following conditions are met"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    ("cc-by", "creative commons attribution 4 0 international public license"),
    ("cc-by-nc", "creative commons attribution noncommercial 4 0 international public license"),
    ("cc-by-sa", "creative commons attribution sharealike 4 0 international public license"),
)

# Related licenses, with the words that tell each from the others.
DECIDING = {
    "gnu": {"gpl": "gnu general public", "lgpl": "lesser general public", "agpl": "affero general public"},
    "creative commons": {"cc-by": "attribution 4 0", "cc-by-nc": "noncommercial", "cc-by-sa": "sharealike"},
}


def license_passages() -> list[tuple[str, str]]:
    """(label, words) for every sentence of the license texts.

    Long sentences give passages that overlap by half, so a notice quoted in one lies within a passage.  A file is named by its label and, after a dot, the version."""
    passages = {}
    for file in sorted(resources.files(__package__).joinpath("licenses").iterdir(), key=lambda file: file.name):
        for sentence in re.split(r"\n\s*\n|(?<=\.)\s", file.read_text("utf-8")):
            words = re.findall("[a-z0-9]+", sentence.lower())
            runs = len(words) - GRAM + 1
            for start in range(0, max(1, runs - PASSAGE // 2) if len(words) >= SHORT else 0, PASSAGE // 2):
                part = words[start:start + PASSAGE + GRAM - 1]
                passages[file.name.split(".")[0], " ".join(part)] = None
    return list(passages)


def _deciding_places(label: str, text: str) -> tuple[str, int]:
    """The label's family, and a bit for each run of the text that holds the label's deciding words."""
    family = next((name for name, labels in DECIDING.items() if label in labels), label)
    wanted, words = f" {DECIDING.get(family, {}).get(label, '-')} ", text.split()
    return family, sum(1 << k for k in range(len(words) - GRAM + 1) if wanted in f" {' '.join(words[k:k + GRAM])} ")


def template_grams(spark: SparkSession) -> DataFrame:
    """(template, label, family, kind, deciding, n_grams, place, gram): some ten thousand rows, fixed by the tables above
    and the license texts."""
    kinds = {"phrase": PHRASES.items(), "notice": STATEMENTS, "passage": license_passages()}
    texts = [(kind, label, text) for kind, of_kind in kinds.items() for label, text in of_kind]
    texts = [("short" if kind == "passage" and len(text.split()) < LEAST_WORDS else kind, label, text)
             for kind, label, text in texts]
    rows = [(k, label, kind, text, *_deciding_places(label, text)) for k, (kind, label, text) in enumerate(texts)]
    templates = spark.createDataFrame(rows, "template int, label string, kind string, text string, family string, "
                                            "deciding bigint")
    hashed = templates.withColumn("grams", let(plain_words(F.col("text")), _grams))
    return hashed.select("template", "label", "family", "kind", "deciding", F.size("grams").alias("n_grams"),
                         F.posexplode("grams").alias("place", "gram"))


def _grams(words):
    return windows(words, GRAM, lambda i: F.xxhash64(*(words[i - 1 + k] for k in range(GRAM))))


def license_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, label, family, is_phrase, decided, first_word, last_word, coverage): one row per statement, per passage
    and per place of a phrase.

    The template begins between ``first_word`` and ``last_word``, which differ if words were added or left out.
    ``decided`` is false if the words that tell the label from related ones are not in the span.  Votes are kept as a set
    of template places (one bit each), so repeated rows of a document don't count twice."""
    # An inner explode would hash everything twice: Spark first filters its input by the size of the array.
    grams = (docs.select("doc_id", let(plain_words(text_or_empty()), _grams).alias("grams"))
             .select("doc_id", F.posexplode_outer("grams").alias("at", "gram")))
    templates = template_grams(docs.sparkSession)
    votes = (grams.join(F.broadcast(templates.select("template", "kind", "n_grams", "place", "gram")), "gram")
             .groupBy("doc_id", "template", "kind", "n_grams", (F.col("at") - F.col("place")).alias("diagonal"))
             .agg(F.bit_or(F.expr("shiftleft(1L, place)")).alias("places"), F.min("at").alias("begin"),
                  (F.max("at") + GRAM).alias("end")))

    ordered = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    gap = F.when(F.col("kind") == "phrase", 0).otherwise(LARGEST_GAP)
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(ordered) > gap, F.lit(True))
    merged = (votes.withColumn("apart", apart.cast("int"))
              .withColumn("span", F.sum("apart").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy("doc_id", "template", "kind", "n_grams", "span")
              .agg(F.min("diagonal").alias("first_word"), F.max("diagonal").alias("last_word"),
                   F.min("begin").cast("bigint").alias("begin"), F.max("end").alias("end"),
                   F.bit_or("places").alias("places")))
    needed = F.when(F.col("kind") == "phrase", 1.0).otherwise(COVERAGE)
    covered = (merged.withColumn("found", F.bit_count("places")).withColumn("coverage", F.col("found") / F.col("n_grams"))
               .where(F.col("coverage") >= needed))
    fixed = templates.select("template", "label", "family", "deciding").distinct()
    decided = (F.col("deciding").bitwiseAND(F.col("places")) != 0) | ~F.col("family").isin(list(DECIDING))
    verified = (covered.join(F.broadcast(fixed), "template").withColumn("is_phrase", F.col("kind") == "phrase")
                .withColumn("decided", F.col("is_phrase") | decided).where((F.col("kind") != "notice") | F.col("decided")))
    return _best_where_overlapping(verified).where("kind <> 'short'").select(
        "doc_id", "label", "family", "is_phrase", "decided", "first_word", "last_word", "coverage")


def _best_where_overlapping(spans: DataFrame) -> DataFrame:
    """Phrases, and the spans of which no better one covers more than half.  Of equally good spans with one label the
    first template's is kept; with different labels all are."""
    near = Window.partitionBy("doc_id", "is_phrase").orderBy("begin").rangeBetween(-NEAR, NEAR)
    compared = spans.withColumn("near", F.collect_list(F.struct("begin", "end", "found", "label", "template")).over(near))

    def beats(other):
        shared = F.least(other["end"], F.col("end")) - F.greatest(other["begin"], F.col("begin"))
        first = (other["found"] == F.col("found")) & (other["label"] == F.col("label")) & (
            other["template"] < F.col("template"))
        return (2 * shared > F.col("end") - F.col("begin")) & ((other["found"] > F.col("found")) | first)

    return compared.where(F.col("is_phrase") | ~F.exists("near", beats))


def license_report(docs: DataFrame) -> DataFrame:
    """Per document: its words, the places of the fixed phrases, their labels, all labels, and a score from 0 to 1."""
    docs = docs.select(row_key().alias("doc_id"), "text")
    phrase = F.when(F.col("is_phrase"), F.lit(True))

    def joined(labels):
        return F.array_join(F.array_sort(labels), ",")

    found = license_spans(docs).groupBy("doc_id").agg(
        F.count(phrase).alias("n_base"),
        F.min(F.when(phrase, F.col("first_word"))).cast("bigint").alias("first_word"),
        F.max(F.when(phrase, F.col("last_word"))).cast("bigint").alias("last_word"),
        joined(F.collect_set(F.when(phrase, F.col("label")))).alias("base_labels"),
        F.collect_set(F.when(F.col("decided"), F.col("label"))).alias("_decided"),
        F.collect_set(F.when(F.col("decided"), F.col("family"))).alias("_families"),
        F.collect_set(F.when(~F.col("decided"), F.struct("family", "label"))).alias("_open"),
        F.max("coverage").alias("score"))
    still_open = F.filter("_open", lambda span: ~F.array_contains("_families", span["family"]))
    found = found.withColumn("labels", joined(F.concat("_decided", F.transform(still_open, lambda span: span["label"]))))
    counted = docs.select("doc_id", F.size(plain_words(text_or_empty())).cast("bigint").alias("n_words"))
    return counted.join(found, "doc_id", "left").select(
        "doc_id.doc_id", "n_words", F.coalesce("n_base", F.lit(0).cast("bigint")).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
