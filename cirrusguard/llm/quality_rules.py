"""Rule-based text quality: a table of thresholds compiled into one Spark projection, without user functions.

``measures`` adds the counts that the rules need, ``RULES`` states each rule as a ratio with the range it may take, and
``judge`` turns the table into columns.  Words are runs of characters other than ASCII blanks.

A low share of stop words speaks against a text only if it is in one of their languages.  A text counts as foreign if more than
one in ``FOREIGN`` of its words' characters is a letter that these languages don't use; prose in other alphabets, or with
other accents, has many of them.

Null and empty texts have no words, so all their counts are 0 and they fail.  Repeated rows are judged alike.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cirrusguard.llm.expressions import let, split_words, text_or_empty, windows

BLANKS = r"[ \t\n\x0B\f\r]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Frequent short words of English, German, French and Spanish; running text has many of them in any topic.
STOP_WORDS = [
    "a", "and", "as", "at", "be", "for", "he", "in", "is", "it", "of", "on", "or", "that", "the", "to", "was", "with",
    "das", "dem", "den", "der", "des", "die", "ein", "eine", "ist", "mit", "nicht", "sich", "und", "von", "zu",
    "au", "aux", "dans", "du", "est", "et", "la", "le", "les", "par", "pour", "que", "qui", "un", "une",
    "al", "con", "de", "del", "el", "en", "las", "los", "no", "para", "por", "se", "una", "y",
]


# Letters of the stop words' languages; any other letter is foreign to them.
FOREIGN_LETTERS = r"[\p{L}&&[^a-zA-ZàâäæçèéêëîïñóôöœùúûüÿßáíÀÂÄÆÇÈÉÊËÎÏÑÓÔÖŒÙÚÛÜŸẞÁÍ]]+"
FOREIGN = 100


class Rule(NamedTuple):
    """The ratio ``part / whole`` must lie in [low, high]; a whole of 0 gives the ratio 0.  Texts in foreign languages are
    exempt from the lower limit if ``own_languages`` is set."""
    name: str
    part: str
    whole: str
    low: float
    high: float
    own_languages: bool = False


RULES = (
    Rule("mean_word_length", "word_chars", "n_words", 2.0, 14.0),
    Rule("symbols_per_word", "n_symbols", "n_words", 0.0, 0.2),
    Rule("shouted_marks_per_word", "n_exclamations", "n_words", 0.0, 0.2),
    Rule("capitals_per_character", "n_capitals", "word_chars", 0.0, 0.4),
    Rule("stop_words_per_word", "n_stop_words", "n_words", 0.04, 0.9, own_languages=True),
    Rule("words_followed_by_themselves", "n_echoes", "n_words", 0.0, 0.3),
    Rule("repeated_lines", "n_dup_lines", "n_lines", 0.0, 0.5),
)


def _repeated_words(hashes: Column) -> Column:
    """Number of words covered by windows whose hash occurs more than once; windows start one word apart."""
    def covered(ranked: Column) -> Column:
        same = lambda j, k: ranked[j]["hash"] == F.try_element_at(ranked, k)["hash"]
        repeated = F.filter(ranked, lambda item, j: F.coalesce(
            (j > 0) & same(j, F.greatest(j, F.lit(1))) | same(j, j + 2), F.lit(False)))
        starts = F.array_sort(F.transform(repeated, lambda item: item["at"]))
        empty = F.struct(F.lit(0).cast("bigint").alias("words"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(starts, empty, lambda sofar, at: F.struct(
            (sofar["words"] + F.least(F.lit(WINDOW), at - sofar["last"])).alias("words"), at.alias("last")),
            lambda sofar: sofar["words"])

    ranked = F.array_sort(F.transform(hashes, lambda h, at: F.struct(h.alias("hash"), at.alias("at"))))
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), let(ranked, covered)).otherwise(F.lit(0))


def measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the counts of each whole text."""
    text = text_or_empty(text_col)

    def without(value: Column, characters: str) -> Column:
        return F.length(value) - F.length(F.regexp_replace(value, characters, ""))

    filled = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t\n\x0B\f\r]"))
    split = docs.withColumns({"_words": split_words(text, BLANKS), "_lines": filled})
    words = F.col("_words")
    hashes = let(words, lambda w: windows(w, WINDOW, lambda i: F.xxhash64(F.slice(w, i, WINDOW))))
    counted = split.withColumns({
        "n_words": F.size(words).cast("bigint"),
        "word_chars": without(text, r"[^ \t\n\x0B\f\r]+").cast("bigint"),
        "n_symbols": without(text, r"[#*$%&|<>]+").cast("bigint"),
        "n_exclamations": without(text, "!+").cast("bigint"),
        "n_capitals": without(text, r"\p{Lu}+").cast("bigint"),
        "n_foreign_letters": without(text, FOREIGN_LETTERS).cast("bigint"),
        "n_lines": F.size("_lines").cast("bigint"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
        "n_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))).cast("bigint"),
        "n_echoes": let(words, lambda ws: F.size(F.filter(
            ws, lambda w, i: (i > 0) & (w == ws[F.greatest(i - 1, F.lit(0))])))).cast("bigint"),
        "_hashes": hashes,
    })
    return (counted.withColumn("n_repeat_words", _repeated_words(F.col("_hashes")).cast("bigint"))
            .drop("_words", "_lines", "_hashes"))


def judge(measured: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``measured`` with ``base_failed``, the names of the rules broken, and ``kept``."""
    def ratio(rule: Rule) -> Column:
        return F.coalesce(F.try_divide(F.col(rule.part), F.col(rule.whole)), F.lit(0.0))

    def keeps(rule: Rule) -> Column:
        high_enough = ratio(rule) >= rule.low
        if rule.own_languages:
            high_enough |= F.col("n_foreign_letters") * FOREIGN > F.col("word_chars")
        return high_enough & (ratio(rule) <= rule.high)

    broken = F.array_compact(F.array(*(F.when(~keeps(r), F.lit(r.name)) for r in rules)))
    too_short = F.col("n_words") < MIN_WORDS
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    return (measured.withColumns({"base_failed": too_short | too_repetitive, "broken_rules": broken})
            .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0)))


def quality_report(docs: DataFrame) -> DataFrame:
    """Per document: its counts and the verdict."""
    return judge(measures(docs.select("doc_id", "text"))).drop("text")
