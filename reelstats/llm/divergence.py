"""Quality rules: how far a document's make-up is from that of its language.

Two histograms describe a document: kinds of characters (capitals, digits,
punctuation, signs, white space, accented letters, the rest) and the common
words of its language, with one bin for all other words. So a text without any
common word is as far from its language as can be. The reference of a language
is the mean of its documents' histograms, taken over the whole corpus. A
document goes if the Jensen-Shannon distance of either histogram is too large.
Short documents have unsteady histograms, so each distance counts only from a
minimum length.

Some plain counts come along: words, characters in words, signs, repeated
lines, and words in repeated three-word windows.

NULL and empty texts count 0 everywhere and are never judged by distance. A
NULL or unknown language has the mean over all documents as its reference for
characters, and no word distance, as no common words are listed for it.
Repeated rows get equal results. Only one small row per document is kept
between the two steps; texts are never shuffled.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.winnowing import let, run_hashes, word_hashes
from reelstats.sources.output import write_once

BLANKS = r"[\x20\x09-\x0D]+"
#: The most frequent function words of each language.
COMMON_WORDS = {
    "en": "the of and to in a is that for it was on with as by".split(),
    "de": "der die und in den von zu das mit sich des auf ist im dem".split(),
    "fr": "de la le et les des en un du une est que dans qui par".split(),
    "es": "de la que el en y a los se del las un por con no".split(),
}
#: Bits of a window's place; more words than this holds don't fit in a text.
PLACE_MASK = (1 << 30) - 1
MIN_CHARS = 200
MIN_WORDS = 50
MAX_CHARACTER_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.25


def repeated_window_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more in the text."""
    threes = lambda h: F.slice(run_hashes(h, 3), F.lit(1), F.greatest(F.lit(0), F.size(h) - 2))
    return let(let(word_hashes(words), threes), covered_words)


def covered_words(windows: Column) -> Column:
    """Words inside the three-word windows whose hash occurs twice or more.

    Windows are first sorted as plain numbers: the upper bits of the hash with
    the window's place below. Those that share these bits with a neighbour, few
    in most texts, are then sorted by the whole hash, so equal ones are always
    neighbours.
    """
    place = lambda x: x.bitwiseAND(PLACE_MASK).cast("int")
    placed = F.sort_array(F.transform(windows, lambda x, i: F.shiftrightunsigned(x, 1).bitwiseAND(~PLACE_MASK).bitwiseOR(i.cast("bigint"))))
    close = lambda s: F.filter(s, lambda x, i: (x - F.get(s, i - 1) <= PLACE_MASK) | F.coalesce(F.get(s, i + 1) - x <= PLACE_MASK, F.lit(False)))
    whole = lambda s: F.sort_array(F.transform(s, lambda x: F.struct(F.get(windows, place(x)).alias("hash"), place(x).alias("place"))))
    equal = lambda s, x, i: F.coalesce(F.get(s, i)["hash"] == x["hash"], F.lit(False))
    again = lambda s: F.filter(s, lambda x, i: equal(s, x, i - 1) | equal(s, x, i + 1))
    starts = F.sort_array(F.transform(let(let(let(placed, close), whole), again), lambda x: x["place"]))
    step = lambda done, at: F.struct((done["n"] + at + 3 - F.greatest(at, done["end"])).alias("n"), (at + 3).alias("end"))
    return F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), step, lambda done: done["n"])


def measures(docs: DataFrame, common_words: dict[str, list[str]]) -> DataFrame:
    """Counts and histograms of every document (``doc_id``, ``text``, ``lang``)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    few = F.translate(text, string.ascii_lowercase + " ", "")  # what the counts below look for, without the bulk of the text
    cut = docs.select("doc_id", F.col("lang"), text.alias("text"), F.array_remove(F.split(text, BLANKS), "").alias("words"), few.alias("few"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\f\r")) != "")
    count = lambda pattern: F.regexp_count("few", F.lit(pattern))
    counted = cut.select(
        "doc_id", "lang", F.length("text").alias("n_chars"), F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"), count(r"[#*$%&|<>]").cast("bigint").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        repeated_window_words(F.col("words")).cast("bigint").alias("n_repeat_words"),
        count("[A-Z]").alias("capitals"), count("[0-9]").alias("digits"), count(r"""[.,;:!?'"()\-]""").alias("marks"), (F.octet_length("text") - F.length("text")).alias("accents"),
        _common("words", "lang", common_words).alias("listed"))
    known = ["capitals", "digits", "marks", "accents", "n_symbols"]
    spaces = F.col("n_chars") - F.col("word_chars")
    rest = F.greatest(F.lit(0), F.col("word_chars") - sum(F.col(c) for c in known))
    others = F.array(F.col("n_words") - total(F.col("listed")))
    common = F.when(F.size("listed") > 0, F.concat(others, "listed")).otherwise(F.col("listed"))
    return counted.select("doc_id", "lang", "n_chars", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", common.alias("common"),
                          F.array(*(F.col(c).cast("double") for c in known), spaces.cast("double"), rest.cast("double")).alias("kinds"))


def _common(words: str, lang: str, common_words: dict[str, list[str]]) -> Column:
    """How often each common word of the document's language occurs."""
    counts = F.array().cast("array<double>")
    for name, chosen in common_words.items():
        counts = F.when(F.col(lang) == name, _tally(_only(words, chosen), chosen)).otherwise(counts)
    return counts


def _only(words: str, chosen: list[str]) -> Column:
    return F.filter(words, lambda w: w.isin(*chosen))


def _tally(found: Column, chosen: list[str]) -> Column:
    return let(found, lambda f: F.array(*((F.size(f) - F.size(F.array_remove(f, word))).cast("double") for word in chosen)))


def total(histogram: Column) -> Column:
    return F.aggregate(histogram, F.lit(0.0), lambda a, x: a + x)


def shares(histogram: Column) -> Column:
    """The histogram divided by its sum; zeros stay zeros."""
    return let(total(histogram), lambda t: F.transform(histogram, lambda x: F.when(t > 0, x / t).otherwise(0.0)))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Distance of two distributions over the same bins: 0 if equal, 1 if nothing is shared."""
    part = lambda x, y: F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)
    return F.sqrt(F.greatest(F.lit(0.0), total(F.zip_with(p, q, lambda x, y: part(x, y) + part(y, x))) / 2))


def _reference(measured: DataFrame, by_language: bool, bins: int) -> DataFrame:
    """The mean histograms, of each language or of all documents. Long enough documents count, each as much as any other."""
    rows = measured.where((F.col("n_chars") >= MIN_CHARS) & (F.col("n_words") >= MIN_WORDS))
    rows = rows.select("lang", shares(F.col("kinds")).alias("kinds"), shares(F.col("common")).alias("common"))
    mean = lambda name, size: F.array(*(F.coalesce(F.avg(F.get(name, F.lit(i))), F.lit(0.0)) for i in range(size)))
    return (rows.where(F.col("lang").isNotNull()).groupBy("lang") if by_language else rows.groupBy()).agg(mean("kinds", 7).alias("usual_kinds"), mean("common", bins).alias("usual_common"))


def judge(docs: DataFrame, common_words: dict[str, list[str]] | None = None) -> DataFrame:
    """Counts of every document with ``base_failed``, both distances, and ``kept``."""
    common_words = common_words or COMMON_WORDS
    bins = 1 + max(map(len, common_words.values()))
    measured = write_once(measures(docs, common_words), "text-measures")
    everywhere = _reference(measured, False, bins).select(F.col("usual_kinds").alias("all_kinds"), F.col("usual_common").alias("all_common"))
    judged = measured.join(_reference(measured, True, bins), "lang", "left").join(F.broadcast(everywhere))  # one row
    usual = F.coalesce("usual_kinds", "all_kinds")
    by_kind = F.when((F.col("n_chars") >= MIN_CHARS), jensen_shannon(shares(F.col("kinds")), usual))
    by_word = F.when((F.col("n_words") >= MIN_WORDS) & (F.size("common") > 0), jensen_shannon(shares(F.col("common")), F.slice("usual_common", F.lit(1), F.size("common"))))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    near = lambda distance, most: F.coalesce(F.col(distance) <= most, F.lit(True))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), by_kind.alias("character_distance"), by_word.alias("word_distance")).withColumn(
        "kept", ~F.col("base_failed") & near("character_distance", MAX_CHARACTER_DISTANCE) & near("word_distance", MAX_WORD_DISTANCE))
