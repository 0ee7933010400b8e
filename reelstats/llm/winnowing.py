"""Passages that documents share with a benchmark, found by winnowed fingerprints.

Both sides are cut into words, and every run of ``GRAM`` words is hashed. Of
each ``WINDOW`` neighbouring hashes only the smallest is kept (the first, if
equal). Two texts that share ``GRAM + WINDOW - 1`` = 13 words in a row hold
the same hashes there and so keep the same one: joining the kept hashes
misses no such passage. Around each joined pair the words themselves are then
compared, so a hash that agrees by chance does no harm.

A benchmark item with fewer than 13 words counts as a whole; those are looked
up by the hash of all their words. The benchmark's fingerprints are sent to
all executors in parts of at most ``PART_WORDS`` words, so a larger benchmark
takes more passes, not more memory. Documents are never shuffled, only their
counts and matches are.

NULL and empty texts have no words and match nothing; NULL item ids are left
out. Repeated documents get equal results, repeated items count once.
"""

from __future__ import annotations

import functools
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = 13
GRAM = 11
WINDOW = SPAN - GRAM + 1
PART_WORDS = 200_000
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case and all else as it is; texts without other letters take the fast way."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def text_words(text: Column) -> Column:
    """The words of a text: runs of letters and digits."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def word_hashes(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def run_hashes(hashes: Column, size: int) -> Column:
    """The hash of each word with the ``size - 1`` words behind it (missing ones count as none)."""
    return F.transform(hashes, lambda x, i: F.xxhash64(x, *(F.get(hashes, i + k) for k in range(1, size))))


def _gram(at: Column) -> Column:
    """The hash of the ``GRAM`` words from ``at`` on, from hashes of four words each."""
    return F.xxhash64(*(F.get("fours", at + k) for k in (0, 4, GRAM - 4)))


def _smallest(at: Column) -> Column:
    """Where the smallest of the ``WINDOW`` hashes from ``at`` on stands; the first, if equal."""
    return F.least(*(F.struct(_gram(at + k).alias("hash"), (at + k).alias("place")) for k in range(WINDOW)))


def fingerprints(texts: DataFrame) -> DataFrame:
    """``hash`` and ``place`` (from 0) of every fingerprint, beside the columns of ``texts`` (which has ``words``)."""
    hashed = texts.withColumn("ones", word_hashes(F.col("words"))).withColumn("fours", run_hashes(F.col("ones"), 4)).drop("ones")
    windows = F.when(F.size("words") >= SPAN, F.sequence(F.lit(0), F.size("words") - SPAN))
    placed = hashed.select("*", F.explode(windows).alias("window")).withColumn("kept", _smallest(F.col("window")))
    new = (F.col("window") == 0) | (_smallest(F.col("window") - 1)["place"] != F.col("kept.place"))
    return placed.where(new).select(*texts.columns, "kept.hash", "kept.place")


def _long_matches(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Every window of 13 words that a document shares with an item: where it begins in the document."""
    back = F.least("place", F.lit(WINDOW - 1))  # of an item only the words around the fingerprint are sent
    marks = fingerprints(items).select("hash", "item_id", back.alias("item_place"), F.slice("words", F.col("place") - back + 1, SPAN + WINDOW - 1).alias("item_words"))
    found = fingerprints(docs).join(F.broadcast(marks), "hash")
    back = F.least(F.col("place"), F.col("item_place"), F.lit(WINDOW - 1))
    window = lambda words, place, step: F.slice(words, F.col(place) - step + 1, SPAN)
    same = lambda step: (window("words", "place", step) == window("item_words", "item_place", step)) & (F.size(window("words", "place", step)) == SPAN)
    return found.select("doc_id", "text_hash", "item_id", "place", F.explode(F.filter(F.sequence(F.lit(0), back), same)).alias("step")).select(
        "doc_id", "text_hash", "item_id", (F.col("place") - F.col("step")).alias("first"), F.lit(SPAN).alias("size"))


def _short_matches(docs: DataFrame, items: DataFrame, size: int) -> DataFrame:
    """Every place where all ``size`` words of a short item stand in a document."""
    hashed = lambda texts: texts.withColumn("ones", word_hashes(F.col("words"))).withColumn("runs", run_hashes(F.col("ones"), size)).drop("ones")
    marks = hashed(items.where(F.size("words") == size)).select(F.get("runs", F.lit(0)).alias("hash"), "item_id", F.col("words").alias("item_words"))
    placed = hashed(docs).select("doc_id", "text_hash", "words", F.posexplode("runs").alias("first", "hash"))
    found = placed.join(F.broadcast(marks), "hash").where(F.slice("words", F.col("first") + 1, size) == F.col("item_words"))
    return found.select("doc_id", "text_hash", "item_id", "first", F.lit(size).alias("size"))


def overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For each document (``doc_id``, ``text``): ``n_words``, ``n_hit`` words inside shared passages, and the ``items`` it shares them with.

    ``benchmark`` has ``item_id`` and ``text``. Returns one row for each input
    row, with ``text_hash`` to tell apart rows of equal id.
    """
    cut = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), text_words(F.col("text")).alias("words"))
    items = benchmark.where(F.col("item_id").isNotNull()).select("item_id", text_words(F.col("text")).alias("words")).distinct()
    sizes = items.groupBy(F.least(F.size("words"), F.lit(SPAN)).alias("size")).agg(F.sum(F.size("words")).alias("words")).collect()  # at most 14 rows
    counted = cut.select("doc_id", "text_hash", F.size("words").cast("bigint").alias("n_words"))
    found = [counted.select("doc_id", "text_hash", F.lit(None).cast(items.schema["item_id"].dataType).alias("item_id"), F.lit(None).cast("int").alias("first"), F.lit(None).cast("int").alias("size"), "n_words")]
    for size, words in sorted(sizes):
        parts = words // PART_WORDS + 1
        for part in range(parts if size else 0):
            some = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part) if parts > 1 else items
            matches = _short_matches(cut, some, size) if size < SPAN else _long_matches(cut, some.where(F.size("words") >= SPAN))
            found.append(matches.withColumn("n_words", F.lit(None).cast("bigint")))
    step = lambda done, window: F.struct(
        (done["hit"] + F.greatest(F.lit(0), window["first"] + window["size"] - F.greatest(window["first"], done["end"]))).alias("hit"),
        F.greatest(done["end"], window["first"] + window["size"]).alias("end"))
    start = F.struct(F.lit(0).alias("hit"), F.lit(0).alias("end"))
    window = F.when(F.col("first").isNotNull(), F.struct("first", "size"))
    hits = functools.reduce(DataFrame.unionAll, found).groupBy("doc_id", "text_hash").agg(
        F.max("n_words").alias("n_words"), F.count("n_words").cast("int").alias("rows"), F.sort_array(F.collect_set(window)).alias("windows"), F.collect_set("item_id").alias("items"))
    told = hits.select("doc_id", "text_hash", "n_words", F.aggregate("windows", start, step, lambda done: done["hit"]).cast("bigint").alias("n_hit"), "items", "rows")
    return told.withColumn("row", F.explode(F.array_repeat(F.lit(True), F.col("rows")))).drop("row", "rows")


def contaminated(n_hit: Column, n_words: Column) -> Column:
    """Whether at least a twentieth of a document's words stand in shared passages."""
    return (n_hit > 0) & (20 * n_hit >= n_words)
