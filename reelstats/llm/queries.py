"""The operators of this package over the tables of a folder.

Each function takes a Spark session and the folder that holds the Parquet
tables, works on whole tables and whole texts, and returns one row for each
row of its table, with counts and digests in place of long results.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import balanced_shards, byte_bpe, divergence, dom_trees, guess_cost, license_templates, pairwise_quality, token_groups, url_templates, wavelet, whitening, winnowing
from reelstats.sources.output import scratch_path

SHARDS = 24


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _of_kind(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: how many of each kind, all spans, and a digest of those that fixed patterns find."""
    docs = _table(spark, folder, "documents")
    found = docs.select("doc_id", guess_cost.find_secrets(F.col("text"), byte_bpe.default_ranks()).alias("found"))
    told = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("found", lambda s: s["kind"] != "value")
    return found.select("doc_id", *(_of_kind("found", kind).alias(f"n_{kind}") for kind in guess_cost.KINDS[:3]),
                        F.sha2(told(base), 256).alias("base_sha256"), told(F.col("found")).alias("spans"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE tokens of every document: their number, a digest of the ids, and one of the bytes they decode to."""
    coded = byte_bpe.round_trip(_table(spark, folder, "documents"), byte_bpe.default_ranks())
    return coded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the token files, its number of ids and their checksum, as read back from the files."""
    path = scratch_path(spark, "token-shards")
    wavelet.write_corpus(_table(spark, folder, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return wavelet.read_corpus(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and statements of every document: places, labels, and the certainty of the surest match."""
    docs = _table(spark, folder, "documents")
    found = docs.select("doc_id", license_templates.license_matches(F.col("text")).alias("found")).select("doc_id", "found.*")
    base = F.filter("matches", lambda m: m["label"].isin(*license_templates.PHRASES))
    firsts = F.transform(base, lambda m: m["first"])
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    return found.select("doc_id", "n_words", F.size(base).cast("bigint").alias("n_base"), F.array_min(firsts).alias("first_word"), F.array_max(firsts).alias("last_word"),
                        labels(base).alias("base_labels"), labels(F.col("matches")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("matches", lambda m: m["certainty"])), F.lit(0.0)).alias("score"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Plain counts of every document, and whether it passes the length, repetition and divergence rules."""
    judged = divergence.judge(_table(spark, folder, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "character_distance", "word_distance")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in benchmark passages, of how many items, and whether that makes it contaminated."""
    found = winnowing.overlap(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    items = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"), F.sha2(items, 256).alias("items_sha256"),
                        winnowing.contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every page is allowed or blocked, by the longest rule that fits its URL or else by its path template."""
    return url_templates.judge(_table(spark, folder, "pages"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of distinct five-word runs, and the smallest id among the documents it is linked with."""
    return token_groups.near_duplicates(_table(spark, folder, "documents")).select("doc_id", F.col("size").alias("n_shingles"), "component_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document. Every third document, by a checksum of its id, is held out from learning."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    ranking = pairwise_quality.learn(docs, _table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), pairwise_quality.score(F.col("text"), ranking).alias("score"))
    return scored.select("*", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    found = _table(spark, folder, "pages").select("page_id", "url", dom_trees.extract_text(F.col("html")).alias("text"))
    return found.select("*", F.length("text").cast("bigint").alias("n_chars"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shards of near equal bytes (its text and 8 more), with the text's checksum."""
    docs = _table(spark, folder, "documents")
    rows = docs.select("doc_id", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), (balanced_shards.text_bytes(F.col("text")) + 8).alias("bytes"))
    cut = balanced_shards.assign_shards(rows, F.col("bytes"), [F.col("doc_id"), F.col("text_crc32")], SHARDS)
    return cut.select("row.doc_id", "size", "row.text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding along the four directions of greatest variance, scaled to a variance of 1."""
    return whitening.whitened_rows(_table(spark, folder, "embeddings").select("vec_id", "embedding"))
