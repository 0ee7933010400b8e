"""From raw documents to tokens for training, in five stages.

Each stage takes (spark, docs, folder) and returns the documents it keeps;
the last returns them as tokens. ``run`` writes every stage's result as
Parquet and reads it again for the next one, so a lost executor costs no more
than a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import byte_bpe, guess_cost, pairwise_quality, token_groups, winnowing
from reelstats.sources.output import write_once


def _key(text_hash: Column) -> Column:
    """A document row by its id and text."""
    return F.xxhash64("doc_id", text_hash)


def _without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``found`` (``doc_id``, ``text_hash``) names.

    The names are written first: Spark then knows how few they are, and sends them to the texts instead of moving the texts.
    """
    keys = write_once(found.select(_key(F.col("text_hash")).alias("key")).distinct(), "dropped")
    return docs.select(F.struct("*").alias("row"), _key(F.xxhash64("text")).alias("key")).join(keys, "key", "left_anti").select("row.*")


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that score as bad. Texts that are NULL or empty get the score of an empty text; repeated rows get equal scores."""
    ranking = pairwise_quality.learn(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(pairwise_quality.score(F.col("text"), ranking) >= 0.5)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document of the smallest id in each group of near duplicates, and one of rows repeated in id and text.

    Texts without words have no group and stay. A document without an id stays only if none of its group has one.
    """
    found = write_once(token_groups.near_duplicates(docs).select("doc_id", "text_hash", "set", "component_id"), "near-duplicates")
    kept = _without(docs, found.where(F.col("set").isNotNull() & ~F.col("doc_id").eqNullSafe(F.col("component_id"))))
    repeated = write_once(found.groupBy("doc_id", "text_hash").agg(F.count("*").alias("rows")).where("rows > 1"), "repeated")
    if repeated.isEmpty():
        return kept
    keys = repeated.select(_key(F.col("text_hash")).alias("key"))
    keyed = kept.select(F.struct("*").alias("row"), _key(F.xxhash64("text")).alias("key"))
    once = keyed.join(keys, "key", "left_semi").dropDuplicates(["key"])
    return keyed.join(keys, "key", "left_anti").unionAll(once).select("row.*")


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in benchmark items. Texts without words stay."""
    found = winnowing.overlap(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _without(docs, found.where(winnowing.contaminated(F.col("n_hit"), F.col("n_words"))))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts, and count the characters anew. NULL texts stay NULL."""
    masked = docs.withColumn("text", guess_cost.mask_secrets(F.col("text"), byte_bpe.default_ranks()))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids, beside what tells where they come from. NULL and empty texts have none."""
    coded = docs.select("doc_id", "lang", "source", byte_bpe.encode_ids(F.col("text"), byte_bpe.default_ranks()).alias("ids"))
    return coded.select("doc_id", "lang", "source", F.size("ids").cast("bigint").alias("n_tokens"), "ids")


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark texts", drop_benchmark_texts),
    ("secrets", mask_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = write_once(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
