"""Every stage of the pipeline on odd rows. All texts and credentials are made up for these tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, key bigint, row string, first_id int, set int"


def prose(seed: int, count: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("etaoinshr", k=pick.randint(2, 8))) for _ in range(count))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good, bad, copied, contaminated, secret, empty and repeated documents, with columns that stages might use themselves."""
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = {k: prose(k, 90) for k in range(60)} | {k: " ".join(w + "###" for w in prose(k, 90).split()) for k in range(100, 160)}
    labels = [(k, int(k < 100), 0) for k in texts]
    texts |= {200: texts[1], 201: texts[1] + " end", 202: prose(900, 40) + " " + prose(7000, 30), 203: prose(901, 60) + ' password = "x9Kq2vZr7Lw"', 204: None, 205: "", 206: " "}
    rows = [(k, t) for k, t in texts.items()] + [(2, texts[2])] * 3 + [(None, prose(902, 60)), (None, None)]
    spark.createDataFrame([(k, t, "en", "made-up", len(t or ""), 1, "clash", 2, 3) for k, t in rows], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, prose(7000, 30)), (2, None)], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_keeps_columns_and_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = lambda df: sorted((r.doc_id for r in df.select("doc_id").collect()), key=str)
    good = corpus_pipeline.keep_good(spark, docs, folder)
    assert good.columns == docs.columns and set(range(60)) <= set(ids(good)) and not set(range(100, 160)) & set(ids(good))
    one = corpus_pipeline.keep_one_of_each_group(spark, docs, folder)
    assert one.columns == docs.columns
    assert ids(one) == sorted([*range(60), *range(100, 160), *range(202, 207), None, None], key=str)  # 200 and 201 are copies of 1, 2 is repeated
    clean = corpus_pipeline.drop_benchmark_texts(spark, docs, folder)
    assert clean.columns == docs.columns and ids(clean) == sorted((i for i in ids(docs) if i != 202), key=str)
    masked = {r.doc_id: r for r in corpus_pipeline.mask_secrets(spark, docs, folder).collect()}
    assert masked[203].text == prose(901, 60) + " [secret]" + '"' and masked[203].n_chars == len(masked[203].text) and masked[204].text is None and masked[5].text == prose(5, 90)
    assert {r.doc_id: r.n_tokens for r in corpus_pipeline.encode(spark, docs, folder).collect()}[205] == 0


def test_stages_on_an_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert [stage(spark, docs, folder).count() for _, stage in corpus_pipeline.STAGES] == [0] * 5


def test_whole_run(spark, folder):
    found = {r.doc_id: r.n_tokens for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(range(60)) <= set(found) and not {100, 200, 201, 202} & set(found)
