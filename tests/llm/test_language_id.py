"""Language identification: accuracy on held-out documents, and odd texts made up for these tests."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from visitflow.llm import language_id


@pytest.fixture(scope="module")
def docs(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")


@pytest.fixture(scope="module")
def model(docs):
    return language_id.train(docs.filter(language_id.training_part("doc_id")))


def test_held_out_documents(docs, model):
    found = language_id.with_language(docs, model).join(docs.select("doc_id", "lang"), "doc_id")
    held_out = found.filter(~language_id.training_part("doc_id") & F.col("lang").isNotNull())
    right, every = held_out.agg(F.count(F.when(F.col("lang") == F.col("lang_pred"), 1)), F.count("*")).first()
    assert every > 200 and right > 0.97 * every


def test_odd_texts(spark, model):
    rows = [(1, None), (2, ""), (3, "12 !? 34"), (4, "the and of with " * 200_000), (None, "and the"), (None, "and the"), (5, "é")]
    odd = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("x"))
    found = {(r.doc_id, r.lang_pred): r.score for r in language_id.with_language(odd, model).collect()}
    assert {found[i, "und"] for i in (1, 2, 3)} == {0.0}
    assert found[4, "en"] > 0.5 and (None, "en") in found and (5, "und") not in found
    assert all(0 <= s <= 1 for s in found.values())
    assert language_id.with_language(odd.limit(0), model).count() == 0


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([(1, "some words", None), (2, None, "en")], "doc_id long, text string, lang string")
    model = language_id.train(empty)
    assert [r.lang_pred for r in language_id.with_language(empty, model).orderBy("doc_id").collect()] == ["und", "und"]


def test_windows_cover_whole_texts():
    texts = ["Ab" * 100, None, "", "é" * 64, "x"]
    windows, first = language_id.cut(pa.array(texts))
    for i, t in enumerate(texts):
        body = windows[first[i] : first[i + 1]].tobytes().rstrip(b"\0")
        assert body == (t or "").replace("A", "a").encode()
    assert windows.dtype == np.uint8 and first[-1] == 4
