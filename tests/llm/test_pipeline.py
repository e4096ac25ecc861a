"""The corpus pipeline on rows that repeat, share ids or lack values. All texts are made up for these tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from visitflow.llm import text

SHAPE = "doc_id long, text string, lang string, source string, n_chars long, copy_id string, runs string, topic string, quality_score string, Row_Key string"
EXTRA = ("copy", "runs", "own topic", "own score", "key")


def prose(seed, n):
    return " ".join(f"w{int(text.mix(np.uint64([seed * 1000 + k]))[0] % 5000)}" for k in range(n))


def row(doc_id, body):
    return (doc_id, body, "en", "s1", len(body or ""), *EXTRA)


@pytest.fixture(scope="module")
def docs(spark):
    passage = prose(99, 60)
    rows = [
        row(1, prose(1, 80)), row(1, prose(1, 80)),  # a row that occurs twice
        row(2, prose(2, 80)), row(2, prose(3, 80)),  # two texts under one id
        row(None, prose(4, 80)), row(None, prose(4, 80)), row(None, None), row(3, None), row(4, ""),
        row(9, prose(5, 80)), row(5, prose(5, 80)), row(7, prose(5, 79)),  # copies
        row(10, f"{prose(6, 50)} {passage}"), row(11, f"{passage} {prose(7, 50)}"), row(12, passage + " x"), row(12, " " * 300_000),
    ]
    return spark.createDataFrame(rows, SHAPE)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    at = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, 1), (2, None)], "doc_id long, quality int").write.parquet(f"{at}/labels.parquet")
    return at


def texts(found):
    return sorted(((r.doc_id or 0, r.text) for r in found.collect()), key=repr)


def test_stages_keep_every_text_that_is_no_copy(spark, docs, folder):
    accepted = corpus_pipeline.drop_poor_documents(spark, docs, folder)
    assert texts(accepted) == texts(docs)  # a single label can't tell documents apart
    unique = corpus_pipeline.drop_near_copies(spark, docs, folder)
    kept = [(1, prose(1, 80)), (2, prose(2, 80)), (2, prose(3, 80)), (0, prose(4, 80)), (5, prose(5, 80))]
    shared = [r for r in texts(docs) if r[0] >= 10]
    assert texts(unique) == sorted([*kept, (0, None), (3, None), (4, ""), *shared], key=repr)
    cut = corpus_pipeline.cut_repeated_passages(spark, unique, folder)
    found = texts(cut)
    assert [r for r in found if r[0] < 10] == sorted(kept, key=repr)
    assert {i: t.strip() for i, t in found if i >= 10} == {10: prose(6, 50), 11: prose(7, 50), 12: "x"}
    assert cut.filter(F.length("text") != F.col("n_chars")).isEmpty()
    mixed = corpus_pipeline.mix_sources(spark, cut, folder)
    assert set(texts(mixed)) <= set(found)
    for stage in (accepted, unique, cut, mixed):
        assert stage.columns == docs.columns and {tuple(r)[5:] for r in stage.collect()} == {EXTRA}
    packed = corpus_pipeline.pack_sequences(spark, cut, folder)
    assert packed.count() == len(found)


def test_stages_accept_an_empty_table(spark, docs, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
