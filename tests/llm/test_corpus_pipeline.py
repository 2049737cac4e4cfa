"""Every stage and the whole chain on small tables with odd rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, removed_chars int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    rng = random.Random(9)
    vocabulary = ["".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(400)]

    def prose(n: int) -> str:
        return " ".join(rng.choice(vocabulary) for _ in range(n))

    item, passage = prose(30), prose(60)
    texts = {i: prose(120) for i in range(40)}
    texts |= {i: "BUY!! NOW!! CHEAP!! " * 20 for i in range(40, 70)}
    texts |= {80: f"{prose(90)} {item} {prose(20)}", 81: f"{prose(80)}\n{passage}\n{prose(9)}", 82: f"{prose(70)}\n{passage}",
              83: texts[3], 84: texts[4].replace(" ", "  ", 5), 85: None, 86: "", None: prose(99)}
    rows = [(i, t, None, "s" if i and i % 2 else None, len(t or ""), None) for i, t in texts.items()]
    where = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, COLUMNS).repartition(3).write.parquet(f"{where}/documents.parquet")
    spark.createDataFrame([(i, int(i < 40)) for i in range(70)] + [(None, 1), (85, None)],
                          "doc_id long, quality int").write.parquet(f"{where}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{where}/benchmark.parquet")
    return where


def test_each_stage_acts_and_keeps_the_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    gone = [{*range(40, 70)}, {83, 84}, set(), {80}]
    for (name, stage), expected in zip(corpus_pipeline.STAGES, gone):
        before = {r.doc_id for r in docs.where("text <> ''").collect()}
        docs = corpus_pipeline.stored(stage(spark, docs, folder))
        after = {r.doc_id: r for r in docs.where("text <> ''").collect()}
        assert docs.columns == [c.split()[0] for c in COLUMNS.split(", ")]
        assert before - after.keys() == expected, name
    assert "\n" in after[81].text and "\n" not in after[82].text and after[82].n_chars == len(after[82].text)
    packed = corpus_pipeline.training_sequences(spark, docs, folder).collect()
    assert {i for r in packed for i in r.doc_ids} >= after.keys()


def test_empty_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0


def test_near_duplicates_leave_one(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {r.doc_id for r in corpus_pipeline.distinct_documents(spark, docs, folder).collect()}
    assert not {83, 84} & kept and {3, 4, 85} <= kept and 86 not in kept
