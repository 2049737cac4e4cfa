from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from tillstar.llm import language
from tillstar.llm.labels import held_out
from tillstar.llm.language import LanguageModel, fit_languages, identify, identify_languages, sequences

SCHEMA = "doc_id long, text string, lang string, language int, accepted string"


def test_probabilities_after_any_context_add_up_to_one():
    keys, counts = np.unique(np.concatenate(list(sequences("the cat sat on the mat, then the rat ran"))), return_counts=True)
    model = LanguageModel.fit("en", keys, counts)
    for context in [*np.unique(keys >> 6)[:9], 5, 77_777]:
        every = (int(context) << 6) + np.arange(64)
        assert abs(sum(np.exp(-model.nats(every[i:i + 1].astype(np.uint32))) for i in range(64)) - 1) < 1e-4


def test_long_texts_are_read_in_parts(monkeypatch):
    text = "One,  two -- (three) é 4\n\nfive. " * 40
    whole = np.concatenate(list(sequences(text)))
    for step in (1, 2, 7, 100):
        monkeypatch.setattr(language, "_STEP", step)
        assert np.concatenate(list(sequences(text))).tolist() == whole.tolist()


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.1", "documents.parquet"))
    models = fit_languages(docs.where(~held_out()))
    assert {m.language for m in models} == {"de", "en", "es", "fr"}
    test = identify_languages(docs.where(held_out()), models).join(docs, "doc_id")
    right, accepted = test.agg(F.avg((F.col("language") == F.col("lang")).cast("int")),
                               F.avg(F.col("accepted").cast("int"))).first()
    assert right > 0.99 and accepted > 0.8
    assert identify("zqx xqz vvkq qqzx wqzk " * 20, models)[2] is False


def test_texts_without_letters_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, None, None, 0, ""), (2, "12 !\U0001F600", "en", 0, ""), (3, "hello there", "en", 0, ""),
                                  (3, "hello there", "en", 0, ""), (None, "bonjour", None, 0, "")], SCHEMA)
    models = fit_languages(docs)
    got = sorted((r.doc_id or 0, r.language) for r in identify_languages(docs, models).collect())
    assert got == [(0, "en"), (1, "und"), (2, "und"), (3, "en"), (3, "en")]
    assert fit_languages(docs.limit(0)) == []
    assert {r.language for r in identify_languages(docs, []).collect()} == {"und"}
    assert identify_languages(docs.limit(0), models).collect() == []
