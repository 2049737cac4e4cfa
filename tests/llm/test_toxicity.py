from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from tillstar.llm import toxicity
from tillstar.llm.labels import held_out
from tillstar.llm.toxicity import WINDOW, new_weights, score_toxicity, train

SCHEMA = "doc_id long, text string, score double, label int"


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    w = {k: np.asarray(v, np.float64) for k, v in new_weights(rng).items()}
    x, inside, y = rng.normal(size=(3, 7, 4)), np.arange(7) < np.array([[7], [4], [1]]), np.array([1, 0, 1])

    def loss(w):
        gates = np.stack([x, x[:, ::-1]]) @ w["in"][:, None] + w["bias"][:, None]
        p = toxicity._pool(w, toxicity._read(w, lambda t: gates[:, :, t], 7)[0], inside)[0]
        return -np.log(np.where(y, p, 1 - p)).mean()

    found = toxicity._gradients(w, x, inside, y)
    for k, v in w.items():
        for at in list(np.ndindex(v.shape))[::5]:
            ends = []
            for step in (1e-4, -1e-4):
                moved = v.copy()
                moved[at] += step
                ends.append(loss(w | {k: moved}))
            assert abs(np.asarray(found[k])[at] - (ends[0] - ends[1]) / 2e-4) < 1e-4, (k, at)


def test_a_bad_word_anywhere_in_a_long_text_counts():
    # Texts made up for the test.
    rng = np.random.default_rng(1)
    plain = [" ".join(rng.choice(["tea", "house", "walk", "river", "green", "slow"], 90)) for _ in range(120)]
    model = train([t.replace("tea", "vermin", 2) for t in plain[:60]], plain[60:], epochs=120)
    text = ("walk river house " * 6_000).split()
    assert model.score([" ".join(text)])[0] < 0.5
    for at in (0, WINDOW, 9_999, len(text) - 1):
        assert model.score(["", " ".join([*text[:at], "vermin", *text[at + 1:]]), "tea"])[1] > 0.5


def test_held_out_accuracy(spark, data_dir):
    docs, labels = (spark.read.parquet(os.path.join(data_dir, "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    scored = score_toxicity(docs.where(held_out() | (F.col("doc_id") % 2 == 0)), labels)
    rates = {r.toxic: r.found for r in scored.join(labels, "doc_id").where(held_out()).groupBy("toxic").agg(
        F.avg((F.col("score") >= 0.5).cast("int")).alias("found")).collect()}
    assert rates[1] > 0.75 and rates[0] < 0.02, rates


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None, 0.0, 0), (1, "a", 0.0, 0), (None, "", None, None)], SCHEMA)
    labels = spark.createDataFrame([(1, 1), (None, 0), (2, None)], "doc_id long, toxic int")
    assert len(score_toxicity(docs, labels).collect()) == 3
    assert {r.score for r in score_toxicity(docs, labels.limit(0)).collect()} == {0.0}
    assert score_toxicity(docs.limit(0), labels).collect() == []
