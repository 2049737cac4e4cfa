from __future__ import annotations

import os

from pyspark.sql import functions as F

from tillstar.llm.labels import held_out
from tillstar.llm.quality_rules import STATISTICS, Condition, keep_good, score_quality, statistics_of, tree_rules

SCHEMA = "doc_id long, text string, score double, label int, statistics string"


def test_statistics_read_the_whole_text():
    found = dict(zip(STATISTICS, statistics_of("fine " * 9_000 + "BAD!! BAD!!")))
    assert found["capital_words"] == 2 / 9_002 and found["exclamations"] > 0
    assert statistics_of(None) == statistics_of(" \n") == (0.0,) * len(STATISTICS)


def test_rules_are_the_paths_of_the_trees():
    described = """Forest
  Tree 0 (weight 1.0):
    If (feature 0 <= 1.5)
     If (feature 5 <= 0.25)
      Predict: 0.0
     Else (feature 5 > 0.25)
      Predict: 1.0
    Else (feature 0 > 1.5)
     Predict: 1.0
  Tree 1 (weight 1.0):
    Predict: 1.0
"""
    few, many = Condition("words", False, 1.5), Condition("words", True, 1.5)
    assert tree_rules(described) == {(few,), (many,), (few, Condition("capital_words", False, 0.25)),
                                     (few, Condition("capital_words", True, 0.25))}


def test_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scored = score_quality(docs, labels)
    assert scored.count() == docs.count()
    test = scored.join(labels, "doc_id").where(held_out()).withColumn("good", F.col("score") >= 0.3)
    by_label = {r.quality: r.right for r in test.groupBy("quality").agg(
        F.avg((F.col("good").cast("int") == F.col("quality")).cast("int")).alias("right")).collect()}
    assert by_label[1] > 0.98 and by_label[0] > 0.85, by_label


def test_odd_rows_are_kept_or_scored(spark):
    good = "it was a fine day and we walked to the river , then home again to read"
    rows = [(i, good if i % 2 else "BUY!! NOW!! " * 9, None, 0, "") for i in range(60)]
    rows += [(None, None, None, None, None), (3, good, 0.0, 0, ""), (70, "", 0.0, 0, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(None, 1), (1, None), (1, 1)],
                                   "doc_id long, quality int")
    scores = score_quality(docs, labels).collect()
    assert len(scores) == 63 and all(0 <= r.score <= 1 for r in scores)
    kept = keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.where("text is not null and text <> ''").collect()} == {i for i in range(60) if i % 2}
    assert score_quality(docs, labels.where("quality = 1")).where("score > 0.9").count() == 63
    assert score_quality(docs.limit(0), labels).collect() == []
