from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillstar.llm.decontaminate import benchmark_matches, drop_contaminated

DOCS = "doc_id long, text string, words string, size int, item_id int"
ITEMS = "item_id long, text string, piece int"


def plain_words(text):
    return [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]


def best_similarity(text, item) -> float:
    """Compare the item with every window of its size."""
    def shingles(words):
        return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))

    words, want = plain_words(text), plain_words(item)
    best = 0.0
    for i in range(max(1, len(words) - 4)):
        a, b = shingles(words[i:i + len(want)]), shingles(want)
        if a and b:
            best = max(best, (a & b).total() / (a | b).total())
    return best


def test_matches_search_over_all_windows(spark):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choice("abcdefg") for _ in range(4)) for _ in range(300)]

    def prose(n):
        return " ".join(rng.choice(vocabulary) for _ in range(n))

    items = [(i, prose(rng.randint(12, 60)).capitalize() + ".") for i in range(25)]
    docs = []
    for i in range(200):
        item = items[i % 25][1]
        words = item.split()
        if i % 4 == 1:
            words[rng.randrange(len(words))] = "changed"
        if i % 4 == 2:
            words = words[rng.randint(0, 4):]
        docs.append((i, f"{prose(20)}, {' '.join(words) if i % 4 != 3 else prose(9)}\n{prose(rng.randint(0, 30))}"))
    got = {(r.doc_id, r.item_id): r.similarity for r in benchmark_matches(
        spark.createDataFrame([(*d, "x", 0, 0) for d in docs], DOCS).repartition(5),
        spark.createDataFrame([(*i, 0) for i in items], ITEMS)).collect()}
    want = {(d, i): s for d, text in docs for i, item in items if (s := best_similarity(text, item)) >= 0.8}
    assert len(want) > 80
    assert got == pytest.approx(want)


def test_items_cut_off_at_an_end_are_found(spark):
    rng = random.Random(3)

    def prose(n):
        return [f"w{rng.randrange(50_000)}" for _ in range(n)]

    items = [prose(40) for _ in range(400)]
    # 36 of 40 words leave a similarity of just 0.8.
    docs = [(i, " ".join(prose(20) + (w[:36] if i % 2 else w[4:]) + prose(40)), "x", 0, 0) for i, w in enumerate(items)]
    found = benchmark_matches(spark.createDataFrame(docs, DOCS).repartition(4),
                              spark.createDataFrame([(i, " ".join(w), 0) for i, w in enumerate(items)], ITEMS)).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(400)}


def test_items_that_repeat_phrases(spark):
    rng = random.Random(6)
    phrases = {c: " ".join(f"{c}{i}" for i in range(10)) for c in "PQRSTU"}

    def text(letters):
        return " ".join(phrases[c] for c in letters)

    items = ["PQPR", "PPPR", "PQPQ", "PPPP", "RSTRSTU", *("".join(rng.choices("PQRS", k=rng.randint(2, 7))) for _ in range(12))]
    docs = ["QPQPR", "PPPPR", "QPQPQPR", "SPPPRQ", *("".join(rng.choices("PQRSTU", k=3)) + rng.choice(items) + rng.choice("PQRSTU")
                                                    for _ in range(40))]
    got = {(r.doc_id, r.item_id) for r in benchmark_matches(
        spark.createDataFrame([(i, text(d), "x", 0, 0) for i, d in enumerate(docs)], DOCS).repartition(4),
        spark.createDataFrame([(i, text(t), 0) for i, t in enumerate(items)], ITEMS)).collect()}
    assert {(0, 0), (1, 1)} <= got
    # Items that stand in a document word for word are all found.
    assert {(d, i) for d, doc in enumerate(docs) for i, item in enumerate(items) if item in doc} <= got
    assert got <= {(d, i) for d, doc in enumerate(docs) for i, item in enumerate(items) if best_similarity(text(doc), text(item)) >= 0.8}


def test_items_of_any_length_follow_one_rule(spark):
    def term(n, a=0):
        return " ".join(f"n{n}term{i}" for i in range(a, n))

    sizes = (190, 200, 201, 250, 900)
    items = spark.createDataFrame([(n, term(n), 0) for n in sizes], ITEMS)
    whole = [(n, f"intro {term(n)} end", "", 0, 0) for n in sizes]
    half = [(n + 1000, "intro " + " ".join(term(n).split()[:100]) + " and other words" * 60, "", 0, 0) for n in sizes]
    tail = [(n + 2000, term(n, max(0, n - 195)), "", 0, 0) for n in sizes]
    found = benchmark_matches(spark.createDataFrame(whole + half + tail, DOCS), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(n + k, n) for n in sizes for k in (0, 2000)}


def test_missing_values_and_long_documents(spark):
    item = " ".join(f"term{i}" for i in range(900))
    docs = spark.createDataFrame([(1, "intro " + " ".join(item.split()[150:600]), None, None, None),
                                  (2, "nothing to see here at all", None, None, None), (3, None, None, None, None),
                                  (4, "some other words " * 2_000 + item, None, None, None),
                                  (None, item, None, None, None), (None, "", None, None, None)], DOCS)
    items = spark.createDataFrame([(7, item, 0), (7, item, 0), (8, None, 0), (9, "too short", 0)], ITEMS)
    assert sorted((r.doc_id or 0, r.item_id, r.similarity) for r in benchmark_matches(docs, items).collect()) == [
        (0, 7, 1.0), (1, 7, 1.0), (4, 7, 1.0)]
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "-") for r in kept.collect()) == [
        (0, "-"), (2, "nothing to see here at all"), (3, "-")]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", None, 0, 0)], DOCS)
    items = spark.createDataFrame([(1, "a b c d e f", 0)], ITEMS)
    assert benchmark_matches(docs.where(F.lit(False)), items).collect() == []
    assert drop_contaminated(docs, items.where(F.lit(False))).count() == 1
