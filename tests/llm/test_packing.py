from __future__ import annotations

import random
from collections import defaultdict

from tillstar.llm.packing import best_fit, pack_documents

SCHEMA = "doc_id long, text string, source string, shard int, cluster string"


def plain_best_fit(pieces, capacity):
    """Look at every open sequence for the tightest compatible one."""
    found = []
    for i in sorted(range(len(pieces)), key=lambda i: -pieces[i][0]):
        fits = [(capacity - sum(pieces[j][0] for j in s), n) for n, s in enumerate(found)
                if sum(pieces[j][0] for j in s) + pieces[i][0] <= capacity
                and not any(g is not None and g == h for j in s for g, h in zip(pieces[i][1:], pieces[j][1:]))]
        if fits:
            found[min(fits)[1]].append(i)
        else:
            found.append([i])
    return found


def test_always_takes_the_tightest_compatible_sequence():
    rng = random.Random(5)
    for _ in range(60):
        pieces = [(rng.randint(1, 50), rng.choice(["a", "b", "c", None]), rng.choice([1, 2, 3, 4, 5, 6, None]))
                  for _ in range(rng.randint(0, 60))]
        assert best_fit(pieces, 50) == plain_best_fit(pieces, 50)


def test_every_text_comes_back_whole(spark):
    rng = random.Random(6)
    data = [(i, rng.choice(["é", "xy"]) * rng.choice([0, 3, 40, 700]) or None, "hot" if i % 3 else f"s{i % 11}", 0, "")
            for i in range(5_000)]
    packed = pack_documents(spark.createDataFrame(data, SCHEMA), capacity=500).collect()
    texts, source = defaultdict(dict), {r[0]: r[2] for r in data}
    for row in packed:
        assert row.used == sum(len(t) + 1 for t in row.texts) <= 500
        assert len({source[i] for i in row.doc_ids}) == len(row.doc_ids)
        filled = [t.lower() for t in row.texts if len(row.texts) > 1 and len(t) < 400]
        assert len(set(filled)) == len(filled)
        for i, start, text in zip(row.doc_ids, row.starts, row.texts):
            texts[i][start] = text
    assert {i: "".join(t for _, t in sorted(p.items())) for i, p in texts.items()} == {r[0]: r[1] or "" for r in data}
    assert len({r.sequence_id for r in packed}) == len(packed)


def test_missing_values_repeated_rows_and_empty_table(spark):
    rows = [(1, "a", None, 0, None), (1, "a", None, 0, None), (None, None, None, None, None), (2, "b", None, 0, None)]
    got = pack_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((i or 0, t) for r in got for i, t in zip(r.doc_ids, r.texts)) == [(0, ""), (1, "a"), (1, "a"), (2, "b")]
    assert len(got) == 2  # equal texts keep apart
    assert pack_documents(spark.createDataFrame([], SCHEMA)).collect() == []
