from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from tillstar.llm.exact_dedup import exact_duplicates

SCHEMA = "doc_id long, text string, digest int, part string"


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_matches_brute_force(spark, keep):
    texts = ["Same Text", "same text", None, "", "É", "é", "x" * 70_000, "X" * 70_000, "x" * 69_999]
    data = [(i, texts[i % len(texts)] if i % 3 else "hot copy", 1, None) for i in range(600)]
    got = exact_duplicates(spark.createDataFrame(data, SCHEMA).repartition(7), keep=keep).collect()

    groups = defaultdict(list)
    for i, text, *_ in data:
        groups["".join(c.lower() if c.isascii() else c for c in text or "")].append(i)
    want = set()
    for text, ids in groups.items():
        best = min(ids) if keep == "smallest" else max(ids)
        want |= {(i, best, len(ids), i == best, hashlib.sha256(text.encode()).hexdigest()) for i in ids}
    assert {tuple(r) for r in got} == want and len(got) == len(data)


def test_repeated_and_missing_ids_keep_one_row(spark):
    rows = [(5, "a", 0, ""), (5, "a", 0, ""), (None, "a", 0, ""), (None, "b", 0, "")]
    got = exact_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.text_sha256[:2], r.keep_id or 0, r.group_size) for r in got if r.kept) == [
        (hashlib.sha256(b"b").hexdigest()[:2], 0, 1), (hashlib.sha256(b"a").hexdigest()[:2], 5, 3)]


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
