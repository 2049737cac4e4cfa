from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from tillstar.llm import repeated_bytes
from tillstar.llm.repeated_bytes import anchor_names, remove_repeated_bytes

SCHEMA = "doc_id long, text string, doc int, first string"


def by_search(docs: list[tuple], threshold: int) -> list[tuple]:
    """Look up every string of the threshold's length."""
    places = defaultdict(list)
    raw = [(i, (t or "").encode()) for i, t, *_ in docs]
    for n, (_, text) in enumerate(raw):
        for p in range(len(text) - threshold + 1):
            places[text[p:p + threshold]].append((n, p))
    gone = defaultdict(set)
    for found in places.values():
        if len(found) > 1:
            for n, p in found:
                gone[n] |= set(range(p, p + threshold))
    return sorted(((i or 0), bytes(b for p, b in enumerate(text) if p not in gone[n]),
                   sum(p - 1 not in gone[n] for p in gone[n])) for n, (i, text) in enumerate(raw))


def found(spark, docs, threshold):
    rows = remove_repeated_bytes(spark.createDataFrame([(*d, 0, "") for d in docs], SCHEMA).repartition(3), threshold)
    out = rows.collect()
    assert all(r.n_bytes - sum(s.stop - s.start for s in r.spans) == len(r.kept) for r in out)
    return sorted((r.doc_id or 0, bytes(r.kept), len(r.spans)) for r in out)


@pytest.mark.parametrize("threshold,seed", [(40, 1), (40, 2), (97, 3), (400, 4)])
def test_matches_search_over_all_strings(spark, threshold, seed):
    rng = random.Random(seed)

    def prose(n):
        return "".join(rng.choice("abcdé ") for _ in range(n))

    shared = [prose(rng.randint(threshold // 2, 3 * threshold)) for _ in range(12)]
    docs = []
    for i in range(120):
        text = "".join(rng.choice([prose(rng.randint(0, threshold)), rng.choice(shared)]) for _ in range(rng.randint(0, 6)))
        if rng.random() < 0.3 and text:
            cut = rng.randrange(len(text))
            text = text[:cut] + "#" + text[cut + 1:]
        docs.append((i, text))
    docs += [(200, docs[5][1]), (201, "ab" * threshold), (202, "z" * (threshold + 1)), (203, "y" * threshold)]
    assert found(spark, docs, threshold) == by_search(docs, threshold)


def test_missing_values_repeated_rows_and_empty_table(spark):
    text = "".join(chr(97 + i * i % 23) for i in range(60)) + "end"
    docs = [(1, text), (1, text), (None, text + "x"), (2, None), (None, None), (3, "short")]
    assert found(spark, docs, 40) == by_search(docs, 40)
    assert remove_repeated_bytes(spark.createDataFrame([], SCHEMA)).collect() == []


def test_long_texts_are_named_alike_in_steps(monkeypatch):
    data = np.random.default_rng(4).integers(97, 101, 30_000).astype(np.uint8)
    whole = anchor_names(data, 400)
    monkeypatch.setattr(repeated_bytes, "_STEP", 5_000)
    assert (anchor_names(data, 400) == whole).all()
