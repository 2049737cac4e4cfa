from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillstar.llm import phrases
from tillstar.llm.phrases import PhraseCounter, PhraseTrie, association, collocations

SCHEMA = "doc_id long, text string, lang string, a int, phrase string"


def pieces(text) -> list[list[str]]:
    text = "".join(c.lower() if c.isascii() else c for c in text or "")
    return [re.findall(r"[^ \t]+", piece) for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", text)]


def expected(rows: list[tuple], least=10, top=2000) -> list[tuple]:
    count = defaultdict(Counter)
    for lang, text in rows:
        for words in pieces(text):
            for k in (1, 2, 3):
                count[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in count.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        frequent = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        found = []
        for p, a in frequent.items():
            if any(len(q) == 3 and p in (q[:2], q[1:]) and 100 * c >= 50 * a for q, c in frequent.items() if len(p) == 2):
                continue
            score, _, left, right = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, n, -score) for i, (score, a, p, left, right) in enumerate(sorted(found)[:top])]
    return sorted(out)


def some_rows(n: int) -> list[tuple]:
    rng = random.Random(2)
    words = ["The", "of", "new", "york", "city", "É", "été", "x-y", "'s", "\x00", "\x1f", " ", "日本", *(f"w{i}" for i in range(30))]
    gaps = [" "] * 12 + [", ", "\n", "  ", "\t", ".", "?!", "\r\n", "\x0b"]
    rows = []
    for i in range(n):
        text = "".join(rng.choices(words, [1 / (k + 1) for k in range(len(words))])[0] + rng.choice(gaps) for _ in range(rng.randint(0, 80)))
        rows.append((rng.choice(["en", "en", "fr", None, "und"]), text + " New York City" * (i % 3)))
    return [*rows, ("en", None), ("en", ""), (None, "a " * 5000), *[("de", "ja ja ja")] * 12]


def test_matches_plain_counting(spark):
    rows = some_rows(400)
    docs = spark.createDataFrame([(i, text, lang, 0, "") for i, (lang, text) in enumerate(rows)], SCHEMA).repartition(5)
    assert sorted(map(tuple, collocations(docs).collect())) == expected(rows)
    assert sorted(map(tuple, collocations(docs, top=7).collect())) == expected(rows, top=7)


def test_small_memory_gives_the_same_counts(monkeypatch):
    """Tables burst, runs leave early and word ids start afresh."""
    rows = [text for lang, text in some_rows(60) if text]

    def merged(parts):
        counter, total = PhraseCounter(parts), Counter()
        runs = [run for text in rows for run in counter.count("en", [text])] + list(counter.flush())
        for run in runs:
            for row in run.to_pylist():
                table = phrases._unpack(row["n"], row["heads"], row["tails"], row["run"])
                for head, tail, n in zip(*(c.to_pylist() for c in table.columns)):
                    total[row["part"], head, tail] += n
        return total, len(runs)

    want, few = merged(3)
    for name, value in {"_PHRASES": 300, "_SHARED": 100, "_OWN": 5, "_SLICE_WORDS": 17, "_MAX_WORDS": 60}.items():
        monkeypatch.setattr(phrases, name, value)
    got, many = merged(3)
    assert got == want and many > few


def test_full_tables_burst_and_the_largest_leave_first(monkeypatch):
    monkeypatch.setattr(phrases, "_SHARED", 10)
    monkeypatch.setattr(phrases, "_OWN", 5)
    trie = PhraseTrie()
    keys = np.array([7 << 42 | i << 21 for i in range(1, 9)] + [w << 42 | 1 << 21 for w in range(1, 6)])
    trie.add(np.r_[keys, keys[:2]])
    assert list(trie.own) == [7] and len(trie.shared) == 5
    trie.add(keys)
    found, counts = trie.spill(5)
    assert found.tolist() == sorted(keys[:8].tolist()) and counts.tolist() == [3, 3, 2, 2, 2, 2, 2, 2]
    assert len(trie) == 5 and not trie.own


@pytest.mark.parametrize("a, left, right", [(10, 10, 10), (999_999_999_999_999, 999_999_999_999_999, 999_999_999_999_998),
                                            (123_456_789_012_345, 987_654_321_098_765, 223_456_789_012_345), (10, 10**15 - 1, 10**15 - 1)])
def test_scores_are_exact(spark, a, left, right):
    got = spark.range(1).select(association(F.lit(a), F.lit(left), F.lit(right))).first()[0]
    assert got == 1_000_000 * a * a // (left * right)


def test_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b", None, 0, "")], SCHEMA)
    assert collocations(docs).collect() == []
    assert collocations(docs.limit(0)).collect() == []
