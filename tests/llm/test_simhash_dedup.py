from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from tillstar.llm.components import connected_components
from tillstar.llm.simhash_dedup import anchor_flips, drop_near_duplicates, fingerprint, simhash_groups


def plain_fingerprint(text: str | None, shingle: int) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    for space in "\t\n\v\f\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    grams = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), seed=42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_search(prints: dict[int, int], max_bits: int) -> dict[int, int]:
    root = {}
    for start in sorted(prints):
        if start in root:
            continue
        todo, root[start] = [start], start
        while todo:
            a = todo.pop()
            for b in prints:
                if b not in root and (prints[a] ^ prints[b]).bit_count() <= max_bits:
                    root[b] = start
                    todo.append(b)
    return root


@pytest.mark.parametrize("text", [None, "", " \t", "One", "a B", "a b c", "É\xa0x y z É\xa0x y", "w v " * 70_000])
def test_fingerprint_matches_plain_version(text):
    assert fingerprint(text, 3) % 2**64 == plain_fingerprint(text, 3)


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3, 4])
def test_close_fingerprints_share_an_anchor(max_bits):
    flips = anchor_flips(1 + (max_bits + 1) // 2)
    rng = random.Random(max_bits)

    def anchors(x: int) -> set[int]:
        syndrome = 0
        for p in range(1, 64):
            syndrome ^= p * (x >> (p - 1) & 1)
        return {x % 2**63 ^ int(m) for m in flips[syndrome]}

    for _ in range(200):
        x = rng.getrandbits(64)
        y = x
        for b in rng.sample(range(64), max_bits):
            y ^= 1 << b
        assert anchors(x) & anchors(y)


def test_groups_match_exhaustive_search(spark):
    rng = np.random.default_rng(1)
    base = [" ".join(rng.choice(["red", "blue", "tree", "house", "walks", "on", "a"], 400)) for _ in range(8)]
    data = [(1000, None), (1001, ""), (1002, "one")]
    for i in range(240):
        words = base[i % 8].split()
        for _ in range(i % 5):
            words[rng.integers(len(words))] = f"new{i}"
        data.append((i, " ".join(words)))
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in data], "doc_id long, text string, fp string, root int")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_groups(docs).collect()}
    prints = {i: plain_fingerprint(t, 3) for i, t in data}
    root = groups_by_search(prints, 2)
    assert got == {i: (f"{prints[i]:016x}", root[i]) for i in prints}
    assert 8 < len(set(root.values())) < 200


def test_repeated_rows_missing_ids_and_empty_table(spark):
    schema = "doc_id long, text string"
    got = simhash_groups(spark.createDataFrame([(4, "a"), (4, "a"), (None, "a"), (None, "b c d e")], schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 4), (4, 4), (4, 4)]
    assert simhash_groups(spark.createDataFrame([], schema)).collect() == []


def test_one_row_of_each_group_stays(spark):
    data = [(3, "a b c d"), (7, "A b c d"), (7, "quite another text"), (9, "same"), (9, "same"), (9, "same"),
            (None, "no id here"), (None, "no id here"), (None, "same")]
    docs = spark.createDataFrame([(*d, 0) for d in data], "doc_id long, text string, number int").repartition(3)
    kept = drop_near_duplicates(docs, max_bits=0)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [
        (0, "no id here"), (3, "a b c d"), (7, "quite another text"), (9, "same")]
    assert drop_near_duplicates(docs.where("false")).collect() == []


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 400)] + [(7, 7)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 400)}
