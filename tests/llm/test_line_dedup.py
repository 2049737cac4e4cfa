from __future__ import annotations

import random

from tillstar.llm.line_dedup import drop_repeated_lines

SCHEMA = "doc_id long, text string, key int, runs string, row int"


def by_search(docs: list[tuple[int, str]], min_words: int) -> dict[int, str]:
    """Try every run of lines in order of document and line."""
    first: dict[tuple, tuple[int, int]] = {}
    out = {}
    for doc_id, text in sorted(docs):
        lines = text.split("\n")
        filled = [i for i, line in enumerate(lines) if line.strip()]
        ends = [i - 1 for i in filled[1:]] + [len(lines) - 1]  # blank lines belong to the line above
        gone = set()
        for a in range(len(filled)):
            for b in range(a, len(filled)):
                run = tuple(" ".join(lines[i].lower().split()) for i in filled[a:b + 1])
                if sum(len(line.split()) for line in run) < min_words:
                    continue
                at = first.setdefault(run, (doc_id, ends[b]))
                if at != (doc_id, ends[b]):
                    gone |= {i for i in range(filled[a], ends[b] + 1) if at[0] != doc_id or i > at[1]}
        out[doc_id] = "\n".join(line for i, line in enumerate(lines) if i not in gone)
    return out


def test_matches_exhaustive_search(spark):
    rng = random.Random(3)
    pool = [" ".join(rng.choice("abcdefgh") for _ in range(rng.choice([1, 2, 3, 6]))) for _ in range(9)] + ["", "  "]
    docs = [(i, "\n".join(rng.choice(pool) for _ in range(rng.randint(0, 12)))) for i in range(150)]
    docs += [(200, docs[3][1].upper()), (201, "\n".join(["x y z"] * 9))]
    frame = spark.createDataFrame([(i, t, 1, None, 2) for i, t in docs], SCHEMA).repartition(5)
    got = drop_repeated_lines(frame, min_words=6)
    assert got.columns == frame.columns
    assert {r.doc_id: r.text for r in got.collect()} == by_search(docs, 6)


def test_one_long_line_in_many_documents_stays_once(spark):
    passage = " ".join(f"word{i}" for i in range(51))
    frame = spark.createDataFrame([(i, f"own {i}\n{passage}\nend {i}", 0, None, 0) for i in range(300)], SCHEMA)
    got = {r.doc_id: (r.text, r.cut) for r in drop_repeated_lines(frame, removed="cut").collect()}
    assert got[0] == (f"own 0\n{passage}\nend 0", 0)
    assert all(got[i] == (f"own {i}\nend {i}", len(passage) + 1) for i in range(1, 300))


def test_missing_values_repeated_rows_and_empty_table(spark):
    text = " ".join("abcdefghij" * 6)
    rows = [(1, text, 0, None, 0), (1, text, 0, None, 0), (2, text, 0, None, 0), (3, None, 0, None, 0),
            (None, None, None, None, None)]
    got = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.text or "-") for r in got) == [(0, "-"), (1, text), (1, text), (2, "-"), (3, "-")]
    assert drop_repeated_lines(spark.createDataFrame([], SCHEMA)).collect() == []
