from __future__ import annotations

import base64
import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tillstar.llm.token_alignment import align_tokenizers, linked_pairs

SCHEMA = "doc_id long, text string, a int, block string"


@pytest.fixture(scope="module")
def files() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def texts() -> list:
    rng = random.Random(5)
    words = ["The", "quick,", "brown", "fox's", "jumped", "über", "naïve", "12,345", "日本語", "x" * 40, "don't", "été"]
    gaps = [" ", " ", " ", " ", "  ", "\n", "\n ", " \n", "\t", "\r\n", " ", "　 ", "\x1c "]
    prose = ["".join(w + rng.choice(gaps) for w in rng.choices(words, k=rng.randint(1, 60))) for _ in range(60)]
    return [*prose, None, "", " ", "  ", " a", "a ", "a  ", "\n", "<|endoftext|> <s> </s>", "a ▁ b", "▁", "\x00 �",
            "🙂🙂 ok", "word " * 30_000, prose[0], prose[0], "é ﬁ ①"]


def spelled(ids, tokens: dict[int, bytes]) -> list[tuple[int, int]]:
    """Ids with the byte that each one ends at."""
    return list(zip(ids, accumulate(len(tokens[i]) for i in ids)))


def expected(rows: list[tuple], files) -> tuple[list[tuple], Counter, Counter]:
    """Encode whole texts and compare the ends of all tokens."""
    byte_file, piece_file = files
    a_tok, b_tok = Tokenizer.from_file(byte_file), sentencepiece.SentencePieceProcessor(model_file=piece_file)
    a_tok.encode_special_tokens = True
    ranks = (line.split() for line in open(byte_file.replace(".json", ".tiktoken"), "rb"))
    a_tokens = {int(i): base64.b64decode(token) for token, i in ranks}
    b_tokens = {i: bytes([int(p[3:5], 16)]) if b_tok.is_byte(i) else p.replace("▁", " ").encode()
                for i, p in enumerate(map(b_tok.id_to_piece, range(len(b_tok))))}
    docs = []
    for doc_id, text in rows:
        a, b = a_tok.encode(f" {text or ''}", add_special_tokens=False).ids, b_tok.encode(text or "")
        raw = f" {text or ''}".encode()
        if not text or b"".join(a_tokens[i] for i in a) != raw or b"".join(b_tokens[i] for i in b) != raw:
            a, b = [], []
        a_ends, b_ends = spelled(a, a_tokens), spelled(b, b_tokens)
        common = {e for _, e in a_ends} & {e for _, e in b_ends}
        groups, left = [], iter(b_ends)
        part_a, part_b = [], []
        for i, end in a_ends:
            part_a.append(i)
            if end in common:
                for j, b_end in left:
                    part_b.append(j)
                    if b_end == end:
                        break
                groups.append((part_a, part_b))
                part_a, part_b = [], []
        docs.append((doc_id, a, b, groups))
    links, seen, best = Counter(), Counter(), Counter()
    for *_, groups in docs:
        pairs = [(x[-1], y[-1]) for x, y in groups]
        links.update(pairs)
        seen.update(set(pairs))
    for (_, y), n in links.items():
        best[y] = max(best[y], n)
    out = []
    for doc_id, a, b, groups in docs:
        counts = [(links[x[-1], y[-1]], best[y[-1]]) for x, y in groups]
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        out.append((doc_id, len(a), len(b), len(groups), len(groups), sum(n == m for n, m in counts), sum(n for n, _ in counts),
                    hashlib.sha256(written.encode()).hexdigest() if groups else ""))
    return out, links, seen


def test_matches_comparison_of_all_token_ends(spark, files):
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame([(*r, 7, "x") for r in rows], SCHEMA).repartition(5)
    want, links, seen = expected(rows, files)
    assert sorted(map(tuple, align_tokenizers(docs, *files).collect())) == want
    assert {(r.a, r.b): (r.docs, r.links) for r in linked_pairs(docs, *files).collect()} == {
        p: (seen[p], n) for p, n in links.items()}


def test_repeated_and_missing_ids_and_empty_table(spark, files):
    docs = spark.createDataFrame([(1, "one two", 0, ""), (1, "one two", 0, ""), (None, "two", 0, ""), (None, None, 0, "")], SCHEMA)
    got = [tuple(r)[:7] for r in align_tokenizers(docs, *files).collect()]
    assert sorted(got, key=str) == [(1, 2, 2, 2, 2, 2, 5), (1, 2, 2, 2, 2, 2, 5), (None, 0, 0, 0, 0, 0, 0), (None, 1, 1, 1, 1, 1, 3)]
    assert align_tokenizers(docs.limit(0), *files).collect() == []


def test_common_pairs_in_full_bitmaps(spark, files):
    docs = spark.range(6000).selectExpr("id as doc_id", "repeat('a ', cast(id % 9 as int)) || 'b' as text", "1 as a", "'' as block")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert sorted(map(tuple, align_tokenizers(docs.coalesce(1), *files).collect())) == expected(rows, files)[0]
