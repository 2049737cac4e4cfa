from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillstar.llm import token_files
from tillstar.llm.token_files import TokenFile, WordEncoder, pack_ids, read_token_files, unpack_ids, write_token_files

SCHEMA = "doc_id long, text string, start int, part string"


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("bits", [1, 7, 8, 16, 17, 32])
def test_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1001, dtype=np.uint64).astype(np.uint32)
    packed = pack_ids(ids, bits)
    assert len(packed) == -(-1001 * bits // 8)
    assert (unpack_ids(packed, bits, 1001) == ids).all()


def test_words_encode_like_whole_texts(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    texts = ["", " ", "Hello  world\nit's  fine", "a\x1c!b \x85c　d é ́x", "ΣΑΣ. 123 <|endoftext|> don't",
             "End. end, END.. É. É, . , É.. ß. İ. x1. ,.", "<|ENDOFTEXT|> <|endoftext|>. The the THE, ΑΣ. \u0958.",
             "H\u0331afs J\u030cx T\u0308a, e\u0301. E\u0301"]
    for text, ids in zip(texts * 2, WordEncoder(tokenizer).encode(texts * 2)):
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("by_word", [True, False])
def test_files_hold_every_id_in_order(spark, tokenizer_file, by_word, monkeypatch):
    texts = ["It was a fine day", None, "", "Éclair " * 9_000, "1 2 3\n\n4"]
    data = [(i * 7 % 101, texts[i % 5], 1, "x") for i in range(101)]
    docs = spark.createDataFrame(data, SCHEMA).repartition(5)
    files = write_token_files(docs, tokenizer_file, end_id=2, by_word=by_word)
    got = sorted(read_token_files(files).collect())

    tokenizer, at = Tokenizer.from_file(tokenizer_file), 0
    for row, (doc_id, text, *_) in zip(got, sorted(data, key=lambda r: r[0]), strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row.doc_id, row.start, row.n_tokens, bytes(row.ids)) == (doc_id, at, len(ids), ids.tobytes())
        at += len(ids)

    one = files.orderBy("n_ids", ascending=False).first()
    file = TokenFile(one.path)
    everything = file.read(0, one.n_ids)
    for a, b in [(0, 1), (token_files.BLOCK_IDS - 1, token_files.BLOCK_IDS + 1), (one.n_ids - 1, one.n_ids), (5, 5)]:
        assert (file.read(a, b) == everything[a:b]).all()


def test_missing_and_repeated_ids_and_empty_table(spark, tokenizer_file):
    docs = spark.createDataFrame([(3, "b", 0, ""), (None, "a", 0, ""), (3, "b", 0, "")], SCHEMA)
    got = read_token_files(write_token_files(docs, tokenizer_file, 2)).orderBy("start").collect()
    assert [(r.doc_id, r.start, r.n_tokens) for r in got] == [(None, 0, 2), (3, 2, 2), (3, 4, 2)]
    assert zlib.crc32(got[1].ids) == zlib.crc32(got[2].ids)
    assert read_token_files(write_token_files(docs.limit(0), tokenizer_file, 2)).collect() == []
