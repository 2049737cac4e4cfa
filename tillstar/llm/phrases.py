"""Phrases whose words keep company more often than chance.

Every task counts the phrases of its texts in a trie over word ids. The trie
is shallow: phrases are kept in hash tables, and one that fills up bursts, so
that first words with many phrases get tables of their own. When the trie
outgrows its memory, whole tables leave it as sorted runs, the largest first.
Spark deals the runs out by the first two words of their phrases and merges
them there.

Only the longest phrase from each word on is counted. The count of a shorter
one is the sum over those that begin with it.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.storage import stored

#: Bits of a word id within a task; three make up a phrase.
_BITS = 21
_WORD = (1 << _BITS) - 1
#: Words whose ids a task remembers before it starts afresh.
_MAX_WORDS = 500_000
#: Phrases in memory, in a table that several first words share, and of a word that gets its own.
_PHRASES, _SHARED, _OWN = 600_000, 100_000, 2_000
#: Words that are looked up at once, and characters of the texts they come from.
_SLICE_WORDS, _SLICE_CHARS = 500_000, 2_000_000
#: Bytes of text whose phrases are merged by one call.
_PART_BYTES = 12_000_000
#: Parts into which a language's phrases are ranked before their best are ranked together.
_RANKS = 200

#: A byte that UTF-8 never uses stands for the end of a piece.
_STOP = b"\xff"
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + _STOP * 10)


def words_of(texts: list[str]) -> list[bytes]:
    """Words of all texts, A-Z in lower case, with ``_STOP`` between pieces."""
    joined = _STOP.join(t.encode() for t in texts).translate(_PLAIN)
    return (joined.replace(_STOP, b" \xff ") + b" \xff").split()


class PhraseTrie:
    """Counts phrases, each packed into one number with its first word on top."""

    def __init__(self) -> None:
        self.shared: Counter[int] = Counter()
        self.own: dict[int, Counter[int]] = {}
        self.full = _SHARED

    def __len__(self) -> int:
        return len(self.shared) + sum(map(len, self.own.values()))

    def add(self, phrases: np.ndarray) -> None:
        phrases = np.sort(phrases)
        rest = np.ones(len(phrases), bool)
        words = np.array(list(self.own), np.int64)
        bounds = (np.searchsorted(phrases, w << 2 * _BITS).tolist() for w in (words, words + 1))
        for table, start, stop in zip(self.own.values(), *bounds):
            if start < stop:
                table.update(phrases[start:stop].tolist())
                rest[start:stop] = False
        self.shared.update(phrases[rest].tolist())
        if len(self.shared) > self.full:
            self._burst()

    def _burst(self) -> None:
        """Words with many phrases leave the shared table for one of their own."""
        phrases, counts = _entries(self.shared)
        first = phrases >> 2 * _BITS
        words, starts, sizes = np.unique(first, return_index=True, return_counts=True)
        large = sizes > _OWN
        for word, start, size in zip(words[large].tolist(), starts[large].tolist(), sizes[large].tolist()):
            self.own[word] = Counter(dict(zip(phrases[start:start + size].tolist(), counts[start:start + size].tolist())))
        stay = np.repeat(~large, sizes)
        self.shared = Counter(dict(zip(phrases[stay].tolist(), counts[stay].tolist())))
        self.full = max(_SHARED, 2 * len(self.shared))

    def spill(self, keep: int) -> tuple[np.ndarray, np.ndarray]:
        """Take out whole tables, the largest first, until ``keep`` phrases are left."""
        out, left = [], len(self)
        for word in sorted([None, *self.own], key=lambda w: -len(self.shared if w is None else self.own[w])):
            if left <= keep:
                break
            table = self.shared if word is None else self.own.pop(word)
            if word is None:
                self.shared, self.full = Counter(), _SHARED
            left -= len(table)
            out.append(_entries(table))
        if not out:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        phrases, counts = (np.concatenate(column) for column in zip(*out))
        order = np.argsort(phrases)
        return phrases[order], counts[order]


def _entries(table: Counter[int]) -> tuple[np.ndarray, np.ndarray]:
    phrases = np.fromiter(table.keys(), np.int64, len(table))
    order = np.argsort(phrases)
    return phrases[order], np.fromiter(table.values(), np.int64, len(table))[order]


class PhraseCounter:
    """Counts the phrases of one task and hands them out as runs for ``parts`` merges."""

    def __init__(self, parts: int):
        self.parts = parts
        self._forget()

    def _forget(self) -> None:
        # Id 0 is the end of a piece. The same word has another id in each language.
        self.trie, self.ids = PhraseTrie(), {}
        self.words, self.langs, self.hashes = [b""], [""], np.zeros(1, np.uint64)
        self.seen = np.zeros(1, np.int64)

    def count(self, lang: str, texts: list[str]) -> Iterator[pa.RecordBatch]:
        words = words_of(texts)
        for start in range(0, len(words), _SLICE_WORDS):
            # Phrases may reach two words into the next slice.
            coded = pa.array(words[start:start + _SLICE_WORDS + 2], pa.binary()).dictionary_encode()
            if len(self.words) > _MAX_WORDS:
                yield from self.flush()
            found = self._find(lang, coded.dictionary.to_pylist())[np.asarray(coded.indices)]
            first = found[:_SLICE_WORDS]
            second, third = (np.r_[found, 0, 0][k:k + len(first)] for k in (1, 2))
            third = np.where(second > 0, third, 0)
            self.seen += np.bincount(first[first > 0], minlength=len(self.seen))
            self.trie.add((first << 2 * _BITS | second << _BITS | third)[(first > 0) & (second > 0)])
            if len(self.trie) > _PHRASES:
                yield from self._runs(*self.trie.spill(_PHRASES // 2))

    def _find(self, lang: str, words: list[bytes]) -> np.ndarray:
        ids = self.ids.setdefault(lang, {_STOP: 0})
        fresh = [w for w in words if w not in ids]
        ids.update(zip(fresh, range(len(self.words), len(self.words) + len(fresh))))
        self.words += fresh
        self.langs += [lang] * len(fresh)
        self.hashes = np.r_[self.hashes, np.fromiter(map(zlib.crc32, fresh), np.uint64, len(fresh))]
        self.seen = np.r_[self.seen, np.zeros(len(fresh), np.int64)]
        return np.fromiter(map(ids.__getitem__, words), np.int64, len(words))

    def flush(self) -> Iterator[pa.RecordBatch]:
        """Hand out all that is left, single words too."""
        yield from self._runs(*self.trie.spill(0))
        words = np.flatnonzero(self.seen)
        yield from self._runs(words << 2 * _BITS, self.seen[words])
        self._forget()

    def _runs(self, phrases: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        """A row for each language and part, with the phrases that go there in order."""
        first, second, third = (phrases >> shift & _WORD for shift in (2 * _BITS, _BITS, 0))
        part = ((self.hashes[first] * np.uint64(0x9E3779B1) ^ self.hashes[second]) % np.uint64(self.parts)).astype(np.int64)
        lang_names, lang = np.unique(np.array(self.langs, object)[first], return_inverse=True) if len(first) else ([], first)
        order = np.argsort(part * max(len(lang_names), 1) + lang, kind="stable")
        group = (part * max(len(lang_names), 1) + lang)[order]
        rows = []
        for rows_in in np.split(order, np.flatnonzero(np.diff(group)) + 1) if len(order) else []:
            heads = [self.words[a] + b" " + self.words[b] if b else self.words[a]
                     for a, b in zip(first[rows_in].tolist(), second[rows_in].tolist())]
            tails = map(self.words.__getitem__, third[rows_in].tolist())
            packed = (counts[rows_in].astype("<i8").tobytes(), b"\n".join(heads), b"\n".join(tails))
            rows.append((int(part[rows_in[0]]), lang_names[lang[rows_in[0]]], len(rows_in), *map(len, packed[1:]),
                         pa.compress(b"".join(packed), "zstd", asbytes=True)))
        if rows:
            yield pa.record_batch(list(map(pa.array, zip(*rows))), names=["part", "lang", "n", "heads", "tails", "run"])


_RUN = "part long, lang string, n long, heads long, tails long, run binary"


def _unpack(n: int, heads: int, tails: int, run: bytes) -> pa.Table:
    raw = pa.decompress(run, heads + tails + 8 * n, "zstd", asbytes=True)
    return pa.table({"head": pa.array(raw[8 * n:8 * n + heads].split(b"\n"), pa.binary()),
                     "tail": pa.array(raw[8 * n + heads:].split(b"\n"), pa.binary()),
                     "count": np.frombuffer(raw, "<i8", n).copy()})


def _merge(least: int, rows: pa.Table) -> pa.Table:
    """Phrases of one part that occur often enough, and the words of each language."""
    schema = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("size", pa.int32()), ("a", pa.int64())])
    out = []

    def add(phrase, size, a) -> None:
        columns = [phrase, size, a]
        out.append(pa.table([pa.repeat(lang, len(phrase)), *columns], names=schema.names).cast(schema))

    for lang in rows["lang"].unique():
        runs = rows.filter(pc.equal(rows["lang"], lang)).select(["n", "heads", "tails", "run"])
        phrases = pa.concat_tables(_unpack(*run.values()) for run in runs.to_pylist())
        heads = phrases.group_by("head").aggregate([("count", "sum")])
        size = pc.if_else(pc.match_substring(heads["head"], b" "), 2, 1)
        add([None], [0], [pc.sum(heads.filter(pc.equal(size, 1))["count_sum"]).as_py() or 0])
        often = pc.greater_equal(heads["count_sum"], least)
        add(heads["head"].filter(often), size.filter(often), heads["count_sum"].filter(often))
        # A phrase is no more frequent than its beginning.
        longer = phrases.filter(pc.and_(pc.greater(pc.binary_length(phrases["tail"]), 0),
                                        pc.is_in(phrases["head"], heads["head"].filter(often).combine_chunks())))
        longer = longer.group_by(["head", "tail"]).aggregate([("count", "sum")])
        longer = longer.filter(pc.greater_equal(longer["count_sum"], least))
        add(pc.binary_join_element_wise(longer["head"], longer["tail"], b" "), pa.repeat(3, len(longer)), longer["count_sum"])
    return pa.concat_tables(out)


def phrase_counts(docs: DataFrame, least: int, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``lang, phrase, size, a`` of the phrases of one to three words that occur
    ``least`` times or more in a language; rows of size 0 add up to its words."""
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    parts = size // _PART_BYTES + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PhraseCounter(parts)
        for batch in batches:
            waiting: dict[str, list[str]] = {}
            chars: Counter[str] = Counter()
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                waiting.setdefault(lang, []).append(text)
                chars[lang] += len(text)
                if chars[lang] >= _SLICE_CHARS:
                    yield from counter.count(lang, waiting.pop(lang))
                    chars[lang] = 0
            for lang, texts in waiting.items():
                yield from counter.count(lang, texts)
        yield from counter.flush()

    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        F.col(text_col).alias("text")).where("text is not null")
    return (texts.mapInArrow(count, _RUN).groupBy("part")
            .applyInArrow(lambda rows: _merge(least, rows), "lang string, phrase string, size int, a long"))


def association(a: Column, left: Column, right: Column) -> Column:
    """Millionths of ``a * a / (left * right)``, rounded down; exact up to 10**15 occurrences."""
    a, left, right = (c.cast("decimal(15,0)") for c in (a, left, right))
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * a * a, left * right)


def collocations(docs: DataFrame, least: int = 10, covered: float = 0.5, top: int = 2000, text_col: str = "text",
                 lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of two or three words of each language by association.

    Texts are lower-cased (A-Z only) and cut at ``.,;:!?`` and line ends; words
    stand between blanks and tabs. A phrase that occurs ``a`` times, at least
    ``least``, is cut in two where its parts, with ``l`` and ``r`` occurrences,
    explain it best; its score is a * a / (l * r) in millionths. A phrase inside
    a longer one that has at least the share ``covered`` of its occurrences is
    left out. Ties go to the more frequent phrase, then by its bytes.

    Returns ``lang, rank, phrase, a, l, r, n, score``; ``n`` counts the words of
    the language. A NULL language is ``und``; NULL and empty texts have no words.
    Repeated rows count each time. Other columns are ignored.
    """
    counts = stored(phrase_counts(docs, least, text_col, lang_col))
    totals = counts.where("size = 0").groupBy("lang").agg(F.sum("a").alias("n"))
    known = counts.where("size > 0").select("lang", "phrase", "a")

    words = F.split("phrase", " ")
    cuts = F.transform(F.sequence(F.lit(1), F.col("size") - 1), lambda k: F.struct(
        k.alias("k"), F.array_join(F.slice(words, F.lit(1), k), " ").alias("left"),
        F.array_join(F.slice(words, k + 1, F.col("size") - k), " ").alias("right")))
    cut = counts.where("size > 1").select("lang", "phrase", "a", F.inline(cuts))
    scored = (cut.join(known.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l")), ["lang", "left"])
              .join(known.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r")), ["lang", "right"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(
                  association(F.col("a"), F.col("l"), F.col("r")).alias("score"), "k", "l", "r")).alias("best")))
    inner = F.array(*(F.array_join(F.slice(words, k, 2), " ") for k in (1, 2)))
    longer = (counts.where("size = 3").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    share = F.lit(round(covered * 100)) * F.col("a")
    left = (scored.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (F.col("longer") * 100 < share))
            .select("lang", "phrase", "a", "best.l", "best.r", "best.score"))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    within = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(_RANKS))).orderBy(*order)
    best = left.withColumn("rank", F.row_number().over(within)).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
