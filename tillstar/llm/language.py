"""Language identification with character language models.

Each language gets an interpolated Kneser-Ney model of four characters. A text
belongs to the language whose model encodes it in the fewest nats per
character; texts that even the best model encodes much worse than its own
training texts are not accepted.

Characters are folded into 64 symbols: a blank for everything that is not a
letter, a to z, and 37 more that other letters share by hash. This bounds a
model to 2**24 sequences whatever the size of the corpus, so that it can be
fitted on the driver and sent to every task. All counts are made by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER, BITS = 4, 6
DISCOUNT = 0.75
UNKNOWN = "und"
_STEP = 1 << 20
_CONTEXTS = 1 << (BITS * (ORDER - 1))


@cache
def _symbols() -> np.ndarray:
    """Symbol of every code point."""
    table = np.zeros(0x110000, np.uint8)
    for code in range(len(table)):
        if chr(code).isalpha():
            low = ord(chr(code).lower()[0])
            table[code] = low - 96 if 97 <= low <= 122 else 27 + low * 2654435761 % 2**32 * 37 // 2**32
    return table


def sequences(text: str | None) -> Iterator[np.ndarray]:
    """Numbers of the four-symbol sequences that end at each letter or at the
    blank after a word, in parts for long texts. Nothing for texts without a letter."""
    last = np.zeros(ORDER - 1, np.int64)
    for start in range(0, len(text or ""), _STEP):
        found = _symbols()[np.frombuffer(text[start:start + _STEP].encode("utf-32-le", "replace"), "<u4")]
        row = np.concatenate([last, found.astype(np.int64)])
        keep = (row[1:] != 0) | (row[:-1] != 0)
        keep[:ORDER - 2] = True  # what came before is already tidy
        row = np.concatenate([row[:1], row[1:][keep]])
        size = len(row) - ORDER + 1
        if size > 0:
            yield sum(row[i:i + size] << (BITS * (ORDER - 1 - i)) for i in range(ORDER))
        last = row[-(ORDER - 1):]


def _kneser_ney(keys: np.ndarray, counts: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Interpolated probability of each seen sequence, and for each context the
    share that is left to the shorter model ``lower``."""
    context = keys >> BITS
    size = len(lower)
    total = np.bincount(context, counts, size)
    spare = np.ones(size)
    seen = total > 0
    spare[seen] = DISCOUNT * np.bincount(context, minlength=size)[seen] / total[seen]
    return (counts - DISCOUNT) / total[context] + spare[context] * lower[keys % size], spare


@dataclass
class LanguageModel:
    """``keys`` are sorted; ``logs`` has their log probabilities."""

    language: str
    keys: np.ndarray
    logs: np.ndarray
    lower: np.ndarray
    spare: np.ndarray
    usual: float
    spread: float

    @classmethod
    def fit(cls, language: str, keys: np.ndarray, counts: np.ndarray) -> LanguageModel:
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order].astype(float)
        levels = [(keys, counts)]
        for length in range(ORDER - 1, 0, -1):  # shorter sequences count the symbols seen before them
            levels.append(np.unique(levels[-1][0] % (1 << BITS * length), return_counts=True))
        lower = np.full(1, 2.0 ** -BITS)
        for seen, times in reversed(levels[1:]):
            p, spare = _kneser_ney(seen, times, lower)
            every = np.arange(len(lower) << BITS)
            full = spare[every >> BITS] * lower[every % len(lower)]
            full[seen] = p
            lower = full
        p, spare = _kneser_ney(keys, counts, lower)
        logs = np.log(p)
        usual = -np.average(logs, weights=counts)
        return cls(language, keys.astype(np.uint32), logs.astype(np.float32), np.log(lower).astype(np.float32),
                   np.log(spare).astype(np.float32), usual, np.sqrt(np.average((logs + usual) ** 2, weights=counts)))

    def nats(self, keys: np.ndarray) -> float:
        """Sum over sorted sequence numbers."""
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        seen = self.keys[at] == keys
        rest = keys[~seen]
        return -float(self.logs[at[seen]].sum(dtype=float) + self.spare[rest >> BITS].sum(dtype=float)
                      + self.lower[rest % _CONTEXTS].sum(dtype=float))


def identify(text: str | None, models: list[LanguageModel]) -> tuple[str, float, bool]:
    """Language, certainty and acceptance of one text."""
    nats, size = np.zeros(len(models)), 0
    for keys in sequences(text):
        keys = np.sort(keys.astype(np.uint32))
        size += int(np.count_nonzero(keys & (2**BITS - 1)))
        nats += [m.nats(keys) for m in models]
    if not size or not models:
        return UNKNOWN, 0.0, False
    best = int(nats.argmin())
    # Neighbouring sequences overlap, so a fourth of the evidence counts.
    certainty = 1 / np.exp(np.maximum((nats[best] - nats) / ORDER, -700)).sum()
    limit = models[best].usual + 0.25 + 4 * models[best].spread / np.sqrt(size)
    return models[best].language, float(certainty), bool(nats[best] / size <= limit)


def fit_languages(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> list[LanguageModel]:
    """A model per language from all texts with a language and a letter."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_language: dict[str, list[np.ndarray]] = {}
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for keys in sequences(text.as_py()):
                    if keys.any():
                        by_language.setdefault(language, []).append(keys.astype(np.uint32))
            for language, keys in by_language.items():
                found, times = np.unique(np.concatenate(keys), return_counts=True)
                yield pa.record_batch({"language": pa.array([language] * len(found)), "key": pa.array(found, pa.int64()),
                                       "n": pa.array(times, pa.int64())})

    known = docs.select(F.col(lang_col).cast("string").alias("language"), F.col(text_col).alias("text"))
    counts = (known.where("language is not null and text is not null")
              .mapInArrow(count, "language string, key long, n long").groupBy("language", "key").agg(F.sum("n").alias("n"))
              .toPandas())
    return [LanguageModel.fit(language, rows["key"].to_numpy(), rows["n"].to_numpy())
            for language, rows in counts.groupby("language")]


def identify_languages(docs: DataFrame, models: list[LanguageModel], id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``doc_id, language, certainty, accepted`` for every row.

    Texts that are NULL or have no letter are ``und`` with certainty 0, as are
    all texts when there is no model. Whole texts count. Repeated rows stay
    repeated. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [identify(t.as_py(), shared.value) for t in batch.column(1)]
            language, certainty, accepted = zip(*found) if found else ((), (), ())
            yield pa.record_batch({"doc_id": batch.column(0), "language": pa.array(language, pa.string()),
                                   "certainty": pa.array(certainty, pa.float64()),
                                   "accepted": pa.array(accepted, pa.bool_())})

    return texts.mapInArrow(score, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, language string, "
                                   "certainty double, accepted boolean")
