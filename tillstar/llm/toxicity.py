"""Toxicity classifier: a small recurrent network over overlapping windows.

Each word enters with four numbers: how much more often toxic documents hold
the word, and its five-letter character sequences (highest and mean), and its
length. Two gated recurrent layers read a window forwards and backwards,
attention weighs the positions, and the document takes its highest window.
The network is trained in numpy on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.labels import training_labels

WINDOW, STRIDE, HIDDEN = 64, 32, 6
_GRAM = 5
_MARKS = " .,;:!?#$%&*\"'()[]|+=-_/<>"
_KNOWN_WORDS = 400_000
_WORDS_AT_ONCE = 200_000


def _grams(word: str) -> list[str]:
    word = f"^{word}$"
    return [word[i:i + _GRAM] for i in range(max(1, len(word) - _GRAM + 1))]


def _plain(word: str) -> str:
    return word.lower().strip(_MARKS)


def _features(words: Iterable[str]) -> set[str]:
    """Words, and character sequences with a blank in front."""
    words = {_plain(w) for w in words}
    return words | {" " + g for w in words for g in _grams(w)}


def log_odds(toxic: list[str], clean: list[str], least: int = 3) -> dict[str, float]:
    """For features of at least ``least`` toxic texts, the log of how much likelier they make one."""
    found = Counter(f for text in toxic for f in _features(text.split()))
    found = {f: n for f, n in found.items() if n >= least}
    other = Counter(f for text in clean for f in _features(text.split()) if f in found)
    base = np.log((len(clean) + 1) / (len(toxic) + 1))
    return {f: float(np.log((n + 0.5) / (other[f] + 0.5)) + base) for f, n in found.items()}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class ToxicityModel:
    odds: dict[str, float]
    weights: dict[str, np.ndarray]
    known: dict[str, int] = field(default_factory=dict)
    inputs: np.ndarray = field(default_factory=lambda: np.zeros((1, 4), np.float32))  # row 0 pads

    def word_inputs(self, word: str) -> tuple[float, ...]:
        word = _plain(word)
        grams = [self.odds.get(" " + g, 0.0) for g in _grams(word)]
        return self.odds.get(word, 0.0), max(grams), sum(grams) / len(grams), min(len(word), 20) / 10

    def rows(self, words: list[str]) -> np.ndarray:
        """Numbers of the words' rows in ``inputs``; unseen words get one."""
        fresh = list(set(words).difference(self.known))
        if fresh:
            self.known.update(zip(fresh, range(len(self.inputs), len(self.inputs) + len(fresh))))
            self.inputs = np.vstack([self.inputs, np.array([self.word_inputs(w) for w in fresh], np.float32)])
        return np.fromiter(map(self.known.__getitem__, words), np.int32, len(words))

    def forget(self) -> None:
        self.known, self.inputs = {}, self.inputs[:1]

    def score(self, texts: list[str]) -> np.ndarray:
        """Highest window score of each text."""
        out, words, sizes = [], [], []
        for text in texts:
            words += (own := text.split())
            sizes.append(len(own))
            if len(words) >= _WORDS_AT_ONCE:
                out.append(self._score(words, sizes))
                words, sizes = [], []
        return np.concatenate([*out, self._score(words, sizes)]) if sizes else np.concatenate([np.empty(0), *out])

    def _score(self, words: list[str], sizes: list[int]) -> np.ndarray:
        if len(self.known) > _KNOWN_WORDS:
            self.forget()
        rows = self.rows(words)
        ends = np.cumsum(sizes)
        counts = np.maximum(-(-(np.array(sizes) - STRIDE) // STRIDE), 1)
        first = np.cumsum(counts) - counts
        text_of = np.repeat(np.arange(len(sizes)), counts)
        starts = (ends - sizes)[text_of] + (np.arange(len(text_of)) - first[text_of]) * STRIDE
        scores = np.empty(len(starts))
        rows = np.r_[rows, np.zeros(WINDOW, np.int32)]
        for at in range(0, len(starts), 2048):
            places = starts[at:at + 2048, None] + np.arange(WINDOW)
            inside = places < ends[text_of[at:at + 2048], None]
            scores[at:at + 2048] = self.windows(np.where(inside, rows[np.where(inside, places, 0)], 0), inside)
        return np.maximum.reduceat(scores, first)

    def windows(self, rows: np.ndarray, inside: np.ndarray) -> np.ndarray:
        """Probability for each window of word rows."""
        seen, back = np.unique(rows, return_inverse=True)
        gates = self.inputs[seen] @ self.weights["in"] + self.weights["bias"]
        back = back.reshape(rows.shape)
        states, _ = _read(self.weights, lambda t: np.stack([gates[0][back[:, t]], gates[1][back[:, -1 - t]]]), WINDOW)
        return _pool(self.weights, states, inside)[0]


def _read(w: dict, gates_at: Callable, steps: int, keep: bool = False) -> tuple[np.ndarray, list]:
    """States of both directions at every position, and what training needs."""
    h, trace, states = 0.0, [], []
    for t in range(steps):
        g = gates_at(t)
        if t == 0:
            h = np.zeros((*g.shape[:2], HIDDEN), np.float32)
        u = h @ w["state"]
        zr = _sigmoid(g[..., :2 * HIDDEN] + u[..., :2 * HIDDEN])
        z, r = zr[..., :HIDDEN], zr[..., HIDDEN:]
        n = np.tanh(g[..., 2 * HIDDEN:] + r * u[..., 2 * HIDDEN:])
        if keep:
            trace.append((h, z, r, n, u[..., 2 * HIDDEN:]))
        h = n + z * (h - n)
        states.append(h)
    stacked = np.stack(states, axis=2)
    return np.concatenate([stacked[0], stacked[1][:, ::-1]], axis=2), trace


def _pool(w: dict, states: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    energy = np.where(inside, states @ w["attention"], -30.0)
    share = np.exp(energy - energy.max(axis=1, keepdims=True))
    share /= share.sum(axis=1, keepdims=True)
    pooled = (share[..., None] * states).sum(axis=1)
    return _sigmoid(pooled @ w["out"] + w["base"]), share, pooled


def _gradients(w: dict, x: np.ndarray, inside: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean cross-entropy for windows ``x`` of word inputs."""
    both = np.stack([x, x[:, ::-1]])
    gates = both @ w["in"][:, None] + w["bias"][:, None]
    states, trace = _read(w, lambda t: gates[:, :, t], x.shape[1], keep=True)
    p, share, pooled = _pool(w, states, inside)
    d = ((p - y) / len(y)).astype(np.float32)
    d_pooled = d[:, None] * w["out"]
    d_share = (states @ d_pooled[..., None])[..., 0]
    d_energy = share * (d_share - (share * d_share).sum(axis=1, keepdims=True)) * inside
    d_states = share[..., None] * d_pooled[:, None] + d_energy[..., None] * w["attention"]
    out = {"out": d @ pooled, "base": d.sum(), "attention": np.einsum("bt,bth->h", d_energy, states),
           "state": np.zeros_like(w["state"])}
    d_each = np.stack([d_states[..., :HIDDEN], d_states[:, ::-1, HIDDEN:]])
    d_gates, d_h = np.zeros_like(gates), 0.0
    for t in reversed(range(x.shape[1])):
        h, z, r, n, u = trace[t]
        d_h = d_h + d_each[:, :, t]
        d_n = d_h * (1 - z) * (1 - n * n)
        d_zr = np.concatenate([d_h * (h - n) * z * (1 - z), d_n * u * r * (1 - r)], axis=2)
        d_u = np.concatenate([d_zr, d_n * r], axis=2)
        d_gates[:, :, t] = np.concatenate([d_zr, d_n], axis=2)
        out["state"] += h.transpose(0, 2, 1) @ d_u
        d_h = d_h * z + d_u @ w["state"].transpose(0, 2, 1)
    out["in"] = np.einsum("sbti,sbtg->sig", both, d_gates)
    out["bias"] = d_gates.sum(axis=(1, 2))[:, None]
    return out


def new_weights(rng: np.random.Generator) -> dict[str, np.ndarray]:
    def draw(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.3, shape).astype(np.float32)

    return {"in": draw(2, 4, 3 * HIDDEN), "bias": np.zeros((2, 1, 3 * HIDDEN), np.float32),
            "state": draw(2, HIDDEN, 3 * HIDDEN), "attention": draw(2 * HIDDEN), "out": draw(2 * HIDDEN),
            "base": np.float32(-1)}


def train(toxic: list[str], clean: list[str], epochs: int = 12, seed: int = 5) -> ToxicityModel:
    """Word odds come from one half of the texts and the network from the other,
    so that it learns how far the odds hold for new texts."""
    model = ToxicityModel(log_odds(toxic[::2], clean[::2]), new_weights(rng := np.random.default_rng(seed)))
    x, inside, y = [], [], []
    for label, texts in ((1, toxic[1::2]), (0, clean[1::2])):
        for text in filter(str.split, texts):
            rows = model.rows(text.split())
            worst = int(model.inputs[rows, :2].sum(axis=1).argmax())
            for start in {max(0, worst - int(rng.integers(WINDOW))), *([] if label else [int(rng.integers(len(rows)))])}:
                window = rows[start:start + WINDOW]
                x.append(np.pad(window, (0, WINDOW - len(window))))
                inside.append(np.arange(WINDOW) < len(window))
                y.append(label)
    x, inside, y = np.array(x), np.array(inside), np.array(y)
    w, pace = model.weights, {k: [0.0, 0.0] for k in model.weights}
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for at in range(0, len(y), 128):
            pick, step = order[at:at + 128], step + 1
            for k, g in _gradients(w, model.inputs[x[pick]], inside[pick], y[pick]).items():
                pace[k] = [0.9 * pace[k][0] + 0.1 * g, 0.99 * pace[k][1] + 0.01 * g * g]
                mean, square = pace[k][0] / (1 - 0.9 ** step), pace[k][1] / (1 - 0.99 ** step)
                w[k] = (w[k] - 0.01 * mean / (np.sqrt(square) + 1e-8)).astype(np.float32)
    model.forget()
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", max_examples: int = 3_000,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score`` for every row: the probability that its label is 1.

    Learns from at most ``max_examples`` labelled documents of each kind,
    chosen by hash outside the held-out fifth, and scores every window of every
    text. NULL and empty texts are scored as an empty window. Without examples
    of both kinds every score is the share of label 1, or 0. Repeated rows stay
    repeated. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    known = training_labels(labels, label_col)
    chosen = [known.where(F.col("label") == k).orderBy(F.xxhash64("label_id"), "label_id").limit(max_examples)
              for k in (0, 1)]
    sample = F.broadcast(chosen[0].union(chosen[1]))  # twice max_examples rows at most
    rows = texts.join(sample, texts["doc_id"] == sample["label_id"]).select("doc_id", "label", "text").toArrow()
    examples: tuple[list[str], list[str]] = ([], [])
    for _, label, text in sorted(set(zip(*(c.to_pylist() for c in rows.columns)))):
        examples[label].append(text)
    clean, toxic = examples
    if len(clean) < 2 or len(toxic) < 2:
        return texts.select("doc_id", F.lit(len(toxic) / max(1, len(toxic) + len(clean))).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(train(toxic, clean))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"doc_id": batch.column(0),
                                   "score": pa.array(shared.value.score(batch.column(1).to_pylist()), pa.float64())})

    return texts.mapInArrow(score, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, score double")
