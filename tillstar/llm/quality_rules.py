"""Quality classifier: a sparse ensemble of readable rules.

Shallow trees are grown on statistics of the text. Every path from a root to
a node is a candidate rule ("over 12 % exclamation marks and ..."); a
logistic regression with an L1 penalty keeps the few that matter. The result
is a single Spark column expression over the statistics.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tillstar.llm.labels import training_labels
from tillstar.session import cut_lineage

STATISTICS = ("words", "word_length", "distinct_words", "top_word", "repeated_neighbours", "capital_words",
              "letters", "digits", "marks", "words_ending_in_marks", "exclamations", "bars", "line_words",
              "repeated_lines")
_SENTENCE_MARKS = set(b".,;:'\"()-?")
_PUNCTUATION = np.array([33 <= b < 127 and not chr(b).isalnum() and b not in _SENTENCE_MARKS for b in range(256)])
_LETTERS = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
_DIGITS = np.array([48 <= b < 58 for b in range(256)])


def statistics_of(text: str | None) -> tuple[float, ...]:
    """Values of ``STATISTICS``, shares mostly; all zero for a text without words."""
    words = (text or "").split()
    if not words:
        return (0.0,) * len(STATISTICS)
    raw = text.encode(errors="replace")
    n, size = len(words), len(raw)
    seen = Counter(words)
    per_byte = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    lines = [line for line in text.split("\n") if line.strip()]
    return (
        float(np.log1p(n)), sum(map(len, words)) / n, len(seen) / n ** 0.8, max(seen.values()) / n,
        sum(map(str.__eq__, words, words[1:])) / n, sum(map(str.isupper, words)) / n,
        per_byte[_LETTERS].sum() / size, per_byte[_DIGITS].sum() / size, per_byte[_PUNCTUATION].sum() / size,
        sum(_PUNCTUATION[ord(w[-1])] if w[-1] < "\x7f" else 0 for w in words) / n,
        per_byte[33] / size, per_byte[124] / size, float(np.log1p(n / len(lines))), 1 - len(set(lines)) / len(lines))


@F.pandas_udf(StructType([StructField(name, DoubleType()) for name in STATISTICS]))
def text_statistics(text: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([statistics_of(t) for t in text], columns=STATISTICS, dtype=float)


@dataclass(frozen=True)
class Condition:
    statistic: str
    over: bool
    value: float

    def column(self, statistics: str) -> Column:
        value = F.col(statistics).getField(self.statistic)
        return value > self.value if self.over else value <= self.value


@dataclass(frozen=True)
class RuleModel:
    """Log-odds: ``base`` plus the weights of the rules that hold."""

    base: float
    rules: tuple[tuple[tuple[Condition, ...], float], ...] = ()

    def score(self, statistics: str) -> Column:
        """Probability of label 1 from a column of text statistics."""
        total = reduce(Column.__add__, [F.when(_all(rule, statistics), w).otherwise(0.0) for rule, w in self.rules],
                       F.lit(self.base))
        return 1 / (1 + F.exp(-total))


def _all(rule: tuple[Condition, ...], statistics: str) -> Column:
    return reduce(Column.__and__, [c.column(statistics) for c in rule])


_BRANCH = re.compile(r"^( *)(If|Else) \(feature (\d+) (<=|>) (\S+)\)")


def tree_rules(described: str) -> set[tuple[Condition, ...]]:
    """All paths of the trees in Spark's text form of a forest."""
    found, path = set(), []
    for line in described.splitlines():
        if branch := _BRANCH.match(line):
            indent, _, statistic, sign, value = branch.groups()
            path = [(i, c) for i, c in path if i < len(indent)]
            path.append((len(indent), Condition(STATISTICS[int(statistic)], sign == ">", float(value))))
            found.add(tuple(c for _, c in path))
        elif "Tree" in line:
            path = []
    return found


def fit_rules(examples: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.001) -> RuleModel:
    """Fit on ``examples(statistics, label)``. Without both labels the score is
    constant: the share of label 1, or a half when nothing is labelled."""
    total, ones = examples.agg(F.count("label"), F.sum("label")).first()
    if not total or ones in (0, total):
        share = min(max((ones or 0) / total, 0.01), 0.99) if total else 0.5
        return RuleModel(float(np.log(share / (1 - share))))
    flat = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(
        examples.select("statistics.*", "label"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featureSubsetStrategy="onethird",
                                    minInfoGain=1e-4).fit(flat)
    rules = sorted(tree_rules(forest.toDebugString), key=repr)
    if not rules:
        return RuleModel(float(np.log(ones / (total - ones))))
    held = examples.select("label", *(_all(r, "statistics").cast("double").alias(f"r{i}") for i, r in enumerate(rules)))
    held = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(held)
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(held)
    weights = fitted.coefficients.toArray()
    return RuleModel(float(fitted.intercept), tuple((r, float(w)) for r, w in zip(rules, weights) if w))


def _examples(statistics: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    known = training_labels(labels, label_col)
    return cut_lineage(statistics.join(known, statistics["doc_id"] == known["label_id"]).select("statistics", "label"))


def score_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``doc_id, score`` for every row: the probability that its label is 1.

    Learns from the labels outside the held-out fifth and from nothing but the
    text. NULL and empty texts are scored by the rules like any other text.
    Repeated rows stay repeated. Other columns are ignored.
    """
    statistics = cut_lineage(docs.select(F.col(id_col).alias("doc_id"), text_statistics(text_col).alias("statistics")))
    model = fit_rules(_examples(statistics, labels, label_col))
    return statistics.select("doc_id", model.score("statistics").alias("score"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, label_col: str = "quality",
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that score below ``threshold``."""
    statistics = docs.select(F.col(id_col).alias("doc_id"), text_statistics(text_col).alias("statistics"))
    model = fit_rules(_examples(statistics, labels, label_col))
    return (docs.select(F.struct("*").alias("row"), text_statistics(text_col).alias("statistics"))
            .where(model.score("statistics") >= threshold).select("row.*"))
