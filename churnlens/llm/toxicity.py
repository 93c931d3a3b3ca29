"""Toxicity categories by a chain of linear classifiers.

Categories are predicted one after another.  Each model sees which words and
word beginnings (for languages that compound and inflect) a text has, and the probabilities of the categories before it; in training those come
from models that did not see the text, so that a later model does not trust
them more than it may.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.columns import derive
from churnlens.session import materialize


WORD = re.compile(r"[^\W\d_]+")
BEGINNINGS = (3, 4, 5, 6, 7)
OFTEN = 3


class ToxicityChain(NamedTuple):
    categories: list[str]
    vocabulary: list[str]
    weights: list[np.ndarray]  # features, then earlier categories, then the constant


def features_of(text: str | None) -> set[str]:
    """Distinct words in lower case and their beginnings (``scu-``), with a mark more where one occurs often (``scu--``)."""
    words = Counter(WORD.findall(text.lower())) if text else {}
    starts: Counter[str] = Counter()
    for word, n in words.items():
        for length in BEGINNINGS:
            if len(word) > length:
                starts[word[:length]] += n
    return {*words, *(f"{s}-" for s in starts), *(f"{s}--" for s, n in starts.items() if n >= OFTEN)}


def _probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.2, steps: int = 25) -> np.ndarray:
    """Logistic regression with an L2 penalty by Newton's method; the last weight is the constant."""
    x = np.column_stack([x, np.ones(len(x))])
    weights, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + ridge * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_chain(x: np.ndarray, labels: np.ndarray, folds: int = 5, seed: int = 5) -> list[np.ndarray]:
    """One weight vector per column of ``labels``, each trained on out-of-fold probabilities of those before it."""
    fold = np.random.default_rng(seed).permutation(len(x)) % folds
    chain = []
    for y in labels.T:
        unseen = np.zeros(len(x))
        for k in range(folds):
            if (fold == k).any() and (fold != k).any():
                unseen[fold == k] = _probability(x[fold == k], fit_logistic(x[fold != k], y[fold != k]))
        chain.append(fit_logistic(x, y))
        x = np.column_stack([x, unseen])
    return chain


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    categories: list[str],
    max_rows: int = 8_000,
    features_per_category: int = 150,
    seed: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityChain:
    """Learn from at most ``max_rows`` labelled documents, drawn by a hash of the id.

    ``labels`` has the id and a 0/1 column per category; null counts as 0, and of repeated ids the largest value
    holds.  Without a labelled document every probability is 0.  The features used are those that most clearly occur more often in a category than outside it.
    """
    marks = labels.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(*[F.max(F.coalesce(c, F.lit(0))).cast("int").alias(f"y{i}") for i, c in enumerate(categories)])
    marks = F.broadcast(marks.orderBy(F.xxhash64(F.lit(seed), "id"), "id").limit(max_rows))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(marks, "id")
    ys = [f"y{i}" for i in range(len(categories))]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.drop(columns="text").assign(words=[sorted(features_of(t)) for t in batch["text"]])

    types = dict(rows.dtypes)
    schema = ", ".join([f"id {types['id']}", *[f"{y} int" for y in ys], "words array<string>"])
    rows = materialize(rows.select("id", *ys, "text").mapInPandas(run, schema), "toxicity")
    total = rows.agg(F.count("*").alias("n"), *[F.sum(y).alias(y) for y in ys]).first()
    if not total["n"]:
        return ToxicityChain(list(categories), [], [np.append(np.zeros(i), -30.0) for i in range(len(categories))])
    counts = rows.select(*ys, F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"), *[F.sum(y).alias(y) for y in ys])
    vocabulary = set()
    for y in ys:
        inside, outside = total[y] or 0, total["n"] - (total[y] or 0)
        if inside and outside:
            mean = F.col("n") / F.lit(total["n"])
            gap = F.col(y) / F.lit(inside) - (F.col("n") - F.col(y)) / F.lit(outside)
            clear = gap / F.sqrt(mean * (1 - mean) * F.lit(1 / inside + 1 / outside) + 1e-12)
            vocabulary |= {r["word"] for r in counts.select("word", clear.alias("z")).where("z > 5").orderBy(F.desc("z"), "word").limit(features_per_category).collect()}
    vocabulary = sorted(vocabulary)
    used = F.array(*map(F.lit, vocabulary)).cast("array<string>")
    seen = rows.select("id", *ys, F.array_intersect("words", used).alias("words")).toPandas().sort_values("id")
    return ToxicityChain(list(categories), vocabulary, fit_chain(_presence(seen["words"], vocabulary), seen[ys].to_numpy(dtype=float), seed=seed))


def _presence(rows: Iterable[Iterable[str]], vocabulary: list[str]) -> np.ndarray:
    at = {w: i for i, w in enumerate(vocabulary)}
    rows = list(rows)
    out = np.zeros((len(rows), len(vocabulary)))
    for i, words in enumerate(rows):
        out[i, [at[w] for w in words if w in at]] = 1
    return out


def score_toxicity(docs: DataFrame, model: ToxicityChain, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id and the probability of each category.  Null and empty texts are scored as wordless."""
    known = frozenset(model.vocabulary)

    def run(texts: list[str | None]) -> dict:
        x, out = _presence((features_of(t) & known for t in texts), model.vocabulary), {}
        for category, weights in zip(model.categories, model.weights):
            out[category] = _probability(x, weights)
            x = np.column_stack([x, out[category]])
        return out

    slim = docs.select(F.col(id_col), F.col(text_col).alias("_text"))
    return derive(slim, "_text", run, ", ".join(f"{c} double" for c in model.categories))
