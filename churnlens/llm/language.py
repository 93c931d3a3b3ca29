"""Language identification by the nearest of several centroids per language.

A text is its byte trigrams, hashed, weighted by TF-IDF and scaled to length
one.  The training texts of a language are clustered, so that its registers
each have a centroid of their own; a text gets the language of the centroid
with the largest cosine, and is rejected if even that one is too far away.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.columns import derive

DIM = 4096
TEXT_BLOCK = 1 << 20
ROWS_AT_ONCE = 512
# Letters and all bytes beyond ASCII stay; digits, marks and white space become a space.
LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    labels: np.ndarray  # index into languages, one per centroid
    floors: np.ndarray  # smallest cosine accepted, one per centroid


def trigram_counts(text: str) -> np.ndarray:
    """How often each hashed trigram occurs in the whole text."""
    data = b" " + text.lower().encode("utf-8", "replace").translate(LETTERS_ONLY) + b" "
    counts = np.zeros(DIM, dtype=np.float32)
    for start in range(0, len(data) - 2, TEXT_BLOCK):
        b = np.frombuffer(data[start : start + TEXT_BLOCK + 2], dtype=np.uint8).astype(np.uint32)
        codes = (b[:-2] << 16) | (b[1:-1] << 8) | b[2:]
        codes = codes[(b[1:-1] != 32) | ((b[:-2] != 32) & (b[2:] != 32))]
        counts += np.bincount((codes * np.uint32(2654435761)) >> np.uint32(20), minlength=DIM)
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _cluster(rows: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Spherical k-means; returns unit centroids."""
    centroids = rows[rng.choice(len(rows), min(k, len(rows)), replace=False)]
    for _ in range(12):
        nearest = (rows @ centroids.T).argmax(axis=1)
        centroids = _unit(np.array([rows[nearest == c].sum(axis=0) if (nearest == c).any() else centroids[c] for c in range(len(centroids))]))
    return centroids


def fit_languages(
    labelled: DataFrame,
    clusters: int = 3,
    max_rows: int = 2400,
    seed: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Learn from at most ``max_rows`` whole texts, drawn by a hash of the id in equal numbers per language.

    Rows without a language or a letter teach nothing.  A model that learnt nothing calls every text ``und``
    and rejects only those without letters.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], *[np.zeros((0, DIM), np.float32)] * 4)
    each = max(1, max_rows // len(languages))
    # Only rows whose hash is small can be drawn; this keeps all but a few times the sample out of the shuffle.
    shares = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, (4 * each + 50) / n))])
    draw = F.xxhash64(F.lit(seed), "id")
    small = rows.select("id", "lang", draw.alias("draw")).where(F.shiftrightunsigned("draw", 11) / float(1 << 53) <= F.element_at(shares, F.col("lang")))
    order = Window.partitionBy("lang").orderBy(F.shiftrightunsigned("draw", 11), "id")
    drawn = small.withColumn("n", F.row_number().over(order)).where(F.col("n") <= each)
    sample = rows.join(F.broadcast(drawn.select("id", "lang").distinct()), ["id", "lang"], "left_semi")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"lang": batch["lang"], "counts": [trigram_counts(t).tobytes() for t in batch["text"]]})

    found = sample.mapInPandas(run, "lang string, counts binary").toPandas().sort_values(["lang", "counts"])
    counts = np.frombuffer(b"".join(found["counts"]), dtype=np.float32).reshape(-1, DIM)
    idf = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1).astype(np.float32)
    vectors, rng = _unit(np.sqrt(counts) * idf), np.random.default_rng(seed)
    centroids, labels, floors = [], [], []
    for i, language in enumerate(languages):
        own = vectors[(found["lang"] == language).to_numpy()]
        means = _cluster(own, clusters, rng)
        likeness = own @ means.T
        typical = np.array([np.median(likeness[likeness.argmax(axis=1) == c, c]) if (likeness.argmax(axis=1) == c).any() else 0 for c in range(len(means))])
        centroids.append(means)
        labels += [i] * len(means)
        floors.append(typical * 0.2)
    return LanguageModel(languages, idf, np.concatenate(centroids).astype(np.float32), np.array(labels), np.concatenate(floors))


def _judge(texts: list[str | None], model: LanguageModel, min_letters: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Language, score and whether each text is rejected."""
    names = np.array([*model.languages, UNKNOWN], dtype=object)
    out = []
    for start in range(0, max(1, len(texts)), ROWS_AT_ONCE):
        part = texts[start : start + ROWS_AT_ONCE]
        lettered = np.array([bool(t) and any(map(str.isalpha, t)) for t in part], dtype=bool)
        counts = np.array([trigram_counts(t) if ok else np.zeros(DIM, np.float32) for t, ok in zip(part, lettered)]).reshape(-1, DIM)
        if not model.languages:
            out.append((np.full(len(part), UNKNOWN, dtype=object), np.zeros(len(part)), ~lettered))
            continue
        likeness = _unit(np.sqrt(counts) * model.idf) @ model.centroids.T
        best = likeness.argmax(axis=1)
        score = np.take_along_axis(likeness, best[:, None], 1)[:, 0].clip(0, 1)
        far = (score < model.floors[best]) & (counts.sum(axis=1) >= min_letters)
        out.append((names[np.where(lettered, model.labels[best], len(names) - 1)], np.where(lettered, score, 0.0), ~lettered | far))
    return tuple(map(np.concatenate, zip(*out)))


def identify_languages(docs: DataFrame, model: LanguageModel, min_letters: int = 40, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id, ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected``.

    A text without letters (or null) is ``und`` with score 0 and rejected.  Other texts are rejected if their
    nearest centroid is further than its texts ever are; texts of fewer than ``min_letters`` trigrams hold
    too few to be far from anything with certainty, and are never rejected by distance.
    """

    def run(texts: list[str | None]) -> dict:
        return dict(zip(["lang_pred", "score", "rejected"], _judge(texts, model, min_letters)))

    slim = docs.select(F.col(id_col), F.col(text_col).alias("_text"))
    return derive(slim, "_text", run, "lang_pred string, score double, rejected boolean")


def keep_identified(docs: DataFrame, model: LanguageModel, min_letters: int = 40, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that ``identify_languages`` rejects."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(~_judge(batch.column(at).to_pylist(), model, min_letters)[2]))

    return docs.mapInArrow(run, docs.schema)
