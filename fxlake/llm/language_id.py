"""Language identification by the nearest of several centroids per language.

A text becomes a normalised TF-IDF vector of hashed character trigrams. Each
language has a few centroids (spherical k-means), so that its styles need not
share one mean. The language of the nearest centroid by cosine wins; a text
further away than the centroid's own members were is marked as not accepted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxlake.llm.linear import Rows, collect_features
from fxlake.llm.texts import count_buckets, dot, id_remainder, letter_codes, map_rows, ngram_buckets

BITS = 13
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Inverse document frequencies, unit centroids, their languages and least similarities."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    radius: np.ndarray


def _trigrams(text: str) -> np.ndarray:
    return ngram_buckets(letter_codes(text), 3, BITS)


def _features(text: str) -> tuple[np.ndarray, np.ndarray]:
    counts = np.bincount(_trigrams(text), minlength=1 << BITS)
    index = np.flatnonzero(counts)
    return index, np.sqrt(counts[index])


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


def _clusters(vectors: np.ndarray, count: int, steps: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Unit centroids of unit vectors, and each vector's centroid."""
    centres = _unit(vectors.mean(0, keepdims=True))
    while len(centres) < min(count, len(vectors)):  # next, the vector furthest from all centres
        centres = np.vstack([centres, vectors[np.argmin((vectors @ centres.T).max(1))]])
    for _ in range(steps):
        owner = np.argmax(vectors @ centres.T, 1)
        centres = np.vstack([_unit(vectors[owner == k].mean(0)) if (owner == k).any() else centres[k]
                             for k in range(len(centres))])
    return centres, np.argmax(vectors @ centres.T, 1)


def fit_languages(docs: DataFrame, rows_per_language: int = 400, centroids: int = 4,
                  rejected: float = 0.005) -> LanguageModel:
    """Learn from ``docs`` (doc_id, text, lang); rows with a NULL in any of these don't count.

    Document frequencies cover all rows. Centroids are fitted on a sample of
    about ``rows_per_language`` documents of each language, chosen by a hash of
    doc_id. ``rejected`` is the share of a centroid's own members that its
    distance limit would turn away.
    """
    docs = docs.select("doc_id", "text", "lang").dropna()
    frequency = count_buckets(docs.select("text"), _trigrams, 1 << BITS)
    idf = np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 0.1
    sizes = {r.lang: r["count"] for r in docs.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel(idf, np.zeros((0, 1 << BITS)), [], np.zeros(0))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, rows_per_language / sizes[k]))])
    number = F.create_map(*[F.lit(x) for k, name in enumerate(languages) for x in (name, k)])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    sample = docs.where(draw < share[F.col("lang")]).select(
        "doc_id", number[F.col("lang")].alias("label"), "text")
    labels, rows = collect_features(sample, _features)
    found, names, radius = [], [], []
    for k, name in enumerate(languages):
        vectors = _unit(_dense(rows, np.flatnonzero(labels == k)) * idf)
        vectors = vectors[vectors.any(1)]
        if not len(vectors):
            continue
        centres, owner = _clusters(vectors, centroids)
        nearest = (vectors * centres[owner]).sum(1)
        found.append(centres)
        names += [name] * len(centres)
        radius += [np.quantile(nearest[owner == c], rejected) if (owner == c).any() else 1.0
                   for c in range(len(centres))]
    return LanguageModel(idf, np.vstack(found) if found else np.zeros((0, 1 << BITS)), names,
                         np.array(radius))


def _dense(rows: Rows, which: np.ndarray) -> np.ndarray:
    out = np.zeros((len(which), 1 << BITS), np.float32)
    for k, row in enumerate(which):
        part = slice(rows.start[row], rows.start[row + 1])
        out[k, rows.index[part]] = rows.value[part]
    return out


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per document: doc_id, language, similarity (0 to 1) and accepted.

    Only the whole text decides. A NULL text or one without a letter has the
    language ``und``, similarity 0 and is not accepted; so has every text when
    the model knows no language. On a tie the alphabetically first language wins.
    """
    idf, centres = model.idf.astype(np.float32), model.centroids.astype(np.float32)
    names, radius = model.languages, model.radius

    def run(text: str | None) -> tuple[str, float, bool]:
        index, value = _features(text or "")
        if not len(index) or not names:
            return UNKNOWN, 0.0, False
        value = value * idf[index]
        near = dot(centres[:, index], value) / np.sqrt(max(float(dot(value, value)), 1e-24))
        best = int(np.argmax(near))
        return names[best], float(np.clip(near[best], 0, 1)), bool(near[best] >= radius[best])

    return map_rows(docs.select("doc_id", "text"), run,
                    "doc_id long, language string, similarity double, accepted boolean")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document; a third of the documents is held out from learning.

    Columns: doc_id, held_out, lang_pred, score, accepted.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.coalesce(id_remainder("doc_id", 3) == 1, F.lit(False))
    model = fit_languages(docs.where(~held_out))
    return identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"),
        F.col("similarity").alias("score"), "accepted")
